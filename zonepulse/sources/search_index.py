"""Elasticsearch sink that makes window metrics available to dashboards."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SearchIndex:
    """An index on the cluster at ``nodes``. Requires the Elasticsearch Spark connector, which receives ``options``."""

    nodes: str
    name: str = "metrics-aggregated"
    options: Mapping[str, str] = field(default_factory=dict)

    def upsert(self, windows: DataFrame, batch_id: int) -> None:
        """Upsert one document per window. Can be used as the ``on_change`` callback of a ``MetricsStream``.

        The document ID combines ``run_id`` and ``doc_id``, so replaying a batch creates no duplicates.
        """
        default_options = {
            "es.nodes": self.nodes,
            "es.mapping.id": "run_doc_id",
            "es.write.operation": "index",
        }
        documents = windows.withColumn(
            "run_doc_id", F.concat_ws("_", "run_id", "doc_id")
        )
        documents.write.format("es").options(
            **(default_options | dict(self.options))
        ).mode("append").save(self.name)
