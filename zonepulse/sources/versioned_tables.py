"""Versioned tables that batch jobs replace, in full or per run, without deleting or overwriting files.

Every write creates a ``version=N`` directory, which is committed by Spark's ``_SUCCESS`` marker. Readers never
see in-progress or failed writes. This also avoids directory renames, which object stores do not support.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonepulse import schemas
from zonepulse.folders import Folder
from zonepulse.frames import conform_to_schema, create_empty_df
from zonepulse.parallel.joins import look_up
from zonepulse.session import batched_listing
from zonepulse.workspace import materialize

VERSION = "version"

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_COVERED_RUN = schemas.build_schema(run_id=schemas.LONG)


@dataclass(frozen=True)
class ReplaceableTable:
    """A full-refresh table whose content is the latest committed version."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the next version."""
        self._write(df, self._claim_version())

    def read(self) -> DataFrame:
        """Read the latest committed version. Return no rows if none exists."""
        return self._read(self.versions()[-1:]).drop(VERSION)

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return [
            version
            for version in self._started()
            if self._folder(version).holds("_SUCCESS")
        ]

    def _started(self) -> list[int]:
        return sorted(map(int, Folder(self.spark, self.path).partition_values(VERSION)))

    def _folder(self, version: int) -> Folder:
        return Folder(self.spark, f"{self.path}/{VERSION}={version}")

    def _claim_version(self) -> int:
        version = max(self._started(), default=-1) + 1
        self._folder(version).create()
        return version

    def _write(self, df: DataFrame, version: int) -> None:
        writer = conform_to_schema(df, self.schema).write.options(
            **self.options, **_SUCCESS_MARKER_OPTIONS
        )
        writer.save(
            self._folder(version).path,
            self.file_format,
            "append",
            list(self.partition_by),
        )

    def _read(self, versions: Sequence[int]) -> DataFrame:
        schema = schemas.build_schema(self.schema, **{VERSION: schemas.LONG})
        if not versions:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.options(**self.options, basePath=self.path)
        with batched_listing(self.spark):
            df = reader.load(
                [self._folder(version).path for version in versions],
                self.file_format,
                schema,
            )
        return df.select(schema.names)


class RunTable(ReplaceableTable):
    """A table in which each write replaces the runs it covers and leaves other runs unchanged."""

    def replace(self, df: DataFrame, covered: DataFrame | None = None) -> None:
        """Replace the runs in ``df`` and ``covered``. Runs that appear only in ``covered`` become empty."""
        version = self._claim_version()
        if covered is not None and version:
            self._coverage()._write(covered.select("run_id").distinct(), version)
        self._write(df, version)

    def read(self) -> DataFrame:
        versions = self.versions()
        df = self._read(versions)
        if len(versions) > 1:
            covered_runs = self._coverage()._read(
                sorted(set(self._coverage().versions()) & set(versions))
            )
            latest_versions = (
                df.select("run_id", VERSION)
                .union(covered_runs)
                .groupBy("run_id")
                .agg(F.max(VERSION).alias(VERSION))
            )
            # A large run spans many files, so distribute the join by file path to avoid skew.
            df_with_path = df.withColumn("_file", F.col("_metadata.file_path"))
            df = look_up(
                df_with_path,
                materialize(latest_versions, "versions"),
                ["run_id", VERSION],
                spread_by=["_file"],
            )
        return df.select(self.schema.names)

    def _coverage(self) -> ReplaceableTable:
        return ReplaceableTable(self.spark, f"{self.path}/_covered", _COVERED_RUN)
