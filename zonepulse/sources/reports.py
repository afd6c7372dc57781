"""Human-readable, spreadsheet-friendly reports: CSV and JSON files with fixed schemas.

Reports are stored at ``REPORT_DIR/NAME/version=N/``; see ``versioned_tables`` for how a rerun replaces them.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonepulse import schemas
from zonepulse.frames import conform_to_schema, with_api_names
from zonepulse.functions.files import source_file_name
from zonepulse.session import get_shuffle_partitions
from zonepulse.sources.versioned_tables import ReplaceableTable, RunTable

_TEXT_FORMAT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}

# On a local disk Hadoop writes a hidden checksum file for every file, which would double a run's file count.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class RunReport:
    """A report partitioned into ``run_id=N`` directories, with rows sorted across files in file name order.

    Rows are range-partitioned by ``run_id`` and ``order``, so a run of any size may span several files,
    each with its own header. A report without ``order`` has one row, and therefore one file, per run.
    """

    name: str
    schema: StructType
    order: Sequence[str] = ()
    file_format: str = "csv"

    def write(
        self, df: DataFrame, report_dir: str, covered: DataFrame | None = None
    ) -> None:
        """Replace the reports for the runs in ``df`` and ``covered``, leaving other runs unchanged.

        Range partitioning evaluates ``df`` twice; materialize it first if it is expensive to compute.
        """
        table = self._table(df.sparkSession, report_dir)
        sort_columns = ["run_id", *self.order]
        partitioned_df = conform_to_schema(df, table.schema).repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *sort_columns
        )
        table.replace(partitioned_df.sortWithinPartitions(sort_columns), covered)

    def read(self, spark: SparkSession, report_dir: str) -> DataFrame:
        """Read the current reports for all runs, taking ``run_id`` from the path. Return no rows if none exist."""
        return with_api_names(self._table(spark, report_dir).read())

    def _table(self, spark: SparkSession, report_dir: str) -> RunTable:
        schema = schemas.build_schema(
            schemas.build_schema(run_id=schemas.LONG), self.schema
        )
        options = _TEXT_FORMAT | _NO_CHECKSUM_FILES
        return RunTable(
            spark,
            f"{report_dir}/{self.name}",
            schema,
            self.file_format,
            options,
            ["run_id"],
        )


@dataclass(frozen=True)
class TableReport:
    """A report stored as a single sorted CSV file with a few rows per run or scenario."""

    name: str
    schema: StructType
    order: Sequence[str]

    def write(self, df: DataFrame, report_dir: str) -> None:
        """Replace the previous report. Skip the write if there is no previous report and ``df`` is empty."""
        table = self._table(df.sparkSession, report_dir)
        if table.versions() or not df.isEmpty():
            table.replace(
                conform_to_schema(df, self.schema)
                .repartition(1)
                .sortWithinPartitions(*self.order)
            )

    def read(self, spark: SparkSession, report_dir: str) -> DataFrame:
        return self._table(spark, report_dir).read()

    def _table(self, spark: SparkSession, report_dir: str) -> ReplaceableTable:
        return ReplaceableTable(
            spark, f"{report_dir}/{self.name}", self.schema, "csv", _TEXT_FORMAT
        )


def read_scenario_files(
    spark: SparkSession, input_dir: str, suffix: str, schema: StructType
) -> DataFrame:
    """Read reports stored as one file per scenario, such as ``burst_backlog.csv``, adding a ``scenario`` column.

    ``suffix`` is the part of the file name after the scenario; its extension determines the format (CSV or JSON).
    """
    reader = spark.read.options(
        multiLine=True,
        recursiveFileLookup=True,
        pathGlobFilter=f"*{suffix}",
        **_TEXT_FORMAT,
    )
    df = reader.load(input_dir, suffix.rpartition(".")[2], schema)
    scenario = F.regexp_replace(source_file_name(), f"{re.escape(suffix)}$", "")
    return with_api_names(df.select(scenario.alias("scenario"), *schema.names))
