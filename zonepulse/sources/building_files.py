"""Building source files: CSV, usually gzipped, with a column order that varies by file.

Spark's CSV reader assumes one column order for all files in a directory. Instead, the files are read as text,
their headers are parsed into a lookup table with one row per file, and each line is joined to its column positions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.folders import Folder
from zonepulse.functions.barriers import with_optimizer_barrier
from zonepulse.functions.files import split_csv_line, source_file_name, unquoted
from zonepulse.functions.numbers import parse_decimal
from zonepulse.parallel.joins import look_up
from zonepulse.session import batched_listing, get_shuffle_partitions
from zonepulse.workspace import materialize

BUILDING_FILE_ROW = schemas.build_schema(
    schemas.build_schema(file_name=schemas.STRING), schemas.BUILDING
)


class BuildingFiles:
    """Reader for CSV files stored directly in a directory or in the partitioned layout of ``restore_files``."""

    def __init__(self, spark: SparkSession, path: str):
        is_partitioned = bool(Folder(spark, path).partition_values("part"))
        with batched_listing(spark):
            lines = spark.read.schema(
                "value string, part string" if is_partitioned else "value string"
            ).text(path)
        file_name = (
            F.url_decode(F.substring_index("part", "~", -1))
            if is_partitioned
            else source_file_name()
        )
        self._lines = lines.select(
            file_name.alias("file_name"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line"),
        )
        self._headers = materialize(self._find_headers(), "headers")

    def _find_headers(self) -> DataFrame:
        """Return each file's path, name and the 1-based position of each building column (0 if missing)."""
        header_lines = (
            self._lines.filter(
                (F.col("block") == 0) & F.col("line").contains("latitude")
            )
            # A task reads its file block sequentially, so the lowest ID identifies the first line.
            .withColumn("number", F.monotonically_increasing_id())
            .groupBy("path", "file_name")
            .agg(F.min_by("line", "number").alias("line"))
        )
        column_names = F.transform(split_csv_line("line"), unquoted)
        positions = [
            F.array_position(column_names, name).cast("int").alias(name)
            for name in schemas.BUILDING.names
        ]
        return header_lines.select("path", "file_name", *positions)

    def names(self) -> DataFrame:
        """Return the distinct ``file_name`` values of files that have a header."""
        return self._headers.select("file_name").distinct()

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read ``file_name`` and the four building columns from all files, or from those listed in ``only``.

        Missing or non-decimal values become null. Lines whose values are all null, such as headers
        and blank lines, are dropped.
        """
        headers = (
            self._headers
            if only is None
            else self._headers.join(only, "file_name", "left_semi")
        )
        lines = look_up(
            self._lines.select("path", "line"), headers, ["path"], spread_by=["line"]
        )
        parsed_columns = [
            parse_decimal(unquoted(F.get("fields", F.col(name) - 1))).alias(name)
            for name in schemas.BUILDING.names
        ]
        return (
            lines.withColumn("fields", split_csv_line("line"))
            .withColumn("building", with_optimizer_barrier(F.struct(*parsed_columns)))
            .select("file_name", "building.*")
            .dropna(how="all", subset=schemas.BUILDING.names)
        )


def read_buildings(spark: SparkSession, path: str) -> DataFrame:
    """Read buildings from a directory of CSV files or from a single file."""
    return BuildingFiles(spark, path).read()


def restore_files(
    lines: DataFrame, output_dir: str, lines_per_part: int = 250_000
) -> None:
    """Write archived lines (``file_name``, ``line_no``, ``line_text``) back out as gzip CSV files.

    Gzip is not splittable, so a large file is written as several parts, each with a copy of the header.
    Each part goes in the directory ``part=NUMBER~NAME``, with the name URL-encoded to be safe on any file system.
    """
    numbered_lines = lines.withColumn(
        "number", F.floor((F.col("line_no") - 1) / lines_per_part)
    )
    headerless_parts = (
        numbered_lines.filter(F.col("number") > 0)
        .select("file_name", "number")
        .distinct()
    )
    repeated_headers = lines.filter(F.col("line_no") == 1).join(
        headerless_parts, "file_name"
    )
    (
        numbered_lines.unionByName(repeated_headers)
        .withColumn("part", F.concat_ws("~", "number", F.url_encode("file_name")))
        .repartition(get_shuffle_partitions(lines.sparkSession), "part")
        .sortWithinPartitions("part", "line_no")
        .select("line_text", "part")
        .write.partitionBy("part")
        .option("zlib.compress.level", "BEST_SPEED")
        .text(output_dir, compression="gzip")
    )
