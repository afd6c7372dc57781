"""Read and write one pretty-printed JSON summary per scenario, named ``SCENARIO_resumen.json``."""

import hashlib
import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.folders import Folder
from zonepulse.frames import create_empty_df
from zonepulse.parallel.ordering import latest_per_key

SUFFIX = "_resumen.json"

SUMMARY = schemas.build_schema(
    schemas.build_schema(scenario=schemas.STRING), schemas.SUMMARY_METRICS
)

# Maps column names to JSON field names where the two differ.
_JSON_FIELD_NAMES = {"scenario": "escenario", "windows": "ventanas"}


def write_summary_files(summaries: DataFrame, output_dir: str) -> None:
    """Write each scenario's summary to a directory that does not already contain it. Null metrics are omitted.

    Spark cannot set output file names, so these few rows are written from the driver one at a time.
    """
    output_folder = Folder(summaries.sparkSession, output_dir)
    for summary in summaries.select(SUMMARY.names).toLocalIterator():
        fields = {
            _JSON_FIELD_NAMES.get(name, name): value
            for name, value in summary.asDict().items()
            if value is not None
        }
        output_folder.add_text(
            _safe_file_stem(summary.scenario) + SUFFIX,
            json.dumps(fields, indent=2, ensure_ascii=False),
        )


def read_summary_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one ``SUMMARY`` row per scenario from its latest file. Return no rows if the directory is missing.

    Other files, unknown fields and files without a scenario are ignored.
    """
    if not Folder(spark, input_dir).exists():
        return create_empty_df(spark, SUMMARY)
    json_schema = schemas.build_schema(
        **{
            _JSON_FIELD_NAMES.get(field.name, field.name): field.dataType
            for field in SUMMARY
        }
    )
    raw_df = (
        spark.read.schema(json_schema)
        .options(multiLine=True, pathGlobFilter=f"*{SUFFIX}")
        .json(input_dir)
    )
    df_with_metadata = raw_df.select(
        "*", F.struct("_metadata.file_modification_time", "_metadata.file_name")
    )
    summaries = df_with_metadata.toDF(*SUMMARY.names, "written").dropna(
        subset="scenario"
    )
    return latest_per_key(summaries, ["scenario"], ["written"]).drop("written")


def _safe_file_stem(scenario: str) -> str:
    """Return the scenario name if it is valid and collision-free on any file system, otherwise a hash-based stem."""
    is_safe = re.fullmatch(r"[a-z0-9][a-z0-9_-]{0,99}", scenario)
    return (
        scenario
        if is_safe
        else f"scenario.{hashlib.sha256(scenario.encode()).hexdigest()}"
    )
