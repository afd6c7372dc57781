"""Helpers for conforming DataFrames to table and message schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonepulse import schemas


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match the schema, dropping extra columns and filling missing ones with null.

    If a storage column name such as ``tipo`` is absent, fall back to the API name used by the operators.
    """
    input_columns = set(df.columns)

    def resolve_column(name: str) -> str:
        return next(
            (
                f"`{candidate}`"
                for candidate in (name, schemas.api_name(name))
                if candidate in input_columns
            ),
            "NULL",
        )

    return df.selectExpr(
        [
            f"CAST({resolve_column(field.name)} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        ]
    )


def with_api_names(df: DataFrame) -> DataFrame:
    """Rename storage columns to the API names used by the operators."""
    return df.withColumnsRenamed(schemas.API_NAMES)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from query plans."""
    return conform_to_schema(spark.range(0).drop("id").limit(0), schema)
