"""Column expressions for source file names and CSV parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and captures the following field, allowing commas inside double quotes.
_CSV_FIELD = r',((?:[^,"]++|"[^"]*+"?)*+)'


def source_file_name() -> Column:
    """Return the decoded name of the row's source file, which Spark reports percent-encoded."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def split_csv_line(line_col: str) -> Column:
    """Split a CSV line into raw fields. Unlike ``from_csv``, this does not require all files to share a schema."""
    return F.regexp_extract_all(F.concat(F.lit(","), line_col), F.lit(_CSV_FIELD))


def unquoted(field: Column) -> Column:
    """Strip leading and trailing double quotes and spaces from a field."""
    return F.btrim(field, F.lit(' "'))
