"""Export results as plain files for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Read and write options that let string values round-trip unchanged. By default, CSV trims
# whitespace, reads empty strings as null, and uses non-standard quote escaping.
FORMAT_OPTIONS: dict[str, dict[str, str | bool]] = {
    "parquet": {},
    "orc": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "nullValue": r"\N",
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def export(df: DataFrame, folder: str, file_format: str = "parquet") -> None:
    """Write a DataFrame to a new folder. Fails without overwriting if the folder exists."""
    writer = df.write.mode("errorifexists").options(**FORMAT_OPTIONS[file_format])
    writer.format(file_format).save(folder)
