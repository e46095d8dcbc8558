r"""Lossless CSV reading and writing.

As in database bulk-load formats, null is encoded as ``\N``, and backslashes, line breaks and NULs
in strings are escaped as ``\\``, ``\n``, ``\r`` or ``\0``. This distinguishes null from the empty
string and keeps each record on one line, so large files are splittable and an unbalanced quote
corrupts only its own record.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.schema import TEXT

CORRUPT_RECORD_COLUMN = "unfit_line"

_ESCAPES = {"\n": "\\n", "\r": "\\r", "\0": "\\0"}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_delimited(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV files with headers to ``path``, which must not already exist."""
    escaped_columns = {
        name: _escape(F.col(name)) for name, dtype in rows.dtypes if dtype == TEXT
    }
    rows.withColumns(escaped_columns).write.options(**_CSV_OPTIONS).csv(path)


def read_delimited(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read CSV files with the explicit schema ``column_types``, without dropping any records.

    Malformed lines are preserved in ``unfit_line``, which is null for valid records. A header that
    doesn't match the schema raises an error.
    """
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {**column_types, CORRUPT_RECORD_COLUMN: TEXT}.items()
    )
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    df = reader.csv(
        path,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        enforceSchema=False,
    )
    return df.withColumns(
        {
            name: _unescape(F.col(name))
            for name, dtype in column_types.items()
            if dtype == TEXT
        }
    )


def _escape(text: Column) -> Column:
    for char, escape_sequence in {"\\": "\\\\", **_ESCAPES}.items():
        text = F.replace(text, F.lit(char), F.lit(escape_sequence))
    return text


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for char, escape_sequence in _ESCAPES.items():
            segment = F.replace(segment, F.lit(escape_sequence), F.lit(char))
        return segment

    # Split on escaped backslashes first so they aren't parsed as the start of an escape sequence.
    return F.array_join(F.transform(F.split(text, r"\\\\"), unescape_segment), "\\")
