"""Helpers for building small tables and for comparing results with DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hearthbook.schema import (
    EXTRACT_TABLES,
    TIMESTAMP,
    MONEY,
    SUPPLIED_TABLES,
    TABLES,
    Table,
)
from hearthbook.session import build_session, session_settings
from hearthbook.sources.storage import Folder

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
    MONEY: pa.decimal128(19, 4),
    TIMESTAMP: pa.timestamp("us"),
}
DUCKDB_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": TIMESTAMP,
    "varchar[]": "array<string>",
}


def build_local_session() -> SparkSession:
    """Build a local session with partition coalescing disabled, so small shuffles behave like large ones.

    The session time zone observes daylight saving time, which must not affect any result.
    Implicit cross joins are disabled.
    """
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def stopped_before(path_end: str) -> Iterator[None]:
    """Inject and expect a failure just before the enclosed job writes the entry whose path ends in ``path_end``."""
    original_create = Folder.create

    def create_or_fail(folder, entry, save):
        if f"{folder.path}/{entry}".endswith(f"/{path_end}"):
            raise OSError("stopped by the test")
        return original_create(folder, entry, save)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "create", create_or_fail)
        yield


def create_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Create an Arrow table from dicts (missing columns are null) or from tuples in column order."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    assert all(set(record) <= set(columns) for record in records)
    return pa.Table.from_pylist(
        records,
        pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()]),
    )


def create_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], **columns: str
) -> DataFrame:
    """Create a DataFrame with the given column types."""
    return spark.createDataFrame(
        create_arrow_table(columns, rows), ", ".join(map(" ".join, columns.items()))
    )


def write_rows(path: Path, table: Table, rows: Iterable[Mapping | Sequence]) -> None:
    """Write the rows to a single Parquet file using the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table.columns, rows), path)


def write_source_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all source tables to ``folder``, leaving unspecified tables empty."""
    assert set(tables) <= set(TABLES)
    for table in (*EXTRACT_TABLES, *SUPPLIED_TABLES):
        write_rows(folder / f"{table.name}.parquet", table, tables.get(table.name, []))
    return str(folder)


def make_feed_entry(
    entry_id: int,
    batch_id: int,
    target_table: str,
    kind: str,
    fields: Mapping | None = None,
    **ids,
) -> dict:
    """Build a feed entry. ``entered_at`` increases with ``batch_id`` unless overridden in ``ids``."""
    return {
        "entry_id": entry_id,
        "batch_id": batch_id,
        "entered_at": datetime(2025, 1, 1) + timedelta(minutes=batch_id),
        "target_table": target_table,
        "change_kind": kind,
        "field_names": list(fields or {}),
        "field_values": list((fields or {}).values()),
        **ids,
    }


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``source_dir``."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_records(connection: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    """Run a query and return its rows as dicts."""
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def stored(folder: str | Path, table_name: str, *columns: str) -> list[tuple]:
    """Read a Parquet table without Spark and return its rows in a deterministic order."""
    table = pq.read_table(
        Path(folder) / f"{table_name}.parquet", columns=list(columns) or None
    )
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written by its physical plan."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write in the ``with`` block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows that may contain nulls, comparing non-float values first and floats last."""

    def sort_key(row: tuple) -> list:
        exact_keys = [
            (
                (0, 0)
                if value is None or isinstance(value, float)
                else (1, _normalize_value(value))
            )
            for value in row
        ]
        return [
            *exact_keys,
            *(f"{value:.6e}" for value in row if isinstance(value, float)),
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual, expected = sort_rows(actual), sort_rows(expected)
    rows_match = len(actual) == len(expected) and all(
        actual_row == expected_row or all(map(_values_match, actual_row, expected_row))
        for actual_row, expected_row in zip(actual, expected)
    )
    if not rows_match:
        actual_counts, expected_counts = (
            Counter(tuple(map(_normalize_value, row)) for row in rows)
            for rows in (actual, expected)
        )
        raise AssertionError(
            f"{len(actual)} rows, expected {len(expected)}\n"
            f"unexpected: {list(actual_counts - expected_counts)[:5]}\nmissing: {list(expected_counts - actual_counts)[:5]}"
        )


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that ``df`` has the column names, types and rows DuckDB returns for ``sql`` over ``source_dir``."""
    expected = connect_duckdb(source_dir).sql(sql)
    dtypes = (str(dtype).lower() for dtype in expected.types)
    assert df.dtypes == [
        (name, DUCKDB_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, dtypes)
    ]
    assert_same_rows(map(tuple, df.collect()), expected.fetchall())


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return f"{value:.9g}"
    return repr(value) if isinstance(value, list) else value


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
