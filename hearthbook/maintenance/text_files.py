"""Export tables to delimited text and restore them losslessly."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.dates import to_micros
from hearthbook.functions.money import total
from hearthbook.maintenance.load import load_delimited
from hearthbook.operators.joins import union_by_name
from hearthbook.schema import FLAT_TABLES, ID, TIMESTAMP, TEXT, Table
from hearthbook.sources.book import SourceCatalog, Source, create_literal_df
from hearthbook.sources.delimited import write_delimited
from hearthbook.sources.storage import Folder, prepare_job_folder, run_concurrently

_TABLES_BY_NAME = {table.name: table for table in FLAT_TABLES}
_AS_INTEGER = {"int": F.col, ID: F.col, "date": F.unix_date, TIMESTAMP: to_micros}


def database_text_restore(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files: str | None = None,
    tables: Sequence[str] = tuple(_TABLES_BY_NAME),
) -> DataFrame:
    """Load any or all of the twelve tables from CSV, and return control totals for every column.

    ``files`` contains one folder of CSV files per table. If omitted, the source is first exported
    to ``text`` in the output folder. No constraints are checked and no rows are dropped: records
    that don't match the schema are quarantined in ``<table>_unfit``. The output folder can be used
    as the source of other jobs.
    """
    if unknown_tables := set(tables) - set(_TABLES_BY_NAME):
        raise ValueError(
            f"{sorted(unknown_tables)} are not among the tables {sorted(_TABLES_BY_NAME)}"
        )
    catalog = SourceCatalog(spark, source)
    folder = prepare_job_folder(
        spark, output, "database_text_restore", source, files, dict.fromkeys(tables)
    )
    csv_folder = Folder(spark, files or f"{folder.path}/text")

    def restore_table(table: Table) -> DataFrame:
        if files is None:
            csv_folder.create(
                table.name,
                partial(
                    write_delimited,
                    catalog.as_extracted(table).select(*table.plain_columns),
                ),
            )
        return control_totals(
            load_delimited(folder, f"{csv_folder.path}/{table.name}", table), table
        )

    return union_by_name(
        run_concurrently(
            spark,
            restore_table,
            [_TABLES_BY_NAME[name] for name in dict.fromkeys(tables)],
        )
    )


def control_totals(df: DataFrame, table: Table) -> DataFrame:
    """Compute per-column metrics for reconciling the source and target copies of a table.

    ``control_total`` sums numeric values, string lengths, or days or microseconds since the Unix
    epoch. It is null for doubles, because their sum depends on row order.

    All metrics are derived from value counts. Aggregating them directly would make Spark allocate
    a slot for every column and every sum in the table alongside each distinct value.
    """
    columns = table.plain_columns
    column_name, dtype = (
        F.get(F.lit(list(items)), "position") for items in (columns, columns.values())
    )
    number = F.col("number")
    text = F.col("text")
    count = F.col("count")
    is_null = number.isNull() & text.isNull()
    addend = F.when(dtype == TEXT, F.length(text)).when(
        dtype != "double", F.coalesce(number, text.cast("decimal(28,4)"))
    )
    # Zero-count rows ensure that every column is reported even when the table is empty.
    zero_counts_df = create_literal_df(
        df.sparkSession,
        [(i, 0) for i in range(len(columns))],
        "position int, count bigint",
    )
    metrics = {
        "row_count": F.sum(count),
        "null_count": F.sum(F.when(is_null, count)),
        "distinct_count": F.count_if(~is_null),
        "control_total": F.when(dtype != "double", total(addend * count)),
    }
    return (
        union_by_name([_value_counts(df, table), zero_counts_df])
        .groupBy("position")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            F.lit(table.name).alias("table_name"),
            column_name.alias("column_name"),
            *metrics,
        )
    )


def _value_counts(df: DataFrame, table: Table) -> DataFrame:
    """Count each value per column ``position``, encoding it as an integer ``number`` or otherwise as ``text``."""
    stack_args = []
    for position, (name, dtype) in enumerate(table.plain_columns.items()):
        number, text = F.lit(None), F.lit(None)
        if dtype in _AS_INTEGER:
            number = _AS_INTEGER[dtype](name)
        else:
            # Adding zero normalises -0.0 to 0.0, so that equal doubles cast to the same string.
            text = F.col(name) + 0.0 if dtype == "double" else F.col(name)
        stack_args += [F.lit(position), number.cast("bigint"), text.cast(TEXT)]
    unpivoted_df = df.select(
        F.stack(F.lit(len(table.plain_columns)), *stack_args).alias(
            "position", "number", "text"
        )
    )
    return unpivoted_df.groupBy(*unpivoted_df.columns).count()
