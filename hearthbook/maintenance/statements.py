"""Atomic DML statements on DataFrames: each applies in full or raises :class:`ConstraintViolationError`.

They work on any of the declared tables and return the resulting table. Nothing is stored until
the caller writes that result, so a rejected statement changes nothing. The ``*_batches``
functions run many statements at once, and report the rejected ones instead of raising.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.fields import try_parse_as
from hearthbook.maintenance.inserts import assign_ids, validate_new_rows
from hearthbook.maintenance.updates import validate_updates, merge_fields
from hearthbook.operators.constraints import (
    FAULT,
    mark_accepted_batches,
    any_of,
    check_business_rule,
    check_foreign_keys,
    check_unique,
    normalise_key,
    flag_violation,
    stored_keys,
)
from hearthbook.operators.joins import lookup, mark_matches
from hearthbook.schema import CODE_LIST, TEXT, Table, get_child_tables
from hearthbook.sources.book import SourceCatalog, conform_to_schema
from hearthbook.sources.storage import materialise


class ConstraintViolationError(ValueError):
    """A statement violated a constraint. ``violations`` holds all invalid rows, each with its ``fault``."""

    def __init__(
        self, table: Table, violations: DataFrame, counts: dict[str, int]
    ) -> None:
        summary = ", ".join(
            f"{fault} ({row_count} of its rows)"
            for fault, row_count in sorted(counts.items())
        )
        super().__init__(f"statement on {table.name} refused: {summary}")
        self.violations = violations
        self.counts = counts


class BatchResult(NamedTuple):
    """The ``table`` after multiple statements, and the unapplied rows in ``left_out``, each with its ``reason``."""

    table: DataFrame
    left_out: DataFrame


def validate_insert_rows(
    catalog: SourceCatalog, table: Table, df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast ``df`` to the table's schema and validate it for insert; ``fault`` is null for valid rows.

    The ``keep`` columns aren't part of the schema and are passed through.
    """
    return validate_new_rows(_cast_to_schema(df, table, keep), table, catalog)


def insert(
    catalog: SourceCatalog,
    table: Table,
    df: DataFrame,
    *,
    order: Sequence[str] = (),
    by_position: bool = False,
) -> DataFrame:
    """Return the table with the rows of ``df`` appended. Strings are cast to the column's type.

    Columns are matched by name, and missing ones are null; ``by_position`` matches them in schema
    order instead. A table with an identity column generates ids in the sort order of the ``order``
    columns, which need not be in the schema. By default, rows are sorted by their values.
    """
    sort_only_cols = [name for name in order if name not in table.columns]
    validated_df = validate_insert_rows(
        catalog,
        table,
        _resolve_insert_columns(df, table, sort_only_cols, by_position),
        sort_only_cols,
    )
    return _append_rows(catalog, table, _require_valid_rows(validated_df, table), order)


def insert_batches(
    catalog: SourceCatalog,
    table: Table,
    df: DataFrame,
    *,
    order: Sequence[str] = (),
    by_position: bool = False,
) -> BatchResult:
    """Run one :func:`insert` statement per ``batch_id``, each validated against the stored tables.

    A row may carry a ``fault`` from upstream validation. Valid rows of a rejected statement are
    excluded with the reason 'rolled_back'.
    """
    passthrough_cols = [
        "batch_id",
        *(name for name in order if name not in (*table.columns, "batch_id")),
    ]
    resolved_df = _resolve_insert_columns(
        df, table, [*passthrough_cols, *{FAULT}.intersection(df.columns)], by_position
    )
    validated_df = mark_accepted_batches(
        materialise(validate_insert_rows(catalog, table, resolved_df, passthrough_cols))
    )
    rejected_df = validated_df.filter(~F.col("accepted")).withColumn(
        "reason", F.coalesce(FAULT, F.lit("rolled_back"))
    )
    return BatchResult(
        _append_rows(catalog, table, validated_df.filter("accepted"), order),
        rejected_df.drop(FAULT, "accepted"),
    )


def update_batches(
    catalog: SourceCatalog, table: Table, changes: DataFrame, *, order: Sequence[str]
) -> BatchResult:
    """Run one update statement per ``batch_id`` on a table with a single-column key.

    A row sets the fields listed in its ``field_names``, and may carry a ``fault`` from upstream
    validation. If accepted rows set the same field, the last by the extra ``order`` columns wins.
    """
    validated_df = validate_updates(
        _cast_to_schema(changes, table, ["batch_id", "field_names", *order]),
        table,
        catalog,
    )
    is_applied = F.col("reason").isNull()
    merged_df = merge_fields(
        catalog.without_copies(table), validated_df.filter(is_applied), table, order
    )
    return BatchResult(
        merged_df.select(*table.columns),
        validated_df.filter(~is_applied).drop(FAULT, "found", "accepted"),
    )


def update(catalog: SourceCatalog, table: Table, changes: DataFrame) -> DataFrame:
    """Return the table with the non-key columns of ``changes`` applied to rows with matching keys.

    Only the new values are validated, and unmatched keys are skipped. As with an insert,
    duplicate keys are rejected.
    """
    update_cols = [name for name in changes.columns if name not in table.key]
    if not update_cols or not set(table.key) <= set(changes.columns):
        raise ValueError(
            f"an update of {table.name} takes {list(table.key)} and at least one other column"
        )
    changes = mark_matches(
        _cast_to_schema(changes, table), stored_keys(catalog, table), "_stored"
    )
    changes = changes.filter(F.col("_stored") | F.col(FAULT).isNotNull())
    validated_df = check_business_rule(
        check_foreign_keys(check_unique(changes, table), table, catalog), table, catalog
    )
    new_values = _require_valid_rows(validated_df, table).select(
        _row_key(table), F.struct(*update_cols).alias("_new")
    )
    update_exprs = {
        name: F.when(F.col("_new").isNull(), F.col(name)).otherwise(F.col("_new")[name])
        for name in update_cols
    }
    target_df = catalog[table.name].select("*", _row_key(table))
    return (
        lookup(target_df, new_values, "_key")
        .withColumns(update_exprs)
        .select(*table.columns)
    )


def delete(catalog: SourceCatalog, table: Table, keys: DataFrame) -> DataFrame:
    """Return the table without the rows matching ``keys``; rejected as 'in_use' if any is still referenced."""
    if table is CODE_LIST:
        raise ValueError(
            "delete from coverage_options or customer_source, whose links are declared"
        )
    delete_keys = conform_to_schema(keys.select(*table.key), table).select(
        *(normalise_key(table, key_col) for key_col in table.key)
    )
    delete_keys = delete_keys.distinct().join(
        stored_keys(catalog, table), list(table.key), "left_semi"
    )
    delete_keys = delete_keys.withColumn(FAULT, F.lit(None).cast(TEXT))
    for child in get_child_tables(table):
        referenced_keys = (
            catalog[child.name].select(normalise_key(child, table.id_column)).distinct()
        )
        delete_keys = flag_violation(
            mark_matches(delete_keys, referenced_keys, "_linked"),
            F.col("_linked"),
            "in_use",
        ).drop("_linked")
    valid_keys = _require_valid_rows(delete_keys, table).select(_row_key(table))
    target_df = catalog[table.name].select("*", _row_key(table))
    return lookup(target_df, valid_keys, "_key", "left_anti").select(*table.columns)


def _insertable_columns(table: Table) -> list[str]:
    return [
        name
        for name in table.plain_columns
        if not (table.numbered and name == table.id_column)
    ]


def _resolve_insert_columns(
    df: DataFrame, table: Table, passthrough_cols: Sequence[str], by_position: bool
) -> DataFrame:
    """Map an insert's columns to the table's column names, leaving ``passthrough_cols`` unchanged."""
    if by_position:
        target_cols = _insertable_columns(table)
        source_cols = [name for name in df.columns if name not in passthrough_cols]
        if len(source_cols) != len(target_cols):
            raise ValueError(
                f"{table.name} takes {len(target_cols)} values by position, not {len(source_cols)}"
            )
        return df.select(*passthrough_cols, *source_cols).toDF(
            *passthrough_cols, *target_cols
        )
    if table.numbered and table.id_column in df.columns:
        raise ValueError(f"{table.name} assigns {table.id_column} itself")
    return df


def _append_rows(
    catalog: SourceCatalog, table: Table, new_rows: DataFrame, order: Sequence[str]
) -> DataFrame:
    if table.numbered:
        new_rows = assign_ids(
            new_rows,
            table,
            catalog,
            list(dict.fromkeys([*order, *_insertable_columns(table)])),
        )
    return catalog[table.name].union(conform_to_schema(new_rows, table))


def _cast_to_schema(
    df: DataFrame, table: Table, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Cast ``df`` to the table's schema, flagging failed casts as 'domain' violations."""
    source_types = {
        name: dtype
        for name, dtype in df.dtypes
        if name not in (*passthrough_cols, FAULT)
    }
    if unknown_cols := set(source_types) - set(table.columns):
        raise ValueError(f"{table.name} has no column {sorted(unknown_cols)}")

    def cast_column(name: str) -> Column:
        source_col = F.col(name) if name in source_types else F.lit(None)
        if TEXT in (source_types.get(name), table.columns[name]):
            return try_parse_as(source_col.cast(TEXT), table.columns[name])
        return source_col.try_cast(table.columns[name])

    has_cast_error = any_of(
        F.col(name).isNotNull() & cast_column(name).isNull() for name in source_types
    )
    cast_cols = (cast_column(name).alias(name) for name in table.columns)
    return flag_violation(df, has_cast_error, "domain").select(
        *passthrough_cols, *cast_cols, FAULT
    )


def _require_valid_rows(validated_df: DataFrame, table: Table) -> DataFrame:
    """Raise on any violation. Rows are materialised, so those returned are exactly those validated."""
    validated_df = materialise(validated_df)
    violations = validated_df.filter(F.col(FAULT).isNotNull())
    if counts := dict(violations.groupBy(FAULT).count().collect()):
        raise ConstraintViolationError(table, violations, counts)
    return validated_df.drop(FAULT)


def _row_key(table: Table) -> Column:
    return F.struct(*(normalise_key(table, key_col) for key_col in table.key)).alias(
        "_key"
    )
