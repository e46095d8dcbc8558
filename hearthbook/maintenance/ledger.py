"""State-dependent constraint checks and state changes, modelled as a ledger of counters.

Every rule that depends on table state is a bounds check on a counter, identified by ``tally``:

* ``rows``: the row count for one key, for foreign keys, unique keys, updates and deletes;
* ``children``: the number of rows that reference one parent row, for deletes;
* ``claims``: the number of claims on one house, for new cases;
* ``barred``: 1 while a zip code's crime rate is too high, for addresses.

A *test* is one bounds check for one entry. An *effect* is the delta that an applied entry adds to a
counter or, for ``barred``, the value it sets. The state visible to each statement is therefore a
running total, or the last value set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.maintenance.deletes import DELETABLE
from hearthbook.operators.constraints import stored_keys
from hearthbook.operators.id_sets import IdSet
from hearthbook.operators.joins import lookup, union_by_name
from hearthbook.rules import MAX_CLAIM_COUNT, is_high_crime
from hearthbook.schema import (
    ADDRESS,
    CASE,
    CLAIM,
    CODE_LIST,
    COMMUNITY,
    EMBEDDED_TABLES,
    EXTRACT_TABLES,
    HOUSE,
    Table,
    get_child_tables,
)
from hearthbook.sources.book import SourceCatalog
from hearthbook.sources.storage import run_concurrently


def tests(table: Table, change_kind: str) -> list[Column]:
    """Return an entry's checks as structs of ``tally``, ``least``, ``most`` and the ``fault`` to report."""
    if change_kind == "upsert":
        return []
    if change_kind == "insert":
        parents = table.parents
        checks = (
            []
            if table.numbered
            else [_build_balance_check("rows", table, "stored_key", most=0)]
        )
    else:
        updatable_fields = table.fields if change_kind == "update" else ()
        parents = [
            parent for parent in table.parents if parent.id_column in updatable_fields
        ]
        checks = [_build_balance_check("rows", table, "missing_row", least=1)]
    checks += [
        _build_balance_check("rows", parent, "reference", least=1) for parent in parents
    ]
    if change_kind == "delete":
        checks.append(_build_balance_check("children", table, "in_use", most=0))
    elif table is ADDRESS:
        checks.append(_build_balance_check("barred", COMMUNITY, "high_crime", most=0))
    elif table is CASE:
        checks.append(
            _build_balance_check("claims", HOUSE, "claim_history", most=MAX_CLAIM_COUNT)
        )
    return checks


def effects(table: Table, change_kind: str) -> list[Column]:
    """Return an entry's counter changes as structs of ``tally``, ``delta`` and ``setting``.

    A delete must include the foreign keys of the deleted row, and an upsert its ``position`` among all
    upserts. ``setting`` is encoded as ``2 * position + value``, so the maximum is the latest.
    """
    if change_kind == "update":
        return []
    delta = F.lit(-1 if change_kind == "delete" else 1)
    effect_cols = [_effect("rows", table, delta)]
    effect_cols += [
        _effect("children", parent, delta)
        for parent in table.parents
        if parent in DELETABLE
    ]
    if table is CLAIM:
        effect_cols.append(_effect("claims", HOUSE, delta))
    if table is COMMUNITY:
        effect_cols.append(
            _effect(
                "barred",
                COMMUNITY,
                F.lit(0),
                2 * F.col("position") + is_high_crime().cast("int"),
            )
        )
    return effect_cols


def opening_balances(catalog: SourceCatalog, counter_keys: DataFrame) -> DataFrame:
    """Compute the initial value of each of ``counter_keys`` from the stored tables, as ``delta``.

    Tables are filtered to the ids in those keys before their rows are counted.
    """
    # Only claims can both contain duplicates and be deleted, so only they need deduplicating.
    claims = catalog.claims("house_id", "customer_id")

    def select_counter_rows(kind: str, table: Table) -> DataFrame:
        if not table.parents:
            # Zip codes, channels and coverages are small lookup tables, so they need no filter.
            return stored_keys(catalog, table).select(tally(kind, table))
        matching_keys = counter_keys.filter(
            F.col("tally").startswith(f"{kind}/{table.name}/")
        )
        ids = IdSet.of(
            matching_keys.selectExpr(
                "try_cast(split_part(tally, '/', 3) AS bigint) id"
            ),
            "id",
        )
        if kind == "rows":
            df = stored_keys(
                SourceCatalog(
                    catalog.spark,
                    {table.name: ids.inside(catalog[table.name], table.id_column)},
                ),
                table,
            )
        else:
            children = [CLAIM] if kind == "claims" else get_child_tables(table)
            foreign_key_dfs = (
                (claims if child is CLAIM else catalog[child.name]).select(
                    table.id_column
                )
                for child in children
            )
            df = ids.inside(union_by_name(foreign_key_dfs), table.id_column)
        return df.select(tally(kind, table))

    counter_specs = [
        *(
            ("rows", table)
            for table in (*EXTRACT_TABLES, *EMBEDDED_TABLES)
            if table is not CODE_LIST
        ),
        *(("children", parent) for parent in DELETABLE),
        ("claims", HOUSE),
    ]
    high_crime_df = (
        catalog[COMMUNITY.name]
        .filter(is_high_crime())
        .select(tally("barred", COMMUNITY))
    )
    df = union_by_name(
        [
            *run_concurrently(
                catalog.spark, lambda spec: select_counter_rows(*spec), counter_specs
            ),
            high_crime_df,
        ]
    )
    return (
        df.groupBy("tally").agg(F.count("*").alias("delta")).join(counter_keys, "tally")
    )


def tally(kind: str, table: Table) -> Column:
    """Build the counter key from the row's key in ``table``; null if any key column is null."""
    segments = (
        F.concat(F.lit("/"), F.col(key_col).cast("string")) for key_col in table.key
    )
    return F.concat(F.lit(f"{kind}/{table.name}"), *segments).alias("tally")


def _build_balance_check(
    kind: str,
    table: Table,
    fault: str,
    least: int | None = None,
    most: int | None = None,
) -> Column:
    return F.struct(
        tally(kind, table),
        F.lit(least).cast("int").alias("least"),
        F.lit(most).cast("int").alias("most"),
        F.lit(fault).alias("fault"),
    )


def _effect(
    kind: str, table: Table, delta: Column, setting: Column | None = None
) -> Column:
    return F.struct(
        tally(kind, table),
        delta.alias("delta"),
        F.lit(setting).cast("bigint").alias("setting"),
    )
