"""Replay the whole entry feed in time order, without executing statements sequentially.

Each statement must see the table state left by earlier ones. The replay is a fixed-point iteration:
it assumes that every well-formed statement succeeds, computes the state visible to each (see
:mod:`hearthbook.maintenance.ledger`) and validates all of them at once. When outcomes change, only
the affected counters are recomputed, and only the statements that check those are revalidated
and rewritten, until nothing changes. An outcome depends only on earlier statements, so the only
fixed point is the result of sequential execution. The number of iterations is the length of the
longest chain of cascading rejections, not the number of statements.

Only the failed checks and the set of unapplied entries are carried between iterations. Large tables
are filtered by stored id sets, so rows that no statement references needn't be shuffled in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthbook.functions.money import coalesce_zero
from hearthbook.maintenance import ledger
from hearthbook.maintenance.deletes import DELETABLE, remove_deleted_rows
from hearthbook.maintenance.inserts import as_table_rows
from hearthbook.maintenance.updates import merge_fields, upsert_rows
from hearthbook.operators.constraints import (
    FAULT,
    any_of,
    check_not_null,
    check_zero_amount,
    split_duplicate_candidates,
)
from hearthbook.operators.feed import (
    ENTRY_ORDER,
    filter_entries,
    is_change,
    parse_entries,
)
from hearthbook.operators.id_sets import IdSet
from hearthbook.operators.joins import (
    find_hot_keys,
    lookup,
    mark_matches,
    union_by_name,
)
from hearthbook.operators.ordered import number_rows, with_running_aggregates
from hearthbook.schema import (
    ADDRESS,
    CASE,
    CASE_COVERAGE,
    CLAIM,
    CODE_LIST,
    COMMUNITY,
    CUSTOMER,
    ENTRY_FEED,
    HOUSE,
    PAYMENT,
    POSSESSION,
    SECURITY_SYSTEM,
    Table,
)
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import prepare_job_folder, materialise, run_concurrently

NUMBERED = (ADDRESS, HOUSE, CUSTOMER, CASE, CLAIM, PAYMENT)
TARGETS = {
    "insert": (*NUMBERED, POSSESSION, SECURITY_SYSTEM, CASE_COVERAGE),
    "update": (ADDRESS, CUSTOMER, PAYMENT),
    "upsert": (COMMUNITY,),
    "delete": DELETABLE,
}
# In priority order: an entry with several violations reports the first of these.
FAULTS = (
    "unsupported",
    "missing_row",
    "shape",
    "domain",
    "null_key",
    "reference",
    "stored_key",
    "repeated_key",
    "high_crime",
    "claim_history",
    "zero_amount",
    "in_use",
)

_CHANGES = [(table, kind) for kind, tables in TARGETS.items() for table in tables]
_IDENTITY = ("entry_id", "batch_id", "target_table", "change_kind", "turn")
_REPLAY_ORDER = ("turn", *ENTRY_ORDER)


def entry_feed_replay(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run all statements of the feed in time order and write the final tables and ``replay_log``.

    A statement consists of one batch's entries and may span tables. Its sequence number, ``turn``,
    follows the timestamp of its last entry, and all its entries see the table state from before it;
    it may not delete a row that one of its inserts references. Any violation rolls back the whole
    statement, except that an invalid upsert, or an update or delete of a missing row, is only
    skipped. As with an identity column, every insert consumes the next id even if it is rejected,
    so later statements can reference new rows. Returns each entry's ``row_id``, ``fault`` and
    ``outcome``: 'applied', 'skipped', 'refused' or 'rolled_back'.
    """
    catalog = SourceCatalog(spark, source)
    folder = prepare_job_folder(spark, output, "entry_feed_replay", source)
    entries = _sequence_entries(catalog)
    validated_df, unapplied_ids = _validate_until_stable(
        _precompute_entry_checks(entries, catalog), catalog
    )

    applied_entries = unapplied_ids.outside(entries, "entry_id")
    outcome = (
        F.when(F.col("applied"), "applied")
        .when(F.col(FAULT).isNull(), "rolled_back")
        .when(_aborts_statement(), "refused")
        .otherwise("skipped")
    )
    tables = (CODE_LIST, COMMUNITY, *TARGETS["insert"])
    run_concurrently(
        spark,
        lambda table: folder.write(
            table.name, _build_final_table(table, applied_entries, catalog)
        ),
        tables,
    )
    return folder.write(
        "replay_log",
        validated_df.select(*_IDENTITY, "row_id", FAULT, outcome.alias("outcome")),
    )


def _sequence_entries(catalog: SourceCatalog) -> DataFrame:
    """Deduplicate entries and assign each statement's ``turn``, each new row's id and each upsert's ``position``."""
    feed = catalog[ENTRY_FEED.name]
    statements = feed.groupBy("batch_id").agg(F.max("entered_at").alias("completed_at"))
    batch_sequence = materialise(
        number_rows(statements, [], ["completed_at", "batch_id"], "turn").drop(
            "completed_at"
        )
    )

    max_ids = union_by_name(
        catalog[table.name].agg(
            F.lit(table.name).alias("target_table"),
            coalesce_zero(F.max(table.id_column)).alias("largest"),
        )
        for table in NUMBERED
    )
    needs_position = any_of(
        is_change(table, "insert") for table in NUMBERED
    ) | is_change(COMMUNITY, "upsert")
    # Compute sequence numbers and ids on a narrow projection, so that full entries are shuffled only once.
    entry_keys = feed.select(
        "batch_id",
        F.when(needs_position, F.col("target_table")).alias("target_table"),
        *ENTRY_ORDER,
    )
    entry_keys = materialise(
        lookup(entry_keys.distinct(), batch_sequence, "batch_id", "inner")
    )
    new_ids = (
        entry_keys.dropna(subset="target_table")
        .drop("batch_id")
        .transform(number_rows, ["target_table"], _REPLAY_ORDER, "position")
        .transform(lookup, max_ids, "target_table")
        .select(
            "entry_id",
            "position",
            (F.col("largest") + F.col("position")).alias("new_id"),
        )
    )
    id_exprs = {
        table.id_column: F.when(is_change(table, "insert"), F.col("new_id")).otherwise(
            F.col(table.id_column)
        )
        for table in NUMBERED
    }
    entries = (
        feed.dropDuplicates(["entry_id"])
        .join(new_ids, "entry_id", "left")
        .withColumns(id_exprs)
    )
    entry_sequence = entry_keys.groupBy("entry_id").agg(F.min("turn").alias("turn"))
    return materialise(
        entries.drop("new_id")
        .dropna(subset="batch_id")
        .join(entry_sequence, "entry_id")
    )


def _precompute_entry_checks(entries: DataFrame, catalog: SourceCatalog) -> DataFrame:
    """Compute each entry's state-independent columns: ``own_fault``, ``tests`` and ``effects``."""

    def build_checks(table: Table, kind: str) -> DataFrame:
        ledger_structs = {
            "tests": ledger.tests(table, kind),
            "effects": ledger.effects(table, kind),
        }
        return _prepare_changes(entries, table, kind, catalog).select(
            *_IDENTITY,
            (F.col(table.id_column) if table.numbered else F.lit(None)).alias("row_id"),
            F.col(FAULT).alias("own_fault"),
            ledger.tally("rows", table),
            *(
                F.array(*structs).alias(name)
                for name, structs in ledger_structs.items()
                if structs
            ),
        )

    unsupported_df = entries.filter(
        ~any_of(is_change(table, kind) for table, kind in _CHANGES)
    )
    unsupported_df = unsupported_df.select(
        *_IDENTITY, F.lit("unsupported").alias("own_fault")
    )
    entry_checks = materialise(
        union_by_name(
            [*(build_checks(table, kind) for table, kind in _CHANGES), unsupported_df]
        )
    )

    # Within a statement, duplicate inserts of a key are rejected and duplicate deletes apply only once.
    duplicate_keys = materialise(
        entry_checks.filter(F.col("own_fault").isNull())
        .groupBy("turn", "change_kind", "tally")
        .agg(F.min("entry_id").alias("first_entry"), F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
    )
    is_duplicate_insert = (F.col("change_kind") == "insert") & F.col(
        "first_entry"
    ).isNotNull()
    is_duplicate_delete = (F.col("change_kind") == "delete") & (
        F.col("first_entry") < F.col("entry_id")
    )
    return lookup(
        entry_checks, duplicate_keys, ["turn", "change_kind", "tally"]
    ).withColumns(
        {
            "own_fault": F.coalesce(
                "own_fault", F.when(is_duplicate_insert, "repeated_key")
            ),
            "effects": F.when(is_duplicate_delete, None).otherwise(F.col("effects")),
        }
    )


def _prepare_changes(
    entries: DataFrame, table: Table, kind: str, catalog: SourceCatalog
) -> DataFrame:
    """Return the entries for one kind of change, with their ``fault`` and the columns the ledger needs."""
    changes = filter_entries(entries, table, kind)
    if kind == "delete":
        changes = _with_stored_foreign_keys(
            changes, filter_entries(entries, table, "insert"), table, catalog
        )
    else:
        changes = check_not_null(parse_entries(changes, table), table)
    if table is PAYMENT:
        changes = check_zero_amount(changes)
    if kind in ("insert", "upsert"):
        return changes
    missing_row_fault = F.when(F.col(table.id_column).isNull(), "missing_row")
    return changes.withColumn(
        FAULT,
        missing_row_fault if kind == "delete" else F.coalesce(missing_row_fault, FAULT),
    )


def _with_stored_foreign_keys(
    deletes: DataFrame, inserts: DataFrame, table: Table, catalog: SourceCatalog
) -> DataFrame:
    """Enrich deletes with the foreign keys of their target rows, which no statement can change."""
    fk_cols = [parent.id_column for parent in table.parents if parent in DELETABLE]
    if not fk_cols:
        return deletes
    foreign_keys = union_by_name(
        df.select(table.id_column, *fk_cols) for df in (catalog[table.name], inserts)
    )
    foreign_keys = IdSet.of(deletes, table.id_column).inside(
        foreign_keys, table.id_column
    )
    return lookup(
        deletes.drop(*fk_cols),
        foreign_keys.distinct() if table.may_repeat else foreign_keys,
        table.id_column,
    )


def _validate_until_stable(
    entry_checks: DataFrame, catalog: SourceCatalog
) -> tuple[DataFrame, IdSet]:
    """Validate entries until ``fault`` and ``applied`` converge. Also return the ids of unapplied entries."""
    ledger_df = materialise(_build_ledger_lines(entry_checks, catalog))
    hot_keys = find_hot_keys(ledger_df, "tally")
    entries = entry_checks.select(*_IDENTITY, "row_id", "own_fault")
    narrow_entries = entries.select("entry_id", "turn", "change_kind", "own_fault")
    retained_failures = stale_failures = ledger_df.select(
        "tally", "entry_id", "turn", FAULT
    ).limit(0)
    unapplied_ids = IdSet.of(
        _flag_revised_entries(
            narrow_entries.withColumn("void", F.lit(False)), retained_failures
        ).filter("revised"),
        "entry_id",
    )
    pending_lines = ledger_df
    while True:
        new_failures = _find_failed_checks(
            unapplied_ids.mark(pending_lines, "entry_id", "void"), hot_keys
        ).withColumn("fresh", F.lit(True))
        failures = materialise(union_by_name([retained_failures, new_failures]))
        # A check that failed in both the previous and the current iteration changes no outcome.
        grouped_failures = union_by_name(
            [stale_failures, failures.filter("fresh")]
        ).groupBy(*stale_failures.columns)
        affected_statements = IdSet.of(
            grouped_failures.count().filter(F.col("count") == 1), "turn"
        )
        validated_df = _flag_revised_entries(
            unapplied_ids.mark(
                affected_statements.inside(narrow_entries, "turn"), "entry_id", "void"
            ),
            affected_statements.inside(failures, "turn"),
        )
        if validated_df.filter("revised").isEmpty():
            break
        revised_ids = IdSet.of(validated_df.filter("revised"), "entry_id")
        unapplied_ids ^= revised_ids
        affected_counters = materialise(
            revised_ids.inside(ledger_df.dropna(subset="delta"), "entry_id")
            .select("tally")
            .distinct()
        )
        pending_lines = lookup(ledger_df, affected_counters, "tally", "left_semi")
        stale_failures, retained_failures = (
            lookup(failures.drop("fresh"), affected_counters, "tally", how)
            for how in ("left_semi", "left_anti")
        )
    validated_df = unapplied_ids.mark(
        _with_faults(entries, materialise(_first_failures(failures))),
        "entry_id",
        "void",
    )
    return validated_df.withColumn("applied", ~F.col("void")), unapplied_ids


def _build_ledger_lines(entry_checks: DataFrame, catalog: SourceCatalog) -> DataFrame:
    """Union all checks with the effects and opening balances of the counters they reference."""
    checks = entry_checks.select("entry_id", "turn", F.inline("tests")).dropna(
        subset="tally"
    )
    effects = entry_checks.filter(F.col("own_fault").isNull()).select(
        "entry_id", "turn", F.inline("effects")
    )
    counter_keys = materialise(checks.select("tally").distinct())
    # A delete must fail if its own statement inserts a child row, so give it an unsatisfiable upper bound.
    is_child_counter = F.col("tally").startswith("children/")
    delete_statements = IdSet.of(
        entry_checks.filter(F.col("change_kind") == "delete"), "turn"
    )
    new_references = delete_statements.inside(
        effects.filter((F.col("delta") > 0) & is_child_counter), "turn"
    )
    in_use_checks = mark_matches(
        checks.filter(is_child_counter),
        new_references.select("turn", "tally").distinct(),
        "relinked",
    )
    in_use_checks = in_use_checks.withColumn(
        "most", F.when(F.col("relinked"), -(2**31)).otherwise(F.col("most"))
    ).drop("relinked")
    effects = lookup(effects, counter_keys, "tally", "inner")
    return union_by_name(
        [
            checks.filter(~is_child_counter),
            in_use_checks,
            effects,
            ledger.opening_balances(catalog, counter_keys),
        ]
    )


def _find_failed_checks(ledger_df: DataFrame, hot_keys: Sequence[str]) -> DataFrame:
    """Return the failed checks in ``ledger_df``, ignoring effects marked ``void`` (unapplied).

    Counters in ``hot_keys`` are summed in slices to mitigate skew, and all others in a single shuffle.
    """
    ledger_df = ledger_df.withColumns(
        {
            effect_col: F.when(~F.col("void"), F.col(effect_col))
            for effect_col in ("delta", "setting")
        }
    )
    ledger_df = ledger_df.dropna(how="all", subset=["delta", FAULT]).drop("void")
    # Nulls sort first: opening balances have no ``turn``, and a statement's checks have no ``delta``.
    order_cols = ["turn", "delta", "entry_id"]
    running_window = (
        Window.partitionBy("tally")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_hot_key = F.col("tally").isin(hot_keys) if hot_keys else F.lit(False)
    running_aggs = {
        "total": coalesce_zero(F.sum("delta").over(running_window)),
        "last_set": F.max("setting").over(running_window),
    }
    state_df = ledger_df.filter(~is_hot_key).withColumns(running_aggs)
    if hot_keys:
        totals = {"total": F.col("delta")}
        maxima = {"last_set": F.col("setting")}
        state_df = union_by_name(
            [
                state_df,
                with_running_aggregates(
                    ledger_df.filter(is_hot_key), ["tally"], order_cols, totals, maxima
                ),
            ]
        )
    counter_value = F.coalesce(F.col("last_set") % 2, "total")
    return state_df.filter(
        (counter_value < F.col("least")) | (counter_value > F.col("most"))
    ).select("tally", "entry_id", "turn", FAULT)


def _first_failures(failures: DataFrame) -> DataFrame:
    """Return the position in ``FAULTS`` of each failing entry's highest-priority violation, as ``failed``."""
    return failures.groupBy("entry_id").agg(
        F.min(F.array_position(F.lit(list(FAULTS)), F.col(FAULT))).alias("failed")
    )


def _with_faults(entries: DataFrame, first_failures: DataFrame) -> DataFrame:
    fault_codes = F.lit(list(FAULTS))
    fault_position = F.least(
        "failed", F.array_position(fault_codes, F.col("own_fault"))
    ).cast("int")
    return entries.join(first_failures, "entry_id", "left").withColumn(
        FAULT, F.get(fault_codes, fault_position - 1)
    )


def _flag_revised_entries(entries: DataFrame, failures: DataFrame) -> DataFrame:
    """Flag entries as ``revised`` if ``failures`` changes their ``void`` status. Requires complete statements."""
    validated_df = _with_faults(entries, _first_failures(failures))
    rejected_statements = (
        validated_df.filter(_aborts_statement()).select("turn").distinct()
    )
    is_revised = (F.col(FAULT).isNotNull() | F.col("refused")) != F.col("void")
    return materialise(
        mark_matches(validated_df, rejected_statements, "refused").select(
            "entry_id", is_revised.alias("revised")
        )
    )


def _aborts_statement() -> Column:
    return (F.col(FAULT) != "missing_row") & (F.col("change_kind") != "upsert")


def _build_final_table(
    table: Table, applied_entries: DataFrame, catalog: SourceCatalog
) -> DataFrame:
    """Return the table after ``applied_entries``. Ids are never reused, so changes can be applied one kind at a time."""

    def parse_changes(kind: str) -> DataFrame:
        return parse_entries(filter_entries(applied_entries, table, kind), table)

    df = catalog[table.name]
    if catalog.may_hold_copies(table):
        unique_df, candidates_df = split_duplicate_candidates(df, table)
        df = unique_df.unionByName(
            SourceCatalog(catalog.spark, {table.name: candidates_df}).without_copies(
                table
            )
        )
    if table in TARGETS["insert"]:
        df = df.union(as_table_rows(parse_changes("insert"), table))
    if table in TARGETS["update"]:
        updated_ids = IdSet.of(
            filter_entries(applied_entries, table, "update"), table.id_column
        )
        merged_df = merge_fields(
            updated_ids.inside(df, table.id_column),
            parse_changes("update"),
            table,
            _REPLAY_ORDER,
        )
        df = union_by_name([updated_ids.outside(df, table.id_column), merged_df])
    if table in TARGETS["upsert"]:
        df = upsert_rows(df, parse_changes("upsert"), table, _REPLAY_ORDER)
    if table in TARGETS["delete"]:
        deletes = filter_entries(applied_entries, table, "delete").withColumn(
            "row_id", F.col(table.id_column)
        )
        df = remove_deleted_rows(df, table, deletes)
    return df.select(*table.columns)
