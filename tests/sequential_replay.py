"""Naive reference implementation of the feed replay that applies statements sequentially to in-memory rows."""

from collections import Counter, defaultdict

from hearthbook.maintenance.replay import NUMBERED, TARGETS
from hearthbook.operators.feed_sql import parsed_entries
from hearthbook.plans.measures_sql import CHANNELS, COVERAGES, SECURITY_SYSTEMS
from hearthbook.schema import (
    ADDRESS,
    CASE,
    CLAIM,
    COMMUNITY,
    EMBEDDED_TABLES,
    EXTRACT_TABLES,
    PAYMENT,
    TABLES,
    get_child_tables,
)
from tests.support import connect_duckdb, fetch_records


def get_row_key(row, table):
    return tuple(
        row[column].rstrip(" ") if isinstance(row[column], str) else row[column]
        for column in table.key
    )


class SequentialReplay:
    """Replay the feed on construction: ``rows`` holds the final tables, ``log`` each entry's error code and outcome."""

    def __init__(self, source):
        connection = connect_duckdb(source)
        embedded_sql = dict(
            zip(EMBEDDED_TABLES, (CHANNELS, COVERAGES, SECURITY_SYSTEMS))
        )
        self.rows = {
            table: fetch_records(
                connection,
                f"SELECT DISTINCT * FROM {embedded_sql.get(table, table.name)}",
            )
            for table in (*EXTRACT_TABLES, *EMBEDDED_TABLES)
        }
        self.last_id = {
            table: max((row[table.id_column] for row in self.rows[table]), default=0)
            for table in NUMBERED
        }
        self.log = {}

        statements = defaultdict(list)
        for kind, tables in TARGETS.items():
            for table in tables:
                for entry in fetch_records(
                    connection, f"FROM {parsed_entries(table, kind)}"
                ):
                    statements[entry["batch_id"]].append((entry, table, kind))
        for changes in statements.values():
            changes.sort(
                key=lambda change: (change[0]["entered_at"], change[0]["entry_id"])
            )
        for batch_id in sorted(
            statements,
            key=lambda batch_id: (statements[batch_id][-1][0]["entered_at"], batch_id),
        ):
            self.run(statements[batch_id])

    def run(self, changes):
        for entry, table, kind in changes:
            if kind == "insert" and table.numbered:
                entry[table.id_column] = self.last_id[table] = self.last_id[table] + 1
        inserts = [
            (entry, table)
            for entry, table, kind in changes
            if kind == "insert" and not entry["form_fault"]
        ]
        errors = [self.fault(*change, inserts) for change in changes]
        non_fatal_flags = [
            kind == "upsert" or error in (None, "missing_row")
            for (*_, kind), error in zip(changes, errors)
        ]
        for change, error, is_non_fatal in zip(changes, errors, non_fatal_flags):
            if error:
                outcome = "skipped" if is_non_fatal else "refused"
            else:
                outcome = "applied" if all(non_fatal_flags) else "rolled_back"
            self.log[change[0]["entry_id"]] = (error, outcome)
            if outcome == "applied":
                self.apply(*change)

    def matching(self, table, entry, key_table):
        return [
            row
            for row in self.rows[table]
            if get_row_key(row, key_table) == get_row_key(entry, key_table)
            and None not in get_row_key(row, key_table)
        ]

    def fault(self, entry, table, kind, inserts):
        insert_key_counts = Counter(
            get_row_key(new_row, table)
            for new_row, target in inserts
            if target is table
        )
        matched_rows = self.matching(table, entry, table)
        if kind in ("update", "delete") and not matched_rows:
            return "missing_row"
        if kind == "delete":
            referenced_by_insert = any(
                table in target.parents
                and get_row_key(new_row, table) == get_row_key(entry, table)
                for new_row, target in inserts
                if None not in get_row_key(new_row, target)
                and new_row.get("amount_paid") != 0
                and [
                    get_row_key(other_row, target)
                    for other_row, other_target in inserts
                    if other_target is target
                ].count(get_row_key(new_row, target))
                == 1
            )
            is_referenced = referenced_by_insert or any(
                self.matching(child, entry, table) for child in get_child_tables(table)
            )
            return "in_use" if is_referenced else None
        if entry["form_fault"] or None in get_row_key(entry, table):
            return entry["form_fault"] or "null_key"
        for parent in table.parents:
            check_foreign_key = entry[parent.id_column] is not None and (
                kind == "insert" or parent is COMMUNITY
            )
            if check_foreign_key and not self.matching(parent, entry, parent):
                return "reference"
        if kind == "insert" and matched_rows:
            return "stored_key"
        if kind == "insert" and insert_key_counts[get_row_key(entry, table)] > 1:
            return "repeated_key"
        communities = (
            self.matching(COMMUNITY, entry, COMMUNITY) if table is ADDRESS else []
        )
        if any((row["crime_rate"] or 0) >= 65 for row in communities):
            return "high_crime"
        if table is CASE and len(self.matching(CLAIM, entry, TABLES["house_info"])) > 5:
            return "claim_history"
        return "zero_amount" if table is PAYMENT and entry["amount_paid"] == 0 else None

    def apply(self, entry, table, kind):
        matched_rows = self.matching(table, entry, table)
        if kind == "update":
            for row in matched_rows:
                row.update({field: entry[field] for field in entry["names"]})
            return
        self.rows[table] = [row for row in self.rows[table] if row not in matched_rows]
        if kind != "delete":
            values = {**entry, "recorded_at": entry["entered_at"]}
            self.rows[table].append(
                {column: values.get(column) for column in table.columns}
            )
