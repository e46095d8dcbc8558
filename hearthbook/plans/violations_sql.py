"""DuckDB reference queries for data quality violations, used as the expected results in job tests."""

from collections.abc import Mapping

from hearthbook.operators.feed_sql import parsed_entries
from hearthbook.plans.measures_sql import CHANNELS, CLAIMS, COVERAGES, LISTED_SYSTEMS
from hearthbook.schema import (
    ADDRESS,
    CASE,
    CODE_LIST,
    EXTRACT_TABLES,
    PAYMENT,
    SECURITY_SYSTEM,
    Table,
)

_TABLES = (*EXTRACT_TABLES, SECURITY_SYSTEM)


def _cast_to_text(column: str) -> str:
    return f"rtrim({column}::VARCHAR, ' ')"


def _build_violations_query(rule: str, conditions: Mapping[Table, str]) -> str:
    def build_row_key(table: Table) -> str:
        return " || '/' || ".join(
            f"coalesce({_cast_to_text(column)}, '')" for column in table.key
        )

    return f"""
    WITH customer_source AS {CHANNELS}, coverage_options AS {COVERAGES}, security_system AS {LISTED_SYSTEMS}
    """ + " UNION ALL ".join(
        f"""
        SELECT '{table.name}' AS table_name, {build_row_key(table)} AS row_key, '{rule}' AS rule, count(*) AS row_count
        FROM (SELECT *, {condition} AS broken FROM {table.name}) WHERE broken GROUP BY ALL
        """ for table, condition in conditions.items()
    )


def _null_key_condition(table: Table) -> str:
    return " OR ".join(f"{column} IS NULL" for column in table.key)


def _repeated(table: Table) -> str:
    return f"count(*) OVER (PARTITION BY {', '.join(map(_cast_to_text, table.key))}) > 1 AND NOT ({_null_key_condition(table)})"


def _orphan_condition(table: Table) -> str:
    return " OR ".join(
        f"{parent.id_column} IS NOT NULL AND "
        f"{_cast_to_text(parent.id_column)} NOT IN (SELECT {parent.id_column}::VARCHAR FROM {parent.name})"
        for parent in table.parents
    )


def _build_key_conflicts_query(key_length: int) -> str:
    tables = [table for table in _TABLES if len(table.key) == key_length]
    return _build_violations_query(
        "repeated_key", {table: _repeated(table) for table in tables}
    ) + "".join(
        f"""
        UNION ALL
        SELECT '{table.name}', concat_ws('/', {", ".join(f"e.{column}" for column in table.key)}), 'stored_key', count(*)
        FROM {parsed_entries(table, "insert", "upsert")} e JOIN entry_feed USING (entry_id)
        SEMI JOIN {table.name} s ON {" AND ".join(f"{_cast_to_text(f's.{column}')} = e.{column}::VARCHAR" for column in table.key)}
        GROUP BY 2
        """ for table in tables if not table.numbered
    )


NULL_KEYS = _build_violations_query(
    "null_key", {table: _null_key_condition(table) for table in _TABLES}
)

DUPLICATE_IDS = _build_key_conflicts_query(key_length=1)

DUPLICATE_COMPOSITE_KEYS = _build_key_conflicts_query(key_length=2)

FOREIGN_KEY_VIOLATIONS = _build_violations_query(
    "reference", {table: _orphan_condition(table) for table in _TABLES if table.parents}
)

HIGH_CRIME_VIOLATIONS = _build_violations_query(
    "high_crime",
    {
        ADDRESS: "rtrim(zipcode, ' ') IN (SELECT zipcode FROM community_environment WHERE crime_rate >= 65)"
    },
)

CLAIM_HISTORY_VIOLATIONS = _build_violations_query(
    "claim_history",
    {
        CASE: f"house_id IN (SELECT house_id FROM {CLAIMS} GROUP BY 1 HAVING count(*) > 5)"
    },
)

ZERO_PAYMENTS = _build_violations_query("zero_amount", {PAYMENT: "amount_paid = 0"})

INVALID_VALUES = " UNION ALL ".join(
    f"""
    SELECT entry_id, target_table, '{field}' AS field_name, '{dtype}' AS field_type,
           vals[list_position(names, '{field}')] AS field_value, if('{dtype}' = 'string', 'too_long', 'domain') AS rule
    FROM {parsed_entries(table, "insert", "update", "upsert")}
    WHERE form_fault = 'domain' AND field_value IS NOT NULL AND {field} IS NULL
    """
    for table in _TABLES
    for field, dtype in table.fields.items()
    if table is not CODE_LIST
)
