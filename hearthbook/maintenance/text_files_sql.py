"""DuckDB reference SQL for the source tables' control totals, which a restored copy must match."""

from hearthbook.plans.measures_sql import COVERAGES, LISTED_SYSTEMS
from hearthbook.schema import (
    COVERAGE_OPTIONS,
    CUSTOMER_SOURCE,
    FLAT_TABLES,
    TIMESTAMP,
    SECURITY_SYSTEM,
    TEXT,
)

_EMBEDDED_TABLE_QUERIES = {
    COVERAGE_OPTIONS: COVERAGES,
    CUSTOMER_SOURCE: """(
        SELECT code_id AS customer_source_id, code_name AS source_name FROM code_list WHERE list_name = 'source')""",
    SECURITY_SYSTEM: LISTED_SYSTEMS,
}
_SUM_EXPRESSIONS = {
    TEXT: "length($)",
    "date": "$ - DATE '1970-01-01'",
    TIMESTAMP: "epoch_us($)",
}


def _control_total_sql(column: str, kind: str) -> str:
    return (
        "NULL"
        if kind == "double"
        else f"coalesce(sum({_SUM_EXPRESSIONS.get(kind, '$').replace('$', column)}), 0)"
    )


DATABASE_TEXT_RESTORE = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           {_control_total_sql(column, dtype)}::DECIMAL(38,4) AS control_total
    FROM {_EMBEDDED_TABLE_QUERIES.get(table, table.name)}
    """ for table in FLAT_TABLES for column, dtype in table.plain_columns.items())
