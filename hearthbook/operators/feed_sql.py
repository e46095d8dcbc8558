"""DuckDB SQL for parsing feed entries, shared by the reference queries that the tests compare against."""

from hearthbook.schema import CUSTOMER, MONEY, Table

_VALID_NUMBER_CONDITION = r"regexp_full_match($, '-?[0-9]{1,14}(\.[0-9]{1,4})?')"
_TYPE_CHECKS = {
    "string": "length($) <= 40",
    "int": "regexp_full_match($, '-?[0-9]+') AND try_cast($ AS INT) IS NOT NULL",
    "date": "regexp_full_match($, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND $ >= '0001' "
    "AND try_cast($ AS DATE) IS NOT NULL",
    "double": _VALID_NUMBER_CONDITION,
    MONEY: _VALID_NUMBER_CONDITION,
}


def parsed_entries(table: Table, *change_kinds: str, feed: str = "entry_feed") -> str:
    """Build a subquery of the distinct entries with their ``names``, typed fields and ``form_fault``."""
    type_checks = {
        field: _TYPE_CHECKS[data_type].replace("$", f"text_{field}")
        for field, data_type in table.fields.items()
    }
    raw_columns = "".join(
        f", rtrim(vals[list_position(names, '{field}')], ' ') AS text_{field}"
        for field in type_checks
    )
    parsed_columns = "".join(
        f", CASE WHEN {type_checks[field]} THEN try_cast(text_{field} AS {data_type}) END AS {field}"
        for field, data_type in table.fields.items()
    )
    has_parse_error = " OR ".join(
        f"text_{field} IS NOT NULL AND NOT ({check})"
        for field, check in type_checks.items()
    )
    return f"""(
        SELECT * {parsed_columns},
               CASE WHEN len(names) <> len(vals) OR len(list_distinct(names)) <> len(names)
                         OR NOT list_has_all(declared, names) THEN 'shape'
                    WHEN {has_parse_error or "false"} THEN 'domain' END AS form_fault
        FROM (
            SELECT DISTINCT *, {list(table.fields)}::VARCHAR[] AS declared,
                   coalesce(field_names, declared) AS names, coalesce(field_values, []) AS vals {raw_columns}
            FROM {feed} WHERE target_table = '{table.name}' AND change_kind IN {list(change_kinds)}
        )
    )"""


def foreign_key_violation_sql(column: str, parent: str) -> str:
    """Build a predicate that is true when the foreign key ``column`` is non-null and missing from ``parent``."""
    return f"({column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent}))"


HIGH_CRIME = (
    "zipcode IN (SELECT zipcode FROM community_environment WHERE crime_rate >= 65)"
)

CREDIT_SCORE_UPDATES = f"""(
    SELECT customer_id, credit_date, credit_score, entered_at, entry_id
    FROM {parsed_entries(CUSTOMER, "update")} SEMI JOIN customer_info USING (customer_id)
    WHERE form_fault IS NULL AND credit_date IS NOT NULL AND credit_score IS NOT NULL
)"""
