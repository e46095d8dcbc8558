"""DuckDB reference queries that the tests use to verify the load jobs."""

from hearthbook.schema import EXTRACT_TABLES, Table

_ADDRESS_FK_CHECK = (
    "address_id IS NULL OR address_id IN (SELECT address_id FROM loaded_address)"
)
_HOUSE_FK_CHECK = (
    "house_id IS NULL OR house_id IN (SELECT house_id FROM loaded_house_info)"
)
_CUSTOMER_FK_CHECK = "customer_id IS NULL OR customer_id IN (SELECT customer_id FROM loaded_customer_info)"
_CODE_IDS_QUERY_PREFIX = "SELECT code_id FROM loaded_code_list WHERE list_name"
_COVERAGE_FK_CHECK = (
    f"coverage_id IS NULL OR coverage_id IN ({_CODE_IDS_QUERY_PREFIX} = 'coverage')"
)
_CONDITIONS = {
    "address": [
        """zipcode IS NULL OR rtrim(zipcode, ' ') IN (
            SELECT rtrim(zipcode, ' ') FROM loaded_community_environment WHERE coalesce(crime_rate, 0) < 65)"""
    ],
    "house_info": [_ADDRESS_FK_CHECK],
    "internal_possession": [_HOUSE_FK_CHECK],
    "customer_info": [
        _ADDRESS_FK_CHECK,
        f"customer_source_id IS NULL OR customer_source_id IN ({_CODE_IDS_QUERY_PREFIX} = 'source')",
    ],
    "case_portal": [_CUSTOMER_FK_CHECK, _HOUSE_FK_CHECK],
    "case_coverage": [
        "case_id IN (SELECT case_id FROM loaded_case_portal)",
        _COVERAGE_FK_CHECK,
    ],
    "claim_history": [_CUSTOMER_FK_CHECK, _HOUSE_FK_CHECK],
    "payment": [
        "claim_id IS NULL OR claim_id IN (SELECT claim_id FROM loaded_claim_history)",
        _COVERAGE_FK_CHECK,
        "amount_paid IS DISTINCT FROM 0",
    ],
}


def _loaded_table_cte(table: Table) -> str:
    conditions = [
        *(f"{key_col} IS NOT NULL" for key_col in table.key),
        *(
            f"coalesce(length(rtrim({column}, ' ')), 0) <= 40"
            for column in table.text_columns
        ),
        *_CONDITIONS.get(table.name, []),
    ]
    partition_key = ", ".join(
        f"rtrim({key_col}::VARCHAR, ' ')" for key_col in table.key
    )
    return f"""loaded_{table.name} AS (
        SELECT * FROM (SELECT * FROM (SELECT DISTINCT * FROM {table.name})
                       QUALIFY count(*) OVER (PARTITION BY {partition_key}) = 1)
        WHERE {" AND ".join(f"({condition})" for condition in conditions)}
    )"""


LOADED_TABLES = f"WITH {', '.join(map(_loaded_table_cte, EXTRACT_TABLES))}"

DATABASE_BUILD = LOADED_TABLES + " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, count(*) AS rows_read, count(*) - count(DISTINCT t) AS rows_repeated,
           count(DISTINCT t) - (SELECT count(*) FROM loaded_{table.name}) AS rows_rejected,
           (SELECT count(*) FROM loaded_{table.name}) AS rows_loaded
    FROM {table.name} t
    """ for table in EXTRACT_TABLES)

HOUSE_FILE_LOAD = "SELECT * EXCLUDE (security_systems) FROM house_info"
