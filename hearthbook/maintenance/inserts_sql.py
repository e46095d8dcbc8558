"""DuckDB reference queries that the tests use to verify the results of the insert jobs."""

from hearthbook.operators.feed_sql import (
    HIGH_CRIME,
    foreign_key_violation_sql,
    parsed_entries,
)
from hearthbook.plans.measures_sql import CHANNELS, CLAIMS, COVERAGES, SECURITY_SYSTEMS
from hearthbook.schema import (
    ADDRESS,
    CASE,
    CASE_COVERAGE,
    CLAIM,
    CODE_LIST,
    CUSTOMER,
    HOUSE,
    PAYMENT,
    POSSESSION,
    SECURITY_SYSTEM,
    Table,
)

_ACCEPTED = "count(fault) OVER (PARTITION BY batch_id) = 0 AS accepted"
_DANGLING_ADDRESS = foreign_key_violation_sql("address_id", "address")
_DANGLING_HOUSE = foreign_key_violation_sql("house_id", "house_info")
_DANGLING_CUSTOMER = foreign_key_violation_sql("customer_id", "customer_info")
_DANGLING_COVERAGE = foreign_key_violation_sql("coverage_id", COVERAGES)


def _if_accepted(columns: list[str]) -> str:
    return ", ".join(f"if(accepted, {column}, NULL) AS {column}" for column in columns)


def _auto_id_insert_sql(
    table: Table,
    foreign_keys: list[str],
    fk_violation: str,
    business_rule: str = "NULL",
    feed: str = "entry_feed",
) -> str:
    return f"""
    WITH checked AS (
        SELECT *, coalesce(form_fault, if({fk_violation}, 'reference', NULL), {business_rule}) AS fault
        FROM {parsed_entries(table, "insert", feed=feed)}
    )
    SELECT entry_id, batch_id, fault, accepted,
           if(accepted, count(*) FILTER (accepted) OVER (ORDER BY entry_id), NULL)
               + (SELECT coalesce(max({table.id_column}), 0) FROM {table.name}) AS {table.id_column},
           {_if_accepted([*foreign_keys, *table.fields])}
    FROM (SELECT *, {_ACCEPTED} FROM checked)
    """


def _keyed_validation_sql(table: Table, target_relation: str, fk_violation: str) -> str:
    first_key, second_key = table.key
    return f"""(
        SELECT *, coalesce(early, if(count(*) OVER (PARTITION BY {first_key}, {second_key}, early) > 1,
                                     'repeated_key', NULL)) AS fault
        FROM (
            SELECT *, CASE WHEN form_fault IS NOT NULL THEN form_fault
                           WHEN {first_key} IS NULL OR {second_key} IS NULL THEN 'null_key'
                           WHEN {fk_violation} THEN 'reference'
                           WHEN EXISTS (SELECT 1 FROM {target_relation} s WHERE s.{first_key} = e.{first_key}
                                        AND rtrim(s.{second_key}::VARCHAR, ' ') = e.{second_key}::VARCHAR)
                           THEN 'stored_key' END AS early
            FROM {parsed_entries(table, "insert")} e
        )
    )"""


ADDRESS_INSERT = _auto_id_insert_sql(
    ADDRESS,
    [],
    foreign_key_violation_sql("zipcode", "community_environment"),
    f"if({HIGH_CRIME}, 'high_crime', NULL)",
)

HOUSE_INSERT = _auto_id_insert_sql(HOUSE, ["address_id"], _DANGLING_ADDRESS)

CUSTOMER_INSERT = _auto_id_insert_sql(
    CUSTOMER,
    ["address_id", "customer_source_id"],
    f"{_DANGLING_ADDRESS} OR {foreign_key_violation_sql('customer_source_id', CHANNELS)}",
)

CASE_ENROLMENT = _auto_id_insert_sql(
    CASE,
    ["customer_id", "house_id"],
    f"{_DANGLING_CUSTOMER} OR {_DANGLING_HOUSE}",
    f"if(house_id IN (SELECT house_id FROM {CLAIMS} GROUP BY 1 HAVING count(*) > 5), 'claim_history', NULL)",
)

CLAIM_INSERT = f"""
SELECT *, CASE WHEN house_id IS NOT NULL THEN
              count(*) OVER (PARTITION BY house_id ORDER BY entry_id)
              + (SELECT count(*) FROM {CLAIMS} c WHERE c.house_id = e.house_id) END AS house_claims
FROM ({_auto_id_insert_sql(CLAIM, ["house_id", "customer_id"], f"{_DANGLING_HOUSE} OR {_DANGLING_CUSTOMER}")}) e
"""

PAYMENT_INSERT = _auto_id_insert_sql(
    PAYMENT,
    ["claim_id", "coverage_id"],
    f"{foreign_key_violation_sql('claim_id', 'claim_history')} OR {_DANGLING_COVERAGE}",
    "if(amount_paid = 0, 'zero_amount', NULL)",
)

POSSESSION_INSERT = f"""
SELECT entry_id, batch_id, fault, accepted, {_if_accepted(list(POSSESSION.columns))}
FROM (SELECT *, {_ACCEPTED} FROM {_keyed_validation_sql(POSSESSION, "internal_possession", _DANGLING_HOUSE)})
"""

LINK_INSERT = f"""
SELECT entry_id, batch_id, target_table, fault, {_ACCEPTED}
FROM ({_keyed_validation_sql(CASE_COVERAGE, "case_coverage", foreign_key_violation_sql("case_id", "case_portal") + " OR " + _DANGLING_COVERAGE)}
      UNION ALL BY NAME {_keyed_validation_sql(SECURITY_SYSTEM, SECURITY_SYSTEMS, _DANGLING_HOUSE)})
"""

CODE_INSERT = _auto_id_insert_sql(CODE_LIST, [], "false", feed="followup_feed")
