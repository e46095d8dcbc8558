"""DuckDB reference queries used in tests to verify the computed column and lookup jobs."""

from hearthbook.plans.measures_sql import (
    AGE,
    CLAIMS,
    EMAIL_ADDRESS,
    EMAILS,
    HOUSES,
    POSSESSIONS,
)

CUSTOMER_COMPUTED_COLUMNS = f"""
SELECT customer_id, {EMAIL_ADDRESS} AS email_address,
       coalesce(email_conflict, false) AS email_conflict, {AGE} AS age
FROM customer_info LEFT JOIN {EMAILS} USING (customer_id)
"""

HOUSE_POSSESSION_VALUE = (
    f"SELECT house_id, possession_value AS internal_possession_value FROM {HOUSES}"
)

HOUSE_CLAIM_COUNT = (
    f"SELECT house_id, claim_count, claim_count <= 5 AS may_enrol FROM {HOUSES}"
)

SQL_LOOKUP_FUNCTIONS = f"""
SELECT case_id, {EMAIL_ADDRESS} AS email_address, {AGE} AS age,
       (SELECT coalesce(sum(item_value), 0) FROM {POSSESSIONS} p
        WHERE p.house_id = k.house_id)::DECIMAL(19,4) AS possession_value,
       h.crime_rate,
       (SELECT count(*) FROM {CLAIMS} c WHERE c.house_id = k.house_id) AS claim_count
FROM case_portal k
LEFT JOIN {EMAILS} m ON m.customer_id = k.customer_id
LEFT JOIN customer_info u ON u.customer_id = k.customer_id
LEFT JOIN {HOUSES} h ON h.house_id = k.house_id
"""
