"""DuckDB SQL reference implementations of the audit jobs, used by the tests to verify their output."""

from hearthbook.plans.measures_sql import (
    CHANNELS,
    CLAIMS,
    COVERAGES,
    PAYMENTS,
    SECURITY_SYSTEMS,
)
from hearthbook.schema import EXTRACT_TABLES

NULL_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_count, {column in table.key} AS required,
           required AND null_count > 0 AS violated
    FROM {table.name}
    """ for table in EXTRACT_TABLES for column in table.columns)

DUPLICATE_KEY_AUDIT = f"WITH security_system AS {SECURITY_SYSTEMS}" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {id_column} AS key_id, {key_part_expr} AS key_part,
           count(*) AS row_count, count(DISTINCT t) AS version_count
    FROM {table} t
    WHERE key_id IS NOT NULL AND key_part IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
    """
    for table, id_column, key_part_expr in (
        ("claim_history", "claim_id", "''"),
        ("payment", "payment_id", "''"),
        ("email_directory", "entity_id", "''"),
        ("internal_possession", "house_id", "rtrim(item_name, ' ')"),
        ("case_coverage", "case_id", "coverage_id::VARCHAR"),
        ("security_system", "house_id", "rtrim(system_type, ' ')"),
    )
)

FOREIGN_KEY_AUDIT = (
    f"WITH customer_source AS {CHANNELS}, coverage_options AS {COVERAGES}"
    + " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{parent.id_column}' AS column_name,
           rtrim({parent.id_column}::VARCHAR, ' ') AS missing_value, count(*) AS row_count
    FROM {table.name}
    WHERE missing_value IS NOT NULL
      AND missing_value NOT IN (SELECT {parent.id_column}::VARCHAR FROM {parent.name})
    GROUP BY ALL
    """ for table in EXTRACT_TABLES for parent in table.parents)
)

TEXT_LENGTH_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, {table.id_column} AS row_id, '{column}' AS column_name,
           count(*) AS row_count, max(length(rtrim({column}, ' ')))::INT AS max_length
    FROM {table.name} WHERE length(rtrim({column}, ' ')) > 40 GROUP BY ALL
    """
    for table in EXTRACT_TABLES
    for column in table.text_columns
    if table.name != "community_environment"
)

HIGH_CRIME_AUDIT = """
SELECT address_id, e.zipcode, crime_rate,
       (SELECT count(*) FROM house_info h WHERE h.address_id = a.address_id) AS house_count,
       (SELECT count(*) FROM customer_info c WHERE c.address_id = a.address_id) AS customer_count
FROM address a JOIN community_environment e ON e.zipcode = rtrim(a.zipcode, ' ')
WHERE crime_rate >= 65
"""

CLAIM_HISTORY_AUDIT = f"""
SELECT case_id, house_id, count(*) AS claim_count,
       CASE WHEN start_date IS NOT NULL THEN count(*) FILTER (recorded_at < start_date) END
           AS claims_at_start,
       coalesce(claims_at_start > 5, false) AS barred_at_start
FROM case_portal JOIN {CLAIMS} USING (house_id)
GROUP BY case_id, house_id, start_date HAVING count(*) > 5
"""

ZERO_PAYMENT_AUDIT = f"""
SELECT payment_id, p.claim_id, coverage_id, customer_id,
       EXISTS (SELECT 1 FROM payment q WHERE q.claim_id = p.claim_id AND q.amount_paid > 0)
           AS claim_has_payout
FROM {PAYMENTS} p LEFT JOIN {CLAIMS} c ON c.claim_id = p.claim_id
WHERE amount_paid = 0
"""

DATE_ORDER_AUDIT = """
SELECT 'renovated_before_built' AS rule_name, house_id AS row_id
FROM house_info WHERE renovated_year < build_year
UNION SELECT 'term_reversed', case_id FROM case_portal WHERE end_date < start_date
UNION SELECT 'case_before_birth', case_id
FROM case_portal JOIN customer_info USING (customer_id) WHERE start_date < birth_date
UNION SELECT 'claim_in_future', claim_id FROM claim_history WHERE claim_date > recorded_at::DATE
UNION SELECT 'payment_before_claim', payment_id
FROM payment p JOIN claim_history c USING (claim_id) WHERE p.recorded_at < c.recorded_at
"""
