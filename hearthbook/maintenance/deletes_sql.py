"""DuckDB reference queries that the tests use to verify the results of the delete jobs."""

from hearthbook.plans.measures_sql import (
    CLAIMS,
    PAYMENTS,
    POSSESSIONS,
    SECURITY_SYSTEMS,
)

RESTRICTED_DELETE = f"""
WITH stored(target_table, row_id) AS (
    SELECT 'customer_info', customer_id FROM customer_info
    UNION SELECT 'house_info', house_id FROM house_info
    UNION SELECT 'case_portal', case_id FROM case_portal
    UNION SELECT 'claim_history', claim_id FROM claim_history
),
children(target_table, row_id) AS (
    SELECT 'customer_info', customer_id FROM case_portal
    UNION ALL SELECT 'customer_info', customer_id FROM {CLAIMS}
    UNION ALL SELECT 'house_info', house_id FROM case_portal
    UNION ALL SELECT 'house_info', house_id FROM {CLAIMS}
    UNION ALL SELECT 'house_info', house_id FROM {POSSESSIONS}
    UNION ALL SELECT 'house_info', house_id FROM (SELECT DISTINCT * FROM {SECURITY_SYSTEMS})
    UNION ALL SELECT 'case_portal', case_id FROM (SELECT DISTINCT * FROM case_coverage)
    UNION ALL SELECT 'claim_history', claim_id FROM {PAYMENTS}
),
entries AS (
    SELECT DISTINCT entry_id, batch_id, target_table,
           CASE target_table WHEN 'customer_info' THEN customer_id WHEN 'house_info' THEN house_id
                             WHEN 'case_portal' THEN case_id ELSE claim_id END AS row_id
    FROM entry_feed
    WHERE change_kind = 'delete'
      AND target_table IN ('customer_info', 'house_info', 'case_portal', 'claim_history')
),
counted AS (
    SELECT e.*, s.row_id IS NOT NULL AS found, count(c.row_id) AS child_rows
    FROM entries e
    LEFT JOIN stored s ON s.target_table = e.target_table AND s.row_id = e.row_id
    LEFT JOIN children c ON c.target_table = s.target_table AND c.row_id = s.row_id
    GROUP BY ALL
)
SELECT * EXCLUDE (found),
       CASE WHEN NOT found THEN 'missing' WHEN child_rows > 0 THEN 'blocked'
            WHEN max(child_rows) OVER (PARTITION BY batch_id) > 0 THEN 'rolled_back'
            ELSE 'deleted' END AS outcome
FROM counted
"""

UNUSED_ADDRESS_PURGE = """
SELECT address_id FROM address
EXCEPT SELECT address_id FROM house_info
EXCEPT SELECT address_id FROM customer_info
EXCEPT SELECT address_id FROM entry_feed
"""
