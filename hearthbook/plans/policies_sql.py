"""DuckDB reference queries used to test the case and policyholder reports."""

from hearthbook.operators.feed_sql import CREDIT_SCORE_UPDATES
from hearthbook.plans.measures_sql import (
    CLAIMS,
    COVERAGES,
    EMAIL_ADDRESS,
    EMAILS,
    IN_FORCE,
    PAID_CLAIMS,
)

CASE_DETAIL_REPORT = f"""
SELECT case_id, k.customer_id, k.house_id, first_name, last_name, address_line1, city, zipcode,
       (SELECT coalesce(string_agg(coverage_name, '|' ORDER BY coverage_id), '')
        FROM (SELECT DISTINCT * FROM case_coverage) v JOIN {COVERAGES} USING (coverage_id)
        WHERE v.case_id = k.case_id) AS coverage_names,
       (SELECT count(*) FROM {CLAIMS} c
        WHERE c.house_id = k.house_id AND claim_date BETWEEN start_date AND end_date) AS claim_count,
       coalesce({IN_FORCE}, false) AS in_force
FROM case_portal k
LEFT JOIN customer_info u ON u.customer_id = k.customer_id
LEFT JOIN house_info h ON h.house_id = k.house_id
LEFT JOIN address a ON a.address_id = h.address_id
"""

POLICYHOLDER_PROFILE = f"""
SELECT u.customer_id, count(case_id) AS case_count, count(DISTINCT house_id) AS house_count,
       min(start_date) AS first_start,
       coalesce(sum(coverage_limit) FILTER {IN_FORCE}, 0)::BIGINT AS limit_in_force,
       (SELECT count(*) FROM {CLAIMS} c WHERE c.customer_id = u.customer_id) AS claim_count,
       (SELECT coalesce(sum(total_paid), 0) FROM {PAID_CLAIMS} c WHERE c.customer_id = u.customer_id)
           AS total_paid,
       CASE WHEN count(*) FILTER {IN_FORCE} > 0 THEN 'active'
            WHEN case_count > 0 THEN 'inactive' ELSE 'prospect' END AS standing
FROM customer_info u LEFT JOIN case_portal k ON k.customer_id = u.customer_id
GROUP BY u.customer_id
"""

CREDIT_SCORE_HISTORY = f"""
WITH readings AS (
    SELECT * FROM (
        SELECT customer_id, credit_date, credit_score FROM customer_info
        WHERE credit_date IS NOT NULL AND credit_score IS NOT NULL
        UNION ALL BY NAME SELECT * FROM {CREDIT_SCORE_UPDATES}
    )
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, credit_date ORDER BY entered_at DESC NULLS LAST, entry_id DESC) = 1
),
changes AS (
    SELECT * FROM readings
    QUALIFY credit_score IS DISTINCT FROM lag(credit_score) OVER (PARTITION BY customer_id ORDER BY credit_date)
)
SELECT customer_id, credit_date AS valid_from,
       (SELECT min(credit_date) - 1 FROM changes n
        WHERE n.customer_id = c.customer_id AND n.credit_date > c.credit_date) AS valid_to,
       credit_score
FROM changes c
"""

RENEWAL_NOTICES = f"""
SELECT case_id, customer_id, end_date, phone, {EMAIL_ADDRESS} AS email_address
FROM case_portal k JOIN customer_info USING (customer_id) LEFT JOIN {EMAILS} USING (customer_id)
WHERE {IN_FORCE} AND end_date <= DATE '2025-03-01'
  AND NOT EXISTS (SELECT 1 FROM case_portal n
                  WHERE n.customer_id = k.customer_id AND n.house_id = k.house_id
                    AND n.end_date > k.end_date)
"""

RENEWAL_CHAINS = """
WITH RECURSIVE links AS (
    SELECT case_id,
           (SELECT min(case_id) FROM case_portal p
            WHERE p.customer_id = k.customer_id AND p.house_id = k.house_id
              AND p.end_date + 1 = k.start_date
              AND p.start_date <= p.end_date AND k.start_date <= k.end_date) AS previous_case_id
    FROM case_portal k
),
chains AS (
    SELECT *, case_id AS first_case_id, 0 AS renewal_count FROM links WHERE previous_case_id IS NULL
    UNION ALL
    SELECT l.*, first_case_id, renewal_count + 1 FROM links l JOIN chains c ON c.case_id = l.previous_case_id
)
SELECT * FROM chains
"""
