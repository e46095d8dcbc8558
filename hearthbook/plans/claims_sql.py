"""DuckDB reference queries used in tests to verify the claims jobs."""

from hearthbook.plans.measures_sql import (
    CLAIMS,
    COVERAGES,
    HOUSES,
    PAID_CLAIMS,
    PAYMENTS,
)

_CASE_COVERS_CLAIM = (
    "k.house_id = c.house_id AND c.claim_date BETWEEN k.start_date AND k.end_date"
)

CLAIM_CASE_MATCH = f"""
SELECT claim_id, case_id, count(case_id) OVER (PARTITION BY claim_id) AS candidate_count,
       CASE WHEN k.customer_id = c.customer_id THEN 'same_customer'
            WHEN case_id IS NOT NULL THEN 'other_customer' ELSE 'none' END AS match_kind
FROM {CLAIMS} c LEFT JOIN case_portal k ON {_CASE_COVERS_CLAIM}
QUALIFY row_number() OVER (
    PARTITION BY claim_id ORDER BY match_kind = 'same_customer' DESC, start_date DESC, case_id DESC) = 1
"""

CLAIM_PAYMENT_SUMMARY = f"""
WITH payments AS (SELECT *, coalesce(lower(trim(payment_status, ' ')), '') AS status FROM {PAYMENTS})
SELECT claim_id, count(payment_id) AS payment_count, count(DISTINCT coverage_id) AS coverage_count,
       coalesce(sum(amount_paid) FILTER (status = 'completed'), 0) AS completed_amount,
       coalesce(sum(amount_paid) FILTER (status = 'pending'), 0) AS pending_amount,
       coalesce(sum(amount_paid) FILTER (status NOT IN ('completed', 'pending')), 0) AS other_amount,
       max(p.recorded_at) AS last_payment_at,
       CASE WHEN payment_count = 0 THEN 'unpaid'
            WHEN payment_count = count(*) FILTER (status = 'completed') THEN 'settled'
            ELSE 'open' END AS settlement
FROM {CLAIMS} LEFT JOIN payments p USING (claim_id)
GROUP BY claim_id
"""

DUPLICATE_CLAIMS = f"""
SELECT claim_id, lag(claim_id) OVER filed AS previous_claim_id,
       (claim_date - lag(claim_date) OVER filed)::INT AS days_apart, total_paid
FROM {PAID_CLAIMS}
WHERE house_id IS NOT NULL AND customer_id IS NOT NULL AND claim_date IS NOT NULL
WINDOW filed AS (PARTITION BY house_id, customer_id ORDER BY claim_date, claim_id)
QUALIFY days_apart <= 7
"""

UNCOVERED_PAYMENTS = f"""
WITH cases AS (SELECT claim_id, case_id FROM {CLAIMS} c JOIN case_portal k ON {_CASE_COVERS_CLAIM})
SELECT claim_id, coverage_id,
       if(claim_id IN (SELECT claim_id FROM cases), 'not_covered', 'no_case') AS reason,
       count(*) AS payment_count, coalesce(sum(amount_paid), 0) AS total_paid
FROM {PAYMENTS} JOIN {CLAIMS} USING (claim_id)
ANTI JOIN (SELECT * FROM cases JOIN case_coverage USING (case_id)) USING (claim_id, coverage_id)
WHERE coverage_id IS NOT NULL
GROUP BY claim_id, coverage_id
"""

LIMIT_EROSION = f"""
WITH limits AS (
    SELECT claim_id, max(coverage_limit) AS claim_limit
    FROM {CLAIMS} c LEFT JOIN case_portal k ON {_CASE_COVERS_CLAIM} GROUP BY claim_id
)
SELECT payment_id, claim_id,
       sum(coalesce(amount_paid, 0)) OVER (PARTITION BY claim_id ORDER BY recorded_at, payment_id)
           AS running_paid,
       claim_limit, coalesce(running_paid > claim_limit, false) AS over_limit
FROM {PAYMENTS} JOIN limits USING (claim_id)
"""

PENDING_PAYMENT_AGING = f"""
SELECT coverage_id,
       CASE WHEN waited > 365 THEN 'over 365' WHEN waited > 90 THEN '91-365'
            WHEN waited > 30 THEN '31-90' ELSE '1-30' END AS age_band,
       coverage_name, count(*) AS payment_count, count(DISTINCT claim_id) AS claim_count,
       coalesce(sum(amount_paid), 0) AS pending_amount
FROM (SELECT *, DATE '2025-01-01' - recorded_at::DATE AS waited FROM {PAYMENTS})
LEFT JOIN {COVERAGES} USING (coverage_id)
WHERE lower(trim(payment_status, ' ')) = 'pending' AND recorded_at < DATE '2025-01-01'
GROUP BY ALL
"""

LARGEST_CLAIMS_BY_STATE = f"""
WITH totals AS (
    SELECT lower(trim(h.state_name, ' ')) AS state_name, year(claim_date)::INT AS claim_year,
           claim_id, sum(amount_paid) AS total_paid
    FROM {CLAIMS} JOIN {PAYMENTS} USING (claim_id) LEFT JOIN {HOUSES} h USING (house_id)
    WHERE claim_date IS NOT NULL AND amount_paid IS NOT NULL
    GROUP BY ALL
)
SELECT state_name, claim_year,
       row_number() OVER (PARTITION BY state_name, claim_year ORDER BY total_paid DESC, claim_id)::INT
           AS claim_rank,
       claim_id, total_paid
FROM totals QUALIFY claim_rank <= 10
"""

CLAIM_SURGE_DAYS = f"""
WITH days AS (
    SELECT lower(trim(h.state_name, ' ')) AS state_name, claim_date, count(*) AS claims,
           sum(total_paid) AS paid
    FROM {PAID_CLAIMS} JOIN {HOUSES} h USING (house_id)
    WHERE claim_date IS NOT NULL AND h.state_name IS NOT NULL
    GROUP BY ALL
)
SELECT d.state_name, d.claim_date, d.claims AS claim_count,
       coalesce(sum(p.claims), 0)::BIGINT AS prior_count, d.paid AS total_paid
FROM days d LEFT JOIN days p ON p.state_name = d.state_name AND d.claim_date - p.claim_date BETWEEN 1 AND 28
GROUP BY d.state_name, d.claim_date, d.claims, d.paid
HAVING claim_count >= 3 AND 7 * claim_count >= prior_count
"""
