"""DuckDB reference queries used in tests to verify the finance jobs."""

from hearthbook.plans.measures_sql import (
    CLAIMS,
    COVERAGES,
    HOUSES,
    PAID_CLAIMS,
    PAYMENTS,
    PRICED_HOUSES,
)

COVERAGE_PROFITABILITY = f"""
WITH shares AS (
    SELECT coverage_id, (premium * 100)::HUGEINT // count(*) OVER (PARTITION BY case_id) AS cents
    FROM (SELECT DISTINCT * FROM case_coverage) JOIN {COVERAGES} USING (coverage_id)
    JOIN case_portal USING (case_id) LEFT JOIN {PRICED_HOUSES} USING (house_id)
),
earned AS (SELECT coverage_id, count(*) AS cases, sum(cents) AS cents FROM shares GROUP BY ALL),
paid AS (
    SELECT coverage_id,
           sum(amount_paid) FILTER (lower(trim(payment_status, ' ')) = 'completed') AS completed,
           sum(amount_paid) FILTER (lower(trim(payment_status, ' ')) = 'pending') AS pending
    FROM {PAYMENTS} GROUP BY ALL
)
SELECT coverage_id, coalesce(cases, 0) / nullif((SELECT count(*) FROM case_portal), 0) AS case_share,
       (coalesce(cents, 0)::DECIMAL(30,0) * 0.01)::DECIMAL(38,2) AS premium,
       coalesce(completed, 0) AS completed_paid, coalesce(pending, 0) AS pending_paid,
       (premium - completed_paid) / nullif(premium, 0) AS margin
FROM {COVERAGES} LEFT JOIN earned USING (coverage_id) LEFT JOIN paid USING (coverage_id)
"""

YEARLY_LOSS_RATIO = f"""
WITH years AS (SELECT year::INT AS year, make_date(year, 1, 1) AS new_year, make_date(year, 12, 31) AS year_end
               FROM range(2015, 2025) t(year)),
terms AS (
    SELECT k.house_id, start_date, end_date, insured_value, site_points, annual_premium,
           (SELECT count(*) FROM {CLAIMS} c WHERE c.house_id = k.house_id AND claim_date < start_date) AS earlier
    FROM case_portal k
    LEFT JOIN {PRICED_HOUSES} h ON h.house_id = k.house_id
    LEFT JOIN (SELECT DISTINCT * FROM case_premium WHERE annual_premium > 0) USING (case_id)
    WHERE start_date <= end_date
),
priced AS (
    SELECT *, coalesce(annual_premium::DECIMAL(21,4),
                       round(insured_value * 0.00003 * (100 + greatest(0, site_points + 10 * earlier)), 2)
                           ::DECIMAL(21,4)) AS premium
    FROM terms WHERE premium > 0
),
losses AS (
    SELECT claim_date, total_paid AS paid,
           EXISTS (FROM priced p WHERE p.house_id = c.house_id AND claim_date BETWEEN start_date AND end_date) insured
    FROM {PAID_CLAIMS} c
)
SELECT * EXCLUDE (uninsured_paid), total_paid / nullif(earned_premium, 0) AS loss_ratio, uninsured_paid
FROM (
    SELECT year,
           (SELECT coalesce(sum(premium * (least(end_date, year_end) - greatest(start_date, new_year) + 1)), 0)
            FROM priced WHERE start_date <= year_end AND end_date >= new_year) / 365.25 AS earned_premium,
           (SELECT coalesce(sum(paid), 0) FROM losses WHERE insured AND year(claim_date) = year) AS total_paid,
           (SELECT coalesce(sum(paid), 0) FROM losses WHERE NOT insured AND year(claim_date) = year) AS uninsured_paid
    FROM years
)
"""

PAYOUT_DEVELOPMENT = f"""
WITH RECURSIVE paid AS (
    SELECT year(claim_date) AS loss_year, greatest(year(p.recorded_at) - year(claim_date), 0) AS lag,
           sum(amount_paid) AS amount
    FROM {PAYMENTS} p JOIN {CLAIMS} USING (claim_id) WHERE year(p.recorded_at) < 2025 GROUP BY 1, 2
),
triangle AS (
    SELECT claim_year::INT AS claim_year, lag_years::INT AS lag_years,
           CASE WHEN claim_year + lag_years <= 2024 THEN
               (SELECT coalesce(sum(amount), 0) FROM paid WHERE loss_year = claim_year AND lag <= lag_years)
           END AS cumulative_paid
    FROM (SELECT claim_year, unnest(range(10)) AS lag_years FROM range(2015, 2025) t(claim_year))
),
factors AS (
    SELECT a.lag_years, coalesce(sum(a.cumulative_paid) / nullif(sum(b.cumulative_paid), 0), 1) AS factor
    FROM triangle a JOIN triangle b ON b.claim_year = a.claim_year AND b.lag_years = a.lag_years - 1
    WHERE a.cumulative_paid IS NOT NULL GROUP BY ALL
),
projected AS (
    SELECT *, cumulative_paid::DOUBLE AS projected_paid FROM triangle WHERE lag_years = 0
    UNION ALL
    SELECT t.*, coalesce(t.cumulative_paid::DOUBLE, p.projected_paid * factor)
    FROM projected p
    JOIN triangle t ON t.claim_year = p.claim_year AND t.lag_years = p.lag_years + 1
    JOIN factors f ON f.lag_years = t.lag_years
)
SELECT * FROM projected
"""

PAYOUT_PERCENTILES = f"""
WITH sizes AS (
    SELECT coverage_id, sum(amount_paid) AS size FROM {PAYMENTS}
    WHERE claim_id IS NOT NULL AND coverage_id IS NOT NULL AND amount_paid IS NOT NULL
    GROUP BY coverage_id, claim_id
),
sorted AS (SELECT coverage_id, count(*) AS n, list(size ORDER BY size) AS sizes FROM sizes GROUP BY ALL)
SELECT coverage_id, n AS claim_count, sizes[(50 * n + 99) // 100] AS p50,
       sizes[(90 * n + 99) // 100] AS p90, sizes[(99 * n + 99) // 100] AS p99, sizes[n] AS max_paid
FROM sorted
"""

DEDUCTIBLE_WHAT_IF = f"""
WITH terms AS (
    SELECT *, unnest([100000, 200000, 300000, 400000, 500000]) AS coverage_limit
    FROM unnest([0, 500, 1000, 1500, 2000]) t(deductible_amount)
)
SELECT deductible_amount, coverage_limit,
       count(*) FILTER (total_paid > deductible_amount) AS claims_paid,
       count(*) FILTER (total_paid > deductible_amount + coverage_limit) AS claims_capped,
       sum(least(greatest(total_paid - deductible_amount, 0), coverage_limit)) AS total_cost,
       1 - total_cost / sum(total_paid) AS saved_share
FROM terms LEFT JOIN {PAID_CLAIMS} ON total_paid > 0
GROUP BY deductible_amount, coverage_limit
"""

REGIONAL_LOSS_ROLLUP = f"""
WITH houses AS (
    SELECT lower(trim(state_name, ' ')) AS state_name, lower(trim(city, ' ')) AS city,
           lower(trim(zipcode, ' ')) AS zipcode, claim_count AS claims,
           (SELECT sum(total_paid) FROM {PAID_CLAIMS} c WHERE c.house_id = h.house_id) AS paid
    FROM {HOUSES} h
)
SELECT CASE grouping(state_name, city, zipcode)
           WHEN 0 THEN 'zipcode' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total' END AS region_level,
       state_name, city, zipcode, count(*) AS house_count,
       coalesce(sum(claims), 0)::BIGINT AS claim_count, coalesce(sum(paid), 0) AS total_paid
FROM houses GROUP BY ROLLUP (state_name, city, zipcode)
"""
