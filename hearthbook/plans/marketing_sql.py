"""DuckDB reference queries used to test the marketing jobs."""

from hearthbook.plans.measures_sql import (
    CHANNELS,
    COVERAGES,
    HOLDINGS,
    PAID_CLAIMS,
    SEGMENTED_CUSTOMERS,
)

_CUSTOMERS = f"""(
    SELECT * FROM customer_info
    LEFT JOIN (SELECT customer_id, count(*) AS cases, sum(coverage_limit) AS limits
               FROM case_portal GROUP BY ALL) USING (customer_id)
    LEFT JOIN (SELECT customer_id, count(*) AS claims, sum(total_paid) AS paid
               FROM {PAID_CLAIMS} GROUP BY ALL) USING (customer_id)
)"""

COVERAGE_POPULARITY = f"""
SELECT age_band, sex, coverage_id, coverage_name, count(*) AS customer_count,
       dense_rank() OVER (PARTITION BY age_band, sex ORDER BY count(*) DESC)::INT AS popularity_rank
FROM {SEGMENTED_CUSTOMERS} JOIN {HOLDINGS} USING (customer_id) JOIN {COVERAGES} USING (coverage_id)
GROUP BY age_band, sex, coverage_id, coverage_name
QUALIFY popularity_rank <= 3
"""

CHANNEL_EFFICIENCY = f"""
SELECT source_name, count(customer_id) AS customer_count, count(cases) AS buyer_count,
       buyer_count / nullif(customer_count, 0) AS conversion_rate,
       coalesce(sum(cases), 0)::BIGINT AS case_count, coalesce(sum(limits), 0)::BIGINT AS total_limit,
       coalesce(sum(paid), 0) AS total_paid
FROM {CHANNELS} LEFT JOIN {_CUSTOMERS} USING (customer_source_id)
GROUP BY source_name
"""

CUSTOMER_SEGMENTS = f"""
SELECT grouping(city, age_band, highest_education, credit_band)::INT AS rolled_up,
       city, age_band, highest_education, credit_band,
       count(DISTINCT customer_id) AS customer_count, count(case_id) AS case_count,
       avg(deductible_amount) AS mean_deductible, avg(coverage_limit) AS mean_limit
FROM {SEGMENTED_CUSTOMERS} LEFT JOIN case_portal USING (customer_id)
GROUP BY CUBE (city, age_band, highest_education, credit_band)
HAVING customer_count > 0
"""

SEGMENT_COVERAGE_PREFERENCE = f"""
WITH choices AS (
    SELECT *, unnest((SELECT list(coverage_id) FROM {COVERAGES})) AS coverage_id
    FROM {SEGMENTED_CUSTOMERS} SEMI JOIN case_portal USING (customer_id)
),
held AS (
    SELECT *, avg(holds::INT) OVER (PARTITION BY coverage_id) AS usual
    FROM (SELECT *, EXISTS (SELECT 1 FROM {HOLDINGS} h
                            WHERE h.customer_id = c.customer_id AND h.coverage_id = c.coverage_id) AS holds
          FROM choices c)
)
SELECT highest_education, credit_band, coverage_id, count(*) AS buyer_count,
       count(*) FILTER (holds) AS holder_count, holder_count / buyer_count AS take_up,
       take_up / nullif(max(usual), 0) AS lift
FROM held GROUP BY highest_education, credit_band, coverage_id
"""

RETENTION_COHORTS = """
WITH cohorts AS (
    SELECT customer_id, customer_source_id, year(min(start_date))::INT AS cohort_year
    FROM customer_info JOIN case_portal USING (customer_id)
    WHERE start_date <= end_date GROUP BY ALL
),
years AS (SELECT *, unnest(range(cohort_year, 2025))::INT AS report_year FROM cohorts WHERE cohort_year >= 2015)
SELECT customer_source_id, cohort_year, report_year, count(DISTINCT y.customer_id) AS cohort_size,
       count(DISTINCT k.customer_id) AS retained_count, retained_count / cohort_size AS retention_rate
FROM years y
LEFT JOIN case_portal k
       ON k.customer_id = y.customer_id AND make_date(report_year, 12, 31) BETWEEN start_date AND end_date
GROUP BY customer_source_id, cohort_year, report_year
"""

CREDIT_DECILE_REPORT = f"""
SELECT decile, count(*) AS customer_count, min(credit_score) AS min_score, max(credit_score) AS max_score,
       count(cases) AS buyer_count, coalesce(sum(cases), 0)::BIGINT AS case_count,
       coalesce(sum(claims), 0)::BIGINT AS claim_count, claim_count / nullif(case_count, 0) AS claims_per_case
FROM (SELECT *, ntile(10) OVER (ORDER BY credit_score, customer_id)::INT AS decile
      FROM {_CUSTOMERS} WHERE credit_score IS NOT NULL)
GROUP BY decile
"""

FREQUENT_COVERAGE_BUNDLES = f"""
WITH RECURSIVE items AS (
    SELECT DISTINCT case_id, coverage_id
    FROM case_coverage JOIN case_portal USING (case_id) JOIN {COVERAGES} USING (coverage_id)
),
shares AS (
    SELECT *, count(*) OVER (PARTITION BY coverage_id) / (SELECT count(DISTINCT case_id) FROM items) AS share
    FROM items
),
subsets AS (
    SELECT case_id, coverage_id, coverage_id::VARCHAR AS bundle, 1 AS bundle_size, share FROM shares
    UNION ALL
    SELECT s.case_id, i.coverage_id, bundle || ',' || i.coverage_id, bundle_size + 1, s.share * i.share
    FROM subsets s JOIN shares i ON i.case_id = s.case_id AND i.coverage_id > s.coverage_id
)
SELECT bundle, bundle_size, count(*) AS case_count, count(*) / baskets AS support,
       support / max(share) AS lift
FROM (SELECT *, (SELECT count(DISTINCT case_id) FROM items) AS baskets FROM subsets WHERE bundle_size > 1)
GROUP BY bundle, bundle_size, baskets HAVING 100 * count(*) >= baskets
"""
