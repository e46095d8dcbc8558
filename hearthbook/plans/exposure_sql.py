"""DuckDB reference queries used in tests to verify the exposure jobs."""

from hearthbook.plans.measures_sql import COVERAGES, HOUSES, IN_FORCE

EXPOSURE_CONCENTRATION = f"""
WITH zipcodes AS (
    SELECT zipcode, count(*) AS case_count, count(DISTINCT k.house_id) AS house_count,
           coalesce(sum(coverage_limit), 0)::BIGINT AS total_limit
    FROM case_portal k LEFT JOIN {HOUSES} h ON h.house_id = k.house_id
    WHERE {IN_FORCE} GROUP BY zipcode
)
SELECT *, total_limit / nullif(sum(total_limit) OVER (), 0) AS book_share,
       rank() OVER (ORDER BY total_limit DESC)::INT AS limit_rank
FROM zipcodes
"""

PERIL_EXPOSURE = " UNION ALL ".join(
    f"""
    SELECT '{peril}' AS peril, {rate_col} AS hazard_rate, count(*) AS case_count,
           count(*) FILTER (covered) AS covered_count,
           coalesce(sum(coverage_limit) FILTER (covered), 0)::BIGINT AS covered_limit,
           coalesce(sum(coverage_limit) FILTER (NOT covered), 0)::BIGINT AS uncovered_limit
    FROM (
        SELECT *, EXISTS (SELECT 1 FROM case_coverage v JOIN {COVERAGES} USING (coverage_id)
                          WHERE v.case_id = k.case_id AND coverage_name = '{coverage}') AS covered
        FROM case_portal k LEFT JOIN {HOUSES} USING (house_id) WHERE {IN_FORCE}
    )
    GROUP BY ALL
    """
    for peril, rate_col, coverage in (
        ("fire", "fire_rate", "Blaze and soot"),
        ("flood", "flood_freq", "Rising water"),
        ("earthquake", "earthquake_rate", "Ground movement"),
    )
)

MONTHLY_EXPOSURE = """
WITH months AS (
    SELECT day::DATE AS month_start, last_day(day) AS month_end
    FROM generate_series(DATE '2015-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(day)
)
SELECT month_start,
       count(*) FILTER (start_date >= month_start) AS cases_started,
       count(*) FILTER (end_date >= month_end) AS cases_in_force,
       count(DISTINCT customer_id) FILTER (end_date >= month_end) AS customers_in_force,
       coalesce(sum(coverage_limit) FILTER (end_date >= month_end), 0)::BIGINT AS limit_in_force,
       coalesce(sum(least(end_date, month_end) - greatest(start_date, month_start) + 1)
                FILTER (case_id IS NOT NULL), 0)::BIGINT AS exposure_days
FROM months
LEFT JOIN (SELECT * FROM case_portal WHERE start_date <= end_date)
       ON start_date <= month_end AND end_date >= month_start
GROUP BY month_start
"""
