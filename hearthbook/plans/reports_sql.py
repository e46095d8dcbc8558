"""DuckDB reference queries used to test the customer source and replacement cost reports."""

from hearthbook.plans.measures_sql import CHANNELS

CUSTOMER_SOURCE_REPORT = f"""
SELECT source_name, count(DISTINCT customer_id) AS customer_count,
       100 * customer_count / (SELECT count(*) FROM customer_info) AS percentage
FROM customer_info JOIN {CHANNELS} USING (customer_source_id)
GROUP BY source_name
ORDER BY customer_count DESC, source_name NULLS LAST
LIMIT 1000
"""

REPLACEMENT_COST_PIVOT = """
WITH cells AS (
    SELECT build_year, condition_level,
           (sum(replacement_cost) * 10000)::HUGEINT AS units,
           nullif(count(replacement_cost), 0) AS houses,
           sign(units) * ((abs(units) + 50 * houses) // (100 * houses)) AS cents,
           (cents::DECIMAL(30,0) * 0.01)::VARCHAR AS mean
    FROM house_info GROUP BY build_year, condition_level
)
SELECT build_year,
       coalesce(max(mean) FILTER (condition_level = 1), '') AS "1",
       coalesce(max(mean) FILTER (condition_level = 2), '') AS "2",
       coalesce(max(mean) FILTER (condition_level = 3), '') AS "3",
       coalesce(max(mean) FILTER (condition_level = 4), '') AS "4",
       coalesce(max(mean) FILTER (condition_level = 5), '') AS "5"
FROM cells GROUP BY build_year
"""
