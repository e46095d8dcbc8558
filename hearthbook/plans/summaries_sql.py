"""DuckDB reference queries used to test the summary reports."""

from hearthbook.plans.measures_sql import (
    CHANNELS,
    COVERAGES,
    PAID_CLAIMS,
    PAYMENTS,
    SECURITY_SYSTEMS,
    SEGMENTED_CUSTOMERS,
)
from hearthbook.schema import EMBEDDED_TABLES, EXTRACT_TABLES

_CASES_PER_CUSTOMER = """
SELECT customer_id, count(*) AS case_count FROM case_portal WHERE customer_id IS NOT NULL GROUP BY ALL
"""

TABLE_ROW_COUNTS = f"""
WITH customer_source AS {CHANNELS}, coverage_options AS {COVERAGES}, security_system AS {SECURITY_SYSTEMS}
""" + " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {table.name}"
    for table in (*EXTRACT_TABLES, *EMBEDDED_TABLES)
)

HOUSES_BY_CONSTRUCTION = """
SELECT rtrim(construction_type, ' ') AS construction_type, count(*) AS house_count FROM house_info GROUP BY 1
"""

HOUSES_BY_CONDITION = """
SELECT condition_level, count(*) AS house_count, condition_name
FROM house_info
LEFT JOIN (VALUES (1, 'excellent'), (2, 'good'), (3, 'fair'), (4, 'worn'), (5, 'poor'))
    names(condition_level, condition_name) USING (condition_level)
GROUP BY ALL
"""

MEAN_COST_BY_BUILD_YEAR = """
SELECT build_year, ((units // nullif(houses, 0))::DECIMAL(30,0) * 0.0001)::DECIMAL(19,4) AS mean_cost
FROM (SELECT build_year, (sum(replacement_cost) * 10000)::HUGEINT AS units, count(replacement_cost) AS houses
      FROM house_info GROUP BY ALL)
"""

HOUSE_LOSSES = f"""
SELECT house_id, coalesce(sum(total_paid), 0) AS total_paid
FROM house_info LEFT JOIN {PAID_CLAIMS} USING (house_id) GROUP BY ALL
"""

CLAIMANTS_BY_HOUSE = """
SELECT house_id, count(DISTINCT customer_id) AS claimant_count
FROM claim_history WHERE house_id IS NOT NULL GROUP BY ALL
"""

CLAIM_SHARES = f"""
SELECT claim_id, sum(amount_paid) AS total_paid, total_paid / nullif(sum(total_paid) OVER (), 0) AS share
FROM {PAYMENTS} WHERE claim_id IS NOT NULL AND amount_paid IS NOT NULL GROUP BY claim_id
"""

PAID_BY_COVERAGE = (
    f"SELECT coverage_id, sum(amount_paid) AS total_paid FROM {PAYMENTS} GROUP BY ALL"
)

PAID_BY_YEAR_AND_STATUS = f"""
SELECT year(recorded_at)::INT AS pay_year,
       sum(amount_paid) FILTER (status = 'completed') AS completed,
       sum(amount_paid) FILTER (status = 'pending') AS pending,
       sum(amount_paid) FILTER (status NOT IN ('completed', 'pending')) AS other
FROM (SELECT *, coalesce(lower(trim(payment_status, ' ')), '') AS status FROM {PAYMENTS}) GROUP BY ALL
"""

CUSTOMERS_BY_CASE_COUNT = f"SELECT case_count, count(*) AS customer_count FROM ({_CASES_PER_CUSTOMER}) GROUP BY ALL"

EDUCATION_SHARES = f"""
SELECT highest_education, customer_count,
       ((2_000_000_000_000_000_000::HUGEINT * customer_count + everyone) // (2 * everyone))::DECIMAL(21,0)
           * 0.0000000000000001 AS percentage
FROM (SELECT highest_education, count(*) AS customer_count, sum(count(*)) OVER () AS everyone
      FROM {SEGMENTED_CUSTOMERS} GROUP BY highest_education)
"""

STATES_BY_CUSTOMERS = """
SELECT lower(trim(state_name, ' ')) AS state_name, count(*) AS customer_count
FROM customer_info LEFT JOIN address USING (address_id) GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""

LARGEST_POLICYHOLDERS = (
    f"{_CASES_PER_CUSTOMER} ORDER BY case_count DESC, customer_id LIMIT 1000"
)
