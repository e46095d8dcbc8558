"""DuckDB reference queries used to test the underwriting reports."""

from hearthbook.plans.measures_sql import (
    CASE_EXPERIENCE,
    CLAIMS,
    HOUSES,
    IN_FORCE,
    PAID_CLAIMS,
    PRICED_HOUSES,
    SECURITY_SYSTEMS,
)

OVERLAPPING_TERMS = """
WITH terms AS (SELECT * FROM case_portal WHERE start_date <= end_date),
shared AS (
    SELECT a.case_id, a.house_id, b.case_id AS other,
           unnest(generate_series(greatest(a.start_date, b.start_date) - DATE '1970-01-01',
                                  least(a.end_date, b.end_date) - DATE '1970-01-01')) AS day
    FROM terms a JOIN terms b ON a.house_id = b.house_id AND a.case_id <> b.case_id
)
SELECT case_id, house_id, count(DISTINCT other) AS overlap_count, count(DISTINCT day)::INT AS shared_days
FROM shared GROUP BY ALL
"""

COVER_GAPS = f"""
WITH terms AS (SELECT * FROM case_portal WHERE start_date <= end_date),
gaps AS (
    SELECT a.house_id, a.end_date + 1 AS gap_start, min(b.start_date) - 1 AS gap_end
    FROM terms a JOIN terms b ON a.house_id = b.house_id AND b.end_date > a.end_date
    GROUP BY ALL HAVING gap_end >= gap_start
)
SELECT *, (gap_end - gap_start + 1)::INT AS gap_days,
       (SELECT count(*) FROM {CLAIMS} c
        WHERE c.house_id = g.house_id AND claim_date BETWEEN gap_start AND gap_end) AS claim_count
FROM gaps g
"""

UNDERINSURED_CASES = f"""
SELECT case_id, customer_id, house_id, coverage_limit, insured_value,
       (insured_value - coverage_limit)::DECIMAL(19,4) AS shortfall
FROM case_portal JOIN {PRICED_HOUSES} USING (house_id)
WHERE {IN_FORCE} AND coverage_limit < insured_value
"""

CLAIM_FREQUENCY_BY_FACTOR = f"""
WITH houses AS {HOUSES},
levels AS (
    SELECT house_id, 'condition_level' AS factor, condition_level::VARCHAR AS factor_level FROM houses
    UNION SELECT house_id, 'construction_type', rtrim(construction_type, ' ') FROM houses
    UNION SELECT house_id, 'fire_rate', fire_rate::VARCHAR FROM houses
    UNION SELECT house_id, 'flood_freq', flood_freq::VARCHAR FROM houses
    UNION SELECT house_id, 'earthquake_rate', earthquake_rate::VARCHAR FROM houses
    UNION SELECT house_id, 'security_system', rtrim(system_type, ' ')
          FROM houses LEFT JOIN {SECURITY_SYSTEMS} USING (house_id)
)
SELECT factor, factor_level, count(*) AS case_count, sum(k.exposure_days)::BIGINT AS exposure_days,
       sum(claims)::BIGINT AS claim_count, 365.25 * sum(claims) / sum(k.exposure_days) AS claims_per_year
FROM {CASE_EXPERIENCE} k JOIN levels USING (house_id)
GROUP BY factor, factor_level
"""

RULE_THRESHOLD_WHAT_IF = f"""
WITH houses AS (
    SELECT *, (SELECT sum(total_paid) FROM {PAID_CLAIMS} c WHERE c.house_id = h.house_id) AS paid
    FROM {HOUSES} h
),
limits AS (SELECT *, unnest([3, 4, 5, 6, 7]) AS claim_limit FROM unnest([55, 60, 65, 70, 75]) t(crime_limit))
SELECT crime_limit, claim_limit, count(house_id) AS houses_refused,
       count(house_id) / nullif((SELECT count(*) FROM house_info), 0) AS refused_share,
       coalesce(sum(paid), 0) AS payout_refused
FROM limits LEFT JOIN houses ON crime_rate >= crime_limit OR claim_count > claim_limit
GROUP BY crime_limit, claim_limit
"""

COMPARABLE_HOUSES = f"""
WITH houses AS {HOUSES},
pairs AS (
    SELECT a.house_id, b.house_id AS neighbour_id, b.replacement_cost AS neighbour_cost,
           sqrt(pow((a.house_area::BIGINT - b.house_area) / 500, 2)
                + pow((a.build_year::BIGINT - b.build_year) / 20, 2)
                + pow(a.floors::BIGINT - b.floors, 2)
                + pow(a.condition_level::BIGINT - b.condition_level, 2)) AS distance
    FROM houses a JOIN houses b ON a.zipcode = b.zipcode AND a.house_id <> b.house_id
)
SELECT house_id, row_number() OVER (PARTITION BY house_id ORDER BY distance, neighbour_id)::INT
           AS neighbour_rank,
       neighbour_id, neighbour_cost, distance
FROM pairs WHERE distance IS NOT NULL QUALIFY neighbour_rank <= 5
"""
