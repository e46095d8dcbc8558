"""Subqueries shared by the DuckDB reference queries."""

CLAIMS = "(SELECT DISTINCT * FROM claim_history)"
PAYMENTS = "(SELECT DISTINCT * FROM payment)"
POSSESSIONS = "(SELECT DISTINCT * FROM internal_possession)"
COVERAGES = """(
    SELECT code_id AS coverage_id, code_name AS coverage_name
    FROM code_list WHERE list_name = 'coverage'
)"""
CHANNELS = """(
    SELECT code_id AS customer_source_id, rtrim(code_name, ' ') AS source_name
    FROM code_list WHERE list_name = 'source'
)"""
LISTED_SYSTEMS = (
    "(SELECT house_id, unnest(security_systems) AS system_type FROM house_info)"
)
SECURITY_SYSTEMS = f"(SELECT * FROM {LISTED_SYSTEMS} WHERE system_type IS NOT NULL)"

AGE = "trunc(date_diff('day', birth_date, DATE '2025-01-01') * 24 / 8766)::INT"
IN_FORCE = "(start_date <= DATE '2025-01-01' AND end_date >= DATE '2025-01-01')"

EMAILS = """(
    SELECT entity_id AS customer_id,
           count(*) > 1 AS email_conflict,
           CASE WHEN count(*) = 1 THEN coalesce(substr(max(email_address), 1, 40), '') END AS email
    FROM (SELECT DISTINCT * FROM email_directory)
    GROUP BY entity_id
)"""
EMAIL_ADDRESS = "CASE WHEN email_conflict IS NULL THEN '' ELSE email END"

PAID_CLAIMS = f"""(
    SELECT c.*,
           (SELECT coalesce(sum(amount_paid), 0) FROM {PAYMENTS} p WHERE p.claim_id = c.claim_id)
               AS total_paid
    FROM {CLAIMS} c
)"""

HOUSES = f"""(
    SELECT h.*, a.city, a.state_name, rtrim(a.zipcode, ' ') AS zipcode, e.* EXCLUDE (zipcode),
           (SELECT count(*) FROM {CLAIMS} c WHERE c.house_id = h.house_id) AS claim_count,
           (SELECT count(DISTINCT rtrim(system_type, ' ')) FROM {SECURITY_SYSTEMS} s
            WHERE s.house_id = h.house_id)::INT AS security_count,
           (SELECT coalesce(sum(item_value), 0) FROM {POSSESSIONS} p
            WHERE p.house_id = h.house_id)::DECIMAL(19,4) AS possession_value
    FROM house_info h
    LEFT JOIN address a ON a.address_id = h.address_id
    LEFT JOIN community_environment e ON e.zipcode = rtrim(a.zipcode, ' ')
)"""

PRICED_HOUSES = f"""(
    SELECT *,
           coalesce(crime_rate::BIGINT, 0) + 2 * coalesce(fire_rate::BIGINT, 0)
               + coalesce(earthquake_rate, 0) + coalesce(flood_freq, 0)
               + 5 * coalesce(condition_level::BIGINT, 0) - 5 * security_count
               + if(fire_station_distance > 10 AND NOT isnan(fire_station_distance), 10, 0)
               + if(river_distance < 2, 10, 0) AS site_points,
           greatest(0, site_points + 10 * claim_count) AS risk_points,
           (replacement_cost + possession_value)::DECIMAL(19,4) AS insured_value,
           try_cast(round(insured_value * 0.00003 * (100 + risk_points), 2) AS DECIMAL(19,2)) AS premium
    FROM {HOUSES}
)"""

CASE_EXPERIENCE = f"""(
    SELECT case_id, house_id, start_date,
           least(end_date, DATE '2024-12-31') - start_date + 1 AS exposure_days,
           (SELECT count(*) FROM {CLAIMS} c
            WHERE c.house_id = k.house_id AND claim_date <= DATE '2024-12-31'
              AND claim_date BETWEEN start_date AND end_date) AS claims
    FROM case_portal k
    WHERE start_date <= end_date AND start_date <= DATE '2024-12-31'
)"""

HOLDINGS = f"""(
    SELECT DISTINCT customer_id, coverage_id
    FROM case_portal JOIN case_coverage USING (case_id) JOIN {COVERAGES} USING (coverage_id)
)"""

SEGMENTED_CUSTOMERS = f"""(
    SELECT customer_id,
           lower(trim(city, ' ')) AS city,
           (floor({AGE} / 10) * 10)::INT AS age_band,
           lower(trim(sex, ' ')) AS sex,
           lower(trim(highest_education, ' ')) AS highest_education,
           (floor(credit_score / 50) * 50)::INT AS credit_band
    FROM customer_info LEFT JOIN address USING (address_id)
)"""
