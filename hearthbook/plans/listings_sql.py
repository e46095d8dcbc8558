"""DuckDB reference queries used to test the listing jobs."""

from hearthbook.operators.feed_sql import parsed_entries
from hearthbook.plans.measures_sql import (
    AGE,
    CHANNELS,
    CLAIMS,
    COVERAGES,
    EMAIL_ADDRESS,
    EMAILS,
    HOUSES,
    PAYMENTS,
    POSSESSIONS,
    SECURITY_SYSTEMS,
)
from hearthbook.schema import HOUSE

STORED_ROWS = "SELECT * FROM payment"

INSTALLED_SYSTEMS = f"SELECT * FROM {SECURITY_SYSTEMS}"

DIRECTORY_ROWS = "SELECT * FROM email_directory"

TRUNCATED_EMAILS = """
SELECT entity_id, substr(email_address, 1, 40) AS shown_address, length(email_address) > 40 AS was_cut
FROM email_directory
"""

CONTACT_LIST = """
SELECT customer_id AS customer_number, concat_ws(' ', first_name, middle_name, last_name) AS full_name,
       phone AS telephone
FROM customer_info
"""

CUSTOMER_EMAILS = f"""
SELECT customer_id, {EMAIL_ADDRESS} AS email_address FROM customer_info LEFT JOIN {EMAILS} USING (customer_id)
"""

CUSTOMER_AGES = f"SELECT customer_id, birth_date, {AGE} AS age FROM customer_info"

CREDIT_SCORE_AGES = """
SELECT customer_id, TIMESTAMP '2025-01-01' AS as_of, (DATE '2025-01-01' - credit_date)::INT AS days_old
FROM customer_info
"""

CUSTOMER_CHANNELS = f"""
SELECT customer_id, customer_source_id, source_name
FROM customer_info JOIN {CHANNELS} USING (customer_source_id)
"""

MAILING_ADDRESSES = (
    "SELECT address_id, coalesce(COLUMNS(* EXCLUDE (address_id)), '') FROM address"
)

ADDRESS_CRIME_RATES = """
SELECT address_id, rtrim(a.zipcode, ' ') AS zipcode, crime_rate
FROM address a LEFT JOIN community_environment e ON e.zipcode = rtrim(a.zipcode, ' ')
"""

ADDRESS_SAFETY = f"""
SELECT address_id, crime_rate < 65 AS below_limit, below_limit IS NOT FALSE AS admissible
FROM ({ADDRESS_CRIME_RATES})
"""

RENOVATION_STATUS = "SELECT house_id, coalesce(renovated_year::VARCHAR, 'never') AS renovated FROM house_info"

VALUED_HOUSES = f"""
SELECT h.* EXCLUDE (security_systems), possession_value AS internal_possession_value
FROM house_info h JOIN {HOUSES} USING (house_id)
"""

VALUABLES = f"SELECT house_id, item_name, coalesce(item_value, 0) AS item_value FROM {POSSESSIONS}"

CASE_PARTIES = f"""
SELECT case_id, email_address, age, possession_value AS internal_possession_value
FROM case_portal
LEFT JOIN ({CUSTOMER_EMAILS}) USING (customer_id)
LEFT JOIN ({CUSTOMER_AGES}) USING (customer_id)
LEFT JOIN {HOUSES} USING (house_id)
"""

TERM_LENGTHS = """
SELECT case_id, (end_date - start_date + 1)::INT AS term_days, trunc(term_days / 7)::INT AS term_weeks
FROM case_portal
"""

REPORTING_DELAYS = f"SELECT claim_id, date_diff('hour', claim_date, recorded_at) AS delay_hours FROM {CLAIMS}"

PAYMENTS_WITH_STATUS = f"SELECT * FROM {PAYMENTS} WHERE payment_status = 'Pending'"

PAYMENT_ADVICES = (
    f"SELECT payment_id, round(amount_paid, 2)::VARCHAR AS amount_text FROM {PAYMENTS}"
)

PAYMENT_COVERAGES = f"""
SELECT payment_id, coverage_id,
       (SELECT coverage_name FROM {COVERAGES} c WHERE c.coverage_id = p.coverage_id) AS coverage_name
FROM {PAYMENTS} p
"""

ZERO_PAYMENTS_BEING_UPDATED = f"""
SELECT * FROM {PAYMENTS} p
WHERE amount_paid = 0
  AND EXISTS (SELECT 1 FROM entry_feed e
              WHERE e.payment_id = p.payment_id AND target_table = 'payment' AND change_kind = 'update')
"""

PROPOSED_HOUSES = f"""
SELECT entry_id, {", ".join(HOUSE.fields)} FROM {parsed_entries(HOUSE, "insert")} WHERE form_fault IS NULL
"""
