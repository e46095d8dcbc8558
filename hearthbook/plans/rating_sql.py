"""DuckDB reference queries used to test the risk scores and premium quotes."""

from hearthbook.plans.measures_sql import PRICED_HOUSES

HOUSE_RISK_SCORE = f"""
SELECT house_id, claim_count, security_count, risk_points,
       CASE WHEN risk_points < 60 THEN 'low' WHEN risk_points < 100 THEN 'medium' ELSE 'high' END
           AS risk_band
FROM {PRICED_HOUSES}
"""

INITIAL_PREMIUM_QUOTE = f"""
SELECT house_id, insured_value, premium,
       CASE WHEN crime_rate >= 65 THEN 'high_crime' WHEN claim_count > 5 THEN 'claim_history' END
           AS refusal
FROM {PRICED_HOUSES}
"""
