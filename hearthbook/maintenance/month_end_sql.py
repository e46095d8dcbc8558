"""DuckDB reference queries that the tests use to verify the customer statement jobs."""

from hearthbook.maintenance.load_sql import LOADED_TABLES
from hearthbook.operators.feed_sql import foreign_key_violation_sql, parsed_entries
from hearthbook.plans.measures_sql import CLAIMS, EMAIL_ADDRESS, EMAILS, PAYMENTS
from hearthbook.schema import PAYMENT

_LOADED_COVERAGES = (
    "(SELECT code_id AS coverage_id FROM loaded_code_list WHERE list_name = 'coverage')"
)


def _build_statements_sql(customers: str, claims: str, payments: str) -> str:
    return f"""
    SELECT u.customer_id, {EMAIL_ADDRESS} AS email_address, count(DISTINCT c.claim_id) AS claim_count,
           count(is_new) AS payment_count, coalesce(sum(amount_paid), 0) AS total_paid,
           count(*) FILTER (is_new) AS new_payment_count, coalesce(sum(amount_paid) FILTER (is_new), 0) AS new_paid
    FROM {customers} u
    LEFT JOIN {EMAILS} e ON e.customer_id = u.customer_id
    LEFT JOIN {claims} c ON c.customer_id = u.customer_id
    LEFT JOIN ({payments}) p ON p.claim_id = c.claim_id
    GROUP BY 1, 2
    """


CUSTOMER_STATEMENTS = _build_statements_sql(
    "customer_info", CLAIMS, f"SELECT *, false AS is_new FROM {PAYMENTS}"
)

PAYOUT_STATEMENTS = LOADED_TABLES + _build_statements_sql(
    "loaded_customer_info",
    "loaded_claim_history",
    f"""
    SELECT claim_id, amount_paid, false AS is_new FROM loaded_payment
    UNION ALL
    SELECT claim_id, amount_paid, true
    FROM (SELECT *, form_fault IS NOT NULL OR amount_paid = 0 OR {foreign_key_violation_sql("claim_id", "loaded_claim_history")}
                    OR {foreign_key_violation_sql("coverage_id", _LOADED_COVERAGES)} AS bad
          FROM {parsed_entries(PAYMENT, "insert")})
    QUALIFY count(*) FILTER (bad) OVER (PARTITION BY batch_id) = 0
    """,
)
