"""DuckDB reference SQL for the update jobs, used by the tests to compute expected results."""

from hearthbook.operators.feed_sql import (
    HIGH_CRIME,
    foreign_key_violation_sql,
    parsed_entries,
)
from hearthbook.plans.measures_sql import PRICED_HOUSES
from hearthbook.schema import ADDRESS, CASE, COMMUNITY, CUSTOMER, HOUSE, PAYMENT, Table


def _merged(
    table: Table, violation_condition: str = "false", feed: str = "entry_feed"
) -> str:
    def build_column_sql(column: str) -> str:
        if column not in table.fields:
            return f"t.{column}"
        is_updated = f"list_contains(names, '{column}')"
        latest_value = (
            f"last(u.{column} ORDER BY entered_at, entry_id) FILTER ({is_updated})"
        )
        return f"if(bool_or({is_updated}), {latest_value}, t.{column}) AS {column}"

    join_key = table.id_column
    return f"""
    WITH entries AS (SELECT * FROM {parsed_entries(table, "update", feed=feed)} SEMI JOIN {table.name} USING ({join_key})),
    voided AS (SELECT batch_id FROM entries WHERE form_fault IS NOT NULL OR {violation_condition})
    SELECT {", ".join(map(build_column_sql, table.columns))}, count(entry_id) AS updates_applied
    FROM (SELECT DISTINCT * FROM {table.name}) t
    LEFT JOIN (SELECT * FROM entries ANTI JOIN voided USING (batch_id)) u ON u.{join_key} = t.{join_key}
    GROUP BY {", ".join(f"t.{column}" for column in table.columns)}
    """


PAYMENT_UPDATE = _merged(PAYMENT, "amount_paid = 0")

ADDRESS_UPDATE = _merged(
    ADDRESS,
    f"{foreign_key_violation_sql('zipcode', 'community_environment')} OR {HIGH_CRIME}",
)

CUSTOMER_UPDATE = _merged(CUSTOMER)

CASE_ENDORSEMENT = f"""
SELECT * EXCLUDE (days, owed),
       (sign(owed) * ((abs(owed) + 50 * days) // (100 * days)))::DECIMAL(35,0) * 0.01 AS premium_change
FROM (
    SELECT m.*,
           if(k.start_date <= k.end_date AND m.start_date <= m.end_date, k.end_date - k.start_date + 1, NULL) AS days,
           (charged_premium::DECIMAL(30,4) * 10000)::HUGEINT * (m.end_date - m.start_date + 1 - days) AS owed
    FROM ({_merged(CASE, feed="followup_feed")}) m
    JOIN case_portal k ON k.case_id = m.case_id
    LEFT JOIN (SELECT DISTINCT * FROM case_premium) p ON p.case_id = m.case_id
)
"""

HOUSE_REASSESSMENT = f"""
WITH merged AS ({_merged(HOUSE, feed="followup_feed")})
SELECT house_id, {", ".join(HOUSE.fields)}, updates_applied, premium_before, premium AS premium_after
FROM {PRICED_HOUSES.replace("FROM house_info h", "FROM merged h")}
JOIN (SELECT house_id, premium AS premium_before FROM {PRICED_HOUSES}) USING (house_id)
"""

COMMUNITY_RATE_UPSERT = f"""
WITH fresh AS (
    SELECT {", ".join(COMMUNITY.columns)} FROM {parsed_entries(COMMUNITY, "upsert")}
    WHERE form_fault IS NULL AND zipcode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zipcode ORDER BY entered_at DESC, entry_id DESC) = 1
)
SELECT f.*, if(s.zipcode IS NULL, 'inserted', 'replaced') AS outcome,
       if(f.crime_rate >= 65 AND coalesce(s.crime_rate, 0) < 65,
          (SELECT count(*) FROM address a WHERE rtrim(a.zipcode, ' ') = f.zipcode), 0) AS newly_barred
FROM fresh f LEFT JOIN community_environment s ON s.zipcode = f.zipcode
UNION ALL
SELECT *, 'kept', 0 FROM community_environment ANTI JOIN fresh USING (zipcode)
"""
