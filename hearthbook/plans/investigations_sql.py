"""DuckDB reference queries used in tests to verify the identity, claim network and duplicate address jobs."""

from hearthbook.plans.measures_sql import HOUSES, PAID_CLAIMS

_REACHABILITY_CTE = """
reached AS (
    SELECT a, b FROM links
    UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE people AS (
    SELECT customer_id, birth_date, regexp_replace(ssn, '[^0-9]', '', 'g') AS ssn,
           regexp_replace(phone, '[^0-9]', '', 'g') AS phone
    FROM customer_info
),
links AS (
    SELECT customer_id AS a, customer_id AS b FROM people
    UNION SELECT x.customer_id, y.customer_id FROM people x JOIN people y USING (ssn)
          WHERE trim(ssn, '0') <> ''
    UNION SELECT x.customer_id, y.customer_id FROM people x JOIN people y USING (phone, birth_date)
          WHERE trim(phone, '0') <> ''
),
{_REACHABILITY_CTE}
SELECT a AS customer_id, min(b) AS person_id, count(*) AS group_size FROM reached GROUP BY a
"""

CLAIM_NETWORKS = f"""
WITH RECURSIVE claims AS (SELECT * FROM {PAID_CLAIMS} WHERE customer_id IS NOT NULL AND house_id IS NOT NULL),
links AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM claims x JOIN claims y USING (house_id)),
{_REACHABILITY_CTE}
SELECT network_id, count(DISTINCT customer_id) AS customer_count, count(DISTINCT house_id) AS house_count,
       count(*) AS claim_count, sum(claims.total_paid) AS total_paid
FROM claims JOIN (SELECT a AS customer_id, min(b) AS network_id FROM reached GROUP BY a) USING (customer_id)
GROUP BY network_id HAVING customer_count > 1
"""

# DuckDB computes edit distance on bytes, so each pair's characters are first mapped to single bytes.
SIMILAR_ADDRESSES = """
WITH lines AS (
    SELECT address_id, rtrim(zipcode, ' ') AS zip,
           regexp_replace(lower(trim(address_line1, ' ')), ' +', ' ', 'g') AS street,
           regexp_replace(lower(trim(coalesce(address_line2, ''), ' ')), ' +', ' ', 'g') AS unit,
           nullif(regexp_extract(street, '^[0-9]+'), '') AS house_number
    FROM address
),
pairs AS (
    SELECT a.address_id, b.address_id AS other_address_id,
           array_to_string(list_distinct(regexp_extract_all(a.street || b.street, '(?s).')), '') AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
           a.street, b.street AS other_street
    FROM lines a JOIN lines b USING (zip, house_number, unit)
    WHERE a.address_id < b.address_id
)
SELECT address_id, other_address_id,
       levenshtein(translate(street, letters, bytes), translate(other_street, letters, bytes))::INT
           AS edit_distance
FROM pairs WHERE edit_distance <= 2
"""

POOLED_CLAIM_HISTORY = f"""
WITH RECURSIVE retyped AS ({SIMILAR_ADDRESSES}),
links AS (
    SELECT address_id AS a, other_address_id AS b FROM retyped
    UNION SELECT other_address_id, address_id FROM retyped
),
{_REACHABILITY_CTE}
SELECT house_id, claim_count, site_id, count(*) OVER site AS site_houses,
       (sum(claim_count) OVER site)::BIGINT AS site_claims
FROM (SELECT *, coalesce((SELECT min(b) FROM reached WHERE a = address_id), address_id) AS site_id
      FROM {HOUSES} WHERE address_id IS NOT NULL)
WINDOW site AS (PARTITION BY site_id)
QUALIFY claim_count <= 5 AND site_claims > 5
"""
