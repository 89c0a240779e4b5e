"""DuckDB SQL equivalents of the ``tagging`` plans."""

from buyerlens.plans.dashboard_sql import SEGMENT_STYLES
from buyerlens.plans.insights_sql import MID_YEAR_SEGMENTS, LINKS_WITH_TAG_NAMES
from buyerlens.plans.profiles_sql import CUSTOMER_PROFILE
from buyerlens.plans.segmentation_sql import CUSTOMER_SEGMENTS

TAG_DICTIONARY_LOAD = """
WITH candidates AS (
    SELECT 0 AS batch, unnest(range(5)) AS turn,
           unnest(['VIP', 'Premium', 'Régulier', 'Nouveau', 'Inactif']) AS tag_name
    UNION ALL
    SELECT 1, request_id, tag_name FROM tag_name_requests
), accepted AS (
    SELECT * FROM candidates ANTI JOIN shop_tags USING (tag_name) WHERE length(tag_name) <= 100
    QUALIFY row_number() OVER (PARTITION BY tag_name ORDER BY batch, turn) = 1
)
SELECT tag_id, tag_name, false AS is_new FROM shop_tags
UNION ALL
SELECT (SELECT coalesce(max(tag_id), 0) FROM shop_tags) + row_number() OVER (ORDER BY batch, turn),
       tag_name, true
FROM accepted
"""

VALID_LINK_REQUESTS = """
SELECT DISTINCT * FROM tag_link_requests
SEMI JOIN shop_customers USING (customer_id) SEMI JOIN shop_tags USING (tag_id)
ANTI JOIN customer_tags USING (customer_id, tag_id)
"""

CUSTOMER_TAGS_LOAD = f"""
SELECT customer_id, tag_id, min(request_id) AS request_id FROM ({VALID_LINK_REQUESTS}) GROUP BY ALL
UNION ALL
SELECT DISTINCT customer_id, tag_id, NULL FROM customer_tags
"""

LOADED_TAGS_CTES = f"""
loaded_tags AS MATERIALIZED (SELECT tag_id, tag_name FROM ({TAG_DICTIONARY_LOAD})),
loaded_links AS MATERIALIZED (
    WITH shop_tags AS (FROM loaded_tags) SELECT customer_id, tag_id FROM ({CUSTOMER_TAGS_LOAD})
)
"""

SEGMENT_TAG_SYNC = f"""
WITH given AS ({LINKS_WITH_TAG_NAMES})
SELECT customer_id, tag_name, 0 AS added_by FROM given
WHERE tag_name NOT IN (SELECT segment FROM ({SEGMENT_STYLES}))
UNION ALL
SELECT today.customer_id, today.segment,
       CASE WHEN earlier.segment IS DISTINCT FROM today.segment THEN 2
            WHEN given.tag_name IS NULL THEN 1 ELSE 0 END
FROM ({CUSTOMER_SEGMENTS}) today LEFT JOIN ({MID_YEAR_SEGMENTS}) earlier USING (customer_id)
LEFT JOIN given ON given.customer_id = today.customer_id AND given.tag_name = today.segment
"""

TAG_AUDIENCE = f"""
SELECT customer_id, country, recency_days, monetary_value
FROM ({CUSTOMER_PROFILE}) JOIN (
    SELECT customer_id, list(tag_name) AS held FROM ({LINKS_WITH_TAG_NAMES}) GROUP BY customer_id
) USING (customer_id)
WHERE 'Newsletter' IN held AND list_has_any(held, ['Gift buyer', 'Collector'])
  AND 'Do not contact' NOT IN held
"""

TAG_OVERLAP = f"""
WITH links AS (SELECT *, count(*) OVER (PARTITION BY tag_id) AS holders FROM ({LINKS_WITH_TAG_NAMES}))
SELECT a.tag_name AS tag_a, b.tag_name AS tag_b, a.holders AS customers_a, b.holders AS customers_b,
       count(*) AS customers_both, count(*) / (a.holders + b.holders - count(*)) AS jaccard
FROM links a JOIN links b ON a.customer_id = b.customer_id AND a.tag_id < b.tag_id
GROUP BY a.tag_name, b.tag_name, a.holders, b.holders
"""
