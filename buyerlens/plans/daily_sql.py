"""DuckDB reference queries for the ``daily`` jobs."""

from buyerlens.plans.ingest_sql import LOADED_TABLES_CTES
from buyerlens.plans.insights_sql import LINKS_WITH_TAG_NAMES, WIN_BACK_LIST
from buyerlens.plans.profiles_sql import FIXED_MARKS
from buyerlens.plans.segmentation_sql import CUSTOMER_SEGMENTS
from buyerlens.plans.tagging_sql import LOADED_TAGS_CTES

_LOADED_SHOP_CTES = """
shop_customers AS (FROM loaded_customers), shop_orders AS (FROM loaded_orders),
order_items AS (FROM loaded_lines)
"""

SHOP_DAILY_RUN = f"""
WITH {LOADED_TABLES_CTES}, given_customers AS MATERIALIZED (FROM shop_customers)
FROM (
    WITH {_LOADED_SHOP_CTES}, {LOADED_TAGS_CTES}
    FROM (
        WITH shop_tags AS (FROM loaded_tags), customer_tags AS (FROM loaded_links)
        SELECT customer_id, c.country,
               customer_id NOT IN (SELECT customer_id FROM given_customers) AS is_new,
               s.recency, frequency, s.monetary, rfm_score, s.segment,
               coalesce(names, []) AS tag_names, priority AS win_back_priority
        FROM shop_customers c LEFT JOIN ({CUSTOMER_SEGMENTS}) s USING (customer_id)
        LEFT JOIN ({WIN_BACK_LIST}) USING (customer_id)
        LEFT JOIN (
            SELECT customer_id, list(tag_name ORDER BY tag_name) AS names
            FROM ({LINKS_WITH_TAG_NAMES}) GROUP BY ALL
        ) USING (customer_id)
    )
)
"""

SQL_CATALOG_PUBLISH = f"""
WITH {LOADED_TABLES_CTES}
FROM (WITH {_LOADED_SHOP_CTES} SELECT * EXCLUDE (r_score, f_score, m_score) FROM ({FIXED_MARKS}))
"""
