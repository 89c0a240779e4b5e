"""DuckDB reference queries for the ``dashboard`` jobs."""

from buyerlens.plans.segmentation_sql import CUSTOMER_SEGMENTS

# Each segment's chart color and marketing action.
SEGMENT_STYLES = """
SELECT * FROM (VALUES
    ('Champions', '#2E7D32', 'Récompenser'),
    ('Loyal Customers', '#558B2F', 'Fidéliser'),
    ('Potential Loyalists', '#9CCC65', 'Convertir'),
    ('At Risk', '#FB8C00', 'Reconquérir'),
    ('Cant Lose Them', '#E53935', NULL),
    ('Hibernating', '#757575', NULL),
    ('Others', '#BDBDBD', 'Ignorer')
) styles(segment, color, action)
"""


def _build_kpis_sql(choices_sql: str) -> str:
    return f"""
SELECT choice, count(customer_id) AS num_customers, avg(recency) AS avg_recency,
       avg(monetary) AS avg_revenue, sum(monetary)::DECIMAL(28,8) AS revenue
FROM ({choices_sql}) LEFT JOIN ({CUSTOMER_SEGMENTS}) ON choice IN ('all', segment) GROUP BY choice
"""


DASHBOARD_REFRESH = _build_kpis_sql(
    f"SELECT 'all' AS choice UNION ALL SELECT segment FROM ({SEGMENT_STYLES})"
)

SEGMENT_KPIS = f"""
SELECT * EXCLUDE (revenue),
       (round_even(avg_recency * 10, 0)::BIGINT * 0.1) || 'd' AS recency_label,
       '€' || round_even(avg_revenue, 0)::HUGEINT AS revenue_label
FROM ({_build_kpis_sql("SELECT unnest(['all', 'Champions', 'champions']) AS choice")})
"""

SEGMENT_MEMBERS = f"SELECT * FROM ({CUSTOMER_SEGMENTS}) WHERE segment = 'At Risk'"

SEGMENT_DISTRIBUTION = f"""
SELECT segment, count(*) AS customers, 100 * customers / sum(customers) OVER () AS pct
FROM ({CUSTOMER_SEGMENTS}) GROUP BY segment ORDER BY customers DESC, segment
"""

SEGMENT_REVENUE = f"""
SELECT segment, sum(monetary)::DECIMAL(28,8) AS revenue,
       100 * revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS pct
FROM ({CUSTOMER_SEGMENTS}) GROUP BY segment ORDER BY revenue DESC, segment
"""

SEGMENT_ACTIONS = f"""
SELECT segment, customers, pct, action
FROM ({SEGMENT_DISTRIBUTION}) JOIN ({SEGMENT_STYLES}) USING (segment)
"""

CUSTOMER_SCATTER = f"""
SELECT customer_id, recency, monetary, 3 * frequency AS marker_size, segment, color
FROM ({CUSTOMER_SEGMENTS}) JOIN ({SEGMENT_STYLES}) USING (segment)
"""
