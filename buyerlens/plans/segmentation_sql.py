"""DuckDB SQL equivalents of the ``segmentation`` plans."""

from buyerlens.plans.currency_sql import LATEST_RATE

ORDER_LINES = """
SELECT invoice_no, customer_id, invoice_date, quantity, unit_price, line_total
FROM order_items JOIN shop_orders USING (invoice_no) JOIN shop_customers USING (customer_id)
"""

CLEAN_LINES = f"""{ORDER_LINES}
WHERE invoice_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
  AND line_total IS NOT NULL
"""

SEGMENT_LABEL = """
CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
     WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
     WHEN r_score >= 4 AND f_score >= 2 THEN 'Potential Loyalists'
     WHEN r_score >= 3 AND f_score >= 2 THEN 'At Risk'
     WHEN f_score >= 4 THEN 'Cant Lose Them'
     WHEN f_score >= 2 THEN 'Hibernating'
     ELSE 'Others' END
"""


def build_metrics_sql(line_predicate: str) -> str:
    """Build a query for each buyer's RFM metrics over clean lines matching ``line_predicate``."""
    return f"""
SELECT customer_id, max(invoice_date) AS last_purchase,
       ((epoch_us(max(max(invoice_date)) OVER ()) - epoch_us(max(invoice_date)))
           // 86400000000)::INT AS recency,
       count(*) AS frequency, count(DISTINCT invoice_no) AS num_orders,
       sum(line_total)::DECIMAL(28,2) AS spend,
       (sum(line_total) * ({LATEST_RATE}))::DECIMAL(28,8) AS monetary
FROM ({CLEAN_LINES}) WHERE {line_predicate} GROUP BY customer_id
"""


def build_scaled_edges_sql(source_table: str) -> str:
    """Build a query for the quintile edges of a table with ``series`` and ``value`` columns.

    The query returns ``series, step, edge5``, where ``edge5`` is the edge multiplied by five.
    """
    return f"""
SELECT series, step,
       (5 - t) * sorted[j + 1] + CASE WHEN t = 0 THEN 0 ELSE t * sorted[j + 2] END AS edge5
FROM (
    SELECT *, step * (len(sorted) - 1) // 5 AS j, (step * (len(sorted) - 1) % 5)::TINYINT AS t
    FROM (
        SELECT series, list(value ORDER BY value) AS sorted, unnest(range(6))::INT AS step
        FROM {source_table} GROUP BY series
    )
)
"""


def build_bins_sql(source_table: str) -> str:
    """Build a query that adds a quintile ``bin`` for each row's ``value`` within its ``series``."""
    return f"""
SELECT v.*, greatest(len([edge5 FOR edge5 IN edges IF edge5 < 5 * v.value]) - 1, 0)::INT AS bin
FROM {source_table} v JOIN (
    SELECT series, list(DISTINCT edge5) AS edges FROM ({build_scaled_edges_sql(source_table)}) GROUP BY series
) e ON v.series = e.series
"""


def build_scores_sql(
    metrics_sql: str, peers: str = "0", money: str = "monetary", top: int = 6
) -> str:
    """Build a query that adds RFM scores and a segment to the metrics, partitioned by ``peers``."""
    return f"""
WITH metrics AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY {peers}) AS peer_group,
           row_number() OVER (PARTITION BY {peers} ORDER BY frequency, customer_id) AS place
    FROM ({metrics_sql})
), measured AS MATERIALIZED (
    SELECT customer_id, peer_group, measure, measure || peer_group AS series, value
    FROM (
        SELECT customer_id, peer_group, unnest(['r', 'f', 'm']) AS measure,
               unnest([recency, place, {money}]::DECIMAL(30,8)[]) AS value
        FROM metrics
    )
), marks AS (
    SELECT customer_id, peer_group, {top} - max(bin) FILTER (measure = 'r') AS r_score,
           1 + max(bin) FILTER (measure = 'f') AS f_score,
           1 + max(bin) FILTER (measure = 'm') AS m_score
    FROM ({build_bins_sql("measured")}) GROUP BY customer_id, peer_group
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_score, {SEGMENT_LABEL} AS segment
FROM metrics JOIN marks USING (customer_id, peer_group)
"""


def build_segments_sql(metrics_sql: str, top: int = 6) -> str:
    """Build a query that scores the metrics and selects the nine published columns."""
    return f"""
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, segment
FROM ({build_scores_sql(metrics_sql, top=top)})
"""


def build_storage_cast_sql(segments_sql: str) -> str:
    """Build a query that casts the published columns to the scores table's types."""
    return f"""
SELECT * REPLACE (customer_id::VARCHAR AS customer_id, monetary::DECIMAL(18,2) AS monetary)
FROM ({segments_sql})
"""


RFM_METRICS = build_metrics_sql("true")

CUSTOMER_SEGMENTS = build_segments_sql(RFM_METRICS)

CUSTOMER_SEGMENTS_DOCUMENTED = build_segments_sql(
    f"SELECT * REPLACE (num_orders AS frequency) FROM ({RFM_METRICS})", top=5
)

FREQUENCY_RANK = f"""
SELECT customer_id, frequency, rank,
       CASE WHEN rank = 1 THEN 1 ELSE ceil(5 * (rank - 1) / (n - 1)) END::INT AS f_score
FROM (
    SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS rank, count(*) OVER () AS n
    FROM ({RFM_METRICS})
)
"""

QUINTILE_EDGES = f"""
WITH measured AS (
    SELECT unnest(['recency', 'frequency', 'spend']) AS series,
           unnest([recency, frequency, spend]::DECIMAL(28,2)[]) AS value
    FROM ({RFM_METRICS})
)
SELECT series AS metric, step, (edge5 * 0.2)::DECIMAL(28,3) AS edge
FROM ({build_scaled_edges_sql("measured")})
"""

LINE_QUANTILE_BINS = f"""
WITH measured AS (
    SELECT * FROM (
        SELECT unnest(['quantity', 'unit_price', 'line_total']) AS series,
               unnest([quantity, unit_price, line_total]::DECIMAL(28,2)[]) AS value
        FROM order_items
    ) WHERE value IS NOT NULL
)
SELECT series AS column_name, bin, count(*) AS num_lines,
       min(value)::DECIMAL(18,2) AS min_value, max(value)::DECIMAL(18,2) AS max_value
FROM ({build_bins_sql("measured")}) GROUP BY series, bin
"""

_METRICS_WITH_COUNTRY = (
    f"SELECT * FROM ({RFM_METRICS}) JOIN shop_customers USING (customer_id)"
)

SEGMENTS_WITHIN_COUNTRY = f"""
SELECT customer_id, country, r_score, f_score, m_score, segment
FROM ({build_scores_sql(_METRICS_WITH_COUNTRY, peers="country", money="spend")})
"""
