"""DuckDB SQL equivalents of the ``profiles`` jobs."""

CUSTOMER_PROFILE = """
WITH placed AS (
    SELECT customer_id, max(invoice_date) AS last_order_date, count(*) AS orders
    FROM shop_orders GROUP BY customer_id
), paid AS (
    SELECT customer_id, sum(line_total)::DECIMAL(28,2) AS spend, (spend * 100)::HUGEINT AS cents
    FROM order_items JOIN shop_orders USING (invoice_no) GROUP BY customer_id
)
SELECT customer_id, country, last_order_date,
       (DATE '2011-12-31' - last_order_date::DATE)::INT AS recency_days,
       coalesce(orders, 0) AS frequency, spend AS monetary_value,
       ((sign(cents) * ((2 * abs(cents) + orders) // (2 * orders)))::DECIMAL(30,0)
           * 0.01)::DECIMAL(29,2) AS avg_order_value
FROM shop_customers LEFT JOIN placed USING (customer_id) LEFT JOIN paid USING (customer_id)
"""

FIXED_MARKS = f"""
SELECT *,
       (1 + len([d FOR d IN [30, 60, 90, 120] IF recency_days <= d]))::INT AS r_score,
       least(greatest(frequency, 1), 5)::INT AS f_score,
       (1 + len([m FOR m IN [150, 100, 50, 20] IF monetary_value >= m]))::INT AS m_score,
       100 * r_score + 10 * f_score + m_score AS rfm_score
FROM ({CUSTOMER_PROFILE})
"""

FIXED_SCORES = f"""
SELECT customer_id, recency_days, frequency, monetary_value, rfm_score FROM ({FIXED_MARKS})
"""

FIXED_SCORES_BY_SQL = FIXED_SCORES

REFRESH_RECENCY_SCORES = f"""
SELECT s.customer_id, coalesce(f.r_score, s.r_score) AS r_score, s.f_score, s.m_score
FROM stored_scores s LEFT JOIN ({FIXED_MARKS}) f USING (customer_id)
"""

STORED_SCORES_UPSERT = f"""
SELECT customer_id, r_score, f_score, m_score,
       CASE WHEN customer_id IN (SELECT customer_id FROM stored_scores) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM ({FIXED_MARKS})
UNION ALL
SELECT *, 'kept' FROM stored_scores ANTI JOIN shop_customers USING (customer_id)
"""

INCREMENTAL_CUSTOMER_PROFILE = f"""
SELECT customer_id, last_order_date, frequency, monetary_value, last_load
FROM ({CUSTOMER_PROFILE}) LEFT JOIN (
    SELECT customer_id,
           max(1 + (loaded_at >= '2011-07-01')::INT + (loaded_at >= '2011-12-01')::INT) AS last_load
    FROM shop_orders GROUP BY customer_id
) USING (customer_id)
"""
