"""DuckDB reference queries for the ``currency`` jobs."""

FX_RATES = """
WITH members AS (
    SELECT fetch_id, fetched_at, m.key, m.value, m.type
    FROM rate_payloads, json_each(CASE WHEN json_valid(payload) THEN payload ELSE '{}' END) m
    QUALIFY row_number() OVER (PARTITION BY fetch_id, m.key ORDER BY m.id DESC) = 1
), entries AS (
    SELECT fetch_id, fetched_at, e.key AS quote, e.type,
           try_cast(e.value::VARCHAR AS DECIMAL(18,6)) AS rate
    FROM (SELECT * FROM members WHERE key = 'rates' AND type = 'OBJECT') r, json_each(r.value) e
    QUALIFY row_number() OVER (PARTITION BY fetch_id, e.key ORDER BY e.id DESC) = 1
), bases AS (
    SELECT fetch_id, value ->> '$' AS base FROM members WHERE key = 'base' AND type = 'VARCHAR'
)
SELECT fetch_id, fetched_at, base, quote, rate
FROM entries LEFT JOIN bases USING (fetch_id)
WHERE type IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND rate IS NOT NULL
"""

EXCHANGE_RATE = f"""
SELECT p.fetch_id, p.fetched_at, coalesce(rate, 1.16)::DECIMAL(18,6) AS rate,
       e.rate IS NULL AS is_fallback,
       row_number() OVER (ORDER BY p.fetched_at DESC, p.fetch_id DESC) = 1 AS is_latest
FROM rate_payloads p LEFT JOIN ({FX_RATES}) e ON e.fetch_id = p.fetch_id AND e.quote = 'EUR'
"""

LATEST_RATE = f"SELECT coalesce(max(rate), 1.16) FROM ({EXCHANGE_RATE}) WHERE is_latest"

SPEND_AT_HISTORIC_RATES = f"""
WITH usable AS (
    SELECT fetched_at, arg_max(rate, fetch_id) AS rate
    FROM ({EXCHANGE_RATE}) WHERE NOT is_fallback GROUP BY fetched_at
), lines AS (
    SELECT customer_id, invoice_date, line_total::DECIMAL(28,2) AS line_total
    FROM order_items JOIN shop_orders USING (invoice_no) JOIN shop_customers USING (customer_id)
    WHERE invoice_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
      AND line_total IS NOT NULL
)
SELECT customer_id, sum(line_total)::DECIMAL(28,2) AS spend,
       sum(line_total * coalesce(rate, 1.16))::DECIMAL(28,8) AS monetary_historic,
       (sum(line_total) * ({LATEST_RATE}))::DECIMAL(28,8) AS monetary
FROM lines ASOF LEFT JOIN usable ON invoice_date >= fetched_at
GROUP BY customer_id
"""
