"""DuckDB reference queries for the ``ingest`` jobs."""

_TEXT_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_WHOLE, _AMOUNT, _TIME = (
    f'((?:{pattern})?|"(?:{pattern})?")'
    for pattern in (r"-?\d+", r"-?\d+(?:\.\d\d?)?", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
)
_RECORD_PATTERN = ",".join(
    [
        _TEXT_PATTERN,
        _WHOLE,
        _TEXT_PATTERN,
        _TIME,
        _TEXT_PATTERN,
        _WHOLE,
        _AMOUNT,
        _AMOUNT,
    ]
)

PARSED_RECORDS = f"""
WITH split AS (
    SELECT DISTINCT record_id, file_name, regexp_full_match(raw_line, '{_RECORD_PATTERN}') AS fits,
           regexp_extract(raw_line, '^{_RECORD_PATTERN}$', ['a', 'b', 'c', 'd', 'e', 'f', 'g', 'h']) AS m
    FROM invoice_feed
), unquoted AS (
    SELECT *, [
        nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        FOR x IN [m.a, m.b, m.c, m.d, m.e, m.f, m.g, m.h]
    ] AS f FROM split
), typed AS (
    SELECT *, {{
               'invoice_no': f[1], 'customer_id': try_cast(f[2] AS BIGINT), 'country': f[3],
               'invoice_date': try_cast(f[4] AS TIMESTAMP), 'product_name': f[5],
               'quantity': try_cast(f[6] AS INT), 'unit_price': try_cast(f[7] AS DECIMAL(18,2)),
               'line_total': try_cast(f[8] AS DECIMAL(18,2))
           }} AS v
    FROM unquoted
), checked AS (
    SELECT *, coalesce(fits AND v.invoice_date::VARCHAR IS NOT DISTINCT FROM f[4]
               AND list_count([v.customer_id, v.quantity, v.unit_price, v.line_total])
                   = list_count([f[2], f[6], f[7], f[8]]), false) AS readable
    FROM typed
)
SELECT record_id, file_name,
       CASE WHEN NOT readable THEN 'malformed'
            WHEN v.invoice_no IS NULL OR v.invoice_date IS NULL THEN 'incomplete'
            ELSE 'ok' END AS status,
       unnest(CASE WHEN readable THEN v END)
FROM checked
"""

INVOICE_FEED_VALIDATE = f"SELECT * EXCLUDE (file_name) FROM ({PARSED_RECORDS})"

LOADED_TABLES_CTES = f"""
new_records AS MATERIALIZED (
    SELECT * FROM ({PARSED_RECORDS}) ANTI JOIN shop_orders USING (invoice_no) WHERE status = 'ok'
), heads AS (
    SELECT * FROM new_records QUALIFY record_id = min(record_id) OVER (PARTITION BY invoice_no)
), loaded_customers AS MATERIALIZED (
    SELECT * FROM shop_customers
    UNION ALL
    SELECT customer_id, country FROM heads ANTI JOIN shop_customers USING (customer_id)
    WHERE customer_id IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY customer_id)
), loaded_orders AS MATERIALIZED (
    SELECT invoice_no, customer_id, invoice_date, false AS is_new FROM shop_orders
    UNION ALL
    SELECT invoice_no, customer_id, invoice_date, true FROM heads
), loaded_lines AS MATERIALIZED (
    SELECT * FROM order_items
    UNION ALL
    SELECT invoice_no, product_name, quantity, unit_price, line_total FROM new_records
)
"""

SHOP_TABLES_LOAD = f"""
WITH {LOADED_TABLES_CTES}
SELECT o.invoice_no, o.customer_id, invoice_date, country, count(l.invoice_no) AS num_lines,
       sum(line_total)::DECIMAL(28,2) AS total, is_new
FROM loaded_orders o LEFT JOIN loaded_customers USING (customer_id)
LEFT JOIN loaded_lines l USING (invoice_no)
GROUP BY ALL
"""
