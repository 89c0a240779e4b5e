"""DuckDB SQL equivalents of the ``quality`` jobs."""

NULL_VIOLATIONS = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {row_key}::VARCHAR AS row_key,
       count(*) AS num_rows
FROM {table} WHERE {column} IS NULL GROUP BY {row_key}
"""
    for table, column, row_key in (
        ("shop_orders", "customer_id", "invoice_no"),
        ("shop_orders", "invoice_date", "invoice_no"),
        ("tag_name_requests", "tag_name", "request_id"),
        ("tag_link_requests", "customer_id", "request_id"),
        ("tag_link_requests", "tag_id", "request_id"),
    )
)

KEY_VIOLATIONS = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, ({key})::VARCHAR AS key_value, count(*) AS num_rows
FROM {table} WHERE key_value IS NOT NULL GROUP BY key_value HAVING num_rows > 1
"""
    for table, key in (
        ("stored_scores", "customer_id"),
        ("tag_name_requests", "tag_name"),
        ("tag_link_requests", "customer_id || '|' || tag_id"),
    )
)

ORPHAN_ROWS = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS missing_value,
       count(*) AS num_rows
FROM {table} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}
"""
    for table, column, parent in (
        ("order_items", "invoice_no", "shop_orders"),
        ("shop_orders", "customer_id", "shop_customers"),
        ("stored_scores", "customer_id", "shop_customers"),
        ("customer_tags", "customer_id", "shop_customers"),
        ("tag_link_requests", "customer_id", "shop_customers"),
        ("customer_tags", "tag_id", "shop_tags"),
        ("tag_link_requests", "tag_id", "shop_tags"),
    )
)

CLEANING_AUDIT = """
WITH checked AS (
    SELECT line_total,
           CASE WHEN o.invoice_no IS NULL THEN 'no_order'
                WHEN o.customer_id IS NULL THEN 'guest'
                WHEN c.customer_id IS NULL THEN 'unknown_customer'
                WHEN invoice_date IS NULL THEN 'no_date'
                WHEN quantity IS NULL OR unit_price IS NULL OR line_total IS NULL THEN 'incomplete'
                ELSE 'kept' END AS fate
    FROM order_items i LEFT JOIN shop_orders o ON o.invoice_no = i.invoice_no
    LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
), outcomes AS (
    SELECT unnest(['no_order', 'guest', 'unknown_customer', 'no_date', 'incomplete', 'kept'])
           AS outcome
)
SELECT outcome, count(fate) AS num_lines, coalesce(sum(line_total), 0)::DECIMAL(28,2) AS amount
FROM outcomes LEFT JOIN checked ON outcome = fate GROUP BY outcome
"""

LINE_TOTAL_MISMATCHES = """
SELECT *, (line_total - quantity * unit_price::DECIMAL(28,2))::DECIMAL(28,2) AS difference
FROM order_items WHERE difference <> 0
"""
