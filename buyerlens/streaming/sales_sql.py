"""DuckDB reference queries for the final results of the ``sales`` streaming jobs."""

from buyerlens.plans.currency_sql import FX_RATES

STREAM_INVOICE_TOTALS = """
SELECT invoice_no, customer_id, invoice_date, count(*) AS num_lines,
       sum(line_total)::DECIMAL(28,2) AS total
FROM shop_orders JOIN order_items USING (invoice_no) GROUP BY ALL
"""

STREAM_DAILY_COUNTRY_REVENUE = """
SELECT invoice_date::DATE AS order_day, country, count(DISTINCT invoice_no) AS num_orders,
       count(DISTINCT invoice_no) FILTER (loaded_at > invoice_date + INTERVAL 24 HOURS)
           AS late_orders,
       sum(line_total)::DECIMAL(28,2) AS revenue
FROM shop_orders JOIN shop_customers USING (customer_id) LEFT JOIN order_items USING (invoice_no)
WHERE invoice_date IS NOT NULL GROUP BY ALL
"""

STREAM_LATEST_RATES = f"""
SELECT quote, rate, fetched_at, fetch_id FROM ({FX_RATES})
QUALIFY row_number() OVER (PARTITION BY quote ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""
