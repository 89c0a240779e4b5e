"""DuckDB SQL equivalents of the ``loyalty`` jobs."""

from buyerlens.plans.segmentation_sql import CLEAN_LINES

ORDER_DAYS_WITH_NEXT = """
SELECT customer_id, invoice_date::DATE AS order_day,
       lead(order_day) OVER (PARTITION BY customer_id ORDER BY order_day) AS next_day
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE invoice_date IS NOT NULL GROUP BY customer_id, order_day
"""

PURCHASE_INTERVALS = f"""
SELECT customer_id, count(*) AS order_days, avg(next_day - order_day) AS mean_gap,
       median(next_day - order_day) AS median_gap, max(next_day - order_day)::INT AS max_gap
FROM ({ORDER_DAYS_WITH_NEXT}) GROUP BY customer_id
"""

COHORT_RETENTION = f"""
WITH lines AS (
    SELECT *, date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE
           AS cohort_month
    FROM ({CLEAN_LINES})
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, invoice_date::DATE)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, sum(line_total)::DECIMAL(28,2) AS revenue,
       cohort_size, 100 * active_customers / cohort_size AS retention_pct
FROM lines JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

ACTIVE_CUSTOMERS = f"""
SELECT as_of, window_days, count(DISTINCT customer_id) AS active_customers
FROM (
    SELECT DATE '2011-01-01' + range::INT AS as_of, unnest([30, 60, 90, 120]) AS window_days
    FROM range(365)
) LEFT JOIN ({ORDER_DAYS_WITH_NEXT}) ON order_day BETWEEN as_of - window_days AND as_of
GROUP BY as_of, window_days
"""
