"""DuckDB SQL equivalents of the ``sales`` plans."""

from buyerlens.plans.profiles_sql import (
    CUSTOMER_PROFILE,
    FIXED_SCORES,
    REFRESH_RECENCY_SCORES,
)

CUSTOMER_RANKING = f"""
SELECT customer_id, country, monetary_value AS total_spent, frequency AS num_orders,
       row_number() OVER (ORDER BY monetary_value DESC NULLS LAST, customer_id) AS rank
FROM ({CUSTOMER_PROFILE}) QUALIFY rank <= 10
"""

TOP_CUSTOMERS = f"SELECT * EXCLUDE (rank) FROM ({CUSTOMER_RANKING}) ORDER BY rank"

TOP_BUYERS = f"""
SELECT customer_id, country, monetary_value AS total FROM ({CUSTOMER_PROFILE})
WHERE frequency > 0 ORDER BY total DESC NULLS LAST, customer_id LIMIT 10
"""

COUNTRY_REVENUE = f"""
SELECT country, count(*) AS num_customers, sum(monetary_value)::DECIMAL(28,2) AS total_revenue
FROM ({CUSTOMER_PROFILE}) GROUP BY country HAVING num_customers >= 2 AND total_revenue > 100
ORDER BY total_revenue DESC, country NULLS LAST
"""

COUNTRY_CUSTOMERS = """
SELECT country, count(*) AS num_customers FROM shop_customers
GROUP BY country HAVING num_customers >= 2 ORDER BY num_customers DESC, country NULLS LAST
"""

AVERAGE_INVOICE_TOTAL = """
SELECT count(DISTINCT [invoice_no]) AS num_invoices, sum(line_total)::DECIMAL(28,2) AS grand_total,
       grand_total::DOUBLE / num_invoices AS avg_invoice_total
FROM order_items WHERE line_total IS NOT NULL
"""

_BUYER_TOTALS = """
SELECT customer_id, sum(line_total)::DECIMAL(28,2) AS total
FROM order_items JOIN shop_orders USING (invoice_no) GROUP BY customer_id
"""

BUYERS_ABOVE_AVERAGE = f"""
WITH average AS ({AVERAGE_INVOICE_TOTAL})
SELECT * FROM ({_BUYER_TOTALS})
WHERE total * (SELECT num_invoices FROM average) > (SELECT grand_total FROM average)
"""

BUYERS_OVER_THRESHOLD = f"""
SELECT * FROM ({_BUYER_TOTALS}) WHERE total > 100 ORDER BY total DESC, customer_id NULLS LAST
"""

CUSTOMERS_ABOVE_AVERAGE = f"""
SELECT customer_id, country, total AS total_spent
FROM ({BUYERS_ABOVE_AVERAGE}) JOIN shop_customers USING (customer_id)
ORDER BY total_spent DESC, customer_id
"""

REPORT_YEAR_LINES = """
SELECT *
FROM order_items JOIN shop_orders USING (invoice_no) JOIN shop_customers USING (customer_id)
WHERE invoice_date >= '2011-01-01'
"""

TOP_PRODUCTS = f"""
SELECT product_name, count(*) AS times_sold, sum(quantity)::BIGINT AS total_quantity,
       sum(unit_price)::DOUBLE / count(unit_price) AS avg_price
FROM ({REPORT_YEAR_LINES}) WHERE product_name IS NOT NULL
GROUP BY product_name HAVING times_sold >= 2 ORDER BY times_sold DESC, product_name LIMIT 5
"""

PRODUCT_LINE_COUNTS = f"""
SELECT product_name, count(*) AS times_sold FROM ({REPORT_YEAR_LINES}) GROUP BY product_name
"""

PRODUCT_SALES_FOLDED = """
SELECT first(spelling ORDER BY lines DESC, spelling) AS product_name, count(*) AS spellings,
       sum(lines)::BIGINT AS times_sold, sum(amount)::DECIMAL(28,2) AS revenue
FROM (
    SELECT product_name AS spelling, count(*) AS lines, sum(line_total) AS amount
    FROM order_items WHERE product_name IS NOT NULL GROUP BY product_name
) GROUP BY lower(strip_accents(spelling))
"""

_SPENDERS = f"""
SELECT customer_id, monetary_value AS total_spent FROM ({CUSTOMER_PROFILE})
WHERE monetary_value IS NOT NULL
"""

REVENUE_CONCENTRATION = f"""
SELECT *, row_number() OVER by_spend AS rank,
       (sum(total_spent) OVER by_spend)::DECIMAL(28,2) AS cumulative_spent,
       (100 * cumulative_spent)::DOUBLE / nullif(sum(total_spent) OVER (), 0) AS cumulative_pct
FROM ({_SPENDERS}) WINDOW by_spend AS (ORDER BY total_spent DESC, customer_id)
"""

SPEND_TIERS = f"""
WITH RECURSIVE members AS (
    SELECT *, 0 AS tier FROM ({_SPENDERS})
    UNION ALL
    SELECT customer_id, total_spent, tier + 1 FROM members
    QUALIFY total_spent * count(*) OVER () > sum(total_spent) OVER ()
)
SELECT *, avg(total_spent) OVER (PARTITION BY tier) AS group_mean
FROM members QUALIFY tier = max(tier) OVER (PARTITION BY customer_id)
"""

SALES_REPORT_BATCH = "UNION ALL".join(
    f"""
SELECT '{name}' AS output_name, count(*) AS num_rows,
       coalesce(sum({column}), 0)::DECIMAL(28,2) AS control_total
FROM ({query})
"""
    for name, column, query in (
        ("top_customers", "total_spent", TOP_CUSTOMERS),
        ("country_revenue", "total_revenue", COUNTRY_REVENUE),
        ("top_products", "times_sold", TOP_PRODUCTS),
        ("customers_above_average", "total_spent", CUSTOMERS_ABOVE_AVERAGE),
        ("customer_ranking", "total_spent", CUSTOMER_RANKING),
        ("customer_profile", "monetary_value", CUSTOMER_PROFILE),
        ("fixed_scores", "rfm_score", FIXED_SCORES),
        ("refresh_recency_scores", "r_score", REFRESH_RECENCY_SCORES),
    )
)
