"""DuckDB SQL equivalents of the ``insights`` jobs."""

from buyerlens.plans.dashboard_sql import SEGMENT_STYLES
from buyerlens.plans.profiles_sql import FIXED_MARKS
from buyerlens.plans.sales_sql import REPORT_YEAR_LINES
from buyerlens.plans.segmentation_sql import (
    CLEAN_LINES,
    CUSTOMER_SEGMENTS,
    RFM_METRICS,
    SEGMENT_LABEL,
    build_metrics_sql,
    build_scores_sql,
    build_segments_sql,
)

MID_YEAR_SEGMENTS = build_segments_sql(build_metrics_sql("invoice_date < '2011-07-01'"))

LINKS_WITH_TAG_NAMES = (
    "SELECT DISTINCT * FROM customer_tags JOIN shop_tags USING (tag_id)"
)

_SCORES_GBP = build_scores_sql(RFM_METRICS, money="spend")

SEGMENT_GRID = f"""
SELECT r_score, f_score, {SEGMENT_LABEL} AS segment, count(customer_id) AS customers,
       coalesce(sum(monetary), 0)::DECIMAL(28,8) AS revenue
FROM (SELECT (2 + range // 5)::INT AS r_score, (1 + range % 5)::INT AS f_score FROM range(25))
LEFT JOIN ({CUSTOMER_SEGMENTS}) USING (r_score, f_score) GROUP BY r_score, f_score
"""

SEGMENTS_BY_COUNTRY = f"""
SELECT country, segment, count(*) AS customers, sum(monetary)::DECIMAL(28,8) AS revenue,
       100 * customers / sum(customers) OVER (PARTITION BY country) AS pct_of_country
FROM ({CUSTOMER_SEGMENTS}) JOIN shop_customers USING (customer_id) GROUP BY country, segment
"""

SEGMENTS_BY_TAG = f"""
SELECT tag_name, segment, count(*) AS customers, sum(monetary)::DECIMAL(28,8) AS revenue,
       avg(recency) AS avg_recency
FROM ({CUSTOMER_SEGMENTS}) LEFT JOIN ({LINKS_WITH_TAG_NAMES}) USING (customer_id) GROUP BY tag_name, segment
"""

TOP_PRODUCTS_BY_SEGMENT = f"""
SELECT segment,
       row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, product_name)::INT AS rank,
       product_name, count(*) AS times_sold, count(DISTINCT customer_id) AS buyers
FROM ({REPORT_YEAR_LINES}) JOIN ({CUSTOMER_SEGMENTS}) USING (customer_id)
WHERE product_name IS NOT NULL
GROUP BY segment, product_name HAVING times_sold >= 2 QUALIFY rank <= 5
"""

SCORE_METHOD_AGREEMENT = f"""
SELECT *, count(*) AS customers FROM (
    SELECT unnest(['r', 'f', 'm']) AS metric,
           unnest([q.r_score, q.f_score, q.m_score]) AS quintile_score,
           unnest([f.r_score, f.f_score, f.m_score]) AS fixed_score
    FROM ({FIXED_MARKS}) f LEFT JOIN ({_SCORES_GBP}) q USING (customer_id)
) GROUP BY ALL
"""

CUSTOMER_OVERVIEW = f"""
SELECT customer_id, country, last_order_date, f.frequency AS num_orders, monetary_value,
       f.rfm_score AS fixed_score, q.rfm_score AS quintile_score, segment,
       coalesce(names, []) AS tag_names
FROM ({FIXED_MARKS}) f LEFT JOIN ({_SCORES_GBP}) q USING (customer_id) LEFT JOIN (
    SELECT customer_id, list(tag_name ORDER BY tag_name) AS names FROM ({LINKS_WITH_TAG_NAMES}) GROUP BY ALL
) USING (customer_id)
"""

WIN_BACK_LIST = f"""
WITH favourites AS (
    SELECT customer_id, product_name AS favourite_product
    FROM order_items JOIN shop_orders USING (invoice_no)
    WHERE invoice_date IS NOT NULL AND product_name IS NOT NULL AND quantity IS NOT NULL
      AND unit_price IS NOT NULL AND line_total IS NOT NULL
    GROUP BY customer_id, product_name
    QUALIFY row_number()
        OVER (PARTITION BY customer_id ORDER BY sum(line_total) DESC, product_name) = 1
)
SELECT customer_id, country, segment, recency, monetary, favourite_product,
       row_number() OVER (ORDER BY monetary DESC, customer_id) AS priority
FROM ({CUSTOMER_SEGMENTS}) JOIN shop_customers USING (customer_id)
LEFT JOIN favourites USING (customer_id)
WHERE segment IN ('At Risk', 'Cant Lose Them') AND customer_id NOT IN (
    SELECT customer_id FROM ({LINKS_WITH_TAG_NAMES}) WHERE tag_name = 'Do not contact'
)
"""

_MONTHLY_METRICS = f"""
SELECT cutoff, customer_id,
       ((epoch_us(max(max(invoice_date)) OVER (PARTITION BY cutoff)) - epoch_us(max(invoice_date)))
           // 86400000000)::INT AS recency,
       count(*) AS frequency, sum(line_total)::DECIMAL(28,2) AS spend
FROM ({CLEAN_LINES}) JOIN (
    SELECT (DATE '2011-02-01' + to_months(range::INT))::DATE AS cutoff FROM range(12)
) ON invoice_date < cutoff GROUP BY cutoff, customer_id
"""

SEGMENT_HISTORY = f"""
SELECT cutoff, customer_id, recency, frequency, spend, r_score, f_score, m_score, segment
FROM ({build_scores_sql(_MONTHLY_METRICS, peers="cutoff", money="spend")})
"""

SEGMENT_MIGRATION = f"""
SELECT coalesce(earlier.segment, 'New') AS from_segment, today.segment AS to_segment,
       count(*) AS customers,
       100 * customers / sum(customers) OVER (PARTITION BY from_segment) AS pct
FROM ({CUSTOMER_SEGMENTS}) today LEFT JOIN ({MID_YEAR_SEGMENTS}) earlier USING (customer_id)
GROUP BY from_segment, to_segment
"""

SEGMENT_CHANGES = f"""
SELECT customer_id, coalesce(earlier.segment, 'New') AS from_segment, today.segment AS to_segment
FROM ({CUSTOMER_SEGMENTS}) today LEFT JOIN ({MID_YEAR_SEGMENTS}) earlier USING (customer_id)
WHERE earlier.segment IS DISTINCT FROM today.segment
"""

SEGMENT_BACKTEST = f"""
SELECT segment, count(DISTINCT s.customer_id) AS customers,
       count(DISTINCT later.customer_id) AS returned, 100 * returned / customers AS returned_pct,
       coalesce(sum(line_total), 0)::DECIMAL(28,2) AS later_revenue,
       later_revenue::DOUBLE / customers AS revenue_per_customer
FROM ({build_segments_sql(build_metrics_sql("invoice_date < '2011-09-01'"))}) s LEFT JOIN ({CLEAN_LINES}) later
  ON later.customer_id = s.customer_id AND invoice_date::DATE BETWEEN '2011-09-01' AND '2011-12-29'
GROUP BY segment
"""

SEGMENT_SHARE_FORECAST = f"""
WITH RECURSIVE moves AS MATERIALIZED ({SEGMENT_MIGRATION}), chances AS MATERIALIZED (
    SELECT from_segment, to_segment, pct / 100 AS chance FROM moves
    UNION ALL
    SELECT segment, segment, (segment NOT IN (SELECT from_segment FROM moves))::INT
    FROM ({SEGMENT_STYLES})
), sizes AS (
    SELECT 0 AS step, segment, coalesce(sum(customers), 0)::DOUBLE AS expected_customers
    FROM ({SEGMENT_STYLES}) LEFT JOIN moves ON segment = to_segment GROUP BY segment
    UNION ALL
    SELECT step + 1, to_segment, sum(expected_customers * chance)
    FROM sizes JOIN chances ON segment = from_segment WHERE step < 8 GROUP BY step, to_segment
)
SELECT * FROM sizes
"""

CAMPAIGN_UPLIFT = f"""
WITH contacts AS (
    SELECT DISTINCT *, least(date_trunc('month', contacted_at)::DATE, DATE '2012-01-01') AS cutoff
    FROM campaign_contacts SEMI JOIN shop_customers USING (customer_id)
    WHERE contacted_at IS NOT NULL AND is_control IS NOT NULL
), outcomes AS (
    SELECT contact_id, coalesce(segment, 'New') AS segment, is_control, cost,
           coalesce(sum(line_total), 0) AS outcome
    FROM contacts c LEFT JOIN ({SEGMENT_HISTORY}) USING (customer_id, cutoff)
    LEFT JOIN ({CLEAN_LINES}) l ON l.customer_id = c.customer_id AND invoice_date >= contacted_at
                               AND invoice_date < contacted_at + INTERVAL 720 HOURS
    GROUP BY ALL
), sides AS (
    SELECT *, CASE WHEN NOT is_control THEN outcome END AS mailed,
           CASE WHEN is_control THEN outcome END AS held_out
    FROM outcomes
)
SELECT segment, count(mailed) AS treated, count(held_out) AS controls, avg(mailed) AS treated_mean,
       avg(held_out) AS control_mean, treated_mean - control_mean AS uplift,
       sqrt(var_samp(mailed) / treated + var_samp(held_out) / controls) AS std_error,
       avg(cost) FILTER (NOT is_control) AS mean_cost
FROM sides GROUP BY segment
"""
