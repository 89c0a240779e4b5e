"""DuckDB reference queries for the final results of the ``customers`` streaming jobs."""

from buyerlens.plans.loyalty_sql import ORDER_DAYS_WITH_NEXT
from buyerlens.plans.segmentation_sql import CUSTOMER_SEGMENTS, RFM_METRICS

STREAM_CUSTOMER_TOTALS = (
    f"SELECT customer_id, last_purchase, frequency, spend FROM ({RFM_METRICS})"
)

STREAM_CUSTOMER_SEGMENTS = CUSTOMER_SEGMENTS

STREAM_LAPSE_ALERTS = f"""
SELECT customer_id, order_day AS last_order_day, order_day + 121 AS lapsed_on,
       next_day AS returned_on
FROM ({ORDER_DAYS_WITH_NEXT})
WHERE coalesce(next_day - order_day > 120, true) AND lapsed_on <= '2011-12-31'
"""
