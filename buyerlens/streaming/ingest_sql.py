"""DuckDB reference queries for the final results of the ``ingest`` streaming jobs."""

from buyerlens.plans.ingest_sql import PARSED_RECORDS
from buyerlens.plans.tagging_sql import VALID_LINK_REQUESTS

STREAM_INVOICE_FEED = f"""
SELECT file_name, count(*) FILTER (status = 'ok') AS num_ok,
       count(*) FILTER (status = 'incomplete') AS num_incomplete,
       count(*) FILTER (status = 'malformed') AS num_malformed,
       coalesce(sum(line_total) FILTER (status = 'ok'), 0)::DECIMAL(28,2) AS amount
FROM ({PARSED_RECORDS}) GROUP BY file_name
"""

STREAM_TAG_REQUESTS = f"""
SELECT customer_id, tag_id, min(requested_at) AS first_requested_at, count(*) AS num_requests
FROM ({VALID_LINK_REQUESTS}) GROUP BY ALL
"""
