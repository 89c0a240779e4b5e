"""Explicit schemas. Schema inference is not used, so schema drift fails at scan time."""

INPUT_SCHEMAS = {
    "shop_customers": "customer_id bigint, country string",
    "shop_orders": (
        "invoice_no string, customer_id bigint, invoice_date timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "order_items": (
        "invoice_no string, product_name string, quantity int, unit_price decimal(18,2), "
        "line_total decimal(18,2)"
    ),
    "invoice_feed": "record_id bigint, file_name string, landed_at timestamp_ntz, raw_line string",
    "rate_payloads": "fetch_id bigint, fetched_at timestamp_ntz, payload string",
    "stored_scores": "customer_id bigint, r_score int, f_score int, m_score int",
    "shop_tags": "tag_id bigint, tag_name string",
    "customer_tags": "customer_id bigint, tag_id bigint",
    "tag_name_requests": "request_id bigint, tag_name string",
    "tag_link_requests": (
        "request_id bigint, customer_id bigint, tag_id bigint, requested_at timestamp_ntz"
    ),
    "campaign_contacts": (
        "contact_id bigint, customer_id bigint, contacted_at timestamp_ntz, is_control boolean, "
        "cost decimal(18,2)"
    ),
}

# Schema for computed and exported customer scores. rfm_score is a string code, never a number.
SCORES_SCHEMA = (
    "customer_id bigint, recency int, frequency bigint, monetary decimal(28,8), "
    "r_score int, f_score int, m_score int, rfm_score string, segment string"
)

# Scores table schema for downstream systems: string id, two-decimal amounts and a load timestamp.
SCORES_TABLE_SCHEMA = (
    "customer_id string, recency int, frequency bigint, monetary decimal({money_digits},2), "
    "r_score int, f_score int, m_score int, rfm_score string, segment string, "
    "created_at timestamp"
)


def column_names(schema: str) -> list[str]:
    """Return the column names from one of the flat DDL schema strings above."""
    return [field.split()[0] for field in schema.split(", ")]
