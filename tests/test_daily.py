"""Check that data written by the loaders is visible to downstream jobs and SQL sessions."""

import pyarrow.parquet as pq
import pytest
from buyerlens.plans import daily, daily_sql, insights, tagging
from buyerlens.plans.storage import compact_stored_table
from tests.shops import EDGE_CASE_SHOP, SMALL_SHOP
from tests.support import (
    append_table_file,
    assert_matches_sql,
    collect_sorted_rows,
    stopped_before_writing,
    write_tables,
)


def make_sale_record(record_id, customer_id, amount):
    line = f"n{record_id},{customer_id},ES,2012-01-09 17:05:00,mug,1,{amount},{amount}"
    return (record_id, "export.csv", "2012-01-10", line)


@pytest.fixture
def shop_dir(tmp_path):
    rate_payload = (1, "2012-01-01", '{"base":"GBP","rates":{"EUR":2}}')
    extra_tables = {
        "invoice_feed": [make_sale_record(1, 6, 500)],
        "rate_payloads": [rate_payload],
    }
    return write_tables(tmp_path / "shop", **SMALL_SHOP, **extra_tables)


def test_loaded_opt_out_excludes_customer_from_win_back_list(spark, shop_dir, out):
    append_table_file(shop_dir, "tag_name_requests", [(1, "Do not contact")])
    append_table_file(shop_dir, "tag_link_requests", [(1, 2, 6, "2012-01-01")])

    def get_win_back_ids():
        win_back_df = insights.win_back_list(
            spark, out, segments=("Others", "Champions")
        )
        return collect_sorted_rows(win_back_df, "customer_id")

    tagging.tag_dictionary_load(spark, shop_dir, output_dir=out)
    assert get_win_back_ids() == [(1,), (2,)]
    tagging.customer_tags_load(spark, shop_dir, output_dir=out)
    assert get_win_back_ids() == [(1,)]


def test_daily_run_recovers_from_failure_and_ingests_new_files(spark, tmp_path, out):
    shop_dir = write_tables(tmp_path / "awkward", **EDGE_CASE_SHOP)
    with stopped_before_writing("customer_tags"):
        daily.shop_daily_run(spark, shop_dir, output_dir=out)
    append_table_file(shop_dir, "invoice_feed", [make_sale_record(100, 600, 5)])
    append_table_file(shop_dir, "tag_link_requests", [(100, 600, 1, "2012-01-10")])

    customers_df = daily.shop_daily_run(spark, shop_dir, output_dir=out)

    assert_matches_sql(customers_df, shop_dir, daily_sql.SHOP_DAILY_RUN)
    (new_customer,) = customers_df.filter("customer_id = 600").collect()
    assert (
        new_customer.is_new,
        new_customer.frequency,
        len(new_customer.tag_names),
    ) == (True, 1, 1)
