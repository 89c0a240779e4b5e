import pytest

from buyerlens.plans import tagging, tagging_sql
from tests.shops import EDGE_CASE_SHOP, SMALL_SHOP
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    stopped_before_writing,
    write_tables,
)


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **EDGE_CASE_SHOP)


def test_seeds_standard_tags_and_links_customers_for_new_shop(spark, tmp_path, out):
    expected_links = SMALL_SHOP["customer_tags"]
    shop_dir = write_tables(
        tmp_path / "shop",
        shop_customers=SMALL_SHOP["shop_customers"],
        tag_link_requests=[
            (request_id, *link, "2011-01-01")
            for request_id, link in enumerate(expected_links)
        ],
    )
    tags_df = tagging.tag_dictionary_load(spark, shop_dir, output_dir=out)
    links_df = tagging.customer_tags_load(spark, shop_dir, output_dir=out)
    assert collect_sorted_rows(tags_df, "tag_id", "tag_name") == SMALL_SHOP["shop_tags"]
    assert collect_sorted_rows(links_df, "customer_id", "tag_id") == expected_links


def test_tag_dictionary_load_is_idempotent_across_failures_and_reruns(
    spark, shop_dir, out
):
    with stopped_before_writing("shop_tags"):
        tagging.tag_dictionary_load(spark, shop_dir, output_dir=out)
    tags_df = tagging.tag_dictionary_load(spark, shop_dir, output_dir=out)
    rerun_df = tagging.tag_dictionary_load(spark, shop_dir, output_dir=out)

    assert_matches_sql(tags_df, shop_dir, tagging_sql.TAG_DICTIONARY_LOAD)
    assert collect_sorted_rows(rerun_df.drop("is_new")) == collect_sorted_rows(
        tags_df.drop("is_new")
    )
    rejected_df = tagging.StoredTags(spark, out).refused_names.read()
    assert collect_sorted_rows(rejected_df, "is_requested", "request_id", "reason") == [
        (False, 1, "already_stored"),
        (True, -1, "repeated_name"),
        (True, 4, "null_name"),
        (True, 6, "already_stored"),
        (True, 8, "too_long"),
        (True, 9, "repeated_name"),
    ]


def test_customer_tags_load_is_idempotent_across_failures_and_reruns(
    spark, shop_dir, out
):
    with stopped_before_writing("customer_tags"):
        tagging.customer_tags_load(spark, shop_dir, output_dir=out)
    for _ in range(2):
        links_df = tagging.customer_tags_load(spark, shop_dir, output_dir=out)
        assert_matches_sql(links_df, shop_dir, tagging_sql.CUSTOMER_TAGS_LOAD)

    rejected_df = tagging.StoredTags(spark, out).refused_links.read()
    assert collect_sorted_rows(rejected_df, "request_id", "reason") == [
        (1, "already_linked"),
        (2, "null_end"),
        (3, "null_end"),
        (4, "unknown_customer"),
        (6, "unknown_tag"),
        (7, "repeated_pair"),
    ]


def test_segment_sync_is_idempotent_and_preserves_tag_ids(spark, shop_dir, out):
    store = tagging.StoredTags(spark, out)
    synced_rows = collect_sorted_rows(
        tagging.segment_tag_sync(spark, shop_dir, output_dir=out)
    )
    tag_rows = collect_sorted_rows(store.dictionary.read(), "tag_id", "tag_name")

    rerun_df = tagging.segment_tag_sync(
        spark, shop_dir, output_dir=out, past_days=(), first_sync=3
    )

    assert collect_sorted_rows(rerun_df) == synced_rows
    assert {added_by for *_, added_by in synced_rows} == {0, 1, 2}
    assert (
        collect_sorted_rows(store.dictionary.read(), "tag_id", "tag_name") == tag_rows
    )
    assert tag_rows[:9] == EDGE_CASE_SHOP["shop_tags"]
    assert [tag_id for tag_id, _ in tag_rows[9:]] == [21, 22, 23, 24, 25]


def test_segment_sync_rerun_does_not_restore_stale_segments(spark, shop_dir, out):
    links_table = tagging.StoredTags(spark, out).links
    tagging.segment_tag_sync(spark, shop_dir, output_dir=out)
    rows_before = collect_sorted_rows(links_table.read())
    version_before = links_table.last_version()

    tagging.segment_tag_sync(spark, shop_dir, output_dir=out)

    assert links_table.last_version() == version_before + 1
    assert collect_sorted_rows(links_table.read()) == rows_before


def test_new_standard_tags_are_inserted_or_quarantined(spark, tmp_path, out):
    shop_dir = write_tables(tmp_path / "shop", shop_tags=[(1, "Given")])
    for standard_tags in ("VIP", "Premium"), ("Gold", "Given", "VIP"):
        tags_df = tagging.tag_dictionary_load(
            spark, shop_dir, output_dir=out, standard_tags=standard_tags
        )
    assert [name for _, name, _ in collect_sorted_rows(tags_df)] == [
        "Given",
        "VIP",
        "Premium",
        "Gold",
    ]
    rejected_df = tagging.StoredTags(spark, out).refused_names.read()
    assert collect_sorted_rows(rejected_df, "tag_name", "reason") == [
        ("Given", "already_stored")
    ]


@pytest.mark.parametrize(
    ("all_of", "any_of", "none_of", "members"),
    [
        ((), (), (), [1, 2, 3, 4, 5]),
        (("VIP", "Premium", "VIP"), (), (), [1]),
        (("VIP", "missing"), (), (), []),
        ((), ("VIP", "Premium", "Nouveau", "missing"), (), [1, 3]),
        ((), (), ("Premium", "inactif"), [2, 3, 4, 5]),
        (("VIP",), ("Premium",), ("VIP",), []),
    ],
)
def test_audience_filters_customers_by_tags(
    spark, tmp_path, all_of, any_of, none_of, members
):
    shop_dir = write_tables(tmp_path, **SMALL_SHOP)
    audience_df = tagging.tag_audience(
        spark, shop_dir, all_of=all_of, any_of=any_of, none_of=none_of
    )
    assert collect_sorted_rows(audience_df, "customer_id") == list(zip(members))
