"""Streams give the batch result however their input is cut up, and wherever they are stopped."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from buyerlens.plans.storage import stored_table
from buyerlens.streaming import customers, ingest, sales
from buyerlens.streaming.runner import Pace
from tests.shops import EDGE_CASE_SHOP
from tests.support import (
    append_table_file,
    assert_matches_sql,
    order,
    collect_sorted_rows,
    get_job_sql,
    stopped_before_writing,
    write_tables,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Each job, the tables it streams, and a table it writes in every batch.
STREAMING_JOBS = [
    (customers.stream_customer_totals, ["order_items"], "totals"),
    (customers.stream_customer_segments, ["shop_orders"], "scores"),
    (customers.stream_lapse_alerts, ["shop_orders"], "alerts"),
    (sales.stream_invoice_totals, ["shop_orders", "order_items"], "invoices"),
    (sales.stream_daily_country_revenue, ["shop_orders"], "days"),
    (sales.stream_latest_rates, ["rate_payloads"], "rates"),
    (ingest.stream_invoice_feed, ["invoice_feed"], "quarantine"),
    (ingest.stream_tag_requests, ["tag_link_requests"], "quarantine"),
]


@pytest.mark.parametrize(
    ("job", "streamed", "written"),
    STREAMING_JOBS,
    ids=[job.__name__ for job, *_ in STREAMING_JOBS],
)
def test_shuffled_batches_with_a_stop_and_a_replay(
    spark, tmp_path, out, job, streamed, written
):
    shop_dir = str(tmp_path / "shop")
    chance = random.Random(3)
    pieces = {}
    for name, rows in EDGE_CASE_SHOP.items():
        if name in streamed:
            # Neighbouring rows, and so the copies of a row, end up in different batches.
            pieces[name] = chance.sample([rows[start::3] for start in range(3)], 3)
        else:
            append_table_file(shop_dir, name, rows)

    def land_next_piece():
        for name in streamed:
            append_table_file(shop_dir, name, pieces[name].pop())

    def catch_up():
        return job(spark, shop_dir, output_dir=out, pace=ONE_FILE_PER_BATCH)

    land_next_piece()
    land_next_piece()
    with stopped_before_writing(written, version=2):
        catch_up()
    assert_matches_sql(catch_up(), shop_dir, get_job_sql(job))

    # As if the job had stopped after storing the second batch, but before Spark noted that.
    (commits,) = Path(out).glob("*/checkpoint/commits")
    for note in ("1", ".1.crc"):
        (commits / note).unlink()
    land_next_piece()
    assert_matches_sql(catch_up(), shop_dir, get_job_sql(job))
    stored = collect_sorted_rows(stored_table(spark, str(commits.parents[1] / written)))
    assert_matches_sql(catch_up(), shop_dir, get_job_sql(job))
    assert (
        collect_sorted_rows(stored_table(spark, str(commits.parents[1] / written)))
        == stored
    )


def test_a_late_order_corrects_and_then_withdraws_an_alert(spark, tmp_path, out):
    shop_dir = write_tables(tmp_path / "shop", shop_customers=[(1, None)])

    def alerts_after(*days):
        append_table_file(shop_dir, "shop_orders", [order(day, 1, day) for day in days])
        as_of = date(2011, 9, 1)
        return collect_sorted_rows(
            customers.stream_lapse_alerts(spark, shop_dir, output_dir=out, as_of=as_of)
        )

    lapse = (1, date(2011, 1, 1), date(2011, 5, 2))
    assert alerts_after("2011-01-01") == [(*lapse, None)]
    assert alerts_after("2011-08-01") == [(*lapse, date(2011, 8, 1))]
    assert alerts_after("2011-05-02") == [(*lapse, date(2011, 5, 2))]
    assert alerts_after("2011-05-01") == []


def test_a_polling_job_sees_the_lines_that_arrive_with_new_orders(spark, tmp_path, out):
    shop_dir = write_tables(tmp_path / "shop", shop_customers=[(1, "UK")])
    job = partial(
        sales.stream_daily_country_revenue, output_dir=out, pace=Pace(poll_seconds=1)
    )
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(job, spark, shop_dir)
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for invoice_no in ("a", "b"):
                append_table_file(
                    shop_dir, "order_items", [(invoice_no, "mug", 1, 5, 5)]
                )
                append_table_file(
                    shop_dir, "shop_orders", [order(invoice_no, 1, "2012-01-01")]
                )
                # The first wait may end with a look at the folder that began too early.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(running.result()) == [(date(2012, 1, 1), "UK", 2, 0, 10)]


def test_a_file_with_an_old_time_stamp_is_not_dropped(spark, tmp_path, out):
    shop_dir = write_tables(
        tmp_path / "shop", invoice_feed=[(1, "new.csv", "2012-01-06", "")]
    )
    ingest.stream_invoice_feed(spark, shop_dir, output_dir=out)
    append_table_file(shop_dir, "invoice_feed", [(2, "old.csv", "2012-01-06", "")])
    os.utime(max(Path(shop_dir, "invoice_feed.parquet").iterdir()), (10**9, 10**9))

    summary = ingest.stream_invoice_feed(spark, shop_dir, output_dir=out)

    assert collect_sorted_rows(summary, "file_name", "num_malformed") == [
        ("new.csv", 1),
        ("old.csv", 1),
    ]


def test_the_stored_table_holds_just_the_alerts_after_every_batch(spark, tmp_path, out):
    shop_dir = write_tables(tmp_path / "shop", shop_customers=[(1, None), (2, None)])

    def stored_after(*orders, as_of=date(2011, 9, 1)):
        if orders:
            append_table_file(
                shop_dir,
                "shop_orders",
                [order(f"{c} {day}", c, day) for c, day in orders],
            )
        returned = customers.stream_lapse_alerts(
            spark, shop_dir, output_dir=out, as_of=as_of
        )
        stored = collect_sorted_rows(stored_table(spark, f"{out}/lapse_alerts/alerts"))
        assert stored == collect_sorted_rows(returned)
        return [(customer, day.month) for customer, day, *_ in stored]

    assert stored_after((1, "2011-01-01"), (2, "2011-02-01"), (2, "2011-03-01")) == [
        (1, 1),
        (2, 3),
    ]
    assert stored_after((2, "2011-06-01")) == [(1, 1)]
    assert stored_after(as_of=date(2011, 12, 31)) == [(1, 1), (2, 6)]


def test_old_copies_of_the_scores_can_expire(spark, tmp_path, out):
    shop_dir = write_tables(tmp_path / "shop", **EDGE_CASE_SHOP)
    for _ in range(2):
        append_table_file(shop_dir, "shop_orders", [])
    job = customers.stream_customer_segments
    scores = job(spark, shop_dir, output_dir=out, expire=True, pace=ONE_FILE_PER_BATCH)
    assert_matches_sql(scores, shop_dir, get_job_sql(job))
    assert len(list(Path(out, "customer_segments", "scores").iterdir())) == 2
