"""Check every job with an exact result against its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from buyerlens.cli import discover_jobs
from tests.shops import EDGE_CASE_SHOP
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    configured,
    get_job_sql,
    write_tables,
)

SORTED_REPORTS = {
    "buyers_over_threshold",
    "country_customers",
    "country_revenue",
    "customers_above_average",
    "segment_distribution",
    "segment_revenue",
    "top_buyers",
    "top_customers",
    "top_products",
}

JOBS_WITH_SQL = {name: job for name, job in discover_jobs().items() if get_job_sql(job)}

# Run the edge-case dataset with large-data plans, in a zone where one timestamp is in a DST gap.
NON_DEFAULT_SPARK_CONF = {
    **LARGE_DATA_SETTINGS,
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def comparisons(request, spark, sample_dir, tmp_path_factory):
    """Return a comparison future per selected job. The jobs are small, so they run concurrently."""
    data_dir, is_edge_case = sample_dir, request.param == "awkward"
    if request.param != "generated":
        tables = EDGE_CASE_SHOP if is_edge_case else {}
        data_dir = write_tables(tmp_path_factory.mktemp(request.param), **tables)

    def compare_with_sql(name):
        result_df = JOBS_WITH_SQL[name](spark, data_dir)
        sql = get_job_sql(JOBS_WITH_SQL[name])
        assert_matches_sql(result_df, data_dir, sql, ordered=name in SORTED_REPORTS)

    tests = (test for test in request.session.items if test.module is request.module)
    selected_jobs = sorted({test.callspec.params["name"] for test in tests})
    with configured(
        spark, NON_DEFAULT_SPARK_CONF if is_edge_case else {}
    ), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in selected_jobs}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
