import csv
import re
from pathlib import Path

import pytest

from buyerlens import cli
from tests.shops import SMALL_SHOP
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *options, tables=SMALL_SHOP):
        shop_dir = write_tables(tmp_path / "shop", **tables)
        cli.run(spark, cli.build_parser().parse_args([job, shop_dir, *options]))

    return run_job


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for command in ([], *([name] for name in cli.discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
    assert "--recency-top" in capsys.readouterr().out


def test_readme_job_list_matches_discovered_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^- `(\w+)`", readme, re.MULTILINE)) == sorted(
        cli.discover_jobs()
    )


def test_options_are_passed_to_job(spark, run, out):
    options = "--frequency orders --recency-top 5 --before 2011-12-02 --rate 2".split()
    run("current_scores", *options, "--save", out)
    scores = collect_sorted_rows(
        spark.read.parquet(out), "frequency", "r_score", "monetary"
    )
    assert [(*row[:2], float(row[2])) for row in scores] == [(1, 1, -20), (2, 5, 219.7)]


def test_parses_grouped_and_multi_value_options(spark, run, out):
    run("fixed_scores", "--min-spend", "4", "3", "2", "-10.00", "--save", out)
    assert collect_sorted_rows(spark.read.parquet(out), "rfm_score") == list(
        zip([111, 112, 511, 515, 525])
    )


def test_csv_output_round_trips_through_standard_reader(run, out):
    country = ' "Far", away\\ '
    tables = {"shop_customers": [(1, country), (2, country)]}
    run("country_customers", "--save", out, "--format", "csv", tables=tables)
    (part_file,) = Path(out).glob("*.csv")
    assert list(csv.reader(part_file.read_text().splitlines()))[1:] == [[country, "2"]]


def test_prints_result_by_default(run, capsys):
    run("top_customers", "--limit", "1")
    assert "109.85" in capsys.readouterr().out


@pytest.mark.parametrize(
    "option", [["--rate", "high"], ["--before", "June"], ["--unknown"]]
)
def test_invalid_options_exit_with_usage_error(option):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(["customer_segments", "anywhere", *option])
