import posixpath
import random
import re

from buyerlens.llm import queries, queries_sql, url_filter
from buyerlens.llm.url_filter import drop_blocked, evaluate_urls
from buyerlens.llm.urls import canonical_path
from buyerlens.sources.tables import create_local_df
from tests.llm.brute_force import fold
from tests.llm.corpora import (
    clashing_columns_preserved,
    run_duckdb_query,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import in_order, collect_sorted_rows

RESULT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def run_url_filter(spark, urls, rules, **options):
    pages = create_local_df(spark, urls, "page_id bigint, url string").repartition(3)
    rules = create_local_df(spark, rules, "host string, path string, verdict string")
    return evaluate_urls(
        with_clashing_columns(pages, "verdict", "host", "stem"), rules, **options
    )


def brute_force_verdicts(urls, rules):
    for page_id, url in urls:
        match = re.search("://([^/?#]*)([^?#]*)", url or "")
        host, path = (fold(match[1]), match[2]) if match else ("", "")
        matching_rules = [
            (len(h + p), len(h), verdict == "block", h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        yield page_id, host, path, *(
            max(matching_rules)[3:] if matching_rules else (None, "allow")
        )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTPS://WWW.Example.COM/en/a?x=/#y": ("www.example.com/en/", "allow"),
        "http://a.b.www.example.com/en/": ("www.example.com/en/", "allow"),
        "http://awww.example.com/en/1": ("example.com/en/", "block"),
        "http://example.com/en": ("com/", "allow"),
        "http://example.com/EN/": ("com/", "allow"),
        "http://badexample.com/en/": ("com/", "allow"),
        "http://example.com?to=http://a.net/es/": (None, "allow"),
        "http://a.net:80/es/": (None, "allow"),
        "://net/fr/" + "long/" * 100_000: ("net/fr/", "block"),
        "http://" + "sub." * 100_000 + "net/es/": ("net/es/", "block"),
        "a.net/es/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    rows = (
        run_url_filter(spark, enumerate(expected), queries.URL_RULES)
        .orderBy("page_id")
        .collect()
    )
    assert [(row.rule, row.verdict) for row in rows] == list(expected.values())
    assert [(row.host, row.path) for row in rows[-3:]] == [("", "")] * 3
    assert clashing_columns_preserved(rows)


def test_handles_hash_prefix_collisions_ties_and_host_skew(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(url_filter, "HASH_PREFIX_BYTES", 1)
    rng = random.Random(0)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "É"], k=rng.randint(1, 4)))

    def random_path():
        return "/" + "".join(rng.choices("/xé", k=rng.randrange(5)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(600)
    ]
    urls = [(i, f"http://{random_host()}{random_path()}") for i in range(3000)] + [
        (None, "http://a.b/x")
    ] * 3000
    expected = in_order(brute_force_verdicts(urls, rules))
    assert (
        collect_sorted_rows(run_url_filter(spark, urls, rules), *RESULT_COLUMNS)
        == expected
    )


def test_incomplete_rules_and_empty_tables(spark):
    urls = [(1, "http://a.org"), (2, "http://b.org/"), (3, None)]
    invalid_rules = [(None, "/", "allow"), ("", "", "allow"), ("b.org", "/", None)]
    rules = [("A.org", None, "allow"), *invalid_rules]
    assert collect_sorted_rows(
        run_url_filter(spark, urls, rules, default="block"),
        "page_id",
        "rule",
        "verdict",
    ) == [
        (1, "a.org", "allow"),
        (2, None, "block"),
        (3, None, "block"),
    ]
    assert (
        collect_sorted_rows(run_url_filter(spark, urls, []), "rule", "verdict")
        == [(None, "allow")] * 3
    )
    assert run_url_filter(spark, [], rules).count() == 0


def test_blocks_non_canonical_variants_of_blocked_url(spark):
    # The username and password are synthetic.
    blocked_urls = [
        "http://example.com:8080/en/",
        "http://www.example.com:secret@Example.COM.:/en/",
        "http://%45xample..com/%65%6e/",
        "http://example.com/fr/../en/.",
        "http://example.com/../%2E%2e//en/a/..?to=/fr/",
        " http:\\\\exam\tple.com\\en\\\n ",
    ]
    verdicts_df = run_url_filter(
        spark, enumerate(blocked_urls), queries.URL_RULES, canonical=True
    )
    assert set(collect_sorted_rows(verdicts_df, "host", "path", "verdict")) == {
        ("example.com", "/en/", "block")
    }

    allowed_urls = [
        "http://example.com@a.org/en/",
        "http://example.com/en/../fr/",
        "",
        None,
        None,
    ]
    allowed_urls += ["http://example.com/en%2F", "http://a.org/" + "long/" * 100_000]
    urls = [(None, url) for url in blocked_urls + allowed_urls]
    pages = with_clashing_columns(
        create_local_df(spark, urls, "page_id bigint, url string"), "host"
    )
    rules = create_local_df(
        spark, queries.URL_RULES, "host string, path string, verdict string"
    )
    filtered_df = drop_blocked(pages, rules)
    assert collect_sorted_rows(filtered_df, "url") == in_order(
        (url,) for url in allowed_urls
    )
    assert filtered_df.dtypes == pages.dtypes and clashing_columns_preserved(
        filtered_df.collect()
    )


def test_canonical_path_matches_posix_normalization(spark):
    def decode_unreserved(match):
        character = chr(int(match[1], 16))
        return character if re.fullmatch("[A-Za-z0-9._~-]", character) else match[0]

    def normalize_path(path):
        decoded = re.sub("%([0-9A-Fa-f]{2})", decode_unreserved, path)
        normalized = posixpath.normpath("/" + decoded.lstrip("/"))
        return (
            normalized.rstrip("/") + "/"
            if decoded.endswith(("/", "/.", "/.."))
            else normalized
        )

    rng = random.Random(0)
    fragments = [*"///..a+%é", "/..", "%2e", "%2F", "%25", "41"]
    paths = [
        "/" + "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)
    ]
    paths += ["", *(f"/a%{code:02x}" for code in range(256))]
    urls_df = create_local_df(
        spark, [(p, f"http://a.org{p}") for p in paths], "path string, url string"
    )
    assert collect_sorted_rows(urls_df, "path", canonical_path("url")) == in_order(
        (p, normalize_path(p)) for p in paths
    )


def test_job_matches_brute_force_and_sql(spark, sample_dir):
    urls = read_table_rows(sample_dir, "pages", "page_id", "url")
    expected = in_order(brute_force_verdicts(urls, queries.URL_RULES))
    assert collect_sorted_rows(queries.url_verdicts(spark, sample_dir)) == expected
    assert run_duckdb_query(sample_dir, queries_sql.URL_VERDICTS) == expected
