"""Test exchange rate payload parsing. All payloads, including the malformed ones, are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from buyerlens.operators import rates
from buyerlens.sources.schemas import INPUT_SCHEMAS
from buyerlens.sources.tables import create_local_df
from tests.support import collect_sorted_rows

FALLBACK_RATE = Decimal("1.16")

VALID_PAYLOAD_RATES = {
    '{"base":"GBP","rates":{"EUR":1.2}}': "1.2",
    ' \n{"rates": {"EUR": 2}}\r\n\t': "2",
    '{"rates":{"EUR":1.0000005}}': "1.000001",
    '{"rates":{"EUR":-1.0000005}}': "-1.000001",
    '{"rates":{"EUR":1.00000049999999999999999}}': "1",
    '{"rates":{"EUR":12E-1}}': "1.2",
    '{"rates":{"EUR":0}}': "0",
    '{"rates":{"EUR":999999999999.999999}}': "999999999999.999999",
    '{"rates":{"EUR":"x","EUR":1.3}}': "1.3",
    '{"rates":5,"rates":{"EUR":1.4}}': "1.4",
    '{"rates":{"\\u0045UR":1.5}}': "1.5",
    '{"base":[],"rates":{"USD":{"a":1,"a":2},"EUR":1.6,"XXL":1e999}}': "1.6",
}

INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "<html>Back soon</html>",
    '{"result":"error"}',
    '{"rates":{"EUR":1.2}',
    '{"rates":{"EUR":1.2},}',
    '{"rates":{"EUR":1.2}} x',
    '{"rates":{"EUR":1.2}}]',
    '{"rates":{"EUR":1.2}},"x"]',
    '{"rates":{"EUR":1.2}},{"rates":{"EUR":1.2}}',
    '[{"rates":{"EUR":1.2}}]',
    "{'rates':{'EUR':1.2}}",
    '{"Rates":{"EUR":1.2}}',
    '{"rates":"{\\"EUR\\":1.2}"}',
    '{"rates":{"EUR":1.2},"rates":null}',
    *(
        f'{{"rates":{{"EUR":1.2,"EUR":{value}}}}}'
        for value in (
            '"1.2"',
            "null",
            "true",
            "[1]",
            "{}",
            "NaN",
            "01",
            "1e12",
            "1e999",
        )
    ),
]


def create_payloads_df(spark, payloads):
    rows = [
        (fetch_id, datetime(2011, 1, 1), payload)
        for fetch_id, payload in enumerate(payloads)
    ]
    return create_local_df(spark, rows, INPUT_SCHEMAS["rate_payloads"])


def test_parses_valid_payloads(spark):
    expected = list(enumerate(map(Decimal, VALID_PAYLOAD_RATES.values())))
    resolved_df = rates.resolve_rates(
        create_payloads_df(spark, VALID_PAYLOAD_RATES)
    ).filter("NOT is_fallback")
    extracted_df = rates.extract_rates(create_payloads_df(spark, VALID_PAYLOAD_RATES))
    assert collect_sorted_rows(resolved_df, "fetch_id", "rate") == expected
    assert collect_sorted_rows(extracted_df, "fetch_id", "rate") == expected


def test_invalid_payloads_use_fallback_and_yield_no_extracted_rates(spark):
    resolved_df = rates.resolve_rates(create_payloads_df(spark, INVALID_PAYLOADS))
    assert collect_sorted_rows(resolved_df, "rate", "is_fallback") == [
        (FALLBACK_RATE, True)
    ] * len(INVALID_PAYLOADS)
    assert (
        collect_sorted_rows(
            rates.extract_rates(create_payloads_df(spark, INVALID_PAYLOADS))
        )
        == []
    )


@pytest.mark.parametrize(
    ("replies", "expected"),
    [
        ([], FALLBACK_RATE),
        (['{"rates":{"EUR":1.2}}', ""], FALLBACK_RATE),
        (["", '{"rates":{"EUR":1.2}}'], Decimal("1.2")),
    ],
)
def test_latest_rate_uses_latest_fetch_even_if_it_failed(spark, replies, expected):
    assert rates.latest_rate(create_payloads_df(spark, replies)) == expected


def test_as_of_rate_lookup_matches_brute_force_scan(spark, as_if_large):
    rng = random.Random(0)
    timestamps = [
        datetime(2011, 1, 1) + timedelta(hours=6 * step) for step in range(400)
    ]
    fetches = [
        (rng.choice(timestamps[9:-9]), fetch_id, Decimal(fetch_id))
        for fetch_id in range(80)
    ]

    def get_expected_rate(ts):
        prior_fetches = [fetch for fetch in fetches if ts and fetch[0] <= ts]
        return max(prior_fetches)[2] if prior_fetches else FALLBACK_RATE

    result_df = rates.with_rate_as_of(
        create_local_df(spark, zip([*timestamps, None]), "at timestamp_ntz"),
        "at",
        create_local_df(
            spark, fetches, "fetched_at timestamp_ntz, fetch_id int, rate decimal(18,6)"
        ),
        FALLBACK_RATE,
    )
    assert collect_sorted_rows(result_df) == [
        (ts, get_expected_rate(ts)) for ts in [*timestamps, None]
    ]
