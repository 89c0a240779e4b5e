"""RFM scoring rules: segments from quintile scores, and scores from fixed thresholds."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, from_json, lit

from buyerlens.functions.numbers import MONEY_TYPE


class SegmentRule(NamedTuple):
    name: str
    min_r_score: int
    min_f_score: int


# Marketing segments in priority order. The first rule with both minimum scores met applies.
SEGMENT_RULES = (
    SegmentRule("Champions", 4, 4),
    SegmentRule("Loyal Customers", 3, 3),
    SegmentRule("Potential Loyalists", 4, 2),
    SegmentRule("At Risk", 3, 2),
    SegmentRule("Cant Lose Them", 1, 4),
    SegmentRule("Hibernating", 1, 2),
)
OTHER_SEGMENT = "Others"
SEGMENTS = (*(rule.name for rule in SEGMENT_RULES), OTHER_SEGMENT)


def segment_label(
    r_score: Column, f_score: Column, rules: Sequence[SegmentRule] = SEGMENT_RULES
) -> Column:
    """Return the segment for single-digit recency and frequency scores. Spend is not used.

    The rules are expanded into a lookup table, so each score is evaluated once. A CASE WHEN chain
    would repeat the score expressions wherever Spark inlines them, exceeding JVM code size limits.
    """

    def match_segment(r: int, f: int) -> str:
        matches = (
            rule.name
            for rule in rules
            if r >= rule.min_r_score and f >= rule.min_f_score
        )
        return next(matches, OTHER_SEGMENT)

    lookup_json = json.dumps(
        [match_segment(r, f) for r in range(10) for f in range(10)]
    )
    return from_json(lit(lookup_json), "array<string>")[r_score * 10 + f_score]


def combine_rfm_scores(r_score: Column, f_score: Column, m_score: Column) -> Column:
    """Combine three single-digit scores into one RFM score, such as 524."""
    return r_score * 100 + f_score * 10 + m_score


@dataclass(frozen=True)
class Thresholds:
    """Inclusive thresholds for scores 5, 4, 3 and 2. Any other value, including null, scores 1.

    Each rule is defined once as a SQL expression, shared by the DataFrame and SQL APIs.
    """

    max_recency_days: tuple[int, ...] = (30, 60, 90, 120)
    min_orders: tuple[int, ...] = (5, 4, 3, 2)
    min_spend: tuple[Decimal, ...] = (
        Decimal(150),
        Decimal(100),
        Decimal(50),
        Decimal(20),
    )

    def __post_init__(self) -> None:
        ascending_bounds = (
            self.max_recency_days,
            self.min_orders[::-1],
            self.min_spend[::-1],
        )
        if any(
            len(bounds) != 4 or list(bounds) != sorted(bounds)
            for bounds in ascending_bounds
        ):
            raise ValueError(
                "Each ladder needs four bounds, from the strictest to the loosest."
            )

    def r_score(self, recency_col: str) -> Column:
        """Return the recency score for the given column."""
        return expr(_build_score_case_sql(recency_col, "<=", self.max_recency_days))

    def rfm_score(self, recency_col: str, orders_col: str, spend_col: str) -> Column:
        """Return the combined RFM score, from 111 to 555, for the given columns."""
        return expr(self._rule(recency_col, orders_col, spend_col))

    def register(
        self, spark: SparkSession, name: str = "fixed_rfm_score", temporary: bool = True
    ) -> None:
        """Register the scoring rule as the SQL function ``name(recency_days, orders, spend)``.

        Unless ``temporary`` is set, the function persists in the catalog for other sessions. Spark
        inlines it into the calling query. Spend is rounded to whole cents.
        """
        spark.sql(
            f"CREATE OR REPLACE {'TEMPORARY' if temporary else ''} FUNCTION {name}"
            f"(recency_days INT, orders BIGINT, spend {MONEY_TYPE}) RETURNS INT "
            f"RETURN {self._rule('recency_days', 'orders', 'spend')}"
        )

    def _rule(self, recency_col: str, orders_col: str, spend_col: str) -> str:
        r_score = _build_score_case_sql(recency_col, "<=", self.max_recency_days)
        f_score = _build_score_case_sql(orders_col, ">=", self.min_orders)
        m_score = _build_score_case_sql(spend_col, ">=", self.min_spend)
        return f"100 * {r_score} + 10 * {f_score} + {m_score}"


DEFAULT_THRESHOLDS = Thresholds()


def split_rfm_score(rfm_score: Column) -> dict[str, Column]:
    """Split a three-digit RFM score into ``r_score``, ``f_score`` and ``m_score``."""
    return {
        "r_score": (rfm_score / 100).cast("int"),
        "f_score": (rfm_score / 10).cast("int") % 10,
        "m_score": rfm_score % 10,
    }


def _build_score_case_sql(
    column: str, comparison: str, bounds: Sequence[int | Decimal]
) -> str:
    when_clauses = " ".join(
        f"WHEN `{column}` {comparison} {Decimal(str(bound)):f} THEN {score}"
        for score, bound in zip((5, 4, 3, 2), bounds, strict=True)
    )
    return f"(CASE {when_clauses} ELSE 1 END)"
