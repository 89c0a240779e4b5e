"""Gradient-boosted trees for scoring PII candidates, with a redaction threshold per kind.

The trees are trained with Spark ML, exported as plain data and evaluated with array functions.
Scoring happens within each row, so candidates are never exploded, shuffled or sent to Python.
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    count_if,
    create_map,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from buyerlens.llm.pii.candidates import PII_KINDS, features, find_candidates
from buyerlens.llm.pii.spans import let
from buyerlens.sources.scratch import materialize, scratch_scope

# Minimum intersection over union (IoU) with a labelled span of the same kind for a positive label.
MIN_OVERLAP = 0.8

# Score bucket width for the threshold search. Bucketing bounds the rows collected to the driver.
SCORE_STEP = 0.01

_NODE_SCHEMA = "struct<feature: int, limit: double, low: int, high: int, value: double>"


@dataclass(frozen=True)
class BoostingConfig:
    """Training settings. Trees are fitted on at most ``max_fitted`` candidates, sampled by hash.

    One in every ``held_out_every`` texts is held out, and all its candidates are used for threshold
    calibration. ``miss_cost`` is the cost of a false negative relative to a false positive.
    """

    trees: int = 16
    depth: int = 7
    step_size: float = 0.3
    max_fitted: int = 200_000
    held_out_every: int = 4
    miss_cost: float = 2.0


class Calibration(NamedTuple):
    """A kind's threshold and held-out true positive, false negative and false positive counts."""

    threshold: float
    caught: int
    missed: int
    needless: int


@dataclass(frozen=True)
class SpanModel:
    """Tree ensemble stored as root-first node lists. Leaves hold values and point to themselves."""

    trees: list[list[dict]]
    depth: int
    calibration: dict[str, Calibration]

    def score(self, vector: Column) -> Column:
        """Sum the leaf values for a ``features`` vector, giving roughly half the log odds."""
        trees = F.from_json(
            lit(json.dumps(self.trees)), f"array<array<{_NODE_SCHEMA}>>"
        )
        levels = array_repeat(lit(0), self.depth)

        def score_tree(tree: Column, vector: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_left = vector[node["feature"]] <= node["limit"]
                return tree[when(is_left, node["low"]).otherwise(node["high"])]

            return aggregate(levels, tree[0], descend)["value"]

        def sum_tree_scores(vector: Column) -> Column:
            return aggregate(
                trees, lit(0.0), lambda acc, tree: acc + score_tree(tree, vector)
            )

        return let(vector, sum_tree_scores)

    def threshold(self, kind: Column) -> Column:
        pairs = ((name, entry.threshold) for name, entry in self.calibration.items())
        return create_map(*(lit(item) for pair in pairs for item in pair))[kind]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "SpanModel":
        data = json.loads(text)
        calibration = {
            kind: Calibration(*entry) for kind, entry in data["calibration"].items()
        }
        return cls(data["trees"], data["depth"], calibration)


def train_span_model(
    examples: DataFrame, config: BoostingConfig = BoostingConfig()
) -> SpanModel:
    """Train a model on rows of ``text`` and all its ``spans`` (``kind``, ``start``, ``end``).

    Null ``spans`` are treated as empty. Raises ``ValueError`` if there are no training candidates.
    """
    with scratch_scope(examples.sparkSession):
        labelled = materialize(_label_candidates(examples))
        is_held_out = pmod("text_hash", lit(config.held_out_every)) == 0
        trees = _fit_trees(labelled.filter(~is_held_out), config)
        score = SpanModel(trees, config.depth, {}).score(col("features"))
        counts = (
            labelled.filter(is_held_out)
            .groupBy("kind", floor(score / SCORE_STEP).alias("level"))
            .agg(
                count_if("label").alias("right"), count_if(~col("label")).alias("wrong")
            )
            .collect()
        )
    calibration = {
        kind: _calibrate([row for row in counts if row.kind == kind], config.miss_cost)
        for kind in PII_KINDS
    }
    return SpanModel(trees, config.depth, calibration)


def _label_candidates(examples: DataFrame) -> DataFrame:
    candidate = col("candidate")

    def matches_candidate(span: Column) -> Column:
        starts, ends = ((candidate[field], span[field]) for field in ("start", "end"))
        overlap = least(*ends) - greatest(*starts)
        union = greatest(*ends) - least(*starts)
        return (candidate["kind"] == span["kind"]) & (overlap >= MIN_OVERLAP * union)

    exploded = explode(find_candidates(col("text"))).alias("candidate")
    return examples.select(
        xxhash64("text").alias("text_hash"), "spans", exploded
    ).select(
        "text_hash",
        "candidate.kind",
        features(candidate).alias("features"),
        coalesce(exists("spans", matches_candidate), lit(False)).alias("label"),
    )


def _fit_trees(labelled: DataFrame, config: BoostingConfig) -> list[list[dict]]:
    sample = labelled.orderBy("text_hash", "features", "label").limit(config.max_fitted)
    sample = materialize(sample)
    if sample.isEmpty():
        raise ValueError("The examples hold no candidate to learn from.")
    classifier = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.step_size,
        minInstancesPerNode=3,
        checkpointInterval=-1,
        seed=0,
    )
    model = classifier.fit(
        sample.select(
            array_to_vector("features").alias("features"), col("label").cast("double")
        )
    )
    return [
        _parse_tree_nodes(iter(tree.toDebugString.splitlines()[1:]), weight)
        for tree, weight in zip(model.trees, model.treeWeights, strict=True)
    ]


def _parse_tree_nodes(
    lines: Iterator[str], weight: float, node_id: int = 0
) -> list[dict]:
    """Parse the next subtree of a Spark ML debug string, numbering nodes from ``node_id``."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        value = weight * float(line.removeprefix("Predict: "))
        return [
            {
                "feature": 0,
                "limit": 0.0,
                "low": node_id,
                "high": node_id,
                "value": value,
            }
        ]
    feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_nodes = _parse_tree_nodes(lines, weight, node_id + 1)
    next(lines)
    right_id = node_id + 1 + len(left_nodes)
    split = {
        "feature": int(feature),
        "limit": float(limit),
        "low": node_id + 1,
        "high": right_id,
    }
    return [split, *left_nodes, *_parse_tree_nodes(lines, weight, right_id)]


def _calibrate(counts: Sequence[Row], miss_cost: float) -> Calibration:
    """Select the lowest-cost threshold, breaking ties by proximity to zero (even odds)."""

    def evaluate(bucket: int) -> Calibration:
        true_positives = sum(row.right for row in counts if row.level >= bucket)
        false_negatives = sum(row.right for row in counts if row.level < bucket)
        false_positives = sum(row.wrong for row in counts if row.level >= bucket)
        return Calibration(
            bucket * SCORE_STEP, true_positives, false_negatives, false_positives
        )

    buckets = sorted({0, *(row.level + offset for row in counts for offset in (0, 1))})
    return min(
        map(evaluate, buckets),
        key=lambda c: (miss_cost * c.missed + c.needless, abs(c.threshold)),
    )
