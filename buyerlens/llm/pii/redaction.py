"""Detect and redact PII. Both operations are projections and require no shuffle.

Results depend only on each row's text, so IDs may be null or duplicated, and identical rows
produce identical output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    upper,
)

from buyerlens.llm.pii.boosting import SpanModel
from buyerlens.llm.pii.candidates import features, find_candidates
from buyerlens.llm.pii.spans import let, replace_spans, with_reach


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column with the PII detected in each full ``text``, sorted by start offset.

    Each span has a ``kind``, ``start`` and ``end`` character offsets, and a model ``score``.
    Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are
    flagged ``certain`` and always reported, even if they overlap. Other candidates are reported if
    they meet their kind's threshold and are not contained in another accepted span. Ties between
    equal spans go to the kind that sorts first. Null or empty text yields no spans, an existing
    ``spans`` column is overwritten, and empty input returns an empty DataFrame.
    """
    text = make_valid_utf8(coalesce("text", lit("")))
    return docs.withColumn("spans", let(text, lambda text: _select_spans(text, model)))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each ``find_personal_data`` span with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans share a single placeholder. All other text and nulls are preserved.
    """

    def build_placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    def redact(text: Column) -> Column:
        return replace_spans(text, _select_spans(text, model), build_placeholder)

    return docs.withColumn("text", let(make_valid_utf8("text"), redact))


def _select_spans(text: Column, model: SpanModel) -> Column:
    def score_candidate(candidate: Column) -> Column:
        # The first field sorts enclosing spans first, and ``certain`` spans first on equal offsets.
        sort_key = struct(candidate["start"], -candidate["end"], ~candidate["certain"])
        return struct(
            sort_key.alias("order"),
            *(
                candidate[name].alias(name)
                for name in ("kind", "start", "end", "certain")
            ),
            model.score(features(candidate)).alias("score"),
        )

    accepted = F.filter(
        transform(find_candidates(text), score_candidate),
        lambda span: span["certain"] | (span["score"] >= model.threshold(span["kind"])),
    )
    outermost = F.filter(
        let(sort_array(accepted), with_reach),
        lambda span: span["certain"] | (span["end"] > span["reach"]),
    )
    return transform(outermost, lambda span: span.dropFields("order", "reach"))
