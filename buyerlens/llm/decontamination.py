"""Detect benchmark contamination in training documents to keep evaluation scores meaningful."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from buyerlens.llm.frames import (
    DOCUMENT_KEY,
    document_key_columns,
    store,
    storing_only_the_result,
    left_join_lookup,
    anti_join_lookup,
)
from buyerlens.llm.phrase_index import PhraseIndex, extract_terms


def build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's ``window``-term n-grams as phrases. Shorter items yield one phrase."""
    if window < 1:
        raise ValueError("window must be at least 1.")
    items = benchmark.select(
        col("item_id").alias("phrase_id"), extract_terms("text").alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, window))
    return items.select("phrase_id", explode(ngrams).alias("terms"))


def contamination_in_index(
    index: PhraseIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return each indexed row's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    ``doc_id``, ``text_hash``, ``n_words``  as in the index
    ``matches``       word offsets of each benchmark n-gram match, allowing up to ``slop``
                      inserted words
    ``n_hit``         number of words covered by any match
    ``item_ids``      sorted ids of the matched benchmark items
    ``contaminated``  whether there is at least one match

    Matching depends only on the text, so ids may be null or duplicated. Texts and items without
    words never match. Duplicate items count once. Items with a null id match but are omitted from
    ``item_ids``. Texts are not truncated, other columns are ignored, and either input may be empty.
    """
    matches = index.search(build_benchmark_ngrams(benchmark, window), slop)
    matches_by_doc = matches.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set(struct("start", "end"))).alias("matches"),
        sort_array(collect_set("phrase_id")).alias("item_ids"),
    )
    join_keys = {column: col(column) for column in DOCUMENT_KEY}
    annotated_docs = left_join_lookup(
        index.documents(), join_keys, store(matches_by_doc)
    ).withColumns(
        {column: coalesce(column, array()) for column in ("matches", "item_ids")}
    )
    return annotated_docs.withColumns(
        {"n_hit": _covered_length(col("matches")), "contaminated": size("matches") > 0}
    )


@storing_only_the_result
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Run ``contamination_in_index`` on a temporary index built from ``docs``."""
    return contamination_in_index(PhraseIndex.build(docs), benchmark, window, slop)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark n-gram, leaving the rest unchanged."""
    contamination = find_contamination(docs, benchmark, window, slop)
    return anti_join_lookup(
        docs, document_key_columns(), contamination.filter("contaminated")
    )


def _covered_length(sorted_spans: Column) -> Column:
    def build_state(total: Column, max_end: Column) -> Column:
        return struct(
            total.cast("bigint").alias("total"), max_end.cast("bigint").alias("reach")
        )

    def add_span(acc: Column, span: Column) -> Column:
        start, end = (greatest(span[field], acc["reach"]) for field in ("start", "end"))
        return build_state(acc["total"] + end - start, end)

    return aggregate(sorted_spans, build_state(lit(0), lit(0)), add_span)["total"]
