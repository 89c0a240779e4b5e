"""Positional inverted index with exact phrase and proximity search.

The index is partitioned by document into shards of a few megabytes of text. Each shard has one
posting list row per term, plus a document directory. Building the index requires no shuffle, and
posting list length is bounded by the shard size, even for the most frequent term.

Searches broadcast the phrases in blocks of bounded size. Each task selects the phrases whose rarest
term occurs in its shard and intersects their posting lists in ascending frequency order. Posting
lists are shuffled only when their shard crosses an input partition boundary.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buyerlens.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack_lists,
    batch_slices,
    concat_ranges,
    unpack_lists,
)
from buyerlens.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    select_keyed_texts,
    map_batches,
    store,
)
from buyerlens.llm.words import NOT_ALPHANUMERIC, split_words
from buyerlens.operators.joins import lookup_join

SHARD_BYTES = 4 << 20

# Approximate number of phrases per broadcast, and of candidate positions per batch within a task.
BLOCK_PHRASES = 100_000
PORTION_CANDIDATES = 1 << 20

_DIRECTORY = "array<struct<doc_id: bigint, text_hash: bigint, n_words: bigint>>"
_ENTRIES = f"shard string, term string, frequency int, positions binary, documents {_DIRECTORY}"
_POSITION = "<u4"


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into index terms: runs of digits, a-z and non-ASCII, after lowercasing A-Z."""
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


@dataclass(frozen=True)
class PhraseIndex:
    """Persisted index. ``entries`` holds posting lists and document directories (null ``term``)."""

    entries: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PhraseIndex":
        """Index all terms in ``docs``, writing to a new directory ``path`` or to scratch space."""
        entries = map_batches(
            select_keyed_texts(docs), _index_shard, _ENTRIES, SHARD_BYTES
        )
        return cls(store(entries, path))

    @classmethod
    def open(cls, spark: SparkSession, *paths: str) -> "PhraseIndex":
        """Load the indexes at ``paths`` as a single index, which allows incremental indexing."""
        return cls(spark.read.schema(_ENTRIES).parquet(*paths))

    def documents(self) -> DataFrame:
        """Return the ``doc_id``, ``text_hash`` and ``n_words`` of each indexed row."""
        return self.entries.select(inline("documents"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all in-order occurrences of each phrase's ``terms`` within a single document.

        ``slop`` is the total number of extra words allowed between the terms. Returns ``doc_id``,
        ``text_hash``, ``phrase_id`` and the word offsets ``start`` and ``end``, using the earliest
        end for each start. Phrases with no terms never match.
        """
        if slop < 0:
            raise ValueError("slop must not be negative.")
        queries = phrases.select("phrase_id", array_compact("terms").alias("terms"))
        queries = store(queries.where(size("terms") > 0).distinct())
        n_blocks = max(1, math.ceil(queries.count() / BLOCK_PHRASES))
        queries = queries.withColumn(
            "block", pmod(F.hash("phrase_id", "terms"), lit(n_blocks))
        )
        query_terms = queries.select("*", posexplode("terms").alias("place", "term"))
        vocabulary = store(query_terms.select("term").distinct())
        postings = lookup_join(self.entries.drop("documents"), vocabulary, "term")

        frequencies = store(
            postings.groupBy("term").agg(F.sum("frequency").alias("frequency"))
        )
        by_rarity = sort_array(collect_list(struct("frequency", "place")))["place"]
        plans = store(
            lookup_join(query_terms, frequencies, "term")
            .groupBy(queries.columns)
            .agg(by_rarity.alias("by_rarity"))
            .where(size("by_rarity") == size("terms"))
            .withColumn("rarest", get("terms", col("by_rarity")[0]))
        )
        blocks = (plans.where(col("block") == i).drop("block") for i in range(n_blocks))
        return reduce(
            DataFrame.union, (self._search_block(block, slop) for block in blocks)
        )

    def _search_block(self, plans: DataFrame, slop: int) -> DataFrame:
        """Search one phrase block, materializing the matches so its broadcast can be destroyed."""
        fields = StructType.fromDDL(
            "doc_id bigint, text_hash bigint, start bigint, end bigint"
        )
        schema = to_arrow_schema(
            fields.add("phrase_id", plans.schema["phrase_id"].dataType)
        )
        combined_schema = StructType([*fields, *self.entries.schema])
        empty = to_arrow_schema(combined_schema).empty_table()
        phrases = plans.toArrow()
        terms = pc.unique(pc.list_flatten(phrases["terms"]))
        broadcast_block = plans.sparkSession.sparkContext.broadcast((phrases, terms))

        def search_shard(entries: pa.Table) -> pa.Table:
            phrases, _ = broadcast_block.value
            queries = phrases.filter(pc.is_in(phrases["rarest"], entries["term"]))
            if not queries.num_rows:
                return schema.empty_table()
            return pa.table(
                _ShardSearch(queries, entries, slop).matches(), schema=schema
            )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Yield matches for complete shards and the entries to shuffle for partial shards."""
            _, terms = broadcast_block.value
            for entries in _iter_shard_runs(batches):
                is_needed = pc.or_(
                    pc.is_in(entries["term"], terms), entries["term"].is_null()
                )
                needed = entries.filter(is_needed)
                rows = search_shard(needed) if _is_complete_shard(entries) else needed
                yield from pa.concat_tables(
                    [empty, rows], promote_options="default"
                ).to_batches()

        # Use empty arrays: Spark takes quadratic time to send consecutive null arrays to Python.
        index = self.entries.withColumn("documents", coalesce("documents", array()))
        results = store(index.mapInArrow(search_partition, combined_schema))
        is_entry = col("shard").isNotNull()
        remaining = (
            results.where(is_entry).groupBy("shard").applyInArrow(search_shard, fields)
        )
        matches = store(results.where(~is_entry).select(fields.names).union(remaining))
        broadcast_block.destroy()
        return matches


def _iter_shard_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Group consecutive entries by shard, across batch boundaries."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["shard"]).run_ends.to_pylist()]
        )
    )
    for _, run in groupby(chunks, lambda chunk: chunk["shard"][0].as_py()):
        yield pa.Table.from_batches(run)


def _is_complete_shard(entries: pa.Table) -> bool:
    """Return whether the entries' total position count equals their directory's word count."""
    n_words = pc.struct_field(pc.list_flatten(entries["documents"]), "n_words")
    return pc.sum(entries["frequency"]).as_py() == pc.sum(n_words).as_py()


def _index_shard(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"], NOT_ALPHANUMERIC, lower=True)
    term_ids, terms = words.numbered()
    postings = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(words)))
    frequencies = np.bincount(term_ids, minlength=len(terms) + 1)
    documents = pa.StructArray.from_arrays(
        [*(batch[column] for column in DOCUMENT_KEY), words.counts],
        [*DOCUMENT_KEY, "n_words"],
    )
    is_term_row = np.arange(len(terms) + 1) < len(terms)
    return {
        "shard": pa.repeat(uuid.uuid4().hex, len(terms) + 1),
        "term": pa.concat_arrays([terms.view(pa.string()), pa.nulls(1, pa.string())]),
        "frequency": frequencies,
        "positions": pack_lists(
            postings.astype(_POSITION), lengths_to_offsets(frequencies)
        ),
        "documents": pa.ListArray.from_arrays(
            lengths_to_offsets(~is_term_row * len(documents)),
            documents,
            mask=pa.array(is_term_row),
        ),
    }


class _ShardSearch:
    """Phrase search over a single shard. Candidates are (phrase index, start position) pairs."""

    def __init__(self, queries: pa.Table, entries: pa.Table, slop: int) -> None:
        self._slop = slop
        self._phrase_ids = queries["phrase_id"]
        self._documents = pc.list_flatten(entries["documents"]).combine_chunks()
        self._positions, self._list_offsets = unpack_lists(
            entries["positions"], _POSITION
        )
        # Pack (list index, position) into one sorted array so one binary search covers all lists.
        postings = parent_indices(np.diff(self._list_offsets)) << 32 | self._positions
        self._postings = np.append(postings, np.iinfo(np.int64).max)
        self._lengths = np.asarray(pc.list_value_length(queries["terms"]))
        self._offsets = lengths_to_offsets(self._lengths)[:-1]
        self._by_rarity = np.asarray(pc.list_flatten(queries["by_rarity"]))
        list_indices = pc.index_in(pc.list_flatten(queries["terms"]), entries["term"])
        self._list_of_term = np.asarray(
            list_indices.fill_null(entries.num_rows), np.int64
        )

    def matches(self) -> Columns:
        term_offsets = self._by_rarity[self._offsets]
        rarest = self._list_of_term[self._offsets + term_offsets]
        sizes = np.diff(self._list_offsets)[rarest]
        results = []
        for batch in batch_slices(sizes * (self._slop + 1), PORTION_CANDIDATES):
            phrases = batch.start + parent_indices(sizes[batch])
            anchors = self._positions[
                concat_ranges(self._list_offsets[rarest[batch]], sizes[batch])
            ]
            starts = anchors.astype(np.int64) - term_offsets[phrases]
            results.append(
                self._in_order(*self._intersect(*self._widen(phrases, starts)))
            )
        phrases, starts, ends = map(np.concatenate, zip(*results))

        doc_offsets = lengths_to_offsets(np.asarray(self._documents.field("n_words")))
        doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
        is_within_doc = ends <= doc_offsets[doc_indices + 1]
        doc_indices = doc_indices[is_within_doc]
        return {
            **{
                column: self._documents.field(column).take(doc_indices)
                for column in DOCUMENT_KEY
            },
            "start": starts[is_within_doc] - doc_offsets[doc_indices],
            "end": ends[is_within_doc] - doc_offsets[doc_indices],
            "phrase_id": self._phrase_ids.take(phrases[is_within_doc]),
        }

    def _next(
        self, phrases: np.ndarray, term_offsets: np.ndarray, min_pos: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position >= ``min_pos``, or an out-of-range value if none."""
        base_keys = self._list_of_term[self._offsets[phrases] + term_offsets] << 32
        return (
            self._postings[np.searchsorted(self._postings, base_keys + min_pos)]
            - base_keys
        )

    def _widen(
        self, phrases: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add earlier start positions to allow for slop before the rarest term."""
        shifted_starts = starts[:, None] - np.arange(self._slop + 1)
        candidates = np.sort(
            ((phrases[:, None] << 32) + shifted_starts)[shifted_starts >= 0]
        )
        candidates = candidates[np.diff(candidates, prepend=-1) > 0]
        return candidates >> 32, candidates & 0xFFFFFFFF

    def _intersect(
        self, phrases: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep candidates whose other terms occur at their offsets or up to slop words later."""
        for rank in range(1, self._lengths.max()):
            ranks = np.minimum(rank, self._lengths[phrases] - 1)
            offsets = self._by_rarity[self._offsets[phrases] + ranks]
            mask = (
                self._next(phrases, offsets, starts + offsets)
                <= starts + offsets + self._slop
            )
            phrases, starts = phrases[mask], starts[mask]
        return phrases, starts

    def _in_order(
        self, phrases: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Keep candidates whose terms occur in order from the start, and add end positions."""
        if not self._slop:
            return phrases, starts, starts + self._lengths[phrases]
        ends = starts
        for offset in range(self._lengths.max()):
            has_term = offset < self._lengths[phrases]
            ends = np.where(
                has_term, self._next(phrases, offset * has_term, ends), ends - 1
            )
            mask = ends <= starts + offset + (self._slop if offset else 0)
            phrases = phrases[mask]
            starts = starts[mask]
            ends = ends[mask] + 1
        return phrases, starts, ends
