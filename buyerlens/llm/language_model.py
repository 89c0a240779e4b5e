"""Score texts with a hidden Markov language model trained on the corpus itself.

Texts with a low per-token likelihood are garbled or outliers. The hidden states learn to represent
languages and styles, so each text is scored relative to similar texts.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end-of-text token is appended.
States emit word classes: every word that occurs at least ``min_count`` times has its own class,
with no limit on vocabulary size, and all rarer words share one. Within a class, a word's
probability is proportional to its count plus ``PSEUDO_COUNT``, and all out-of-vocabulary words
count as one extra word. Emissions are stored in a Spark table. Each task keeps those of the most
frequent words in memory and receives those of the other words in its texts through a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    crc32,
    exp,
    floor,
    length,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    posexplode,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from buyerlens.llm.arrays import (
    compress_ints,
    inflate,
    list_sums,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
)
from buyerlens.llm.frames import (
    BATCH_BYTES,
    Columns,
    map_batches,
    apply_batch_udf,
    store,
    storing_only_the_result,
)
from buyerlens.llm.hmm import HiddenMarkovModel, expected_counts, log10_likelihoods
from buyerlens.llm.shards import (
    FIRST_JOINED_KEY,
    PART_SCHEMA,
    BlockLookupResult,
    Shards,
    sum_by_key,
)
from buyerlens.llm.words import split_words
from buyerlens.sources.scratch import scratch_path, scratch_scope

PSEUDO_COUNT = 0.1

# Maximum size and word length of each task's in-memory vocabulary. Other words are looked up
# with a join, which gives equivalent results.
HELD_WORDS = 1 << 18
HELD_WORD_BYTES = 64

# Bytes of text per vocabulary lookup block, and tokens per forward-backward batch.
# A text that exceeds either limit is processed without splitting.
BLOCK_BYTES = BATCH_BYTES
PORTION_TOKENS = 1 << 19

# Words never contain whitespace, so none can collide with the end-of-text token.
_END = b"\n"

# Reserved shard for each iteration's log-likelihood, initial state counts and transition counts.
_CHAIN = -1


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and number of Baum-Welch iterations over the corpus.

    Every word that occurs at least ``min_count`` times gets its own class.
    """

    states: int = 8
    passes: int = 6
    min_count: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.states < 1:
            raise ValueError("There must be at least one state.")


@dataclass(frozen=True)
class LanguageModel:
    """A trained hidden Markov language model.

    ``counts``         each ``word`` in the training corpus and its ``count``
    ``tokens``         total number of training tokens
    ``distinct``       vocabulary size
    ``held``           the in-memory vocabulary: the most frequent words in ``counts``
    ``class_weights``  sum of smoothed word counts for each class in ``hmm``
    ``hmm``            the HMM over the in-memory word classes, followed by the rare-word class
    ``joined``         ``word``, ``count``, ``key`` and per-state ``emissions`` of all other classes
    ``history``        log10 likelihood per token at the start of each iteration
    """

    counts: DataFrame
    tokens: int
    distinct: int
    held: pa.Table
    class_weights: np.ndarray
    hmm: HiddenMarkovModel
    joined: DataFrame
    history: tuple[float, ...]

    def save(self, path: str) -> None:
        """Save to a new directory. Parameters are written last, so a partial save won't load."""
        self.counts.write.parquet(f"{path}/counts")
        self.joined.write.parquet(f"{path}/joined")
        params = {
            **self.hmm._asdict(),
            "class_weights": self.class_weights,
            "history": self.history,
        }
        row = pa.table({name: [np.ravel(values)] for name, values in params.items()})
        self.counts.sparkSession.createDataFrame(row).write.parquet(
            f"{path}/parameters"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a saved model to score new texts against its training corpus."""
        row = spark.read.parquet(f"{path}/parameters").first()
        shape = (len(row.first), -1)
        hmm = HiddenMarkovModel(
            np.array(row.first),
            np.reshape(row.moves, shape),
            np.reshape(row.emissions, shape),
        )
        counts = spark.read.parquet(f"{path}/counts")
        weights = np.array(row.class_weights)
        joined_vocab = spark.read.parquet(f"{path}/joined")
        return cls(
            counts,
            *_summarise_vocabulary(counts),
            weights,
            hmm,
            joined_vocab,
            tuple(row.history),
        )


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language model on the full ``text`` of every row.

    Null texts are treated as empty, and duplicates are counted each time. With no training texts,
    the model has only the out-of-vocabulary word and assigns probability 1 to every text.
    """
    return _train(docs.select(lit(None).alias("doc_id"), "text"), training)[0]


def _train(
    docs: DataFrame, training: TrainingConfig, blocks_path: str | None = None
) -> tuple[LanguageModel, DataFrame]:
    """Train a model and return it with the encoded training blocks.

    The blocks remain readable after this call only if ``blocks_path`` is given.
    """
    texts = docs.select(col("text").cast("binary").alias("text"))
    partial_counts = map_batches(texts, _count_tokens, "word binary, count bigint")
    counts = store(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    n_tokens, vocab_size, held = _summarise_vocabulary(counts)
    held_counts = np.asarray(held["count"])
    held_class_counts = held_counts[held_counts >= training.min_count]
    frequent_words = counts.filter(col("count") >= training.min_count)

    spark = docs.sparkSession
    path = scratch_path(docs.sparkSession)
    with scratch_scope(spark):
        key = FIRST_JOINED_KEY + monotonically_increasing_id()
        joined_vocab = store(
            frequent_words.filter(~_is_in_memory_word(held)).withColumn("key", key)
        )
        n_joined_words, n_joined_tokens = joined_vocab.agg(
            count("*"), F.sum("count")
        ).first()
        n_rare_tokens = n_tokens - held_class_counts.sum() - (n_joined_tokens or 0)
        rare_weight = n_rare_tokens + PSEUDO_COUNT * (
            vocab_size - len(held_class_counts) - n_joined_words + 1
        )
        weights = np.append(held_class_counts + PSEUDO_COUNT, rare_weight)

        # In-memory classes are keyed by frequency rank; the rare-word class takes the next key.
        rank = apply_batch_udf(
            lambda words: {"key": pc.index_in(words, held["word"])},
            "key bigint",
            "word",
        )
        keyed_words = (
            frequent_words.filter(_is_in_memory_word(held))
            .withColumn("key", rank["key"])
            .union(joined_vocab)
        )
        classes = keyed_words.select(
            "word", "key", (col("count") + PSEUDO_COUNT).alias("weight")
        )
        # Words are never empty, so the empty string is a safe sentinel for the rare-word class.
        rare_class = spark.range(0, 1, 1, 1).select(
            *map(lit, (b"", len(held_class_counts), float(rare_weight)))
        )
        # Smooth each state's counts with one token per class, distributed by class weight.
        smoothing = (len(weights) + n_joined_words) / (
            n_tokens + PSEUDO_COUNT * (vocab_size + 1)
        )
        classes = store(
            classes.union(rare_class).withColumn("prior", col("weight") * smoothing)
        )

        blocks = _materialize_blocks(
            docs, counts, joined_vocab, held, len(held_class_counts), blocks_path
        )
        hmm, emissions, log_likelihoods = _run_baum_welch(blocks, classes, training)
        joined_vocab = store(joined_vocab.join(emissions, "key"), path)
    history = tuple(log_likelihood / n_tokens for log_likelihood in log_likelihoods)
    return (
        LanguageModel(
            counts, n_tokens, vocab_size, held, weights, hmm, joined_vocab, history
        ),
        blocks,
    )


@storing_only_the_result
def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the ``text`` of each row in ``docs``, returning ``doc_id`` and these columns.

    ``n_tokens``, ``n_known``  number of tokens, and how many of them were seen in training
    ``score``                  log10 probability under the model
    ``base_score``             log10 probability under a smoothed unigram baseline
    ``perplexity``             ``10 ** (-score / n_tokens)``

    Scores depend only on the text, so ids may be null or duplicated. A null or blank text is scored
    as a single end-of-text token, and scaling prevents underflow on long texts. Other columns are
    ignored, and empty input returns no rows.
    """
    return _score_blocks(_build_scoring_blocks(docs, model), model)


@storing_only_the_result
def train_and_score(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows that are not held out, then score all rows.

    Returns the ``score_texts`` columns plus ``train_tokens``, the number of training tokens. This
    is faster than training and scoring separately because the training texts are encoded once.
    """
    model, train_blocks = _train(
        docs.filter(~is_held_out()), training, scratch_path(docs.sparkSession)
    )
    holdout_blocks = _build_scoring_blocks(docs.filter(is_held_out()), model)
    # Block ids start at 0 in both tables, so make the holdout ids negative to avoid collisions.
    blocks = train_blocks.union(holdout_blocks.withColumn("block", -1 - col("block")))
    return _score_blocks(blocks, model).withColumn("train_tokens", lit(model.tokens))


def _score_blocks(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    shards = Shards.serving(blocks, len(model.hmm.first), "<f8")
    # Divide by the class weight here; each word's smoothed count is factored in via log_counts.
    scaled_hmm = model.hmm._replace(emissions=model.hmm.emissions / model.class_weights)
    vector = transform("emissions", lambda prob: prob / (col("count") + PSEUDO_COUNT))
    emission_table = shards.summed(
        shards.parts_of(model.joined.withColumn("vector", vector))
    )
    lookup_results = shards.answers(shards.requests(blocks), emission_table)
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_states double"
    scored = shards.map_blocks(
        blocks, lookup_results, partial(_score_partition, hmm=scaled_hmm), schema
    )

    log_total = math.log10(model.tokens + PSEUDO_COUNT * (model.distinct + 1))
    score = col("log_states") + col("log_counts")
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def is_held_out(folds: int = 10) -> Column:
    """Return whether a row's ``doc_id`` hashes to the holdout fold. Null ids are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(True))


def _summarise_vocabulary(counts: DataFrame) -> tuple[int, int, pa.Table]:
    """Return the token count, vocabulary size and in-memory vocabulary, most frequent word first.

    The frequency cutoff comes from a histogram of at most 256 buckets, so no task sorts all words.
    """
    bucket = floor(4 * log2("count"))
    histogram = counts.groupBy(bucket).agg(count("*"), F.sum("count")).collect()
    n_tokens, vocab_size, min_bucket = 0, 0, math.inf
    for bucket_id, n_words, n_occurrences in sorted(histogram, reverse=True):
        n_tokens = n_tokens + n_occurrences
        vocab_size = vocab_size + n_words
        min_bucket = bucket_id if vocab_size <= HELD_WORDS else min_bucket
    held = counts.filter(
        (bucket >= min_bucket) & (length("word") <= HELD_WORD_BYTES)
    ).toArrow()
    return (
        n_tokens,
        vocab_size,
        held.sort_by([("count", "descending"), ("word", "ascending")]),
    )


def _is_in_memory_word(held: pa.Table) -> Column:
    min_count = pc.min(held["count"]).as_py() or math.inf
    return (col("count") >= min_count) & (length("word") <= HELD_WORD_BYTES)


def _build_scoring_blocks(docs: DataFrame, model: LanguageModel) -> DataFrame:
    return _materialize_blocks(
        docs, model.counts, model.joined, model.held, len(model.class_weights) - 1
    )


def _materialize_blocks(
    docs: DataFrame,
    counts: DataFrame,
    joined_vocab: DataFrame,
    held: pa.Table,
    rare_key: int,
    path: str | None = None,
) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("bigint"), col("text").cast("binary").alias("text")
    )
    path = path or scratch_path(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        return store(_encode_blocks(texts, counts, joined_vocab, held, rare_key), path)


def _encode_blocks(
    texts: DataFrame,
    counts: DataFrame,
    joined_vocab: DataFrame,
    held: pa.Table,
    rare_key: int,
) -> DataFrame:
    """Dictionary-encode texts into one row per block, with tokens as indices into class ``keys``.

    ``rare_key`` identifies the rare-word class. Each block looks up a word only once, which avoids
    hot keys in the join.
    """
    common_fields = "doc_ids array<bigint>, offsets binary"
    schema = f"{common_fields}, numbers binary, ranks binary, others array<binary>"
    tokenized = map_batches(
        texts, partial(_tokenize_block, held=held), schema, BLOCK_BYTES
    )
    tokenized = store(tokenized.withColumn("block", monotonically_increasing_id()))
    lookup_words = tokenized.select(
        "block", posexplode("others").alias("place", "word")
    )
    known_words = lookup_words.join(counts, "word").join(
        joined_vocab.select("word", "key"), "word", "left"
    )
    entry = struct("place", "count", coalesce("key", lit(rare_key)).alias("key"))
    known_words = known_words.groupBy("block").agg(collect_list(entry).alias("known"))
    held_counts = np.asarray(held["count"])

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield pa.record_batch(
                    _assign_word_classes(batch.slice(row, 1), held_counts, rare_key)
                )

    schema = f"""
        block bigint, {common_fields}, keys binary, symbols binary,
        n_known array<bigint>, log_counts array<double>
    """
    return (
        tokenized.drop("others")
        .join(known_words, "block", "left")
        .mapInArrow(assign_classes, schema)
    )


def _run_baum_welch(
    blocks: DataFrame, classes: DataFrame, training: TrainingConfig
) -> tuple[HiddenMarkovModel, DataFrame, list[float]]:
    """Fit the HMM with the Baum-Welch algorithm.

    Returns the HMM over the in-memory classes, the ``emissions`` of each joined class ``key``, and
    the log-likelihood of each iteration.

    In each iteration, blocks look up their class weights and compute expected counts. These are
    summed by class and added to the ``prior``, which prevents zero probabilities, to give the
    weights for the next iteration.
    """
    states, log_likelihoods = training.states, []
    blocks = blocks.select("block", "keys", "symbols", "offsets")
    # Scaling keeps rounding errors from accumulating, so float32 is enough for expected counts.
    shards = Shards.serving(blocks, states, "<f4")
    requests = store(shards.requests(blocks))
    priors = store(
        shards.parts_of(classes.withColumn("vector", array_repeat("prior", states)))
    )
    initial_weights = classes.withColumn("vector", _initial_emission_weights(training))
    weights = store(shards.summed(shards.parts_of(initial_weights)))
    start_probs = np.full(states, 1 / states)
    transitions = 0.95 * np.eye(states) + 0.05 / states

    for _ in range(0 if blocks.isEmpty() else training.passes):
        totals = _sum_weights_by_state(weights, states)
        held_broadcast = blocks.sparkSession.sparkContext.broadcast(
            shards.held(weights)
        )
        e_step = partial(
            _accumulate_expected_counts,
            held=held_broadcast,
            first=start_probs,
            moves=transitions,
            totals=totals,
            shards=shards,
        )
        partial_counts = shards.map_blocks(
            blocks, shards.answers(requests, weights), e_step, PART_SCHEMA
        )
        sums = store(shards.summed(partial_counts.union(priors)))
        held_broadcast.destroy()
        weights = sums.filter(col("shard") != _CHAIN)
        chain_stats = shards.vectors(
            sums.filter(col("shard") == _CHAIN).toArrow()
        ).astype(float)
        start_probs = _normalise(chain_stats[1] + PSEUDO_COUNT)
        transitions = _normalise(chain_stats[2:] + PSEUDO_COUNT)
        log_likelihoods.append(float(chain_stats[0, 0]))

    totals = _sum_weights_by_state(weights, states)
    probs = (col("vector")[i] / total for i, total in enumerate(totals))
    emissions = shards.joined_rows(weights).select(
        "key", array(*probs).alias("emissions")
    )
    return (
        HiddenMarkovModel(start_probs, transitions, (shards.held(weights) / totals).T),
        emissions,
        log_likelihoods,
    )


def _initial_emission_weights(training: TrainingConfig) -> Column:
    """Multiply each class's ``prior`` by per-state log-normal noise seeded by its word."""

    def sample_uniform(state: int, draw_idx: int) -> Column:
        bits = xxhash64("word", lit(training.seed), lit(state), lit(draw_idx))
        return (shiftrightunsigned(bits, 12) + 0.5) / 2.0**52

    def sample_normal(state: int) -> Column:
        return sqrt(-2 * log(sample_uniform(state, 0))) * cos(
            2 * math.pi * sample_uniform(state, 1)
        )

    return array(
        *(col("prior") * exp(sample_normal(state)) for state in range(training.states))
    )


def _sum_weights_by_state(weights: DataFrame, states: int) -> list[float]:
    return list(weights.agg(*(F.sum(col("total")[i]) for i in range(states))).first())


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _accumulate_expected_counts(
    blocks: Iterator[BlockLookupResult],
    held: Broadcast,
    first: np.ndarray,
    moves: np.ndarray,
    totals: list[float],
    shards: Shards,
) -> Iterator[Columns]:
    """Run the E-step on a partition, yielding expected counts by class and a ``_CHAIN`` row.

    That row holds the log-likelihood, initial state counts and transition counts. All values are
    pre-aggregated over the task's blocks, so each class is output at most once per task.
    """
    chain_stats = np.zeros((2 + len(first), len(first)))
    held_counts = np.zeros_like(held.value)
    joined_counts = []
    for block, keys, joined_weights in blocks:
        held_keys, joined_keys = np.split(keys, [len(keys) - len(joined_weights)])
        emission_probs = np.vstack(
            [held.value.take(held_keys, axis=0), joined_weights]
        ) / np.float32(totals)
        hmm = HiddenMarkovModel(np.float32(first), np.float32(moves), emission_probs.T)
        emission_counts = _accumulate_block_counts(block, hmm, chain_stats)
        held_counts[held_keys] += emission_counts[: len(held_keys)]
        joined_counts.append((joined_keys, emission_counts[len(held_keys) :].copy()))
        del emission_probs, hmm, emission_counts
    if not joined_counts:
        return
    yield shards.parts(*sum_by_key(*map(np.concatenate, zip(*joined_counts))))
    seen_keys = np.flatnonzero(held_counts.any(axis=1))
    yield shards.parts(seen_keys, held_counts.take(seen_keys, axis=0))
    keys = compress_ints(np.arange(len(chain_stats)))
    vectors = chain_stats.astype(shards.dtype).tobytes()
    yield {"shard": [_CHAIN], "keys": [keys], "vectors": [vectors]}


def _accumulate_block_counts(
    block: dict, hmm: HiddenMarkovModel, chain_stats: np.ndarray
) -> np.ndarray:
    """Return a block's expected emission counts by class.

    Adds the log-likelihood, initial state counts and transition counts to ``chain_stats`` in place.
    """
    emission_counts = np.zeros(hmm.emissions.shape, hmm.emissions.dtype)
    for _, symbols, offsets in _bucket_by_length(block):
        counts, log_likelihood = expected_counts(hmm, symbols, offsets)
        chain_stats[0, 0] += log_likelihood
        chain_stats[1:] += np.vstack([counts.first, counts.moves])
        emission_counts += counts.emissions
    return emission_counts.T


def _bucket_by_length(
    block: dict,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield text indices, symbols and offsets, batched by length to reduce idle time steps."""
    symbols = inflate(block["symbols"])
    offsets = inflate(block["offsets"])
    lengths = np.diff(offsets)
    by_length = np.argsort(-lengths)
    for batch_slice in batch_slices(lengths[by_length], PORTION_TOKENS):
        indices = by_length[batch_slice]
        yield indices, symbols[
            concat_ranges(offsets[indices], lengths[indices])
        ], lengths_to_offsets(lengths[indices])


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return token ids, the batch vocabulary they index into, and the offset of each text."""
    words = split_words(texts, lower=True)
    token_ids, vocab = words.numbered()
    terminated_ids = np.insert(token_ids, words.offsets[1:], len(vocab))
    return (
        terminated_ids,
        pa.concat_arrays([vocab, pa.array([_END])]),
        lengths_to_offsets(words.counts + 1),
    )


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    token_ids, vocab, _ = _tokenize(batch["text"])
    return {"word": vocab, "count": np.bincount(token_ids)}


def _tokenize_block(batch: pa.RecordBatch, held: pa.Table) -> Columns:
    token_ids, vocab, offsets = _tokenize(batch["text"])
    ranks = np.asarray(pc.index_in(vocab, held["word"]).fill_null(held.num_rows))
    lookup_words = vocab.filter(ranks == held.num_rows)
    return {
        "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
        "offsets": [compress_ints(offsets)],
        "numbers": [compress_ints(token_ids)],
        "ranks": [compress_ints(ranks)],
        "others": pa.ListArray.from_arrays([0, len(lookup_words)], lookup_words),
    }


def _assign_word_classes(
    block: pa.RecordBatch, held_counts: np.ndarray, rare_key: int
) -> Columns:
    compressed = (block[name][0].as_py() for name in ("offsets", "numbers", "ranks"))
    offsets, token_ids, ranks = map(inflate, compressed)
    counts = np.append(held_counts, 0)[ranks]
    classes = np.minimum(ranks, rare_key)
    known_words = block["known"].flatten()
    indices = np.flatnonzero(ranks == len(held_counts))[
        np.asarray(known_words.field("place"))
    ]
    counts[indices], classes[indices] = known_words.field("count"), known_words.field(
        "key"
    )
    keys, symbols = np.unique(classes, return_inverse=True)
    return {
        **{name: block[name] for name in ("block", "doc_ids", "offsets")},
        "keys": [compress_ints(keys)],
        "symbols": [compress_ints(symbols[token_ids])],
        "n_known": [list_sums((counts > 0)[token_ids], offsets)],
        "log_counts": [
            np.add.reduceat(np.log10(counts + PSEUDO_COUNT)[token_ids], offsets[:-1])
        ],
    }


def _score_partition(
    blocks: Iterator[BlockLookupResult], hmm: HiddenMarkovModel
) -> Iterator[Columns]:
    for block, keys, joined_emissions in blocks:
        emissions = np.vstack(
            [hmm.emissions.T[keys[keys < FIRST_JOINED_KEY]], joined_emissions]
        )
        block_hmm = hmm._replace(emissions=emissions.T)
        log_states = np.empty(len(block["doc_ids"]))
        for text_indices, symbols, offsets in _bucket_by_length(block):
            log_states[text_indices] = log10_likelihoods(block_hmm, symbols, offsets)
        yield {
            "doc_id": block["doc_ids"],
            "n_tokens": np.diff(inflate(block["offsets"])),
            "n_known": block["n_known"],
            "log_counts": block["log_counts"],
            "log_states": log_states,
        }
