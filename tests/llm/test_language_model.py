import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from buyerlens import cli
from buyerlens.llm import language_model, queries
from buyerlens.llm.arrays import lengths_to_offsets
from buyerlens.llm.hmm import HiddenMarkovModel, expected_counts, log10_likelihoods
from buyerlens.llm.language_model import (
    LanguageModel,
    TrainingConfig,
    is_held_out,
    score_texts,
    train_and_score,
    train_language_model,
)
from buyerlens.llm.shards import Shards
from tests.llm.brute_force import fold, split_words
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    in_order,
    get_executed_plan,
    collect_sorted_rows,
)


def tokenize_text(text):
    return [*split_words(fold(text)), "\n"]


def compute_reference_scores(rows, train_rows):
    """Yield ``doc_id, n_tokens, n_known, base_score`` for each row."""
    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize_text(text)]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(count > 0 for count in token_counts), score


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    start_probs, *transitions = rng.dirichlet(np.ones(3), 4)
    model = HiddenMarkovModel(
        start_probs, np.array(transitions), rng.dirichlet(np.ones(4), 3)
    )
    sequences = [rng.integers(0, 4, length) for length in (3, 1, 6, 3, 5)]
    likelihoods = []
    expected = HiddenMarkovModel(*map(np.zeros_like, model))
    for symbols in sequences:
        paths = [np.array(path) for path in product(range(3), repeat=len(symbols))]
        path_probs = [
            start_probs[p[0]]
            * model.moves[p[:-1], p[1:]].prod()
            * model.emissions[p, symbols].prod()
            for p in paths
        ]
        likelihoods.append(math.log10(sum(path_probs)))
        for path, weight in zip(paths, np.array(path_probs) / sum(path_probs)):
            expected.first[path[0]] += weight
            np.add.at(expected.moves, (path[:-1], path[1:]), weight)
            np.add.at(expected.emissions, (path, symbols), weight)

    flattened = np.concatenate(sequences), lengths_to_offsets(
        np.array([len(s) for s in sequences])
    )
    assert log10_likelihoods(model, *flattened) == pytest.approx(likelihoods)
    counts, likelihood = expected_counts(model, *flattened)
    assert likelihood == pytest.approx(sum(likelihoods))
    assert all(np.allclose(a, b) for a, b in zip(counts, expected))


def test_batched_counts_equal_sum_of_per_sequence_counts():
    rng = np.random.default_rng(0)
    start_probs, *transitions = rng.dirichlet(np.ones(3), 4)
    model = HiddenMarkovModel(
        start_probs, np.array(transitions), rng.dirichlet(np.ones(4), 3)
    )
    sequences = rng.integers(0, 4, (40, 500))
    per_sequence_counts = [
        expected_counts(model, symbols, np.array([0, 500]))[0] for symbols in sequences
    ]
    batched_counts, _ = expected_counts(
        model, sequences.ravel(), lengths_to_offsets(np.full(40, 500))
    )
    assert all(
        np.allclose(a, sum(b))
        for a, b in zip(batched_counts, zip(*per_sequence_counts))
    )


def test_edge_case_counts_are_exact_for_in_memory_and_joined_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HELD_WORDS", 10)
    train_rows = [row for row in EDGE_CASE_DOCUMENTS if row[0] != 9]
    model = train_language_model(documents(spark, train_rows), TrainingConfig(passes=2))
    assert 0 < model.held.num_rows <= 10
    scores_df = score_texts(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS), "score"), model
    )
    assert_same_rows(
        collect_sorted_rows(scores_df, "doc_id", "n_tokens", "n_known", "base_score"),
        in_order(compute_reference_scores(EDGE_CASE_DOCUMENTS, train_rows)),
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(scores_df, "score")
    )


def test_hmm_learns_two_languages_with_normalized_probabilities(spark):
    def make_sentence(seed, language):
        return generate_text(seed, 40, 6).replace("w", language)

    rows = [(i, make_sentence(i, "xy"[i % 2]) + f" rare{i % 50}") for i in range(100)]
    config = TrainingConfig(states=4, passes=8)
    model = train_language_model(documents(spark, rows), config)
    assert all(later >= earlier for earlier, later in pairwise(model.history))
    single_partition_model = train_language_model(
        documents(spark, rows).coalesce(1), config
    )
    assert single_partition_model.history == pytest.approx(model.history)

    mixed_words = random.Random(0).sample(
        f"{make_sentence(-1, 'x')} {make_sentence(-2, 'y')}".split(), 40
    )
    texts = [make_sentence(-3, "x"), " ".join(mixed_words), "x1 rare7 unseen y2"]
    scores_df = score_texts(documents(spark, enumerate(texts)), model)
    monolingual, mixed, short = scores_df.orderBy("doc_id").collect()
    assert (
        monolingual.score > monolingual.base_score + 5
        and mixed.score < mixed.base_score
    )

    counts = Counter(token for _, text in rows for token in tokenize_text(text))
    common_words = [word.decode() for word in model.held["word"].to_pylist()[:13]]
    rare_weight = (
        sum(n + 0.1 for word, n in counts.items() if word not in common_words) + 0.1
    )

    def get_emission_probs(word):
        if word in common_words:
            return model.hmm.emissions[:, common_words.index(word)]
        return model.hmm.emissions[:, -1] * (counts[word] + 0.1) / rare_weight

    assert sum(map(get_emission_probs, [*counts, "unseen"])) == pytest.approx(
        np.ones(4)
    )
    forward_probs = model.hmm.first
    for word in tokenize_text(texts[2]):
        forward_probs = (forward_probs * get_emission_probs(word)) @ model.hmm.moves
    assert short.score == pytest.approx(math.log10(forward_probs.sum()))


def test_hmm_learns_per_word_emissions_for_large_vocabulary(spark):
    def make_text(language, start, other_language):
        return " ".join(
            f"{language}{i % 4} {other_language}_{i:05d}"
            for i in range(start, start + 50)
        )

    train_texts = [
        make_text(x, start, x) for x in "xy" for start in range(0, 35_000, 50)
    ] * 5
    model = train_language_model(documents(spark, enumerate(train_texts)))
    eval_texts = [
        make_text(language, 34_950, other_language)
        for language, other_language in ("xx", "xy", "yy", "yx")
    ]
    scores = collect_sorted_rows(
        score_texts(documents(spark, enumerate(eval_texts)), model), "doc_id", "score"
    )
    (_, xx), (_, xy), (_, yy), (_, yx) = scores
    assert xx > xy + 10 and yy > yx + 10
    assert model.hmm.emissions.shape[1] + model.joined.count() == 70_000 + 8 + 2


@pytest.mark.parametrize("held_words", [0, 10])
def test_joined_words_are_trained_saved_and_scored_like_in_memory_words(
    spark, monkeypatch, out, held_words
):
    rows = [
        (i, f"the {generate_text(i, 40, 30)} {'long' * 20} rare{i}") for i in range(60)
    ]
    docs = documents(spark, rows).repartition(3)
    config = TrainingConfig(states=3, passes=2)
    expected = collect_sorted_rows(
        score_texts(docs, train_language_model(docs, config)), "doc_id", "score"
    )

    monkeypatch.setattr(language_model, "HELD_WORDS", held_words)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    train_language_model(docs, config).save(out)
    model = LanguageModel.load(spark, out)
    joined_emissions = np.array([row.emissions for row in model.joined.collect()])
    assert len(joined_emissions) >= 33 - held_words
    assert joined_emissions.sum(axis=0) + model.hmm.emissions.sum(
        axis=1
    ) == pytest.approx(np.ones(3))
    scores = collect_sorted_rows(score_texts(docs, model), "doc_id", "score")
    assert dict(scores) == pytest.approx(dict(expected))


def test_blockwise_training_pass_matches_full_batch_update(spark):
    rows = [(i, generate_text(i, 10 + i, 50)) for i in range(40)]
    docs = documents(spark, rows).repartition(4)
    initial_model, updated_model = (
        train_language_model(docs, TrainingConfig(3, n, min_count=1)) for n in (0, 1)
    )
    vocab = [word.decode() for word in initial_model.held["word"].to_pylist()]
    sequences = [
        [vocab.index(token) for token in tokenize_text(text)] for _, text in rows
    ]
    offsets = lengths_to_offsets(np.array([len(sequence) for sequence in sequences]))
    counts, likelihood = expected_counts(
        initial_model.hmm, np.concatenate(sequences), offsets
    )
    prior = initial_model.class_weights / initial_model.class_weights.mean()
    for learned_probs, count, pseudocount in zip(
        updated_model.hmm, counts, (0.1, 0.1, prior)
    ):
        smoothed = count + pseudocount
        assert learned_probs == pytest.approx(
            smoothed / smoothed.sum(axis=-1, keepdims=True), rel=1e-4
        )
    assert updated_model.history == pytest.approx((likelihood / updated_model.tokens,))


@pytest.mark.parametrize("held_words", [0, 1000])
def test_training_pass_does_not_shuffle_each_word_once_per_block(
    spark, monkeypatch, held_words
):
    shuffled_bytes, map_blocks = [], Shards.map_blocks

    def map_blocks_spy(shards, blocks, lookup_df, *args):
        counts_df = map_blocks(shards, blocks, lookup_df, *args)
        for df in lookup_df, counts_df:
            shuffled_bytes.append(df.agg(F.sum(F.length("vectors"))).first()[0] or 0)
        return counts_df

    monkeypatch.setattr(Shards, "map_blocks", map_blocks_spy)
    monkeypatch.setattr(language_model, "HELD_WORDS", held_words)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1)
    texts = (
        [" ".join(f"w{i}" for i in range(200))]
        * 8
        * spark.sparkContext.defaultParallelism
    )
    train_language_model(
        documents(spark, enumerate(texts)), TrainingConfig(states=8, passes=1)
    )
    naive_shuffle_bytes = len(texts) * np.empty((200, 8), "<f4").nbytes
    lookup_bytes, count_bytes = shuffled_bytes
    assert (
        lookup_bytes == 0 if held_words else 0 < lookup_bytes < naive_shuffle_bytes / 3
    )
    assert 0 < count_bytes < naive_shuffle_bytes / 3


def test_initial_weights_use_materialized_vocabulary_without_local_table_scan(
    spark, monkeypatch
):
    plans, parts_of = [], Shards.parts_of

    def parts_of_spy(shards, df):
        plans.append(get_executed_plan(df))
        return parts_of(shards, df)

    monkeypatch.setattr(Shards, "parts_of", parts_of_spy)
    train_language_model(
        documents(spark, [(1, generate_text(1, 400, 20))]), TrainingConfig(passes=0)
    )
    assert plans and not any("LocalTableScan" in plan for plan in plans)


def test_train_and_score_matches_separate_training_and_scoring(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HELD_WORDS", 10)
    docs = documents(spark, [(i, generate_text(i, 40, 30)) for i in range(60)])
    config = TrainingConfig(3, 1)
    expected_df = score_texts(
        docs, train_language_model(docs.filter(~is_held_out()), config)
    )
    actual = collect_sorted_rows(train_and_score(docs, config), "doc_id", "score")
    assert dict(actual) == pytest.approx(
        dict(collect_sorted_rows(expected_df, "doc_id", "score"))
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).count() == 0
    (row,) = score_texts(documents(spark, [(1, "a b")]), model).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0, 1))
    assert documents(spark, [(None, "a")]).filter(is_held_out()).count() == 1


@pytest.mark.parametrize("size", [0, 30])
def test_model_save_and_load_round_trip(spark, out, size):
    rows = [(i, generate_text(i, 40, 100)) for i in range(size)]
    model = train_language_model(
        documents(spark, rows), TrainingConfig(states=3, passes=1)
    )
    model.save(out)
    loaded = LanguageModel.load(spark, out)
    assert all(map(np.array_equal, loaded.hmm, model.hmm))
    assert np.array_equal(loaded.class_weights, model.class_weights)
    for name in "tokens", "distinct", "held", "history":
        assert getattr(loaded, name) == getattr(model, name)
    with pytest.raises(Exception, match="already exists"):
        model.save(out)


def test_saved_model_scores_a_different_corpus(spark, tmp_path, out):
    trusted_rows = [(i, generate_text(i, 40, 20)) for i in range(40)]
    crawled_rows = [
        (1, generate_text("alike", 40, 20)),
        (2, generate_text("unlike", 40, 5000)),
    ]
    for name, rows in ("trusted", trusted_rows), ("crawled", crawled_rows):
        documents(spark, rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    command = [
        "language_model_training",
        f"{tmp_path}/trusted",
        "--output-dir",
        out,
        "--passes=1",
    ]
    cli.run(spark, cli.build_parser([queries]).parse_args(command))

    scores_df = queries.language_model_scores(
        spark, f"{tmp_path}/crawled", model_dir=out
    )
    train_rows = [row for row in trusted_rows if zlib.crc32(str(row[0]).encode()) % 10]
    assert_same_rows(
        collect_sorted_rows(scores_df, "doc_id", "n_tokens", "n_known", "base_score"),
        in_order(compute_reference_scores(crawled_rows, train_rows)),
    )
    in_domain, out_of_domain = scores_df.orderBy("doc_id").collect()
    assert out_of_domain.perplexity > 10 * in_domain.perplexity


def test_scoring_job_matches_reference_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert_same_rows(
        collect_sorted_rows(scores_df, "doc_id", "n_tokens", "n_known", "base_score"),
        in_order(compute_reference_scores(rows, train_rows)),
    )
    held_out_rows = scores_df.filter("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == {
        row[0] for row in set(rows) - set(train_rows)
    }
    assert held_out_rows[0].train_tokens == sum(
        len(tokenize_text(text)) for _, text in train_rows
    )
    gain = sum(row.score - row.base_score for row in held_out_rows)
    assert gain > 0.05 * sum(row.n_tokens for row in held_out_rows)
