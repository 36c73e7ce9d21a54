import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from rowtally.llm import maxent, queries
from rowtally.llm.lm_scoring import score_documents, train
from rowtally.llm.maxent import MaxEntModel, MaxEntSettings, Tokens, Vocabulary
from tests.llm.samples import documents, generate_text, read_parquet_rows, words_of
from tests.support import collect_rows

SMALL_SETTINGS = MaxEntSettings(width=6, bits=10)
BASE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def tokenize(text):
    return [*words_of(text, lower=True), ""]


def assert_base_is_exact(result, rows):
    """Assert that the baseline columns match a smoothed unigram model for the (doc_id, text, held_out) rows."""
    counts = Counter(
        token for _, text, held_out in rows if not held_out for token in tokenize(text)
    )
    total, expected = counts.total(), []
    for doc_id, text, held_out in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                score,
            )
        )
    actual, expected = (
        sorted(records, key=lambda row: str(row[:-1]))
        for records in (collect_rows(result.select(BASE_COLUMNS)), expected)
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx([row[-1] for row in expected])


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    result = score_documents(
        documents(spark, ["a b", None]), lit(False), SMALL_SETTINGS
    )
    assert_base_is_exact(result, [(0, "a b", True), (1, None, True)])
    assert all(-np.inf < score < 0 for (score,) in collect_rows(result.select("score")))
    assert score_documents(documents(spark, []), lit(True), SMALL_SETTINGS).isEmpty()


def test_next_token_probabilities_sum_to_one(spark):
    texts = [generate_text(seed, 80, "ba ke li") for seed in range(100)]
    model = train(documents(spark, texts), SMALL_SETTINGS)
    counts = Counter(t for text in texts for t in tokenize(text))
    unknown_tokens = [f"unknown{n}" for n in range(100)]
    slots = model.vocabulary.slots(Tokens.of(pa.array(unknown_tokens)).keys)
    one_unknown_per_slot = list(dict(zip(slots, unknown_tokens)).values())
    assert (
        len(counts) > SMALL_SETTINGS.width**2
        and len(one_unknown_per_slot) == SMALL_SETTINGS.shared_slots
    )

    def next_token_probability(token):
        tokens = Tokens.of(pa.array([f"baba keli {token}"]))
        key_counts = np.zeros(len(tokens.keys))
        key_counts[tokens.codes[2]] = counts[token]
        return 10 ** model.log10_probabilities(tokens, key_counts)[2]

    assert sum(
        map(next_token_probability, [*counts, *one_unknown_per_slot])
    ) == pytest.approx(1, rel=1e-4)


def test_skip_feature_learns_dependency_missed_by_bigrams(spark):
    rng = random.Random(0)
    phrases = [
        f"open{n} {rng.choice('uvw')} close{n}" for n in rng.choices(range(6), k=60_000)
    ]
    docs = documents(
        spark, [" ".join(phrases[n::600]) for n in range(600)], partitions=2
    )

    def score_held_out(features):
        settings = MaxEntSettings(features, width=6, bits=12, learning_rates=(0.5, 0.2))
        scores = score_documents(docs, col("doc_id") >= 20, settings).where("held_out")
        return scores.selectExpr(
            "sum(score) / sum(n_tokens)", "sum(base_score) / sum(n_tokens)"
        ).first()

    (bigram, unigram), (with_skip, _) = score_held_out(((1,),)), score_held_out(
        ((1,), (2,))
    )
    assert unigram + 0.1 < bigram < with_skip - 0.1


def test_learns_phrases_when_many_words_share_a_suffix(spark):
    phrases = [f"first{n}xy second{n}xy" for n in range(1_500)]
    model = train(
        documents(spark, random.Random(0).sample(phrases * 20, 30_000), partitions=1)
    )
    keys = Tokens.of(pa.array(phrases)).keys
    assert len(set(model.vocabulary.slots(keys))) == len(keys) > model.settings.width**2

    def score_second_words(texts):
        tokens = Tokens.of(pa.array(texts))
        return model.log10_probabilities(tokens, np.full(len(tokens.keys), 20))[1::3]

    mismatched_phrases = [
        f"first{(n + 700) % 1_500}xy second{n}xy" for n in range(1_500)
    ]
    assert (
        np.mean(score_second_words(phrases) > score_second_words(mismatched_phrases))
        > 0.99
    )


def test_gradient_step_includes_all_tokens_sharing_a_context():
    settings = MaxEntSettings(width=3)
    tokens = Tokens.of(pa.array(["a", "a", "a", "b"]))
    order = np.argsort(tokens.keys)
    single_class_vocab = Vocabulary(
        tokens.keys[order], order, np.array([0]), np.array([-1]), np.ones(3), 8, 3
    )
    model = MaxEntModel(
        settings, single_class_vocab, np.zeros(settings.shape, np.float32)
    )
    model.descend(tokens, 0.5)
    # Three features use the start-of-text context for first words only; the skip feature also uses it for end tokens.
    exp_logits = np.exp(0.5 * (3 * np.array([3, 1, 0]) / 4 + np.array([3, 1, 4]) / 8))
    probabilities = 10 ** model.log10_probabilities(tokens, np.full(3, 0.9))[::2]
    assert probabilities == pytest.approx(
        exp_logits[[0, 0, 0, 1]] / exp_logits.sum(), rel=1e-5
    )


@pytest.mark.parametrize("width", [3, 4])
def test_only_repeated_weight_row_updates_use_scatter_add(monkeypatch, width):
    settings = MaxEntSettings(((1,),), width, ending_features=())
    tokens = Tokens.of(pa.array(["a", "a", "a", "b"]))
    order = np.argsort(tokens.keys)
    single_class_vocab = Vocabulary(
        tokens.keys[order], order, np.array([0]), np.array([-1]), np.ones(width), 8, 3
    )
    model = MaxEntModel(settings, single_class_vocab, np.zeros(settings.shape, "f4"))
    update_counts = []
    add_rows = maxent._add_rows
    monkeypatch.setattr(
        maxent,
        "_add_rows",
        lambda *arrays: update_counts.append(len(arrays[1])) or add_rows(*arrays),
    )
    model.descend(tokens, 1.0)
    # Eight tokens update the weight rows of three contexts. Each row moves towards its next-token distribution.
    distributions = model.weights[model.weights.any(axis=1), :3] + 1 / width
    assert update_counts == [5] and sorted(distributions.round(5).tolist()) == [
        [0, 0, 1],
        [0, 0, 1],
        [0.75, 0.25, 0],
    ]


def test_only_shared_weight_rows_use_an_accumulation_buffer(monkeypatch):
    settings = MaxEntSettings(((1,),), 4, ending_features=())
    tokens = Tokens.of(pa.array(["a b", "c"]))
    order = np.argsort(tokens.keys)
    single_class_vocab = Vocabulary(
        tokens.keys[order], order, np.array([0]), np.array([-1]), np.ones(4), 5, 4
    )
    model = MaxEntModel(settings, single_class_vocab, np.zeros(settings.shape, "f4"))
    buffer_sizes = []
    add_rows = maxent._add_rows
    monkeypatch.setattr(
        maxent,
        "_add_rows",
        lambda *arrays: buffer_sizes.append(len(arrays[0])) or add_rows(*arrays),
    )
    model.descend(tokens, 1.0)
    # Both texts begin in the same context. Each word is the context of a single token.
    distributions = sorted(
        (model.weights[model.weights.any(axis=1)] + 1 / 4).round(5).tolist()
    )
    assert buffer_sizes == [1] and distributions == [
        [0, 0, 0, 1],
        [0, 0, 0, 1],
        [0, 1, 0, 0],
        [0.5, 0, 0.5, 0],
    ]


def test_query_computes_exact_baseline_and_outperforms_it_on_held_out_documents(
    spark, folder
):
    result = queries.language_model_scores(spark, folder)
    docs = read_parquet_rows(folder, "documents")
    assert_base_is_exact(
        result,
        [
            (d["doc_id"], d["text"], zlib.crc32(b"%d" % d["doc_id"]) % 10 == 0)
            for d in docs
        ],
    )
    gain = (
        result.where("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
    )
    assert gain > 0.15
