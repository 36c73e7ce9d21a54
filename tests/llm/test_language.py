"""Tests for language identification, using synthetic languages."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from rowtally.llm import language, queries
from rowtally.llm.language import CharNgramHasher, LanguageModel
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

SYLLABLES = {"aa": "ba ke li mo", "bb": "schü tz ße ba", "cc": "да не ли mo"}
EXAMPLES = [
    (lang, generate_text(seed, 8, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(len(syllables))
]


def training_rows(spark):
    langs, texts = zip(*EXAMPLES, (None, "unlabelled"), ("dd", None), ("ee", "123"))
    return with_clashing_columns(
        documents(spark, texts, [None] * len(texts), lang=langs)
    )


def test_ngram_hashes_are_independent_of_batch_position():
    hasher = CharNgramHasher(longest=3, bits=24)
    hashes, offsets = hasher.of(pa.array(["x", "Abab", None, "abab", "yz"]))
    first = hashes[offsets[1] : offsets[2]]
    second = hashes[offsets[3] : offsets[4]]
    assert (first == second).all()
    assert sorted(np.unique(first[first > 0], return_counts=True)[1]) == [
        1,
        1,
        1,
        2,
        2,
        2,
    ]


def test_predictions_match_reference_naive_bayes(spark):
    hasher = CharNgramHasher(bits=10)

    def count_ngrams(text):
        return np.bincount(hasher.of(pa.array([text]))[0], minlength=hasher.buckets)[1:]

    totals = np.array(
        [
            sum(count_ngrams(text) for lang, text in EXAMPLES if lang == label) + 0.1
            for label in SYLLABLES
        ]
    )
    log_priors = np.log(
        [len(syllables) / len(EXAMPLES) for syllables in SYLLABLES.values()]
    )
    long_text = f"{generate_text(0, 20_000, SYLLABLES['aa'])} {generate_text(0, 200_000, SYLLABLES['cc'])}"
    texts = [*EDGE_CASE_TEXTS, "ba", "ba", "mo", "BAMO ли", long_text]
    docs = with_clashing_columns(documents(spark, texts))
    predictions = LanguageModel.train(training_rows(spark), hasher).predict(docs)
    assert_same_rows(predictions.select("row.*"), docs)

    for text, lang_pred, score in collect_rows(
        predictions.select("row.text", "lang_pred", "score")
    ):
        if any(map(str.isalpha, text or "")):
            log_joint = (
                np.log(totals / totals.sum(axis=1, keepdims=True)) @ count_ngrams(text)
                + log_priors
            )
            assert lang_pred == list(SYLLABLES)[log_joint.argmax()]
            assert score == pytest.approx(
                1 / np.exp(log_joint - log_joint.max()).sum(), rel=1e-4
            )
        else:
            assert (lang_pred, score) == ("und", 0)


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageModel.train(documents(spark, []))
    assert collect_rows(model.predict(documents(spark, ["text"])).drop("row")) == [
        ("und", 0)
    ]
    assert model.predict(documents(spark, [])).isEmpty()


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 1_000)
    with pytest.raises(ValueError, match="3 languages"):
        LanguageModel.train(training_rows(spark))


def test_query_classifies_held_out_documents_without_label_leakage(
    spark, folder, tmp_path
):
    docs = {doc["doc_id"]: doc for doc in read_parquet_rows(folder, "documents")}
    held_out_ids = [
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    masked_lang = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    masked_df = spark.read.parquet(f"{folder}/documents.parquet").withColumn(
        "lang", masked_lang
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))

    predictions = {
        row[0]: row[2]
        for row in collect_rows(queries.language_guesses(spark, str(tmp_path)))
        if row[1]
    }
    assert (
        sorted(predictions) == sorted(held_out_ids) and "xx" not in predictions.values()
    )
    assert sum(
        lang_pred == docs[doc_id]["lang"] for doc_id, lang_pred in predictions.items()
    ) >= 0.95 * len(predictions)
