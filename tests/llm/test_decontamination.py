"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import re

import numpy as np
import pytest

from rowtally.llm import queries
from rowtally.llm.decontamination import BenchmarkIndex, split_at_last_sentence
from rowtally.llm.wand import InvertedIndex
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_same_rows, physical_plan

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("seed", range(20))
def test_index_search_matches_brute_force_scoring(seed):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, 2 ** rng.integers(2, 8, (30, 200)))
    impacts *= rng.random((30, 200)) < rng.random((30, 1))
    impacts[:, 0] += 1
    term, entry = np.nonzero(impacts)
    index = InvertedIndex.build(term.astype(np.uint64), entry, impacts[term, entry])
    query_term_mask = rng.random((40, 30)) < rng.random((40, 1))
    scores = query_term_mask @ impacts
    for threshold in (1, int(np.quantile(scores, 0.9)), scores.max(), scores.max() + 1):
        expected = [
            (query, entry, scores[query, entry])
            for query, entry in np.argwhere(scores >= threshold)
        ]
        assert_same_rows(
            index.search(*np.nonzero(query_term_mask), threshold).tolist(), expected
        )


def test_splits_item_text_before_last_sentence(spark):
    texts = ["First. Why so? Because.", "Only one.", "Line\nanswer ", "", None]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    expected = [
        ("First. Why so? ", "Because."),
        ("Only one.", ""),
        ("Line\n", "answer "),
        ("", ""),
        (None, None),
    ]
    assert_same_rows(split_at_last_sentence(items).drop("item_id"), expected)


def test_flags_ngram_overlap_or_full_answer_regardless_of_score(spark):
    question = generate_text(1, 200).split()
    answer = generate_text(2, 11).split()
    short_answer = generate_text(3, 9)
    items = [
        (1, " ".join(question), " ".join(answer)),
        (2, generate_text(4, 50), short_answer),
    ]
    contaminated = [question[:13], question[45:58], answer]
    clean = [
        question[45:57],
        answer[:10],
        [short_answer],
        [*question[:10], "other", *question[11:20]],
    ]
    texts = [
        f"{generate_text(5, 60)} {' '.join(excerpt)} {generate_text(6, 90)}"
        for excerpt in contaminated + clean
    ]
    texts += [" ".join(question[:11]), " ".join(question[11:22])]
    leaks = BenchmarkIndex(spark.createDataFrame(items, ITEM_SCHEMA)).leaks(
        documents(spark, texts, partitions=1)
    )
    expected = [(0, 1, 13 / 200, 0.0), (1, 1, 13 / 200, 0.0), (2, 1, 0.0, 1.0)]
    assert_same_rows(leaks.where("score > 0").drop("score"), expected)


def test_empty_benchmark_or_corpus_has_no_leaks(spark):
    index = BenchmarkIndex(spark.createDataFrame([], ITEM_SCHEMA))
    assert index.keep_clean(documents(spark, EDGE_CASE_TEXTS)).count() == len(
        EDGE_CASE_TEXTS
    )
    assert index.leaks(documents(spark, [])).isEmpty()


def test_benchmark_leaks_matches_brute_force_substring_search(spark, folder):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = {
        item["item_id"]: normalize(item["text"])
        for item in read_parquet_rows(folder, "benchmark")
    }
    texts = {
        doc["doc_id"]: normalize(doc["text"])
        for doc in read_parquet_rows(folder, "documents")
    }
    expected = [
        (doc_id, sorted(item_id for item_id, item in items.items() if item in text))
        for doc_id, text in texts.items()
    ]
    result = queries.benchmark_leaks(spark, folder)
    assert "Exchange" not in physical_plan(result) and any(
        item_ids for _, item_ids in expected
    )
    assert_same_rows(result.select("doc_id", "leaks.item_id"), expected)
