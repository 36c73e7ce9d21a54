"""Tests for row IDs, corpus-wide counts and the array helpers."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from rowtally.llm import buckets
from rowtally.llm.arrays import find_hashes
from rowtally.llm.corpus import assign_row_ids
from rowtally.llm.text import count_words, map_texts, iter_text_slices, split_words
from tests.llm.samples import documents, generate_text, with_clashing_columns, words_of
from tests.support import assert_same_rows, physical_plan, collect_rows


@given(st.lists(st.none() | st.text(" \t\n\r\x0b\x0c\x1c abé")))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["before", *texts], pa.string())[1:])
    decoded = words.distinct.take(words.codes).to_pylist()
    assert [
        decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(words_of, texts))


@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_find_hashes_returns_matching_indices(hashes, extra_keys):
    hashes, keys = sorted(hashes), [*extra_keys, *hashes]
    key_idx, hash_idx = find_hashes(
        np.array(hashes, np.uint64), np.array(keys, np.uint64)
    )
    assert list(zip(key_idx, hash_idx)) == [
        (i, hashes.index(key)) for i, key in enumerate(keys) if key in hashes
    ]


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["aaa", None, "b" * 50, "", "cc", "dddd"])
    assert [texts[span].to_pylist() for span in iter_text_slices(texts, 5)] == [
        ["aaa", None, "b" * 50],
        ["", "cc"],
        ["dddd"],
    ]


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        unhex(lit("61FF20C3")).cast("string").alias("text")
    )
    assert collect_rows(invalid_df.select(map_texts(count_words, "long"))) == [(2,)]


def test_row_ids_are_independent_of_file_splits(spark, configure, tmp_path):
    path = str(tmp_path / "docs")
    docs = with_clashing_columns(
        documents(spark, [generate_text(seed, 30) for seed in range(900)])
    )
    docs.write.option("parquet.block.size", 8_000).parquet(path)
    expected = collect_rows(
        assign_row_ids(spark.read.parquet(path)).df.select("row_id", "row.doc_id")
    )
    configure("spark.sql.files.maxPartitionBytes", "20000")
    corpus = assign_row_ids(spark.read.parquet(path), lit(2))
    ids = corpus.df.select("row_id", "row.doc_id")
    assert_same_rows(ids, expected)
    assert (corpus.rows, corpus.size, sorted(dict(expected))) == (
        900,
        1800,
        list(range(900)),
    )
    assert "text" not in physical_plan(ids) and "hashpartitioning" not in physical_plan(
        ids
    )


def test_row_ids_are_contiguous_for_filtered_and_duplicated_inputs(spark, folder):
    path = f"{folder}/documents.parquet"
    for df in (
        spark.read.parquet(path).where("doc_id % 3 = 0"),
        spark.read.parquet(path, path),
    ):
        assert sorted(collect_rows(assign_row_ids(df).df.select("row_id"))) == [
            (n,) for n in range(df.count())
        ]
