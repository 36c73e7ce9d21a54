"""Detect benchmark items in training texts using BM25 retrieval followed by a question and answer overlap check.

The items are indexed, and every passage of every text is a query. The index *entries* are the pieces of each full
item and of its question alone, and the terms are word bigrams. Scores are normalised by each entry's score against
itself, so one threshold works for items of any length. Passages overlap by the length of a piece, so a leaked piece
is fully contained in one of them. All entries that reach the threshold are retrieved and verified.
A short quotation may score close to zero, so the items' n-grams are also matched exactly, regardless of score.

Case, punctuation and Unicode form are ignored. The corpus is never shuffled. A benchmark too large for one
broadcast is split into shards that share their BM25 statistics, and the corpus is scanned once per shard.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    flatten,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from rowtally.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    find_hashes,
    concat_ranges,
    run_offsets,
    to_numpy,
    unpack_segments,
    window_hashes,
)
from rowtally.llm.corpus import settle
from rowtally.llm.text import map_texts, split_words, to_valid_utf8
from rowtally.llm.wand import InvertedIndex
from rowtally.operators.lookup import lookup_join
from rowtally.operators.ordering import RunningTotals

# Item words per broadcast index shard. A shard of this size takes up to about 100 MB.
INDEX_WORDS = 1_000_000
PIECE_WORDS = 64
TERM_WORDS = 2
# An item word is *matched* if it is part of an n-gram of this length that occurs near the passage.
MATCH_WORDS = 4
# The standard BM25 constants for term saturation and length normalisation.
K1, B = 1.2, 0.75
_FULL_SCORE = 1 << 24

_LEAK = pa.struct(
    {
        "item_id": pa.int64(),
        "score": "f8",
        "question_overlap": "f8",
        "answer_overlap": "f8",
    }
)
_LEAKS_DDL = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for deciding whether a benchmark item has leaked into a text.

    An item is retrieved at `min_score` and has leaked if a `min_overlap` fraction of it, or of its question, matches.
    This requires `min_words` matched words, or all words of a shorter item. `ample_words` matched words suffice for
    an item of any length. Regardless of score, an item has also leaked if a text quotes `run_words` consecutive
    words, or a complete answer of at least `min_words` words.
    """

    min_score: float = 0.3
    min_overlap: float = 0.5
    min_words: int = 10
    ample_words: int = 50
    run_words: int = 13

    @property
    def shortest_quote(self) -> int:
        return max(min(self.run_words, self.min_words), MATCH_WORDS)

    def is_met(self, match_mask: np.ndarray, question_words: int) -> bool:
        item_matches = match_mask.sum()
        question_matches = match_mask[:question_words].sum()
        required_matches = min(
            max(self.min_overlap * len(match_mask), self.min_words),
            len(match_mask),
            self.ample_words,
        )
        return item_matches >= required_matches or question_matches >= max(
            self.min_overlap * question_words, self.min_words
        )


def split_at_last_sentence(items: DataFrame) -> DataFrame:
    """Split each item's `text`, using its last sentence as the answer, and return (`item_id`, `question`, `answer`)."""
    question = regexp_extract("text", r"(?s)^(.*(?:[.?!:]\s|\n))\s*\S", 1)
    questions_df = items.select(
        "item_id", "text", coalesce(nullif(question, lit("")), "text").alias("question")
    )
    return questions_df.selectExpr(
        "item_id", "question", "substr(text, length(question) + 1) AS answer"
    )


class BenchmarkIndex:
    """A search index over benchmark items (`item_id`, `question`, `answer`), reusable across corpora.

    A null question or answer is treated as empty, and an empty one has a null overlap. Items with fewer than
    `MATCH_WORDS` words never match, since they could occur by chance. Items that share an id, including null, are
    reported once, using the best match. Null and empty texts are clean, texts are never truncated, and each row's
    result depends only on its text. If there are no items, all rows are clean.
    """

    def __init__(self, items: DataFrame, rule: LeakThresholds = LeakThresholds()):
        if not 0 < rule.min_score <= 1:
            raise ValueError(
                "The score to retrieve at must lie above 0 and at most at 1"
            )
        if rule.run_words < MATCH_WORDS:
            raise ValueError(f"A quoted run must have at least {MATCH_WORDS} words")
        self._searches = [
            _search(items.sparkSession, index, item_texts, rule)
            for index, item_texts in _build_index_shards(items, rule)
        ]

    def leaks(self, docs_df: DataFrame) -> DataFrame:
        """Return (`doc_id`, `item_id`, `score`, `question_overlap`, `answer_overlap`) for each item found in a row."""
        shard_dfs = [
            docs_df.select("doc_id", inline(leaks_col)) for leaks_col in self._searches
        ]
        return reduce(DataFrame.union, shard_dfs)

    def annotate(self, docs_df: DataFrame) -> DataFrame:
        """Return (`row`, `leaks`) for every input row. The `leaks` array is sorted by item id and may be empty."""
        annotated_df = docs_df.select(
            struct("*").alias("row"), self._searches[0].alias("leaks")
        )
        for leaks_col in self._searches[1:]:
            staged_df = settle(annotated_df).df.withColumn("text", col("row.text"))
            annotated_df = staged_df.select(
                "row", concat("leaks", leaks_col).alias("leaks")
            )
        return annotated_df.withColumn("leaks", sort_array("leaks"))

    def keep_clean(self, docs_df: DataFrame) -> DataFrame:
        """Return the rows that contain no benchmark item, preserving all columns."""
        return self.annotate(docs_df).where("array_size(leaks) = 0").select("row.*")


class _ItemTexts(NamedTuple):
    """Data for verifying candidates: the entry-to-item mapping and the items' word hashes as a ragged array."""

    item_of_entry: np.ndarray
    item_ids: list[int | None]
    words: np.ndarray
    bounds: np.ndarray
    question_words: np.ndarray


class _Quotes(NamedTuple):
    """Item n-grams that count as leaks on an exact match, as a ragged array grouped by prefix hash."""

    openings: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, items: _ItemTexts, rule: LeakThresholds) -> "_Quotes":
        item_lengths = np.diff(items.bounds)
        ngram_starts = concat_ranges(
            items.bounds[:-1], np.maximum(item_lengths - rule.run_words + 1, 0)
        )
        answer_lengths = item_lengths - items.question_words
        # Longer answers are already covered by the n-grams.
        is_short_answer = (answer_lengths >= rule.shortest_quote) & (
            answer_lengths < rule.run_words
        )
        starts = np.append(
            ngram_starts, (items.bounds[1:] - answer_lengths)[is_short_answer]
        )
        sizes = np.append(
            np.full(len(ngram_starts), rule.run_words), answer_lengths[is_short_answer]
        )
        prefix_hashes = window_hashes(items.words, rule.shortest_quote)[starts]
        order = np.argsort(prefix_hashes, kind="stable")
        offsets = run_offsets(prefix_hashes[order])
        return cls(
            prefix_hashes[order[offsets[:-1]]], offsets, starts[order], sizes[order]
        )


def _build_index_shards(
    items: DataFrame, rule: LeakThresholds
) -> Iterator[tuple[InvertedIndex, _ItemTexts]]:
    """Compute the postings' BM25 weights in Spark and collect them to the driver in shards of bounded size."""
    texts_df = items.select(
        col("item_id").cast("long"),
        *[to_valid_utf8(name).alias(name) for name in ("question", "answer")],
    )
    schema = (
        "item_id long, words binary, question_words long, pieces array<array<long>>"
    )
    tokenized_df = texts_df.repartition("item_id").sortWithinPartitions("item_id")
    tokenized_df = tokenized_df.mapInArrow(
        lambda batches: _tokenize_items(batches, rule.min_words), schema
    )
    word_count = expr("octet_length(words) div 8")
    staged = settle(
        tokenized_df.withColumn("id", monotonically_increasing_id()),
        words=F.sum(word_count),
        entries=F.sum(array_size("pieces")),
        terms=F.sum(array_size(flatten("pieces"))),
    )
    num_words, num_entries, num_terms = (
        staged.metrics[name] or 1 for name in ("words", "entries", "terms")
    )

    pieces_df = staged.df.selectExpr("id", "posexplode(pieces) AS (piece, terms)")
    postings_df = pieces_df.selectExpr(
        "id", "piece", "array_size(terms) AS length", "explode(terms) AS term"
    )
    postings_df = postings_df.groupBy("id", "piece", "length", "term").agg(
        count("*").alias("tf")
    )
    doc_frequencies = settle(postings_df.groupBy("term").count())
    idf = log1p((num_entries - col("count") + 0.5) / (col("count") + 0.5))
    saturation = (
        col("tf")
        * (K1 + 1)
        / (col("tf") + K1 * (1 - B + B * col("length") * num_entries / num_terms))
    )
    weighted_df = lookup_join(
        postings_df, doc_frequencies, "term", key_counts=doc_frequencies.df
    )
    weighted_df = settle(
        weighted_df.select("id", "piece", "term", (idf * saturation).alias("weight"))
    ).df

    shard_filters = [lit(True)]
    if num_words > INDEX_WORDS:
        shard_id = ceil(
            RunningTotals(staged.df, words=word_count).through_row("words")
            / INDEX_WORDS
        )
        id_ranges = (
            staged.df.select("id", shard_id.alias("part"))
            .groupBy("part")
            .agg(F.min("id"), F.max("id"))
            .collect()
        )
        shard_filters = [
            col("id").between(min_id, max_id) for _, min_id, max_id in id_ranges
        ]
    for shard_filter in shard_filters:
        yield _build_index(
            staged.df.where(shard_filter).drop("pieces").toArrow().sort_by("id"),
            weighted_df.where(shard_filter).toArrow(),
        )


def _tokenize_items(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Compute each item's word hashes and the terms of each of its index entries."""
    schema = pa.schema(
        {
            "item_id": pa.int64(),
            "words": pa.binary(),
            "question_words": "i8",
            "pieces": pa.list_(pa.list_(pa.int64())),
        }
    )
    for batch in batches:
        hashed_columns = [
            _hash_normalized_words(batch[name]) for name in ("question", "answer")
        ]
        questions, answers = (
            np.split(hashes, offsets[1:-1]) for hashes, offsets in hashed_columns
        )
        rows = []
        for item_id, question, answer in zip(
            batch["item_id"].to_pylist(), questions, answers, strict=True
        ):
            if len(words := np.concatenate([question, answer])) >= MATCH_WORDS:
                texts = (
                    [words, question]
                    if len(answer) and len(question) >= max(min_words, MATCH_WORDS)
                    else [words]
                )
                pieces = [
                    piece
                    for text in texts
                    for piece in np.array_split(
                        text, math.ceil(len(text) / PIECE_WORDS)
                    )
                ]
                terms = [
                    window_hashes(piece, TERM_WORDS).view(np.int64) for piece in pieces
                ]
                rows.append(
                    dict(
                        zip(
                            schema.names,
                            (item_id, words.tobytes(), len(question), terms),
                            strict=True,
                        )
                    )
                )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _build_index(
    items: pa.Table, postings: pa.Table
) -> tuple[InvertedIndex, _ItemTexts]:
    item_idx = np.searchsorted(to_numpy(items["id"]), to_numpy(postings["id"]))
    entry_keys, entry_idx = np.unique(
        item_idx << 32 | to_numpy(postings["piece"]), return_inverse=True
    )
    weights = to_numpy(postings["weight"])
    self_scores = np.bincount(entry_idx, weights)
    impacts = np.ceil(weights / self_scores[entry_idx] * _FULL_SCORE).astype(np.int64)
    # Entries of similar length have similar impacts, so numbering them in that order tightens the block-max bounds.
    order = np.argsort(self_scores, kind="stable")
    index = InvertedIndex.build(
        to_numpy(postings["term"]).view(np.uint64),
        np.argsort(order)[entry_idx],
        impacts,
    )
    words, offsets = unpack_segments(items["words"], np.uint64)
    item_ids = items["item_id"].to_pylist()
    question_words = to_numpy(items["question_words"])
    return index, _ItemTexts(
        entry_keys[order] >> 32, item_ids, words, offsets, question_words
    )


def _search(
    spark: SparkSession, index: InvertedIndex, items: _ItemTexts, rule: LeakThresholds
) -> Column:
    """Broadcast an index shard and return a column expression that lists the leaks in `text`."""
    shard_broadcast = spark.sparkContext.broadcast(
        (tuple(index), tuple(items), tuple(_Quotes.of(items, rule)))
    )

    def search_batch(texts: pa.Array) -> pa.Array:
        index, items, quotes = shard_broadcast.value
        return _find_leaks(
            texts, InvertedIndex(*index), _ItemTexts(*items), _Quotes(*quotes), rule
        )

    return map_texts(search_batch, _LEAKS_DDL)


def _find_leaks(
    texts: pa.Array,
    index: InvertedIndex,
    items: _ItemTexts,
    quotes: _Quotes,
    rule: LeakThresholds,
) -> pa.Array:
    words, offsets = _hash_normalized_words(texts)
    hits = _retrieve_candidates(
        words, offsets, index, math.ceil(rule.min_score * _FULL_SCORE)
    )
    candidates = [
        (text_idx, start, items.item_of_entry[entry_idx], score, False)
        for text_idx, start, entry_idx, score in hits
    ]
    for text_idx, start, item_idx in _find_quotations(
        words, offsets, items, quotes, rule
    ):
        passage = words[start : min(start + 2 * PIECE_WORDS, offsets[text_idx + 1])]
        candidates.append(
            (
                text_idx,
                start,
                item_idx,
                _best_score(passage, index, items.item_of_entry == item_idx),
                True,
            )
        )

    best_matches = {}
    for text_idx, start, item_idx, score, is_quoted in candidates:
        item_words, question_words = (
            items.words[items.bounds[item_idx] : items.bounds[item_idx + 1]],
            items.question_words[item_idx],
        )
        context_start = start - len(item_words)
        context_end = start + 2 * PIECE_WORDS + len(item_words)
        match_mask = _matched_word_mask(
            item_words,
            words[
                max(context_start, offsets[text_idx]) : min(
                    context_end, offsets[text_idx + 1]
                )
            ],
        )
        key, rank = (text_idx, items.item_ids[item_idx]), (match_mask.mean(), score)
        if (is_quoted or rule.is_met(match_mask, question_words)) and (
            key not in best_matches or rank > best_matches[key][0]
        ):
            overlaps = [
                part.mean() if len(part) else None
                for part in np.split(match_mask, [question_words])
            ]
            best_matches[key] = rank, (key[1], min(score / _FULL_SCORE, 1.0), *overlaps)

    keys = sorted(best_matches, key=lambda key: key[0])
    leaks = pa.array([best_matches[key][1] for key in keys], _LEAK)
    return to_list_array(
        leaks,
        np.searchsorted([text_idx for text_idx, _ in keys], np.arange(len(texts) + 1)),
    )


def _retrieve_candidates(
    words: np.ndarray, offsets: np.ndarray, index: InvertedIndex, threshold: int
) -> list[list[int]]:
    """Return (text index, passage start, entry index, score) per hit. A passage spans two strides of `PIECE_WORDS`."""
    positions, term_ids = find_hashes(index.terms, window_hashes(words, TERM_WORDS))
    text_idx = np.searchsorted(offsets, positions, side="right") - 1
    in_bounds = positions + TERM_WORDS <= offsets[text_idx + 1]
    positions = positions[in_bounds]
    term_ids = term_ids[in_bounds]
    text_starts = offsets[text_idx[in_bounds]]
    stride_starts = positions - (positions - text_starts) % PIECE_WORDS
    cursors = np.sort(
        np.concatenate(
            [
                stride_starts << 32 | term_ids,
                np.maximum(stride_starts - PIECE_WORDS, text_starts) << 32 | term_ids,
            ]
        )
    )
    passage_starts, term_ids = np.divmod(
        cursors[np.diff(cursors, prepend=-1) > 0], 1 << 32
    )
    hits = index.search(passage_starts, term_ids, threshold)
    return np.column_stack(
        [np.searchsorted(offsets, hits[:, 0], side="right") - 1, hits]
    ).tolist()


def _find_quotations(
    words: np.ndarray,
    offsets: np.ndarray,
    items: _ItemTexts,
    quotes: _Quotes,
    rule: LeakThresholds,
) -> list[list[int]]:
    """Return the distinct (text index, passage start, item index) of all exact quotations."""
    positions, prefix_idx = find_hashes(
        quotes.openings, window_hashes(words, rule.shortest_quote)
    )
    quote_counts = quotes.bounds[prefix_idx + 1] - quotes.bounds[prefix_idx]
    positions = np.repeat(positions, quote_counts)
    quote_idx = concat_ranges(quotes.bounds[prefix_idx], quote_counts)
    text_idx = np.searchsorted(offsets, positions, side="right") - 1
    starts = quotes.starts[quote_idx]
    sizes = quotes.sizes[quote_idx]
    cumulative_mismatches = sizes_to_offsets(
        words.take(concat_ranges(positions, sizes), mode="clip")
        != items.words[concat_ranges(starts, sizes)]
    )
    is_exact_match = (np.diff(cumulative_mismatches[sizes_to_offsets(sizes)]) == 0) & (
        positions + sizes <= offsets[text_idx + 1]
    )
    passage_starts = positions - (positions - offsets[text_idx]) % PIECE_WORDS
    item_idx = np.searchsorted(items.bounds, starts, side="right") - 1
    return np.unique(
        np.column_stack([text_idx, passage_starts, item_idx])[is_exact_match], axis=0
    ).tolist()


def _best_score(
    passage: np.ndarray, index: InvertedIndex, entry_mask: np.ndarray
) -> int:
    """Return the passage's highest score among the entries selected by `entry_mask`."""
    term_ids = np.unique(
        find_hashes(index.terms, window_hashes(passage, TERM_WORDS))[1]
    )
    postings = term_ids << 32 | np.flatnonzero(entry_mask)[:, None]
    positions = np.searchsorted(index.postings, postings)
    return int(
        (index.impacts[positions] * (index.postings[positions] == postings))
        .sum(axis=1)
        .max()
    )


def _matched_word_mask(item_words: np.ndarray, context_words: np.ndarray) -> np.ndarray:
    context_ngrams = set(window_hashes(context_words, MATCH_WORDS).tolist())
    matched = [
        ngram in context_ngrams
        for ngram in window_hashes(item_words, MATCH_WORDS).tolist()
    ]
    return np.convolve(matched, np.ones(MATCH_WORDS)) > 0


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's lowercased alphanumeric tokens as a ragged array."""
    raw_tokens = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(raw_tokens.distinct, "NFKD"))
    subtokens = split_words(
        pc.replace_substring_regex(normalized, r"[^\pL\pN\pM]+", " ")
    )
    sizes = subtokens.counts[raw_tokens.codes]
    return (
        subtokens.hashes()[concat_ranges(subtokens.bounds[raw_tokens.codes], sizes)],
        sizes_to_offsets(sizes)[raw_tokens.bounds],
    )
