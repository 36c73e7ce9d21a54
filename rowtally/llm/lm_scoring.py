"""Train a `MaxEntModel` on a corpus and score its documents.

Training is a single pass split into a few rounds. In each round, tasks run gradient descent on their partitions from
the same broadcast weights, and their updates are averaged (McDonald, Hall and Mann, 2010). The weights (fixed size)
and the vocabulary (which grows with the number of distinct repeated tokens) are collected and broadcast. The full
token counts stay distributed and are joined to the texts that need them.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from rowtally.llm.arrays import (
    sizes_to_offsets,
    pack_segments,
    reduce_segments,
    sum_by_key,
    to_numpy,
    unpack_segments,
)
from rowtally.llm.corpus import assign_row_ids, settle
from rowtally.llm.counts import CHUNK_BYTES, KeyCounts, map_with_counts
from rowtally.llm.maxent import (
    ENDINGS,
    SMOOTHING,
    MaxEntModel,
    MaxEntSettings,
    Tokens,
    Vocabulary,
)
from rowtally.llm.text import slice_batches, iter_text_slices, to_valid_utf8

_UPDATE_BLOCKS = 64
# Input partitions per training task, when there are enough. Coalesced because each task emits a full set of weights.
_PARTITIONS_PER_TASK = 8


def score_documents(
    docs: DataFrame, learn_from: Column, settings: MaxEntSettings = MaxEntSettings()
) -> DataFrame:
    """Train a model on the rows where `learn_from` is true, then score the full `text` of every row.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, the log10 probability
    of the text under smoothed unigram counts (`base_score`) and under the model (`score`), and its `perplexity`.

    A null or empty text consists of only the end token. Rows are treated independently in training and scoring, even
    with null or duplicate ids. With no training rows, all tokens are unknown. Empty input returns an empty result.
    """
    is_train = coalesce(learn_from, lit(False)).alias("learns")
    corpus = assign_row_ids(
        docs.select(col("doc_id").cast("long"), "text", is_train), octet_length("text")
    )
    model = train(corpus.df.select("row.*").where("learns"), settings)
    vocab_bc, weights_bc = map(
        docs.sparkSession.sparkContext.broadcast,
        (tuple(model.vocabulary), model.weights),
    )

    def score_chunk(chunk: pa.RecordBatch, totals: KeyCounts) -> pa.Table:
        model = MaxEntModel(settings, Vocabulary(*vocab_bc.value), weights_bc.value)
        return pa.Table.from_batches(
            [
                _score_batch(chunk[span], totals, model)
                for span in iter_text_slices(chunk["text"])
            ]
        )

    scores = map_with_counts(
        corpus.df.select(
            "row_id", "row.doc_id", "row.learns", to_valid_utf8("row.text")
        ),
        corpus.size,
        lambda chunk: _token_counts(chunk["text"], to_numpy(chunk["learns"])),
        score_chunk,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
    return scores.df.withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


def train(docs: DataFrame, settings: MaxEntSettings = MaxEntSettings()) -> MaxEntModel:
    """Train a model on the `text` column. The weights vary slightly with the partitioning."""
    texts = docs.select(to_valid_utf8())
    model = MaxEntModel(
        settings,
        _build_vocabulary(texts, settings),
        np.zeros(settings.shape, np.float32),
    )
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, texts.rdd.getNumPartitions() // _PARTITIONS_PER_TASK)
    for round_idx, lr in enumerate(settings.learning_rates):
        round_docs = docs.where(
            pmod(xxhash64("text"), lit(len(settings.learning_rates))) == round_idx
        )
        model.weights = model.weights + _mean_update(
            model, round_docs.select(to_valid_utf8()).coalesce(n_tasks), lr
        )
    return model


def _mean_update(initial: MaxEntModel, texts: DataFrame, lr: float) -> np.ndarray:
    """Run one training round and average the per-task weight updates block by block, weighted by token count."""
    settings = initial.settings
    vocab_bc, weights_bc = map(
        texts.sparkSession.sparkContext.broadcast,
        (tuple(initial.vocabulary), initial.weights),
    )
    block_offsets = np.linspace(0, initial.weights.size, _UPDATE_BLOCKS + 1).astype(
        np.int64
    )

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = MaxEntModel(
            settings, Vocabulary(*vocab_bc.value), weights_bc.value.copy()
        )
        n_tokens = 0
        for batch in slice_batches(batches):
            tokens = Tokens.of(batch["text"])
            model.descend(tokens, lr)
            n_tokens += len(tokens.codes)
        if n_tokens:
            deltas = pack_segments(
                (model.weights - weights_bc.value).astype(np.float16).ravel(),
                block_offsets,
            )
            yield pa.record_batch(
                {
                    "block": range(len(deltas)),
                    "tokens": [n_tokens] * len(deltas),
                    "change": deltas,
                }
            )

    updates = texts.mapInArrow(
        train_partition, "block long, tokens long, change binary"
    )
    averaged = settle(
        updates.groupBy("block").applyInArrow(
            _average_block_updates, "block long, change binary"
        )
    )
    vocab_bc.unpersist()
    weights_bc.unpersist()
    if not averaged.rows:
        return np.zeros_like(initial.weights)
    return unpack_segments(
        averaged.df.toArrow().sort_by("block")["change"], np.float32
    )[0].reshape(settings.shape)


def _token_counts(texts: pa.Array, mask: np.ndarray | None = None) -> KeyCounts:
    """Return every token in `texts`, counting occurrences only in the texts selected by `mask` (default: all)."""
    tokens = Tokens.of(texts)
    codes = (
        tokens.codes
        if mask is None
        else tokens.codes[np.repeat(mask, np.diff(tokens.bounds))]
    )
    return KeyCounts(
        *sum_by_key(tokens.keys, np.bincount(codes, minlength=len(tokens.keys)))
    )


def _build_vocabulary(texts: DataFrame, settings: MaxEntSettings) -> Vocabulary:
    """Count all tokens, collecting only the repeated tokens and the number of singletons per shared slot."""
    n_shared = settings.shared_slots

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches, CHUNK_BYTES):
            chunk_counts = _token_counts(chunk["text"])
            yield pa.record_batch(
                {"key": chunk_counts.keys.view(np.int64), "count": chunk_counts.counts}
            )

    totals = (
        texts.mapInArrow(count_tokens, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    totals = settle(totals, tokens=F.sum("count"))
    repeated = totals.df.where("count > 1").toArrow()
    keys, counts = sum_by_key(
        to_numpy(repeated["key"]).view(np.uint64), to_numpy(repeated["count"])
    )

    # Each shared slot holds one unknown token plus the singletons whose suffixes map to it.
    rare_counts = np.full(n_shared, SMOOTHING)
    singleton_counts = (
        totals.df.where("count = 1")
        .groupBy(pmod("key", lit(ENDINGS)) % n_shared)
        .count()
    )
    for suffix, n_singletons in singleton_counts.collect():
        rare_counts[suffix] += n_singletons * (1 + SMOOTHING)

    tree = _build_class_tree(
        counts,
        (keys % ENDINGS % n_shared).astype(np.int16),
        rare_counts,
        settings.width,
    )
    return Vocabulary(keys, *tree, totals.metrics["tokens"] or 0, totals.rows)


def _build_class_tree(
    counts: np.ndarray, suffixes: np.ndarray, rare_counts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the token slots, per-suffix rare-token slots, class slots and the smoothed count of every slot.

    The top two levels hold one subtree per suffix, with the most frequent tokens in the remaining slots.
    """
    frequent, tail = np.split(
        np.argsort(-counts, kind="stable"), [width**2 - len(rare_counts)]
    )
    tail = tail[np.argsort(suffixes[tail], kind="stable")]
    groups = np.split(
        tail,
        sizes_to_offsets(np.bincount(suffixes[tail], minlength=len(rare_counts)))[1:-1],
    )
    smoothed = counts + SMOOTHING
    top_counts = np.zeros(width**2)
    top_counts[: len(rare_counts)] = rare_counts + [
        smoothed[group].sum() for group in groups
    ]
    top_counts[len(rare_counts) :][: len(frequent)] = smoothed[frequent]
    by_frequency = np.argsort(-top_counts, kind="stable")
    top_counts = top_counts[by_frequency]
    top_slots = np.argsort(by_frequency)

    key_slots = np.zeros(len(counts), np.int64)
    suffix_slots = np.zeros(len(rare_counts), np.int64)
    key_slots[frequent] = top_slots[len(rare_counts) :][: len(frequent)]
    class_slots = [width**2 + np.arange(width), [-1]]
    slot_counts = [top_counts, top_counts.reshape(width, width).sum(axis=1)]
    next_slot = width**2 + width
    for suffix, group in enumerate(groups):
        slots, subtree_counts = _build_huffman_tree(
            np.append(rare_counts[suffix], smoothed[group]), width
        )
        slots += next_slot
        slots[-1] = top_slots[suffix]
        suffix_slots[suffix], key_slots[group] = slots[0], slots[1 : len(group) + 1]
        class_slots.append(slots[len(group) + 1 :])
        slot_counts.append(subtree_counts)
        next_slot += len(subtree_counts)
    return (
        key_slots,
        suffix_slots,
        np.concatenate(class_slots),
        np.concatenate(slot_counts),
    )


def _build_huffman_tree(
    counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's slot (leaves, then classes) and each slot's count. The root is last, with no slot assigned."""
    n_leaves = len(counts)
    n_classes = math.ceil((len(counts) - 1) / (width - 1))
    slots = np.zeros(n_leaves + n_classes, np.int64)
    slot_counts = np.zeros((n_classes, width))
    pending = np.arange(n_leaves)
    n_built = 0
    n_unused = n_classes * (width - 1) + 1 - n_leaves
    while n_built < n_classes:
        order = np.argsort(counts, kind="stable")
        pending, counts = pending[order], counts[order]
        # Nodes with counts up to the next class's total can be merged at once. Only the first class has unused slots.
        n_new = (
            np.searchsorted(counts, counts[: width - n_unused].sum(), side="right")
            + n_unused
        ) // width
        assigned = np.arange(n_built * width + n_unused, (n_built + n_new) * width)
        slots[pending[: len(assigned)]], slot_counts.flat[assigned] = (
            assigned,
            counts[: len(assigned)],
        )
        pending = np.append(
            pending[len(assigned) :], n_leaves + n_built + np.arange(n_new)
        )
        counts = np.append(
            counts[len(assigned) :], slot_counts[n_built : n_built + n_new].sum(axis=1)
        )
        n_built, n_unused = n_built + n_new, 0
    return slots, slot_counts.ravel()


def _average_block_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    weighted_sum, total_tokens = 0.0, 0
    for batch in batches:
        for n_tokens, delta in zip(
            batch["tokens"].to_pylist(), batch["change"], strict=True
        ):
            weighted_sum = weighted_sum + n_tokens * np.frombuffer(
                delta.as_buffer(), np.float16
            ).astype(np.float64)
            total_tokens += n_tokens
    yield pa.record_batch(
        {
            "block": batch["block"][:1],
            "change": [(weighted_sum / total_tokens).astype(np.float32).tobytes()],
        }
    )


def _score_batch(
    batch: pa.RecordBatch, totals: KeyCounts, model: MaxEntModel
) -> pa.RecordBatch:
    tokens = Tokens.of(batch["text"])
    vocabulary = model.vocabulary
    key_counts = totals.of(tokens.keys)
    unigram = np.log10(
        (key_counts + SMOOTHING)
        / (vocabulary.tokens + SMOOTHING * (vocabulary.distinct_tokens + 1))
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "held_out": pc.invert(batch["learns"]),
            "n_tokens": np.diff(tokens.bounds),
            "n_known": reduce_segments((key_counts > 0)[tokens.codes], tokens.bounds),
            "train_tokens": np.full(len(batch), vocabulary.tokens),
            "base_score": reduce_segments(
                unigram[tokens.codes], tokens.bounds, dtype=float
            ),
            "score": reduce_segments(
                model.log10_probabilities(tokens, key_counts),
                tokens.bounds,
                dtype=float,
            ),
        }
    )
