"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

    P(token | history) = P(class | history) * P(subclass | class, history) * ... * P(token | its class, history)

Classes form a tree that deepens as the vocabulary grows. Each has a fixed number of *slots* for tokens or subclasses,
and every token seen more than once in training has its own slot. The most frequent tokens are at depth two; the rest
are deeper, grouped by suffix (their last two characters). Singletons act as a proxy for out-of-vocabulary tokens:
both share one slot per suffix and split its probability in proportion to their smoothed counts.

Every softmax uses the log unigram frequencies as its bias and adds a weight row for each n-gram and skip-gram feature
of the preceding tokens, with no frequency cutoff. Rows are indexed by feature hashing, so the model size is fixed.

Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtally.llm.arrays import HASH_MULTIPLIER, segment_ids, to_numpy
from rowtally.llm.text import hash_strings, split_words

# Additive smoothing pseudocount, applied to every known token and to one unknown token.
SMOOTHING = 0.1
MAX_WEIGHT_BYTES = 256 << 20
_STEP_TOKENS = 1024
# Number of suffix buckets. The low bits of a token's key are a hash of its last two characters.
ENDINGS = 1 << 10


@dataclass(frozen=True)
class MaxEntSettings:
    """Hyperparameters. A class has `width` slots. Each feature lists lookback distances and has 2^`bits` weight rows.

    `ending_features` use only each token's two-character suffix, which is informative even for an unknown word.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    width: int = 32
    bits: int = 15
    learning_rates: tuple[float, ...] = (0.2, 0.05)
    ending_features: tuple[tuple[int, ...], ...] = ((1,),)

    def __post_init__(self):
        if 4 * math.prod(self.shape) > MAX_WEIGHT_BYTES:
            raise ValueError(
                "The weights would be too large to broadcast; use fewer bits"
            )

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.features + self.ending_features) << self.bits, self.width

    @property
    def shared_slots(self) -> int:
        return min(self.width**2 // 4, ENDINGS)


class Vocabulary(NamedTuple):
    """Slot assignments for repeated tokens, suffixes and classes, with each slot's smoothed count.

    Slot n belongs to class n // width. The root class has slot -1.
    """

    keys: np.ndarray
    key_slots: np.ndarray
    ending_slots: np.ndarray
    class_slots: np.ndarray
    slot_counts: np.ndarray
    tokens: int
    distinct_tokens: int

    def slots(self, keys: np.ndarray) -> np.ndarray:
        slots = self.ending_slots[keys % ENDINGS % len(self.ending_slots)]
        # Most keys are known, and searching in sorted order improves CPU cache locality.
        order = np.argsort(keys)
        positions = np.searchsorted(self.keys, keys[order])
        found = np.flatnonzero(positions < len(self.keys))
        found = found[self.keys[positions[found]] == keys[order[found]]]
        slots[order[found]] = self.key_slots[positions[found]]
        return slots


class Tokens(NamedTuple):
    """A batch of tokenized texts, stored as a ragged array of `codes` that index into `keys`."""

    keys: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = split_words(pc.ascii_lower(texts))
        # Words are never empty, so the empty string can serve as the end token.
        distinct = pa.concat_arrays(
            [words.distinct, pa.array([""], words.distinct.type)]
        )
        suffixes = pc.utf8_slice_codeunits(distinct, -2).dictionary_encode()
        suffix_buckets = (hash_strings(suffixes.dictionary) % ENDINGS)[
            to_numpy(suffixes.indices)
        ]
        codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
        keys = hash_strings(distinct) // ENDINGS * ENDINGS + suffix_buckets
        return cls(keys, codes, words.bounds + np.arange(len(words.bounds)))


class MaxEntModel:
    def __init__(
        self, settings: MaxEntSettings, vocabulary: Vocabulary, weights: np.ndarray
    ):
        self.settings = settings
        self.vocabulary = vocabulary
        self.weights = weights
        # Give unused slots a negligible count to avoid log(0).
        unigram = np.maximum(
            vocabulary.slot_counts.reshape(-1, settings.width), 1e-12, dtype=np.float32
        )
        unigram /= unigram.sum(axis=1, keepdims=True)
        self._bias = np.log(unigram, out=unigram)

    def log10_probabilities(self, tokens: Tokens, key_counts: np.ndarray) -> np.ndarray:
        """Return log10 P(token | history) for each token. `key_counts` holds the training counts of `tokens.keys`."""
        slots = self.vocabulary.slots(tokens.keys)
        log_probs = np.log10(
            (key_counts + SMOOTHING) / self.vocabulary.slot_counts[slots]
        )[tokens.codes]
        for token_idx, node, target, rows in self._decisions(tokens, slots):
            odds, totals = self._odds(
                node, (self.weights.take(feature_rows, axis=0) for feature_rows in rows)
            )
            log_probs[token_idx] += np.log10(
                odds[np.arange(len(target)), target] / totals, dtype=np.float64
            )
        return log_probs

    def descend(self, tokens: Tokens, lr: float) -> None:
        """Run mini-batch gradient descent, updating each weight row by the mean gradient of the tokens that use it.

        Summing the gradients instead would make frequent features overshoot.
        """
        width = self.settings.width
        # Unpickled weights have their own dtype instance, which slows numpy down. The view restores the built-in one.
        weights = self.weights.view(np.float32)
        row_view = weights.view(f"V{weights.itemsize * width}").ravel()
        max_updates = (len(weights) >> self.settings.bits) * _STEP_TOKENS
        first_seen = np.zeros(len(weights), np.min_scalar_type(max_updates))
        for _, node, target, rows in self._decisions(
            tokens, self.vocabulary.slots(tokens.keys)
        ):
            batch_weights = weights.take(rows, axis=0)
            gradient, totals = self._odds(node, batch_weights)
            gradient /= totals[:, None]
            gradient[np.arange(len(target)), target] -= 1
            rows = rows.ravel()
            shared_rows, averaged = _merge_shared_row_updates(
                rows, batch_weights.reshape(-1, width), gradient, lr, first_seen
            )
            # Apply each token's update to all its rows, then overwrite the shared rows with their averaged result.
            gradient *= np.float32(-lr)
            batch_weights += gradient
            row_view.put(rows, batch_weights.view(row_view.dtype))
            row_view.put(shared_rows, averaged.view(row_view.dtype))

    def _odds(
        self, node: np.ndarray, weights: Iterable[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the numerators and the denominator of each softmax."""
        odds = self._bias.take(node, axis=0)
        for feature_weights in weights:
            odds += feature_weights
        np.exp(odds.clip(np.float32(-40), np.float32(40), out=odds), out=odds)
        return odds, np.einsum("ij->i", odds)

    def _decisions(
        self, tokens: Tokens, key_slots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield mini-batches of (token indices, classes, targets, feature rows), from the leaves up to the root."""
        width = self.settings.width
        bits = self.settings.bits
        # Stride through the tokens so that each mini-batch mixes many texts.
        stride = math.ceil(len(tokens.codes) / _STEP_TOKENS)
        pending = (
            np.arange(stride * _STEP_TOKENS).reshape(_STEP_TOKENS, stride).T.ravel()
        )
        pending = pending[pending < len(tokens.codes)]
        slots, contexts = key_slots.take(tokens.codes.take(pending)), self._contexts(
            tokens
        ).take(pending, axis=1)
        feature_offsets = np.arange(len(contexts))[:, None] << bits
        while len(pending):
            node = slots // width
            target = slots - node * width
            for span in (
                slice(start, start + _STEP_TOKENS)
                for start in range(0, len(pending), _STEP_TOKENS)
            ):
                hashes = (
                    contexts[:, span] + node[span].view(np.uint64)
                ) * HASH_MULTIPLIER
                rows = (hashes >> np.uint64(64 - bits)).view(np.int64) + feature_offsets
                yield pending[span], node[span], target[span], rows
            slots = self.vocabulary.class_slots.take(node)
            below_root = np.flatnonzero(slots >= 0)
            if len(below_root) < len(slots):
                pending, slots, contexts = (
                    values.take(below_root, axis=-1)
                    for values in (pending, slots, contexts)
                )

    def _contexts(self, tokens: Tokens) -> np.ndarray:
        """Return a hash of the preceding context for each feature and token."""
        keys = tokens.keys[tokens.codes]
        positions = np.arange(len(keys)) - tokens.bounds[segment_ids(tokens.bounds)]
        features = [(keys, distances) for distances in self.settings.features]
        features += [
            (keys % ENDINGS, distances) for distances in self.settings.ending_features
        ]
        contexts = np.zeros((len(features), len(keys)), np.uint64)
        for context, (feature_keys, distances) in zip(contexts, features, strict=True):
            for distance in distances:
                context += np.where(
                    positions >= distance, np.roll(feature_keys, distance) + 2, 1
                )
                context *= HASH_MULTIPLIER
        return contexts


def _merge_shared_row_updates(
    rows: np.ndarray,
    weights: np.ndarray,
    gradient: np.ndarray,
    lr: float,
    first_seen: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows shared by several tokens in a mini-batch, and their weights after the averaged update.

    `rows` and their `weights` are ordered by feature, then token. `first_seen` is a scratch buffer covering all rows.
    """
    positions = np.arange(len(rows), dtype=first_seen.dtype)
    first_seen.put(rows[::-1], positions[::-1])
    first_idx = first_seen.take(rows)
    dup_idx = np.flatnonzero(first_idx != positions)
    dup_counts = np.bincount(first_idx.take(dup_idx), minlength=len(rows))
    shared_idx = np.flatnonzero(dup_counts > 0)
    group_ids = np.empty(len(rows), np.int64)
    group_ids[shared_idx] = np.arange(len(shared_idx))
    dup_groups = group_ids.take(first_idx.take(dup_idx))
    scales = -lr / (dup_counts.take(shared_idx) + 1).astype(np.float32)
    deltas = gradient.take(np.concatenate([shared_idx, dup_idx]), axis=0, mode="wrap")
    deltas *= np.concatenate([scales, scales.take(dup_groups)])[:, None]
    averaged = weights.take(shared_idx, axis=0) + deltas[: len(shared_idx)]
    _add_rows(averaged, dup_groups, deltas[len(shared_idx) :])
    return rows.take(shared_idx), averaged


def _add_rows(table: np.ndarray, rows: np.ndarray, changes: np.ndarray) -> None:
    """Scatter-add into rows that may repeat. `add.at` is slow per element, so float pairs are viewed as complex."""
    if table.shape[1] % 2 == 0:
        table = table.view(np.complex64)
        changes = changes.view(np.complex64)
    flat_idx = rows[:, None] * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.ravel(), flat_idx.ravel(), changes.ravel())
