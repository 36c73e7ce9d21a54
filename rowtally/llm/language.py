"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labeled text, pre-aggregating within each task before the shuffle. The model is
a matrix of log probabilities whose size depends only on the number of languages and buckets. It is broadcast, and
each slice of texts is scored as a sparse count matrix. Texts are lowercased and never truncated.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from rowtally.llm.arrays import reduce_segments, segment_value_counts, to_numpy
from rowtally.llm.corpus import settle
from rowtally.llm.text import to_code_points, map_texts, iter_text_slices, to_valid_utf8

UNDETERMINED = "und"
# Size limit for the collected and broadcast model. Allows 512 languages at the default bucket count.
MAX_MODEL_BYTES = 128 << 20
# A task flushes its partial counts once they exceed this much memory.
_MAX_COUNTER_BYTES = 64 << 20
# Bucket for windows that extend past the end of their text. It has zero weight in scoring.
_PADDING = 0
# 2^32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes character n-grams of length 1 to `longest` into 2^`bits` buckets."""

    longest: int = 3
    bits: int = 16

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram bucket IDs as a ragged array. Control characters are treated as spaces."""
        code_points, offsets = to_code_points(pc.utf8_lower(texts))
        code_points = np.maximum(code_points, ord(" "))
        bucket_ids = np.empty((len(code_points), self.longest), np.uint32)
        hashes = np.zeros(len(code_points), np.uint32)
        for shift in range(self.longest):
            shifted = code_points[shift:]
            hashes[: len(shifted)] += shifted
            hashes *= _MULTIPLIER
            hashes ^= hashes >> 15
            np.right_shift(hashes, 32 - self.bits, out=bucket_ids[:, shift])
            for from_end in range(1, shift + 1):
                bucket_ids[
                    offsets[1:][np.diff(offsets) >= from_end] - from_end, shift
                ] = _PADDING
        return bucket_ids.ravel(), offsets * self.longest


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: `languages` in code point order, each with a log prior and a row of log probabilities."""

    grams: CharNgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        hasher: CharNgramHasher = CharNgramHasher(),
        smoothing: float = 0.1,
    ) -> "LanguageModel":
        """Train on all rows with a non-null `lang` and a `text` containing a letter. Rows are not deduplicated."""
        examples = docs.where("lang IS NOT NULL").select(
            col("lang").cast("string"), to_valid_utf8()
        )
        partial_counts = examples.mapInArrow(
            lambda batches: _count_ngrams(batches, hasher),
            "lang string, bucket long, count long",
        )
        total_counts = partial_counts.groupBy("lang", "bucket").agg(
            F.sum("count").alias("count")
        )
        counts_by_lang = settle(
            total_counts.groupBy("lang").agg(
                collect_list(struct("bucket", "count")).alias("counts")
            )
        )
        if 4 * counts_by_lang.rows * hasher.buckets > MAX_MODEL_BYTES:
            raise ValueError(
                f"{counts_by_lang.rows} languages with {hasher.buckets} buckets are too many; use fewer bits"
            )

        table = counts_by_lang.df.toArrow().sort_by("lang")
        doc_counts = np.zeros(len(table))
        log_probabilities = np.zeros((len(table), hasher.buckets), np.float32)
        for lang_index, bucket_counts in enumerate(table["counts"]):
            counts = np.zeros(hasher.buckets)
            counts[to_numpy(bucket_counts.values.field("bucket"))] = to_numpy(
                bucket_counts.values.field("count")
            )
            doc_counts[lang_index], smoothed = (
                counts[_PADDING],
                counts[_PADDING + 1 :] + smoothing,
            )
            log_probabilities[lang_index, _PADDING + 1 :] = np.log(
                smoothed / smoothed.sum()
            )
        return cls(
            hasher,
            table["lang"].to_pylist(),
            np.log(doc_counts / doc_counts.sum()),
            log_probabilities,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return (`row`, `lang_pred`, `score`) for every row, using only its `text` and without a shuffle.

        The score is the posterior probability of the most likely language, with ties broken by language order.
        Texts that are null or contain no letters get `und` with score 0, as do all texts if the model is empty.
        """
        hasher = self.grams
        labels = [*self.languages, UNDETERMINED]
        log_priors = self.log_priors
        broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            label_indices = np.full(len(texts), len(labels) - 1)
            scores = np.zeros(len(texts))
            if len(log_priors):
                valid_indices = np.flatnonzero(to_numpy(_has_letter(texts)))
                log_joint = (
                    _log_likelihoods(
                        texts.take(valid_indices), hasher, broadcast_log_probs.value
                    )
                    + log_priors
                )
                label_indices[valid_indices] = log_joint.argmax(axis=1)
                scores[valid_indices] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(labels).take(label_indices), scores], ["lang_pred", "score"]
            )

        prediction = map_texts(predict_batch, "lang_pred string, score double")
        return docs.select(struct("*").alias("row"), prediction.alias("guess")).select(
            "row", "guess.*"
        )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _log_likelihoods(
    texts: pa.Array, hasher: CharNgramHasher, log_probabilities: np.ndarray
) -> np.ndarray:
    """Multiply sparse n-gram counts by the model matrix, returning one row per text and one column per language."""
    bucket_ids, counts, offsets = segment_value_counts(*hasher.of(texts))
    bucket_ids, counts = bucket_ids.astype(np.intp), counts.astype(np.float64)
    return np.column_stack(
        [
            reduce_segments(row[bucket_ids] * counts, offsets, dtype=float)
            for row in log_probabilities
        ]
    )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], hasher: CharNgramHasher
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial n-gram counts by language. The padding bucket stores the document count."""
    counters: dict[str, np.ndarray] = {}

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counters:
            language, counts = counters.popitem()
            bucket_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(bucket_ids)),
                    "bucket": bucket_ids,
                    "count": counts[bucket_ids],
                }
            )

    for batch in batches:
        valid_mask = _has_letter(batch["text"])
        for language in batch["lang"].filter(valid_mask).unique().to_pylist():
            texts = batch["text"].filter(
                pc.and_(valid_mask, pc.equal(batch["lang"], language))
            )
            for span in iter_text_slices(texts):
                counts = np.bincount(
                    hasher.of(texts[span])[0], minlength=hasher.buckets
                )
                counts[_PADDING] = span.stop - span.start
                counters[language] = counters.get(language, 0) + counts
            if 8 * len(counters) * hasher.buckets > _MAX_COUNTER_BYTES:
                yield from flush_counts()
    yield from flush_counts()
