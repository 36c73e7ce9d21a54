"""Document quality rules, evaluated once and stored in a ledger of metrics and failure bitmasks.

Scanning the texts is the only expensive step. Policies and ablations are bitwise operations on the ledger, so they
can be revised and compared without rescanning the corpus.

Words are split on ASCII whitespace. Lines are split on line feeds and count only if they contain a word. A null or
empty text has all-zero metrics and fails only `too_short`. Texts are never truncated. Each row is evaluated
independently, even with a null or duplicate id, and empty input produces an empty ledger.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from rowtally.llm.arrays import (
    HASH_MULTIPLIER,
    find_hashes,
    segment_ids,
    reduce_segments,
    segment_value_counts,
    to_numpy,
    window_hashes,
)
from rowtally.llm.text import (
    TextSegments,
    has_word,
    map_texts,
    split_lines,
    split_words,
)
from rowtally.sources.editions import SnapshotStore

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_upper_words",
    "n_echo_words",
    "n_top_word",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Failure condition for each rule. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_upper_words > 60 * n_words",
    "stuttering": "100 * n_echo_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "dominant_word": "100 * n_top_word > 30 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "too_long": "n_words > 100000",
}


def mask_of(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(name) for name in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any `fatal` rule, or more than `tolerated` of the `minor` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        minor_failures = bit_count(failures.bitwiseAND(mask_of(self.minor)))
        return (failures.bitwiseAND(mask_of(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


MINIMAL_POLICY = QualityPolicy(1, fatal=("too_short", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    2,
    fatal=(*MINIMAL_POLICY.fatal, "symbols", "few_letters", "shouting", "stuttering"),
    minor=(
        "repeated_lines",
        "odd_word_length",
        "dominant_word",
        "bullet_list",
        "cut_off_lines",
        "too_long",
    ),
    tolerated=1,
)


@dataclass(frozen=True)
class Ledger:
    """Per-document quality results: `doc_id`, the `MEASUREMENTS`, and `failures`, a bitmask of failed rules."""

    entries: DataFrame

    @classmethod
    def write(cls, docs: DataFrame, path: str) -> "Ledger":
        """Evaluate every text and write the entries to a new snapshot, along with the rule definitions."""
        with SnapshotStore(docs.sparkSession, path).publishing() as snapshot:
            _assess_quality(docs, col("doc_id")).write.parquet(
                (snapshot.folder / "entries").path
            )
            snapshot.manifest["rules"] = RULES
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ledger":
        """Load the latest snapshot, recomputing `failures` from the stored metrics if the rules have changed."""
        snapshot = SnapshotStore(spark, path).current()
        entries = spark.read.parquet((snapshot.folder / "entries").path)
        rules_unchanged = list(snapshot.manifest["rules"].items()) == list(
            RULES.items()
        )
        return cls(
            entries
            if rules_unchanged
            else entries.withColumn("failures", _failure_bitmask())
        )

    def verdicts(self, policy: QualityPolicy = STANDARD_POLICY) -> DataFrame:
        """Return the entries with `kept` and `policy_version` columns added."""
        is_kept = policy.keeps(col("failures"))
        return self.entries.withColumns(
            {"kept": is_kept, "policy_version": lit(policy.version)}
        )

    def ablations(self, policy: QualityPolicy = STANDARD_POLICY) -> DataFrame:
        """For each `rule`, count the documents that fail it and the documents and words recovered by disabling it."""
        rules = array(
            *[
                struct(lit(name).alias("rule"), lit(mask_of([name])).alias("bit"))
                for name in RULES
            ]
        )
        failures, bit = col("failures"), col("bit")
        fails_rule = failures.bitwiseAND(bit) != 0
        is_recovered = ~policy.keeps(failures) & policy.keeps(
            failures.bitwiseAND(bitwise_not(bit))
        )
        return (
            self._patterns()
            .select("*", inline(rules))
            .groupBy("rule")
            .agg(
                F.sum(when(fails_rule, col("documents")).otherwise(0)).alias(
                    "failed_documents"
                ),
                F.sum(when(is_recovered, col("documents")).otherwise(0)).alias(
                    "regained_documents"
                ),
                F.sum(when(is_recovered, col("words")).otherwise(0)).alias(
                    "regained_words"
                ),
            )
        )

    def policy_change(self, old: QualityPolicy, new: QualityPolicy) -> DataFrame:
        """Compare two policies, returning total `documents` and `words` by (`kept_before`, `kept_after`)."""
        failures = col("failures")
        group_cols = [
            old.keeps(failures).alias("kept_before"),
            new.keeps(failures).alias("kept_after"),
        ]
        return (
            self._patterns()
            .groupBy(group_cols)
            .agg(*[F.sum(name).alias(name) for name in ("documents", "words")])
        )

    def _patterns(self) -> DataFrame:
        return self.entries.groupBy("failures").agg(
            count("*").alias("documents"), F.sum("n_words").alias("words")
        )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass `policy`, with all their columns. Metrics are computed inline to avoid a shuffle."""
    return (
        _assess_quality(docs, struct("*").alias("row"))
        .where(policy.keeps(col("failures")))
        .select("row.*")
    )


def _assess_quality(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    metrics = map_texts(
        _measure_texts, ", ".join(f"{name} long" for name in MEASUREMENTS)
    )
    entries = (
        docs.select(passthrough_col, metrics.alias("measured"))
        .select("*", "measured.*")
        .drop("measured")
    )
    return entries.withColumn("failures", _failure_bitmask())


def _failure_bitmask() -> Column:
    return expr(
        " | ".join(
            f"if({condition}, {1 << bit}L, 0L)"
            for bit, condition in enumerate(RULES.values())
        )
    )


def _measure_texts(texts: pa.Array) -> pa.Array:
    metrics = _word_measurements(split_words(texts)) | _line_measurements(
        split_lines(texts)
    )
    return pa.StructArray.from_arrays(
        [metrics[name] for name in MEASUREMENTS], MEASUREMENTS
    )


def _word_measurements(words: TextSegments) -> dict[str, np.ndarray]:
    text_ids = segment_ids(words.bounds)
    repeats_previous = np.zeros(len(text_ids), bool)
    repeats_previous[1:] = (words.codes[1:] == words.codes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    _, occurrences, distinct_offsets = segment_value_counts(words.codes, words.bounds)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct)),
        "n_symbols": words.total(pc.count_substring_regex(words.distinct, SYMBOLS)),
        "n_repeat_words": reduce_segments(
            _in_repeated_window(words.hashes(), text_ids), words.bounds
        ),
        "n_letter_words": words.total(pc.match_substring_regex(words.distinct, r"\pL")),
        "n_upper_words": words.total(pc.utf8_is_upper(words.distinct)),
        "n_echo_words": reduce_segments(repeats_previous, words.bounds),
        "n_top_word": reduce_segments(occurrences, distinct_offsets, np.maximum),
    }


def _line_measurements(lines: TextSegments) -> dict[str, np.ndarray]:
    is_nonblank = has_word(lines.distinct)
    trimmed = pc.ascii_trim_whitespace(lines.distinct)
    distinct, _, distinct_offsets = segment_value_counts(lines.codes, lines.bounds)
    return {
        "n_lines": lines.total(is_nonblank),
        "n_dup_lines": lines.total(is_nonblank)
        - reduce_segments(to_numpy(is_nonblank)[distinct], distinct_offsets),
        "n_bullet_lines": lines.total(pc.match_substring_regex(trimmed, "^[-*•‣◦▪]")),
        "n_ellipsis_lines": lines.total(
            pc.or_(pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…"))
        ),
    }


def _in_repeated_window(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    windows = window_hashes(hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(text_ids[: len(windows)] == text_ids[REPEAT_WINDOW - 1 :])
    windows = windows[starts] + text_ids[starts].view(np.uint64) * HASH_MULTIPLIER
    sorted_windows = np.sort(windows)
    repeated_starts = starts[
        find_hashes(
            sorted_windows[1:][sorted_windows[1:] == sorted_windows[:-1]], windows
        )[0]
    ]
    covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return covered
