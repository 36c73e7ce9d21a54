"""Split batches of texts into words, lines and characters. Null texts are treated as empty throughout."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from rowtally.llm.arrays import (
    sizes_to_offsets,
    reduce_segments,
    run_offsets,
    to_numpy,
    unpack_segments,
)

# Process texts in slices of about this size to bound memory usage and improve CPU cache locality.
SLICE_BYTES = 1 << 20


class TextSegments(NamedTuple):
    """Dictionary-encoded words or lines of a batch of texts: a ragged array of `codes` that index into `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)[self.codes]

    def total(self, values: pa.Array) -> np.ndarray:
        """Sum `values` over each text's segments, given one number or boolean per entry of `distinct`."""
        return reduce_segments(to_numpy(values)[self.codes], self.bounds)


def split_words(texts: pa.Array) -> TextSegments:
    """Split each text into words on ASCII whitespace."""
    return _encode_segments(_word_lists(texts))


def count_words(texts: pa.Array) -> pa.Array:
    return pc.list_value_length(_word_lists(texts)).fill_null(0).cast(pa.int64())


def split_lines(texts: pa.Array) -> TextSegments:
    """Split each text on line feeds, keeping empty lines."""
    return _encode_segments(pc.split_pattern(texts, "\n"))


def has_word(texts: pa.Array) -> pa.Array:
    return pc.not_equal(pc.ascii_trim_whitespace(texts), "")


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of the texts as a ragged array (values, offsets)."""
    texts = texts.fill_null("")
    concatenated = unpack_segments(texts, np.uint8)[0].tobytes().decode()
    return np.frombuffer(concatenated.encode("utf-32-le"), "<u4"), sizes_to_offsets(
        to_numpy(pc.utf8_length(texts))
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_numpy(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of `texts` covering at most `slice_bytes` bytes plus one text. Individual texts are never split."""
    starts = sizes_to_offsets(to_numpy(pc.binary_length(texts).fill_null(0)))[:-1]
    return (
        slice(start, stop)
        for start, stop in pairwise(run_offsets(starts // slice_bytes).tolist())
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying `iter_text_slices` to their `text` column."""
    return (
        batch[span]
        for batch in batches
        for span in iter_text_slices(batch["text"], slice_bytes)
    )


def to_valid_utf8(column: str = "text") -> Column:
    """Cast a column to string, replace invalid UTF-8 with U+FFFD, and alias it to `text` as this module expects."""
    return make_valid_utf8(col(column).cast("string")).alias("text")


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply `func` to a column as an Arrow UDF, one slice at a time. `func` must return one value per text."""

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[span]) for span in iter_text_slices(texts)])

    return arrow_udf(map_batch, return_type)(to_valid_utf8(column))


def _word_lists(texts: pa.Array) -> pa.Array:
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def _encode_segments(segment_lists: pa.Array) -> TextSegments:
    encoded = segment_lists.flatten().dictionary_encode()
    sizes = to_numpy(pc.list_value_length(segment_lists).fill_null(0))
    return TextSegments(
        encoded.dictionary, to_numpy(encoded.indices), sizes_to_offsets(sizes)
    )
