"""Store token IDs in seekable Zstandard files that support random access by document.

Each document is one frame of little-endian token IDs: two bytes each if the vocabulary fits, otherwise four. A file's
metadata frame lists its document IDs. Files cover ascending ranges of `doc_id`, and a Parquet listing records each
file's range and global token offset.
"""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from rowtally.llm import storage
from rowtally.llm.arrays import (
    sizes_to_offsets,
    pack_segments,
    run_offsets,
    to_numpy,
    unpack_segments,
)
from rowtally.llm.corpus import settle
from rowtally.llm.seekable import FrameReader, FrameWriter
from rowtally.llm.text import (
    TextSegments,
    slice_batches,
    iter_text_slices,
    split_words,
    to_valid_utf8,
)
from rowtally.operators.ordering import RunningTotals
from rowtally.sources.editions import SnapshotStore

# Target bytes of text for each task to sort and tokenize.
TASK_TEXT_BYTES = 160 << 20
# Roll over to a new file after this many uncompressed bytes of token IDs.
FILE_BYTES = 256 << 20
# In `by_word` mode: the number of text slices per batched lookup, and the number of words cached per task.
WINDOW_SLICES = 12
CACHED_WORDS = 1_000_000
_BATCH_BYTES = 2 << 20
# Bytes of text per tokenizer call, kept small because the tokenizer's output is memory-intensive.
_ENCODED_BYTES = 8 << 10
# Trailing punctuation. Splitting it off greatly reduces the number of distinct words.
_CLOSING_MARKS = "([A-Za-z])([.,;:!?]+)$"
# Probe text for checking that a tokenizer encodes each word and its trailing punctuation independently.
_SPACING_PROBE = " It's  two\twords,\r\n\n3 é (or\x0bmore). End. Yes; no: why?! "


class TokenFiles:
    """The latest complete snapshot of token files under a path."""

    def __init__(self, spark: SparkSession, path: str):
        snapshot = SnapshotStore(spark, path).current()
        self.listing = spark.read.parquet((snapshot.folder / "listing").path)
        self.folder_uri = (snapshot.folder / "files").uri()
        self.id_type = snapshot.manifest["id_type"]

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        by_word: bool = False,
        level: int = 1,
    ) -> "TokenFiles":
        """Tokenize each `text` without truncation or special tokens, append `end_id`, and write in `doc_id` order.

        `by_word` encodes each distinct word only once per task. This is several times faster and gives the same IDs
        if the tokenizer drops whitespace and splits letters from punctuation; other tokenizers are rejected.

        A null or empty text produces only `end_id`. Null document IDs sort first. Rows with duplicate IDs are all
        written, ordered by a hash of their text. Empty input produces no token files.
        """
        spark = docs_df.sparkSession
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        id_type = _TokenEncoder(tokenizer_json, end_id, by_word).id_type
        tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
        file_bytes = FILE_BYTES

        texts_df = docs_df.select(col("doc_id").cast("long"), to_valid_utf8())
        text_bytes = docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(text_bytes / TASK_TEXT_BYTES),
        )
        # The order of duplicate rows is irrelevant, so salt the sort key with the input partition ID to avoid skew.
        sort_keys = ["doc_id", "tie", "origin"]
        salted_df = texts_df.withColumns(
            {"tie": xxhash64("text"), "origin": spark_partition_id()}
        )
        sorted_df = (
            salted_df.repartitionByRange(num_tasks, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "text")
        )

        with SnapshotStore(spark, path).publishing() as snapshot:
            folder_uri = (snapshot.folder / "files").uri()

            def write_partition(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                documents = _TokenEncoder(
                    tokenizer_broadcast.value, end_id, by_word
                ).documents(batches)
                return _write_files(documents, folder_uri, level, file_bytes)

            files_df = sorted_df.mapInArrow(
                write_partition,
                "file string, documents long, bytes long, first_id long, last_id long",
            )
            files_df = settle(
                files_df.withColumn("id", monotonically_increasing_id())
            ).df
            token_count = expr(f"bytes div {np.dtype(id_type).itemsize}")
            token_offset = (
                RunningTotals(files_df, tokens=token_count).through_row("tokens")
                - token_count
            )
            listing_df = files_df.withColumns(
                {"tokens": token_count, "start": token_offset}
            ).drop("id", "bytes")
            listing_df.write.parquet((snapshot.folder / "listing").path)
            snapshot.manifest.update(
                id_type=id_type, end_id=end_id, tokenizer=Path(tokenizer_file).name
            )
        return cls(spark, path)

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Return (`doc_id`, `start`, `n_tokens`, `ids`) for all documents, or only those in `doc_ids`.

        `start` is the document's global token offset, and `ids` holds little-endian unsigned 32-bit integers.
        Files are pruned by their `doc_id` range, and only the requested frames are fetched.
        """
        folder_uri = self.folder_uri
        id_type = self.id_type
        listing_df = self.listing
        requested_ids = (
            None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))
        )

        def read_file(file: dict) -> Iterator[pa.RecordBatch]:
            if requested_ids is None or _range_holds_any(file, requested_ids):
                with storage.open_file(folder_uri, file["file"]) as stream:
                    yield from _read_documents(
                        FrameReader(stream, file["file"]),
                        id_type,
                        file["start"],
                        requested_ids,
                    )

        return storage.map_files(
            listing_df, read_file, "doc_id long, start long, n_tokens long, ids binary"
        )


class _TokenEncoder:
    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool):
        # Spark already runs one task per core, so the tokenizer needs no parallelism of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = (
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )
        self._end = np.array(end_id, self.id_type).tobytes()
        self._is_by_word = by_word
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        probe = pa.array([_SPACING_PROBE])
        if by_word and next(self._by_word([split_words(probe)])) != self._ids(probe):
            raise ValueError(
                "This tokenizer keeps white space or joins punctuation, so it cannot go word by word"
            )

    def documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, bytes]]:
        for doc_ids, encoded in self._slices(slice_batches(batches, _BATCH_BYTES)):
            yield from zip(
                doc_ids,
                [token_ids + self._end for token_ids in encoded.to_pylist()],
                strict=True,
            )

    def _slices(
        self, slices: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[list, pa.Array]]:
        if not self._is_by_word:
            yield from (
                (batch["doc_id"].to_pylist(), self._ids(batch["text"]))
                for batch in slices
            )
            return
        word_slices = (
            (batch["doc_id"].to_pylist(), split_words(batch["text"]))
            for batch in slices
        )
        for window in batched(word_slices, WINDOW_SLICES):
            doc_ids, words = zip(*window, strict=True)
            yield from zip(doc_ids, self._by_word(words), strict=True)

    def _by_word(self, slices: Sequence[TextSegments]) -> Iterator[pa.Array]:
        vocabulary = pa.concat_arrays(
            [words.distinct for words in slices]
        ).dictionary_encode()
        parts = split_words(
            pc.replace_substring_regex(vocabulary.dictionary, _CLOSING_MARKS, r"\1 \2")
        )
        word_token_ids = _concat_binary(
            self._look_up(parts.distinct).take(parts.codes), parts.bounds
        )
        for words, offset in zip(
            slices,
            sizes_to_offsets([len(words.distinct) for words in slices]),
            strict=False,
        ):
            yield _concat_binary(
                word_token_ids.take(vocabulary.indices[offset:].take(words.codes)),
                words.bounds,
            )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token IDs. Frequent words appear early, so the cache evicts the newest first."""
        num_cached = len(self._known)
        vocabulary = pa.concat_arrays(
            [self._known, words.cast(pa.string())]
        ).dictionary_encode()
        new_words = vocabulary.dictionary[num_cached:]
        token_ids = pa.concat_arrays(
            [
                self._known_ids,
                *[
                    self._word_ids(new_words[span])
                    for span in iter_text_slices(new_words, _ENCODED_BYTES)
                ],
            ]
        )
        self._known, self._known_ids = (
            vocabulary.dictionary[:CACHED_WORDS],
            token_ids[:CACHED_WORDS],
        )
        return token_ids.take(vocabulary.indices[num_cached:])

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Encode words like `_ids`, but in one tokenizer call, using character offsets to map tokens back to words."""
        encoding = self._tokenizer.encode(
            " ".join(to_numpy(words)), add_special_tokens=False
        )
        word_starts = sizes_to_offsets(to_numpy(pc.utf8_length(words)) + 1)
        token_offsets = np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        return pack_segments(np.array(encoding.ids, self.id_type), token_offsets)

    def _ids(self, texts: pa.Array) -> pa.Array:
        """Return each text's token IDs packed into a binary value."""
        encoded = [pa.array([], pa.binary())]
        for span in iter_text_slices(texts, _ENCODED_BYTES):
            batch = to_numpy(texts[span].fill_null("")).tolist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            encoded.append(
                pack_segments(
                    np.fromiter(chain.from_iterable(ids), self.id_type),
                    sizes_to_offsets(list(map(len, ids))),
                )
            )
        return pa.concat_arrays(encoded)


def _concat_binary(pieces: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    data, byte_offsets = unpack_segments(pieces, np.uint8)
    return pack_segments(data, byte_offsets[group_offsets])


def _write_files(
    documents: Iterator[tuple[int | None, bytes]],
    folder_uri: str,
    level: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for file_index, first_doc in zip(count(), documents):
        name = storage.new_file_name(file_index, ".zst")
        doc_ids = []
        size = 0
        with storage.create(folder_uri, name) as stream:
            writer = FrameWriter(stream, level)
            for doc_id, token_ids in chain([first_doc], documents):
                writer.add(token_ids)
                doc_ids.append(doc_id)
                if (size := size + len(token_ids)) >= file_bytes:
                    break
            # Null document IDs sort first, so the metadata only needs to list the non-null ones.
            non_null_ids = to_numpy(pa.array(doc_ids, pa.int64()).drop_null())
            writer.finish(non_null_ids.astype("<i8").tobytes())
        first_id, last_id = (
            pa.array([non_null_ids[i] if len(non_null_ids) else None], pa.int64())
            for i in (0, -1)
        )
        yield pa.record_batch(
            {
                "file": [name],
                "documents": [len(doc_ids)],
                "bytes": [size],
                "first_id": first_id,
                "last_id": last_id,
            }
        )


def _range_holds_any(file: dict, sorted_ids: np.ndarray) -> bool:
    if file["first_id"] is None:
        return False
    return np.searchsorted(sorted_ids, file["first_id"]) < np.searchsorted(
        sorted_ids, file["last_id"], side="right"
    )


def _read_documents(
    reader: FrameReader,
    id_type: str,
    file_token_offset: int,
    requested_ids: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    token_counts = reader.content_sizes // np.dtype(id_type).itemsize
    non_null_ids = np.frombuffer(reader.note, "<i8")
    token_offsets = file_token_offset + sizes_to_offsets(token_counts)
    doc_ids = pa.concat_arrays(
        [
            pa.nulls(len(token_counts) - len(non_null_ids), pa.int64()),
            pa.array(non_null_ids),
        ]
    )
    indices = (
        np.arange(len(token_counts))
        if requested_ids is None
        else np.flatnonzero(to_numpy(pc.is_in(doc_ids, pa.array(requested_ids))))
    )
    for start, end in pairwise(
        run_offsets(
            sizes_to_offsets(reader.content_sizes[indices])[:-1] // _BATCH_BYTES
        )
    ):
        batch_indices = indices[start:end]
        token_ids = np.frombuffer(b"".join(reader.read(batch_indices)), id_type).astype(
            "<u4"
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(batch_indices),
                "start": token_offsets[batch_indices],
                "n_tokens": token_counts[batch_indices],
                "ids": pack_segments(
                    token_ids, sizes_to_offsets(token_counts[batch_indices])
                ),
            }
        )
