import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from rowtally.llm import queries
from rowtally.llm.seekable import FrameReader, FrameWriter
from rowtally.llm.token_files import TokenFiles
from tests.llm.samples import documents, generate_text, read_parquet_rows
from tests.support import assert_same_rows

CONTENTS = [generate_text(seed, 50 * seed).encode() for seed in range(6)]


def encode_texts(tokenizer_file, texts, eos_id=1):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, eos_id], "<u4").tobytes() for encoding in encodings
    ]


def make_seekable_file() -> bytes:
    stream = io.BytesIO()
    writer = FrameWriter(stream, level=1)
    for content in CONTENTS:
        writer.add(content)
    writer.finish(b"note")
    return stream.getvalue()


def test_standard_zstandard_reader_decompresses_seekable_file():
    reader = zstandard.ZstdDecompressor().stream_reader(
        make_seekable_file(), read_across_frames=True
    )
    assert reader.read() == b"".join(CONTENTS)


def test_detects_corruption_and_reads_intact_frames():
    # Deliberately corrupt a frame, then a checksum, then truncate the footer.
    valid_bytes = make_seekable_file()
    for offset, frame in ((20, 1), (len(valid_bytes) - 9 - 12 - 1, 5)):
        corrupted_bytes = bytearray(valid_bytes)
        corrupted_bytes[offset] ^= 0x55
        reader = FrameReader(pa.BufferReader(corrupted_bytes), "sample")
        assert reader.note == b"note"
        assert list(reader.read(np.array([0, 2, 3]))) == [
            CONTENTS[0],
            CONTENTS[2],
            CONTENTS[3],
        ]
        with pytest.raises(ValueError, match=f"Frame {frame} of sample"):
            list(reader.read(np.arange(6)))
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(valid_bytes[:-1]), "sample")


def test_empty_input_writes_no_files(spark, tokenizer_dir, tmp_path):
    files = TokenFiles.write(
        documents(spark, []), str(tmp_path), tokenizer_dir / "word_bpe_49k.json", 1
    )
    assert files.listing.isEmpty() and files.read().isEmpty()


def test_by_word_mode_rejects_whitespace_preserving_tokenizer(
    spark, tokenizer_dir, tmp_path
):
    with pytest.raises(ValueError, match="keeps white space"):
        TokenFiles.write(
            documents(spark, ["a b"]),
            str(tmp_path),
            tokenizer_dir / "byte_bpe_50k.json",
            1,
            by_word=True,
        )


def test_query_matches_full_text_tokenization(spark, folder, tokenizer_dir):
    ids, texts = zip(
        *sorted(
            (doc["doc_id"], doc["text"])
            for doc in read_parquet_rows(folder, "documents")
        )
    )
    encoded_texts = encode_texts(tokenizer_dir / queries.TOKENIZER_FILE, texts)
    token_counts = [len(encoded) // 4 for encoded in encoded_texts]
    expected = zip(
        ids,
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, encoded_texts),
    )
    assert_same_rows(queries.token_frames(spark, folder), expected)
