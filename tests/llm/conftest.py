import os
from pathlib import Path

import pytest

from rowtally.llm import (
    buckets,
    capture_index,
    counts,
    decontamination,
    mixing,
    token_files,
    warc,
)


@pytest.fixture
def as_if_large(as_if_large, monkeypatch):
    """Extend the parent fixture to also lower the size limits of the corpus operators."""
    limits = {
        buckets: {"TILE_ROWS": 4},
        capture_index: {"RANGE_CAPTURES": 7},
        counts: {"CHUNK_BYTES": 20_000},
        decontamination: {"INDEX_WORDS": 250},
        mixing: {"FAN_IN": 8},
        token_files: {
            "FILE_BYTES": 300,
            "WINDOW_SLICES": 2,
            "CACHED_WORDS": 30,
            "_BATCH_BYTES": 100,
        },
        warc: {"ARCHIVE_BYTES": 2_000},
    }
    for module, overrides in limits.items():
        for name, value in overrides.items():
            monkeypatch.setattr(module, name, value)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")
