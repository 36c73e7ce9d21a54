"""Synthetic test data: text generated from random syllables, and edge-case strings."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    " two  words ",
    "12345 !!! ###",
    "no break space \x1c\x85 nul\x00byte",
    "Straße İstanbul ΣΊΣΥΦΟΣ é ́x 漢字かな 🙂🙂",
    "line\r\nline\r\nline\n \n \nline",
]

# Column names that collide with the operators' internal columns or need quoting.
CLASHING_NAMES = [
    *(
        "row",
        "row_id",
        "size",
        "count",
        "key",
        "index",
        "file",
        "_metadata",
        "digest",
        "node",
        "unit",
        "copies",
    ),
    *(
        "failures",
        "measured",
        "n_words",
        "kept",
        "leaks",
        "score",
        "guess",
        "to",
        "origin",
        "learns",
        "a.b `c`",
    ),
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        (text or "").translate(_ASCII_LOWER) if lower else text or "",
    )


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ke li mo nu ra se ti vo zu"
) -> str:
    rng, syllables = random.Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, texts, ids=None, partitions: int = 3, **columns) -> DataFrame:
    """Create a DataFrame with the `documents` table schema. IDs default to a sequence starting at 0."""
    values = {
        "text": texts,
        "lang": [None] * len(texts),
        "source": [None] * len(texts),
    } | columns
    arrays = {"doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())}
    arrays |= {name: pa.array(column, pa.string()) for name, column in values.items()}
    return spark.createDataFrame(pa.table(arrays)).coalesce(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(f"my {name}").alias(name) for name in CLASHING_NAMES])


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
