"""Queries that run the corpus operators on the `documents`, `benchmark` and `pages` tables with production settings.

Each query takes `(spark, data_dir)`. Queries expressible in SQL are followed by an equivalent DuckDB statement.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from rowtally.llm.capture_index import build_capture_histories
from rowtally.llm.decontamination import BenchmarkIndex, split_at_last_sentence
from rowtally.llm.jaccard_join import JaccardJoin
from rowtally.llm.language import LanguageModel
from rowtally.llm.line_dedup import RepeatedLines
from rowtally.llm.lm_scoring import score_documents
from rowtally.llm.mixing import assign_cyclic_weights, plan_mix
from rowtally.llm.quality import MINIMAL_POLICY, Ledger
from rowtally.llm.sharding import shuffle_into_shards
from rowtally.llm.token_files import TokenFiles
from rowtally.llm.warc import WebArchives
from rowtally.queries.tables import load
from rowtally.sources.scratch import new_scratch_path

SHARDS = 40
# Bytes per shard record, excluding its text.
RECORD_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents uniformly into 40 shards and return each one's position, record size and text checksum."""
    sharded = shuffle_into_shards(
        load(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    return sharded.selectExpr(
        "row.doc_id",
        f"coalesce(octet_length(row.text), 0) + {RECORD_OVERHEAD_BYTES}L AS size",
        "crc32(binary(coalesce(row.text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_frames(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids to seekable files, then read back each document's offset, token count and checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = load(spark, data_dir, "documents")
    files = TokenFiles.write(
        docs, new_scratch_path(spark), tokenizer_file, END_ID, by_word=True
    )
    return files.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matched items with their scores and overlaps."""
    index = BenchmarkIndex(split_at_last_sentence(load(spark, data_dir, "benchmark")))
    return index.annotate(load(spark, data_dir, "documents")).selectExpr(
        "row.doc_id",
        "array_size(leaks) > 0 AS contaminated",
        "bigint(array_size(leaks)) AS n_items",
        "leaks",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return JaccardJoin(
        load(spark, data_dir, "documents"), width=4, threshold=0.85
    ).components()


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
        FROM words WHERE len(w) > 0),
    sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common FROM shingles a JOIN shingles b USING (s) GROUP BY ALL),
    links AS (
        SELECT a, b, common = x.n AND common = y.n AS same
        FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 85 * (x.n + y.n - common)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size,
        (SELECT greatest(count(*), 1) FROM links WHERE a = doc_id AND same) AS n_copies, min(other) = doc_id AS is_first
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, using cyclic source weights 5, 2, 1 and at most three epochs."""
    docs = load(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )
    return plan.selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a quality ledger and return each document's entry with its minimal and standard policy results."""
    results = Ledger.write(
        load(spark, data_dir, "documents"), new_scratch_path(spark)
    ).verdicts()
    results = results.withColumn("base_failed", ~MINIMAL_POLICY.keeps(col("failures")))
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *first_cols, *[name for name in results.columns if name not in first_cols]
    )


def language_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", _in_fold(2, of=4))
    predictions = LanguageModel.train(docs.where("NOT held_out")).predict(docs)
    return predictions.select("row.doc_id", "row.held_out", "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under unigram and maximum-entropy models trained on 90% of the corpus."""
    return score_documents(
        load(spark, data_dir, "documents"), learn_from=~_in_fold(0, of=10)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, within an edit distance of two or 5% of the characters."""
    cleaned = RepeatedLines(
        load(spark, data_dir, "documents"), max_edits=2, min_chars=20, edit_percent=5
    ).removed()
    return cleaned.select("row.doc_id", "text", "removed_lines", "n_exact", "n_near")


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and merge their records into capture histories."""
    archives = WebArchives.write(
        load(spark, data_dir, "pages"), new_scratch_path(spark), min_revisit_bytes=0
    )
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    histories = build_capture_histories(archives.records())
    return histories.select(
        *[f"row.{name}" for name in record_cols], "url_key", "capture_no", "ordinal"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, where `of` is the number of folds. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
