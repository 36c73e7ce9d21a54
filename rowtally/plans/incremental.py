"""Incrementally maintain the changed and orphan rows as fixes are applied to the target."""

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat, count, expr, lit, xxhash64

from rowtally.functions.identity import (
    content_digest,
    md5_digest,
    identifier,
    text_digest,
)
from rowtally.functions.similarity import DEFAULT_THRESHOLD, split_tokens
from rowtally.operators.lookup import bloom_prefilter, lookup_join
from rowtally.operators.schema import cast_cells, validate_comparable
from rowtally.operators.set_join import search
from rowtally.operators.sides import (
    SIDES,
    SOURCE,
    TARGET,
    labelled_union,
    pack,
    union_all,
)
from rowtally.operators.token_order import (
    SET_COLUMNS,
    OrderedSets,
    find_frequent_tokens,
    order_tokens,
    split_sides,
    stage_both_sides,
)
from rowtally.plans.corrected import CorrectedTable, BatchChanges
from rowtally.plans.set_index import SetIndex
from rowtally.session import run_concurrently
from rowtally.sources.scratch import Staged, scratch_scope, stage
from rowtally.sources.tables import AppendTable, KeyedTable

# Any source row can become unmatched later, so the token counts also include a 1-in-N sample of the source.
_TOKEN_SAMPLE = 20

_OPEN_COLUMNS = [*SET_COLUMNS, "side", "identifier", "copies", "witness"]


class IncrementalComparison:
    """A stored comparison that merges batches of fixes and gives the same result as a full recomputation.

    Each changed identifier stores one similar identifier from the other side as its `witness`. A batch probes
    the other side's index only for identifiers that became unmatched or whose witness was removed. Any orphans
    matched by those probes are also reclassified as changed. Only the affected partitions are read, and only
    changes are written. The constructor saves the initial comparison, before any fixes, or resumes from the
    existing state under `path`.
    """

    def __init__(
        self,
        source: DataFrame,
        target: DataFrame,
        path: str,
        threshold: float = DEFAULT_THRESHOLD,
    ):
        validate_comparable(source.schema, target.schema)
        self._spark = spark = source.sparkSession
        self._schema = source.schema
        self._threshold = threshold
        # Skew is low: duplicates are stored as counts, and identifiers sharing a text differ only in which commas are delimiters.
        self._source = KeyedTable(
            spark, f"{path}/source", "variant", found_by="digest", balanced=True
        )
        self._target = CorrectedTable(
            spark, f"{path}/target", target.columns, self._describe, found_by="digest"
        )
        self._token_counts = AppendTable(spark, f"{path}/token_counts")
        self._indexes = [
            SetIndex(spark, f"{path}/{side}_index", threshold) for side in SIDES
        ]
        # Reverse index from each witness to the IDs that have used it. Entries may be stale, so they are only candidates.
        self._reliances = KeyedTable(
            spark, f"{path}/reliances", "reliance", found_by="witness"
        )
        self._open = KeyedTable(spark, f"{path}/open", "id")
        if not self._open.has(0):
            with scratch_scope(spark):
                self._compare_from_scratch(source, target)

    def merge(self, batch_id: int, fixes: DataFrame) -> None:
        """Merge a batch of fixes idempotently, even after a partial run. Batch IDs start at 1."""
        if not self._open.has(batch_id - 1):
            raise ValueError(
                f"Batch {batch_id - 1} must be merged before batch {batch_id}"
            )
        if not self._open.has(batch_id):
            token_order = self._token_order
            with scratch_scope(self._spark):
                self._revise_verdicts(
                    batch_id,
                    self._touched(self._target.merge(batch_id, fixes), token_order),
                )

    def verdicts(self) -> DataFrame:
        """Return (`side`, `identifier`, `verdict`, `copies`) for unmatched rows, classified as 'changed' or 'orphan'."""
        verdict_expr = "if(witness IS NULL, 'orphan', 'changed') AS verdict"
        return self._open.read().selectExpr(
            "side", "identifier", verdict_expr, "copies"
        )

    @cached_property
    def _token_order(self) -> Staged:
        """The token counts that define the token order, frozen before the first batch."""
        return stage(self._token_counts.read())

    def _compare_from_scratch(self, source: DataFrame, target: DataFrame) -> None:
        source_counts = (
            self._describe(pack(source))
            .groupBy("digest", "identifier")
            .agg(count("*").alias("copies"))
        )
        variants = source_counts.withColumn(
            "variant", content_digest("digest", "identifier")
        )
        run_concurrently(
            self._spark,
            partial(self._source.upsert, 0, variants, source.count()),
            partial(self._target.start_from, target),
        )

        source_rows, target_rows = _prefilter_unmatched(
            self._source.read(), self._target.rows.read()
        )
        unmatched = stage(_count_unmatched_copies(source_rows, copies=target_rows)).df
        sample = self._source.read().where(xxhash64("digest") % _TOKEN_SAMPLE == 0)
        tokenized = union_all(
            df.select(split_tokens("identifier").alias("tokens"))
            for df in (unmatched, sample)
        )
        self._token_counts.append(0, find_frequent_tokens(tokenized))

        token_sets = stage_both_sides(
            _with_ordered_tokens(unmatched, stage(self._token_counts.read()))
        )

        def assign_witnesses() -> Staged:
            best_matches = search(
                *split_sides(token_sets), self._threshold
            ).best_partners()
            return stage(
                token_sets.df.join(
                    best_matches.selectExpr("id", "partner_id AS witness"), "id", "left"
                )
            )

        classified, *_ = run_concurrently(
            self._spark,
            assign_witnesses,
            *self._index_updates(0, split_sides(token_sets)),
        )
        self._reliances.upsert(0, _reliances(classified.df), classified.rows)
        self._open.upsert(0, classified.df.select(_OPEN_COLUMNS), classified.rows)

    def _touched(self, changes: BatchChanges, token_order: Staged) -> Staged:
        """Return identifiers whose unmatched count changed, with updated `copies` and `is_new` and `removed` flags."""
        digests, before, after = changes
        deltas = stage(
            _count_unmatched_copies(
                self._source.find(digests), old=before, new=after
            ).where("old != new")
        )
        return stage_both_sides(
            _with_ordered_tokens(deltas.df, token_order)
            .join(
                self._open.find(deltas).select("id", "copies", "witness"), "id", "left"
            )
            .withColumns(
                {
                    "is_new": expr("copies IS NULL"),
                    "copies": expr("coalesce(copies, 0) + new - old"),
                }
            )
            .selectExpr(*_OPEN_COLUMNS, "is_new", "copies = 0 AS removed")
        )

    def _revise_verdicts(self, batch_id: int, changes: Staged) -> None:
        """Upsert the identifiers changed by a batch, those whose witness was removed, and newly matched orphans."""
        removed_witnesses = changes.narrowed(
            changes.df.where("removed").selectExpr("id AS witness")
        )
        index_changes = [
            side.where("is_new OR removed") for side in split_sides(changes)
        ]
        index_tasks = self._index_updates(batch_id, index_changes)
        invalidated, *_ = run_concurrently(
            self._spark,
            lambda: stage(self._reliances.find(removed_witnesses, before=batch_id)),
            *index_tasks,
        )
        affected = stage_both_sides(
            _flag_invalidated_witnesses(
                _upsert_rows(changes.df, self._open.find(invalidated)), invalidated
            )
        )

        probes = [
            side.where("NOT removed AND (is_new OR lost_witness)")
            for side in split_sides(affected)
        ]
        search_tasks = [
            partial(index.best_partners, side_probes)
            for index, side_probes in zip(self._indexes, probes[::-1], strict=True)
        ]
        matches = stage(
            union_all(run_concurrently(self._spark, *search_tasks))
            .groupBy("id")
            .agg(F.min("partner_id").alias("found"))
        )
        updates = stage(
            _upsert_rows(affected.df, self._open.find(matches).where("witness IS NULL"))
            .join(matches.df, "id", "left")
            .withColumn(
                "witness", expr("if(lost_witness, found, coalesce(witness, found))")
            )
            .select(*_OPEN_COLUMNS, "removed")
        )
        witness_links = _reliances(updates.df.where("NOT removed")).unionByName(
            invalidated.df.withColumn("removed", lit(True))
        )
        self._reliances.upsert(batch_id, witness_links, updates.rows + invalidated.rows)
        self._open.upsert(batch_id, updates.df, updates.rows)

    def _index_updates(
        self, batch_id: int, sides: Sequence[OrderedSets]
    ) -> list[Callable[[], None]]:
        return [
            partial(index.update, batch_id, token_sets)
            for index, token_sets in zip(self._indexes, sides, strict=True)
        ]

    def _describe(self, df: DataFrame) -> DataFrame:
        """Replace the raw `row` struct with its `digest` and `identifier`, computed after casting to the source schema."""
        cells = cast_cells(df, self._schema, "row")
        return df.withColumns(
            {"digest": text_digest(cells), "identifier": identifier(cells)}
        ).drop("row")


def _with_ordered_tokens(identifiers: DataFrame, token_order: Staged) -> DataFrame:
    token_sets = identifiers.select("id", split_tokens("identifier").alias("tokens"))
    return identifiers.join(order_tokens(token_sets, token_order), "id")


def _upsert_rows(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the updates together with the existing rows whose `id` has no update."""
    unchanged = existing.join(updates, "id", "left_anti").withColumn(
        "removed", lit(False)
    )
    return updates.unionByName(unchanged, allowMissingColumns=True)


def _flag_invalidated_witnesses(df: DataFrame, invalidated: Staged) -> DataFrame:
    """Flag rows with an invalidated witness link. Joins on `reliance`, which unlike `witness` is unique per row."""
    flags = invalidated.narrowed(
        invalidated.df.selectExpr("reliance", "true AS lost_witness")
    )
    return lookup_join(
        df.select("*", _witness_key()), flags, "reliance", "left", balanced=True
    ).drop("reliance")


def _witness_key() -> Column:
    return content_digest("id", "witness").alias("reliance")


def _reliances(df: DataFrame) -> DataFrame:
    return df.where("witness IS NOT NULL").select(
        _witness_key(), "id", "witness", lit(False).alias("removed")
    )


def _prefilter_unmatched(source: DataFrame, target: DataFrame) -> list[DataFrame]:
    """Drop most shared digests using a Bloom filter. Each digest is dropped from both tables or from neither."""
    digests = labelled_union(
        "side", {SOURCE: source.select("digest"), TARGET: target.select("digest")}
    )
    presence = digests.groupBy("digest").agg(
        *[bool_or(col("side") == side).alias(side) for side in SIDES]
    )
    unmatched_digests = stage(presence.where("source != target").select("digest"))
    return [bloom_prefilter(df, unmatched_digests, "digest") for df in (source, target)]


def _count_unmatched_copies(source: DataFrame, **versions: DataFrame) -> DataFrame:
    """Count unmatched rows per `side` and `identifier`, returning an `id` and one count column per target version.

    All inputs must have `digest`, `identifier` and `copies` columns.
    """
    tables = {SOURCE: source, **versions}
    names = list(tables)
    columns = ["digest", "identifier", "copies"]
    combined = labelled_union(
        "version", {name: df.select(columns) for name, df in tables.items()}
    )
    count_aggs = [
        expr(f"sum(if(version = '{name}', copies, 0)) AS {name}") for name in names
    ]
    counts = combined.groupBy("digest", "identifier").agg(*count_aggs)
    presence = counts.selectExpr(
        "*",
        *[f"max({name}) OVER (PARTITION BY digest) > 0 AS in_{name}" for name in names],
    )
    source_only_exprs = ", ".join(f"if(in_{name}, 0, source)" for name in versions)
    target_only_exprs = ", ".join(f"if(in_source, 0, {name})" for name in versions)
    unpivot_expr = f"stack(2, 'source', {source_only_exprs}, 'target', {target_only_exprs}) AS (side, {', '.join(versions)})"
    return (
        presence.selectExpr("identifier", unpivot_expr)
        .where(" OR ".join(f"{name} > 0" for name in versions))
        .groupBy("side", "identifier")
        .agg(*[F.sum(name).alias(name) for name in versions])
        .withColumn("id", md5_digest(concat("side", "identifier")))
    )
