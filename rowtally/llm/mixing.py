"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001).

A source sampled at a rate of 1.4 emits each document once, plus a second copy with probability 0.4. Independent
Bernoulli sampling would miss the target through variance. Instead, documents are paired, and probability mass (in
words) is randomly transferred between them until one is selected or rejected. This preserves each document's
inclusion probability and the pair's expected word count. Undecided documents are paired again up a tree in which
each node is a bounded task, so a huge source causes no skew. Only the root's last document adds rounding error.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    md5,
    pmod,
    sequence,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from rowtally.llm.arrays import to_numpy
from rowtally.llm.corpus import settle
from rowtally.llm.text import count_words, map_texts
from rowtally.operators.lookup import lookup_join
from rowtally.operators.ordering import number_rows
from rowtally.sources.scratch import Staged

# Approximate number of undecided documents per tree node.
FAN_IN = 2048
# Fixed-point scale for mass, per word. Integer arithmetic keeps the total exact over any number of transfers.
_PARTS_PER_WORD = 1 << 16


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (`source`, `weight`), assigning `weights` round-robin to sources in code point order, nulls last."""
    ranked = number_rows(docs.select("source").distinct(), [asc_nulls_last("source")])
    weight_idx = ((col("ordinal") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_idx).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return (`row`, `size`, `source_size`, `target`, `copies`) for every row. Sizes are word counts.

    A budget of `share` times the total word count is split across sources by `weights` (`source`, `weight`). Targets
    are capped at `max_epochs` times the source size, and the excess is redistributed by weight. Each source misses
    its target by less than one document. Results depend only on the rows and the seed, not on order or partitioning.

    Null is treated as a regular source. Sources without a positive weight get no copies, and multiple weights for
    one source are summed. Null texts and texts without words have size 0 and no copies. Duplicates on `doc_id`,
    `source` and `text` are rounded together as one document. Empty input returns an empty result.
    """
    keyed = docs.select(
        struct("*").alias("row"),
        _document_digest().alias("unit"),
        _source_key().alias("source"),
    )
    word_counts = keyed.select(
        "unit", "source", map_texts(count_words, "long", "row.text").alias("size")
    )
    units = settle(word_counts.groupBy("unit", "source", "size").count())
    targets = _compute_source_targets(units.df, weights, share, max_epochs)

    rate = least(try_divide("target", "source_size"), lit(float(max_epochs)))
    rate = when(col("size") > 0, rate).otherwise(0.0)
    capacity = col("size") * col("count") * _PARTS_PER_WORD
    unrounded = lookup_join(
        units.df,
        targets,
        "source",
        key_counts=targets.df.selectExpr("source", "units AS count"),
    )
    unrounded = unrounded.withColumns(
        {
            "copies": floor(rate),
            "mass": floor(rate % 1 * capacity + 0.5),
            "room": capacity,
        }
    )

    output_cols = ["size", "source_size", "target", "copies"]
    rounded = _round_copies(unrounded, seed)
    unit_plan = rounded.narrowed(rounded.df.select("unit", *output_cols))
    return lookup_join(
        keyed.drop("source"), unit_plan, "unit", key_counts=units.df
    ).select("row", *output_cols)


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Repeat each row, with all its columns, by the number of copies that `plan_mix` assigns it."""
    plan = plan_mix(docs, weights, **options).where("copies > 0")
    return plan.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def pivotal_round(
    mass: np.ndarray, room: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly round all but at most one mass to 0 or its capacity (`room`), preserving the sum and expected values."""
    mass = mass.copy()
    while len(undecided := np.flatnonzero((mass > 0) & (mass < room))) > 1:
        first, second = undecided[:-1:2], undecided[1::2]
        total = mass[first] + mass[second]
        low = np.maximum(total - room[second], 0)
        high = np.minimum(total, room[first])
        mass[first] = np.where(rng.integers(low, high) < mass[first], high, low)
        mass[second] = total - mass[first]
    return mass


def _document_digest() -> Column:
    return unhex(
        md5(to_json(struct("doc_id", "source", xxhash64("text").alias("text"))))
    )


def _source_key() -> Column:
    """Return a null-safe join key for `source`."""
    return to_json(array(col("source").cast("string")))


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> Staged:
    """Return (`source`, `units`, `source_size`, `target`). Collects only aggregates, so it scales to many sources."""
    weights = (
        weights.where("weight > 0")
        .groupBy(_source_key().alias("source"))
        .agg(F.sum("weight").alias("weight"))
    )
    sizes = units.groupBy("source").agg(
        count("*").alias("units"), expr("sum(size * count) AS source_size")
    )
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    sources = settle(
        sizes.join(weights, "source", "left"),
        words=F.sum("source_size"),
        weight=F.sum(weight),
    )

    budget = share * (sources.metrics["words"] or 0)
    n_capped = 0
    capped_words = 0.0
    uncapped_weight = sources.metrics["weight"]
    while True:
        quota = (
            weight * (budget - capped_words) / uncapped_weight
            if uncapped_weight
            else when(weight > 0, cap).otherwise(0)
        )
        is_capped = quota >= cap
        totals = sources.df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if totals[0] <= n_capped:
            return settle(
                sources.df.select(
                    "source", "units", "source_size", least(quota, cap).alias("target")
                )
            )
        n_capped, capped_words, uncapped_weight = totals


def _round_copies(undecided: DataFrame, seed: int) -> Staged:
    """Round each unit's fraction `mass` / `room` to zero or one extra in `copies`, one tree level at a time."""
    levels: list[Staged] = []
    while not levels or levels[-1].metrics["undecided"]:
        n_nodes = ceil(col("units") / FAN_IN ** (len(levels) + 1))
        unit_hash = xxhash64(lit(seed), lit(len(levels)), "unit")
        bucketed = undecided.withColumns(
            {
                "lot": unit_hash,
                "node": pmod(unit_hash, n_nodes),
                "is_root": n_nodes == 1,
            }
        )
        level = bucketed.groupBy("source", "node").applyInArrow(
            _round_node, bucketed.schema.toNullable()
        )
        levels.append(settle(level, undecided=expr("count_if(mass > 0)")))
        undecided = levels[-1].df.where("mass > 0")
    return levels[0].narrowed(
        reduce(DataFrame.unionByName, [level.df.where("mass = 0") for level in levels])
    )


def _round_node(units: pa.Table) -> pa.Table:
    units = units.sort_by([("lot", "ascending"), ("unit", "ascending")])
    rng = np.random.default_rng(abs(units["lot"][0].as_py()))
    capacity = to_numpy(units["room"])
    mass = pivotal_round(to_numpy(units["mass"]), capacity, rng)
    if units["is_root"][0].as_py():
        mass = np.where(rng.random() * capacity < mass, capacity, 0)
    is_selected = (mass == capacity) & (capacity > 0)
    updated_cols = {
        "copies": to_numpy(units["copies"]) + is_selected,
        "mass": np.where(is_selected, 0, mass),
    }
    return pa.table(
        {name: updated_cols.get(name, units[name]) for name in units.column_names}
    )
