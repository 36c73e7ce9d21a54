"""A record linkage model that distinguishes edited copies of a row from similar but unrelated rows."""

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    least,
    levenshtein,
    lit,
    log1p,
    pmod,
    trim,
    try_divide,
    upper,
    xxhash64,
)
from pyspark.sql.types import FractionalType

from rowtally.errors import ReconciliationError
from rowtally.functions.cells import (
    TIME_TYPES,
    Cell,
    get_cell_pairs,
    cell_text,
    to_epoch_micros,
)
from rowtally.operators.sides import SIDES, SOURCE
from rowtally.sources.editions import SnapshotStore
from rowtally.sources.scratch import Staged, stage

logger = logging.getLogger(__name__)

# Levenshtein distance cutoff. Larger distances are all treated alike, which keeps long strings cheap to compare.
_MAX_EDITS = 8
_MICROS_PER_HOUR = 3_600_000_000
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class PairModel:
    """A random forest trained on per-column differences between two rows, never on the raw values.

    The trees predict the match probability minus 0.5, so that a tree with an empty bootstrap
    sample makes a neutral prediction.
    """

    forest: RandomForestRegressionModel
    row_type: str

    @classmethod
    def train(
        cls, pairs: DataFrame, trees: int = 30, max_depth: int = 8
    ) -> "PairModel":
        """Train on (`source`, `target`, `label`) pairs. With no labelled pairs, the model always predicts 0.5."""
        examples = _stage_training_examples(pairs.where("label IS NOT NULL"))
        if not examples.rows:
            logger.warning("There are no labelled pairs to learn from")
            null_structs = [
                lit(None).cast(pairs.schema[side].dataType).alias(side)
                for side in SIDES
            ]
            examples = _stage_training_examples(
                pairs.sparkSession.range(1).select(
                    *null_structs, lit(0.5).alias("label")
                )
            )
        # Bootstrap sampling depends on row position, so partition and sort by content hash for determinism.
        train_df = examples.df.repartition(
            examples.rows // _EXAMPLES_PER_TASK + 1, "lot"
        ).sortWithinPartitions("lot")
        regressor = RandomForestRegressor(
            numTrees=trees,
            maxDepth=max_depth,
            minInstancesPerNode=2,
            featureSubsetStrategy="onethird",
            seed=0,
        )
        return cls(
            regressor.fit(train_df.withColumn("features", array_to_vector("features"))),
            _row_type(pairs),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PairModel":
        snapshot = SnapshotStore(spark, path).current()
        return cls(
            RandomForestRegressionModel.load((snapshot.folder / "forest").path),
            snapshot.manifest["row_type"],
        )

    def save(self, spark: SparkSession, path: str, **metrics: float | None) -> None:
        """Save the model for later comparisons, recording its evaluation `metrics` in the manifest."""
        with SnapshotStore(spark, path).publishing() as snapshot:
            self.forest.save((snapshot.folder / "forest").path)
            snapshot.manifest.update(metrics, row_type=self.row_type)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the match `probability` and a `predicted` flag that is true when the probability is at least 0.5."""
        if _row_type(pairs) != self.row_type:
            raise ReconciliationError(
                f"The model was trained on rows of {self.row_type}, not {_row_type(pairs)}"
            )
        scored_df = self.forest.transform(
            _with_features(pairs).withColumn("features", array_to_vector("features"))
        )
        probability = col("prediction") + 0.5
        return scored_df.select(
            *pairs.columns,
            probability.alias("probability"),
            (probability >= 0.5).alias("predicted"),
        )

    def accuracy(self, pairs: DataFrame) -> float | None:
        """Return the fraction of labelled pairs classified correctly, or None if no pairs are labelled."""
        return self.score(pairs).selectExpr("avg(int(predicted = label))").first()[0]


def _row_type(pairs: DataFrame) -> str:
    return pairs.schema[SOURCE].dataType.simpleString()


def _stage_training_examples(labelled_df: DataFrame) -> Staged:
    features_df = _with_features(labelled_df.withColumn("lot", xxhash64("*")))
    return stage(
        features_df.select("lot", "features", expr("double(label) - 0.5D AS label"))
    )


def _with_features(pairs: DataFrame) -> DataFrame:
    """Add a `features` array: per-column distances and mismatch flags, plus counts of value and null mismatches."""
    distances = []
    value_mismatches = []
    null_mismatches = []
    for source, target in get_cell_pairs(pairs):
        distances += _distance_features(source, target)
        value_mismatches.append(source.value != target.value)
        null_mismatches.append(source.value.isNull() != target.value.isNull())
    feature_groups = {
        "distances": distances,
        "conflicts": value_mismatches,
        "gaps": null_mismatches,
    }
    features_df = pairs.withColumns(
        {name: array(*columns) for name, columns in feature_groups.items()}
    )
    features_sql = """transform(
        concat(distances, cast(conflicts AS array<double>),
               array(cardinality(filter(conflicts, x -> x)), cardinality(filter(gaps, x -> x)))),
        x -> coalesce(nanvl(x, 1D), -1D))"""
    return features_df.select(*pairs.columns, expr(features_sql).alias("features"))


def _distance_features(source: Cell, target: Cell) -> list[Column]:
    """Return type-specific distances that stay small for typical copy errors, and are null if either cell is null."""
    if isinstance(source.type, TIME_TYPES):
        diff_micros = F.abs(to_epoch_micros(source) - to_epoch_micros(target))
        whole_hour_residual = least(
            diff_micros % _MICROS_PER_HOUR,
            _MICROS_PER_HOUR - diff_micros % _MICROS_PER_HOUR,
        )
        return [log1p(diff_micros), log1p(whole_hour_residual)]
    if isinstance(source.type, FractionalType):
        left = source.value.cast("double")
        right = target.value.cast("double")
        return [try_divide(F.abs(left - right), F.abs(left) + F.abs(right))]
    left, right = (upper(trim(cell_text(cell))) for cell in (source, target))
    edit_distance = levenshtein(left, right, _MAX_EDITS)
    return [pmod(edit_distance, lit(_MAX_EDITS + 2)).cast("double")]
