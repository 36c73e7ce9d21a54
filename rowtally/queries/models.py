"""Record linkage models for lab results, trained on reviewer labels or on unlabelled pairs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rowtally.functions.cells import get_cells
from rowtally.functions.identity import identifier
from rowtally.learning.column_weights import fit_column_weights
from rowtally.learning.pair_model import PairModel
from rowtally.learning.threshold import best_threshold
from rowtally.operators.sides import SIDES
from rowtally.operators.similar import find_similar_row_pairs
from rowtally.queries.sql import LABS, jaccard
from rowtally.queries.tables import load_labelled_pairs, labs
from rowtally.sources.scratch import new_output_path

logger = logging.getLogger(__name__)

# Hold out every fifth review from training to evaluate the model.
_HOLDOUT_FILTER = "review_id % 5 = 0"


def learned_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the similarity threshold that maximizes F1 on the labelled pairs and compare it with the default."""
    return best_threshold(load_labelled_pairs(spark, data_dir))


LEARNED_THRESHOLD_SQL = f"""
WITH scored AS (
    SELECT same_result AS same, {jaccard("s", "t")} AS score
    FROM (SELECT same_result, {LABS.tokens("source_")} AS s, {LABS.tokens("target_")} AS t FROM pair_reviews)
    WHERE same_result IS NOT NULL),
tried AS (
    SELECT threshold, count(*) FILTER (same AND score >= threshold) AS tp,
           count(*) FILTER (NOT same AND score >= threshold) AS fp, count(*) FILTER (same AND score < threshold) AS fn,
           if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
    FROM (SELECT score AS threshold FROM scored UNION SELECT 0.5), scored GROUP BY threshold)
SELECT threshold AS best_threshold, f1 AS best_f1, tp AS true_positives, fp AS false_positives, fn AS false_negatives,
       (SELECT f1 FROM tried WHERE threshold = 0.5) AS default_f1
FROM tried WHERE threshold IN (SELECT score FROM scored) ORDER BY f1 DESC, threshold DESC LIMIT 1
"""


def learned_pair_classifier(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Train a classifier on reviewer labels, save it with its holdout accuracy, and score every reviewed pair."""
    pairs = load_labelled_pairs(spark, data_dir).withColumn(
        "held_out", expr(_HOLDOUT_FILTER)
    )
    model = PairModel.train(pairs.where("NOT held_out"))
    accuracy = model.accuracy(pairs.where("held_out"))
    logger.info("Held-out accuracy: %s", accuracy)
    model.save(
        spark,
        output_path or new_output_path(spark, "pair-model"),
        held_out_accuracy=accuracy,
    )
    return model.score(pairs).select(
        "review_id", "held_out", "probability", "predicted"
    )


def learned_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all similar pairs with the trained model, so that false matches are not reported as edits.

    If distinct rows share an identifier, each identifier pair gets the maximum probability of its row pairs.
    """
    model = PairModel.train(
        load_labelled_pairs(spark, data_dir).where(f"NOT {_HOLDOUT_FILTER}")
    )
    scored_pairs = model.score(find_similar_row_pairs(*labs(spark, data_dir)))
    identifiers = [
        identifier(get_cells(scored_pairs, side)).alias(f"{side}_identifier")
        for side in SIDES
    ]
    return scored_pairs.groupBy(*identifiers, "jaccard").agg(
        F.max("probability").alias("probability")
    )


def learned_column_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit unsupervised weights for how strongly agreement in each column indicates that a similar pair is a match."""
    return fit_column_weights(find_similar_row_pairs(*labs(spark, data_dir)))
