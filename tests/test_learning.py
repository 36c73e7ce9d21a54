import json
import math
import random
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from rowtally import ReconciliationError
from rowtally.learning import column_weights as weights
from rowtally.learning.change_rules import infer_change_rules
from rowtally.learning.pair_model import PairModel
from rowtally.learning.threshold import best_threshold
from rowtally.queries import models, similarity
from rowtally.queries.tables import load_labelled_pairs
from tests import model
from tests.support import assert_same_rows, comparable, connect_duckdb, collect_rows

EDGE_CASE_PAIRS = list(zip(*model.make_edge_case_tables(seed=15), strict=False))
PAIR_SCHEMA = (
    f"source struct<{model.EDGE_CASE_SCHEMA}>, target struct<{model.EDGE_CASE_SCHEMA}>"
)


def test_best_threshold_matches_brute_force(spark):
    rng = random.Random(16)
    scores = [
        float(model.similarity(*map(model.identifier, pair)))
        for pair in EDGE_CASE_PAIRS
    ]
    labels = [
        rng.choice([None, *[score + rng.uniform(-0.3, 0.3) > 0.65] * 5])
        for score in scores
    ]

    def compute_metrics(threshold):
        outcomes = [
            (score >= threshold, label)
            for score, label in zip(scores, labels, strict=True)
        ]
        tp, fp, fn = (
            outcomes.count(outcome)
            for outcome in ((True, True), (True, False), (False, True))
        )
        return 2 * tp / (2 * tp + fp + fn), tp, fp, fn

    candidate_thresholds = [
        score for score, label in zip(scores, labels, strict=True) if label is not None
    ]
    best = max(
        candidate_thresholds, key=lambda score: (compute_metrics(score)[0], score)
    )
    rows = [(*pair, label) for pair, label in zip(EDGE_CASE_PAIRS, labels, strict=True)]
    pairs_df = spark.createDataFrame(rows, f"{PAIR_SCHEMA}, label boolean")
    assert collect_rows(best_threshold(pairs_df)) == [
        (best, *compute_metrics(best), compute_metrics(0.5)[0])
    ]
    assert best_threshold(pairs_df.where("label IS NULL")).isEmpty()
    assert best_threshold(pairs_df.where("NOT label")).first().best_f1 == 0


@pytest.mark.parametrize(("local_patterns", "iterations"), [(1000, 20), (2, 3)])
def test_column_weights_match_reference_em_fit(
    spark, monkeypatch, local_patterns, iterations
):
    def clamp(value):
        return min(max(value, 0.0001), 0.9999)

    def likelihood(pattern, probs):
        return math.prod(
            prob if agrees else 1 - prob
            for agrees, prob in zip(pattern, probs, strict=True)
        )

    patterns = [
        [comparable(old) == comparable(new) for old, new in zip(*pair, strict=True)]
        for pair in EDGE_CASE_PAIRS
    ]
    match_prior, m_probs, u_probs = 0.5, [0.9] * 7, [0.1] * 7
    for _ in range(iterations):
        joint_probs = [
            (
                match_prior * likelihood(pattern, m_probs),
                (1 - match_prior) * likelihood(pattern, u_probs),
            )
            for pattern in patterns
        ]
        posteriors = [[pair[k] / sum(pair) for pair in joint_probs] for k in (0, 1)]
        match_prior = clamp(sum(posteriors[0]) / len(patterns))
        columns = list(zip(*patterns, strict=True))
        m_probs, u_probs = (
            [clamp(math.sumprod(column, w) / sum(w)) for column in columns]
            for w in posteriors
        )

    monkeypatch.setattr(weights, "LOCAL_PATTERNS", local_patterns)
    pairs_df = spark.createDataFrame(EDGE_CASE_PAIRS, PAIR_SCHEMA)
    for row, *expected in zip(
        collect_rows(weights.fit_column_weights(pairs_df, iterations)),
        m_probs,
        u_probs,
        strict=True,
    ):
        assert row[1:] == pytest.approx((*expected, match_prior), rel=1e-9)
    assert weights.fit_column_weights(pairs_df.limit(0)).isEmpty()


def test_pair_model_handles_edge_cases_and_rejects_schema_mismatch(spark):
    extreme_pairs = [
        tuple((1, "a", "b", y, True, [], None) for y in (x, -x))
        for x in (math.inf, 1.7e308, 0.0)
    ]
    pairs_df = spark.createDataFrame(
        EDGE_CASE_PAIRS + extreme_pairs, PAIR_SCHEMA
    ).selectExpr("*", "source.id = target.id AS label")
    trained_model = PairModel.train(pairs_df, trees=5)
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_rows(
            trained_model.score(pairs_df).select("probability")
        )
    )
    repartitioned_model = PairModel.train(pairs_df.repartition(3), trees=5)
    assert_same_rows(repartitioned_model.score(pairs_df), trained_model.score(pairs_df))
    unlabelled_model = PairModel.train(pairs_df.where("label IS NULL"))
    assert set(
        collect_rows(unlabelled_model.score(pairs_df).select("probability"))
    ) == {(0.5,)}
    with pytest.raises(ReconciliationError, match="trained on"):
        trained_model.score(
            spark.sql("SELECT struct(1) AS source, struct(1) AS target")
        )


@pytest.mark.parametrize(
    ("scale", "least_accuracy"), [("sf0.01", 0.85), ("sf0.1", 0.92)]
)
def test_saved_classifier_meets_minimum_held_out_accuracy(
    spark, data_root, tmp_path, scale, least_accuracy
):
    result_df = models.learned_pair_classifier(
        spark, f"{data_root}/{scale}", str(tmp_path)
    )
    pairs_df = load_labelled_pairs(spark, f"{data_root}/{scale}")
    labels = dict(
        collect_rows(
            pairs_df.where("review_id % 5 = 0 AND label IS NOT NULL").select(
                "review_id", "label"
            )
        )
    )
    correct = [
        predicted == labels[key]
        for key, held_out, _, predicted in collect_rows(result_df)
        if held_out and key in labels
    ]
    assert len(correct) == len(labels) and sum(correct) / len(correct) >= least_accuracy

    (manifest,) = tmp_path.glob("*/manifest.json")
    assert json.loads(manifest.read_text())["held_out_accuracy"] == pytest.approx(
        sum(correct) / len(correct)
    )
    rescored_df = PairModel.load(spark, str(tmp_path)).score(pairs_df)
    assert_same_rows(
        rescored_df.select("review_id", "probability"),
        result_df.select("review_id", "probability"),
    )


def test_learned_pairing_scores_every_similar_pair_and_agrees_with_held_out_labels(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    scored = collect_rows(models.learned_pairing(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in scored],
        connect_duckdb(data_dir).sql(similarity.SIMILAR_PAIRS_SQL).fetchall(),
    )

    probabilities = {row[:2]: row[3] for row in scored}
    held_out = collect_rows(
        load_labelled_pairs(spark, data_dir).where(
            "review_id % 5 = 0 AND label IS NOT NULL"
        )
    )
    labelled_pairs = [
        (tuple(model.identifier(row.values()) for row in rows), label)
        for _, *rows, label in held_out
    ]
    correct = [
        (probabilities[pair] >= 0.5) == label
        for pair, label in labelled_pairs
        if pair in probabilities
    ]
    assert len(correct) > 50 and sum(correct) / len(correct) >= 0.9


def test_infers_rules_and_scopes_of_injected_faults(spark):
    # The rows and faults are synthetic.
    schema = "site int, name string, code string, fee decimal(10,2), born date, seen timestamp_ntz, paid boolean"
    faults = [
        ("name", "upper-case", str.upper),
        (
            "name",
            "change the Unicode form",
            lambda name: unicodedata.normalize("NFD", name),
        ),
        (
            "name",
            "read UTF-8 as Windows-1252",
            lambda name: name.encode().decode("cp1252"),
        ),
        ("name", "cut to 5 characters", lambda name: name[:5]),
        ("code", 'append ".0"', lambda code: code + ".0"),
        ("code", 'replace every "_" with " "', lambda code: code.replace("_", " ")),
        ("code", "set to null", lambda code: None),
        ("fee", "multiply by 100.0", lambda fee: fee * 100),
        (
            "fee",
            "round to 0 decimals",
            lambda fee: Decimal(math.floor(fee + Decimal("0.5"))),
        ),
        (
            "born",
            "swap day and month",
            lambda born: date(born.year, born.day, born.month),
        ),
        ("seen", "shift by -2 hour(s)", lambda seen: seen - timedelta(hours=2)),
        ("seen", "truncate to the second", lambda seen: seen.replace(microsecond=0)),
        ("paid", "invert", lambda paid: not paid),
    ]
    rows, pairs = [], []
    for site, (column, _, inject_fault) in enumerate(faults):
        for n in range(20):
            row = {
                "site": site,
                "name": f"{n}Zoë ło{'w' * n}",
                "code": f"k_{n}_{n}",
                "fee": Decimal(1001 + 107 * n) / 100,
                "born": date(1950 + n, 1 + n % 5, 7 + n % 6),
                "seen": datetime(2000 + n, 1, 1, 5, 6, 7, 1234 + n),
                "paid": n % 2 == 0,
            }
            rows.append(row)
            pairs += (
                [(row, row | {column: inject_fault(row[column])})] if n < 10 else []
            )
    pairs.append((rows[0], rows[0] | {"site": 77}))

    pairs_df = spark.createDataFrame(
        pairs, f"source struct<{schema}>, target struct<{schema}>"
    )
    rules_df = infer_change_rules(pairs_df, spark.createDataFrame(rows, schema)).cache()
    actual_df = rules_df.select(
        "column_name", "rule", "cell_count", "applies_where", "hit_rate"
    )
    actual_df = actual_df.where("column_name != 'site'")
    expected = [
        (column, rule, 10, f"site = '{site}'", 0.5)
        for site, (column, rule, _) in enumerate(faults)
    ]
    assert_same_rows(actual_df, expected)
    assert collect_rows(
        rules_df.where("column_name = 'site'").select("rule", "column_share")
    ) == [("unexplained", 1.0)]


def test_infers_rare_rule_with_long_scope_value_among_frequent_edits(spark):
    clinic = "The clinic whose name is a good deal longer than forty characters"
    source_df = spark.range(60_000).selectExpr(
        f"if(id < 5, '{clinic}', 'other') AS site", "concat('n', id) AS name", "id"
    )
    target_expr = "if(id < 5, struct(site, upper(name) AS name, id), struct(site, name, id + 1 AS id)) AS target"
    rules_df = infer_change_rules(
        source_df.selectExpr("struct(*) AS source", target_expr), source_df
    )
    expected = [("upper-case", 5, f"site = '{clinic}'"), ("add 1.0", 59_995, "any row")]
    assert_same_rows(rules_df.select("rule", "cell_count", "applies_where"), expected)
