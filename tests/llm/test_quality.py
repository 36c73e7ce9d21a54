"""Tests for quality filtering, using synthetic low-quality texts."""

import random
import re
from collections import Counter
from dataclasses import replace

from rowtally.llm import quality, queries
from rowtally.llm.quality import (
    MINIMAL_POLICY,
    RULES,
    STANDARD_POLICY,
    Ledger,
    filter_by_policy,
    mask_of,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_parquet_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, physical_plan, collect_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
GOOD_TEXT = generate_text(0, 60)
LINES = [generate_text(seed, 7) for seed in range(6)]
EXPECTED_FAILED_RULES = {
    GOOD_TEXT: [],
    generate_text(1, 20): [],
    generate_text(1, 19): ["too_short"],
    f"{generate_text(2, 15)} {generate_text(3, 70)} {generate_text(2, 15)}": [],
    f"{generate_text(2, 15)} {generate_text(3, 69)} {generate_text(2, 15)}": [
        "repeated_passages"
    ],
    GOOD_TEXT.replace(" ", "# "): ["symbols"],
    f"{GOOD_TEXT} {' '.join(map(str, range(1000, 1040)))}": ["few_letters"],
    GOOD_TEXT.upper(): ["shouting"],
    " ".join(f"{word} {word}" for word in GOOD_TEXT.split()): ["stuttering"],
    "\nsame\n".join(LINES): ["repeated_lines"],
    " ".join(word * 3 for word in GOOD_TEXT.split()): ["odd_word_length"],
    GOOD_TEXT.replace(" ", " spam "): ["dominant_word"],
    "\n".join(f"• {line}" for line in LINES): ["bullet_list"],
    "\n".join(f"- {line}…" for line in LINES): ["bullet_list", "cut_off_lines"],
    generate_text(4, 200_000): ["too_long"],
    None: ["too_short"],
}


def base_measurements(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "é| ", "\r\n"], k=rng.randrange(40)))
        for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "w " * 8, "w " * 8, "w " * 9]
    ids = [None, 1, *range(1, len(texts) - 1)]
    ledger = Ledger.write(
        with_clashing_columns(documents(spark, texts, ids)), str(tmp_path)
    )
    assert_same_rows(
        ledger.entries.select(BASE_COLUMNS),
        [(n, *base_measurements(text)) for n, text in zip(ids, texts)],
    )


def test_failure_bitmasks_policies_and_ablations(spark, tmp_path, monkeypatch):
    ledger = Ledger.write(documents(spark, list(EXPECTED_FAILED_RULES)), str(tmp_path))
    assert_same_rows(
        ledger.entries.select("doc_id", "failures"),
        enumerate(map(mask_of, EXPECTED_FAILED_RULES.values())),
    )

    def get_passing_texts(policy):
        return {
            text
            for text, failed in EXPECTED_FAILED_RULES.items()
            if not set(failed) & set(policy.fatal)
            and len(set(failed) & set(policy.minor)) <= policy.tolerated
        }

    verdicts = [
        (n, text in get_passing_texts(STANDARD_POLICY), 2)
        for n, text in enumerate(EXPECTED_FAILED_RULES)
    ]
    assert_same_rows(
        ledger.verdicts().select("doc_id", "kept", "policy_version"), verdicts
    )
    expected = []
    for rule in RULES:
        ablated_policy = replace(
            STANDARD_POLICY,
            fatal=set(STANDARD_POLICY.fatal) - {rule},
            minor=set(STANDARD_POLICY.minor) - {rule},
        )
        recovered = get_passing_texts(ablated_policy) - get_passing_texts(
            STANDARD_POLICY
        )
        num_failed = sum(rule in failed for failed in EXPECTED_FAILED_RULES.values())
        expected.append(
            (
                rule,
                num_failed,
                len(recovered),
                sum(len(words_of(text)) for text in recovered),
            )
        )
    assert_same_rows(ledger.ablations(), expected)
    policy_diff = ledger.policy_change(MINIMAL_POLICY, STANDARD_POLICY).drop("words")
    assert_same_rows(
        policy_diff, [(True, True, 8), (True, False, 5), (False, False, 3)]
    )

    monkeypatch.setitem(quality.RULES, "too_short", "n_words < 1")
    assert (
        Ledger.load(spark, str(tmp_path))
        .verdicts(MINIMAL_POLICY)
        .where("NOT kept")
        .count()
        == 2
    )


def test_filter_preserves_columns_and_evaluates_udf_once(spark):
    docs = with_clashing_columns(
        documents(
            spark,
            [GOOD_TEXT, GOOD_TEXT, GOOD_TEXT, *EDGE_CASE_TEXTS],
            [None, 1, 1, *range(len(EDGE_CASE_TEXTS))],
        )
    )
    filtered = filter_by_policy(docs)
    assert physical_plan(filtered).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(filtered)
    assert filtered.columns == docs.columns
    assert_same_rows(filtered, collect_rows(docs)[:3])


def test_empty_input_writes_empty_ledger(spark, tmp_path):
    ledger = Ledger.write(documents(spark, []), str(tmp_path))
    assert ledger.verdicts().isEmpty() and ledger.ablations().isEmpty()


def test_query_matches_reference_metrics_and_labels(spark, folder):
    rows = collect_rows(
        queries.quality_verdicts(spark, folder).select(
            *BASE_COLUMNS, "base_failed", "kept"
        )
    )
    expected = [
        (doc["doc_id"], *base_measurements(doc["text"]))
        for doc in read_parquet_rows(folder, "documents")
    ]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected]
    assert_same_rows([row[:-1] for row in rows], expected)
    labels = {
        label["doc_id"]: bool(label["quality"])
        for label in read_parquet_rows(folder, "labels")
    }
    matches = [
        kept == labels[doc_id]
        for doc_id, *_, base_failed, kept in rows
        if doc_id in labels and not base_failed
    ]
    assert sum(matches) >= 0.98 * len(matches)
