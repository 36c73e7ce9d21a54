import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rowtally.llm import buckets, corpus, counts, line_dedup, queries
from rowtally.llm.line_dedup import (
    RepeatedLines,
    _Segments,
    batch_within_edit_distance,
    within_edit_distance,
)
from rowtally.operators import components
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    read_parquet_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_rows


def edit_distance(first, second):
    row = range(len(second) + 1)
    for i, left in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, right in enumerate(second):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def add_typos(line, rng, edits, alphabet="abé🙂"):
    for _ in range(edits):
        pos = rng.randrange(len(line) + 1)
        line = line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randrange(2) :]
    return line


def max_allowed_edits(first, second, max_edits=2, percent=5):
    return max(max_edits, max(len(first), len(second)) * percent // 100)


def brute_force(texts, max_edits, min_chars):
    lines = [
        (n, k, line)
        for n, text in enumerate(texts)
        for k, line in enumerate((text or "").split("\n"))
    ]
    lines = [entry for entry in lines if words_of(entry[2])]
    clusters = {line: {line} for *_, line in lines}
    for a, b in combinations([line for line in clusters if len(line) >= min_chars], 2):
        limit = max_allowed_edits(a, b, max_edits)
        if (
            abs(len(a) - len(b)) <= limit
            and b not in clusters[a]
            and edit_distance(a, b) <= limit
        ):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    originals = [
        next(first for first in lines if first[2] in clusters[line])
        for *_, line in lines
    ]
    return [
        (*entry[:2], *first[:2], entry[2] == first[2])
        for entry, first in zip(lines, originals)
        if entry != first
    ]


def make_near_duplicate_texts():
    rng = random.Random(0)
    originals = ["".join(rng.choices("abé🙂", k=rng.randint(3, 18))) for _ in range(30)]
    lines = [
        add_typos(rng.choice(originals), rng, rng.randint(0, 4)) for _ in range(240)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *["\n".join(lines[n::60]) for n in range(60)],
        *EDGE_CASE_TEXTS,
    ]


def make_skewed_lines():
    """Generate near-duplicates of one line, followed by outliers just beyond its edit distance limit.

    Every third outlier is within the limit of a single near-duplicate.
    """
    rng = random.Random(0)
    line = generate_text(0, 60)[:300]
    edit_positions = [rng.sample(range(len(line)), 16) for _ in range(400)]

    def substitute(positions):
        return "".join(
            "#$%"[pos % 3] if pos in positions else char
            for pos, char in enumerate(line)
        )

    def transpose(positions):
        chars = list(line)
        for pos in positions:
            chars[pos - 1], chars[pos] = chars[pos], chars[pos - 1]
        return "".join(chars)

    near_duplicates = list(
        dict.fromkeys(substitute(positions[:3]) for positions in edit_positions)
    )
    outliers = [
        (
            substitute(edit_positions[n])
            if n % 3 == 0
            else transpose(rng.sample(range(1, 300, 5), 12))
        )
        for n in range(90)
    ]
    return [line, line, *near_duplicates, *outliers]


def expected_skewed_duplicates(texts):
    duplicate_ids = [
        n for n, text in enumerate(texts) if n and (n == 1 or set(text) & set("#$%"))
    ]
    return [(n, 0, 0, 0, n == 1) for n in duplicate_ids]


@settings(max_examples=1_500, deadline=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_reference(first, second, limit):
    assert within_edit_distance(first, second, limit) == (
        edit_distance(first, second) <= limit
    )


def test_banded_edit_distance_matches_reference_on_long_similar_lines():
    rng = random.Random(0)
    for seed in range(150):
        line = generate_text(seed, 12, "a b ab")
        variant = add_typos(line, rng, rng.randint(0, 6), "ab")
        distance = edit_distance(line, variant)
        assert [within_edit_distance(line, variant, limit) for limit in range(6)] == [
            distance <= limit for limit in range(6)
        ]


def test_batch_edit_distance_matches_reference():
    rng, cases = random.Random(0), []
    for length in [*range(70), 150, 300] * 4:
        line = "".join(rng.choices("abé🙂", k=length))
        variant = add_typos(line, rng, rng.randint(0, length // 2 + 2))
        variant = rng.choice(
            [variant, variant[3:], variant[4:] + variant[:4], "ab" + variant]
        )
        distance = edit_distance(line, variant)
        cases += [
            (line, variant, limit, distance <= limit)
            for limit in (0, max(distance - 1, 0), distance, 70)
        ]
    first, second, limits, expected = zip(*cases)
    assert batch_within_edit_distance(
        pa.array(first), pa.array(second), np.array(limits)
    ).tolist() == list(expected)


@pytest.mark.parametrize(("least", "most"), [(0, 6), (7, 14), (15, 30), (31, 62)])
def test_batch_edit_distance_matches_scalar_for_each_bit_width(least, most):
    rng, cases = random.Random(0), []
    for _ in range(600):
        line = "".join(rng.choices("abcé🙂", k=rng.randrange(6 * most)))
        limit = rng.randint(least, most)
        variant = add_typos(line, rng, rng.randint(0, 3 * limit))
        shift = rng.randint(0, limit + 1)
        variant = rng.choice(
            [
                variant,
                line[shift:] + "#" * shift,
                "#" * shift + variant,
                variant + "#" * shift,
            ]
        )
        cases.append((*rng.sample([line, variant], 2), limit))
    first, second, limits = zip(*cases)
    expected = [within_edit_distance(*case) for case in cases]
    assert (
        batch_within_edit_distance(
            pa.array(first), pa.array(second), np.array(limits)
        ).tolist()
        == expected
    )


def test_large_near_duplicate_cluster_avoids_staging_all_pairs(spark, monkeypatch):
    texts = make_skewed_lines()
    staged_tables = []
    stage = corpus.stage

    def stage_spy(df, **metrics):
        staged_tables.append(stage(df, **metrics))
        return staged_tables[-1]

    monkeypatch.setattr(corpus, "stage", stage_spy)
    assert_same_rows(
        RepeatedLines(documents(spark, texts)).repeats(),
        expected_skewed_duplicates(texts),
    )
    assert max(
        table.rows for table in staged_tables if table.df.columns == ["a", "b"]
    ) < 20 * len(texts)
    assert max(table.rows for table in staged_tables) < 20 * len(texts)


def test_line_text_is_not_staged_for_exact_duplicates_or_shared_prefixes(
    spark, monkeypatch
):
    rng = random.Random(0)
    staged_lines = []
    stage = corpus.stage

    def stage_spy(df, **metrics):
        staged = stage(df, **metrics)
        if "line" in df.columns:
            staged_lines.extend(
                line for (line,) in collect_rows(staged.df.select("line").dropna())
            )
        return staged

    # Synthetic lines of random letters, with each prefix shared by two lines.
    prefixes = ["".join(rng.choices(ascii_lowercase, k=40)) for _ in range(30)]
    lines = [
        prefix + "".join(rng.choices(ascii_lowercase, k=160)) for prefix in prefixes * 2
    ]
    texts = [*lines, *lines, lines[0] + "!"]
    monkeypatch.setattr(corpus, "stage", stage_spy)
    monkeypatch.setattr(counts, "CHUNK_BYTES", 4_000)
    expected = [(60 + n, 0, n % 60, 0, n < 60) for n in range(61)]
    assert_same_rows(RepeatedLines(documents(spark, texts)).repeats(), expected)
    assert sorted(staged_lines) == [lines[0], lines[0] + "!"]


@pytest.mark.parametrize("percent", [0, 5, 25])
def test_links_lines_with_edits_in_distinct_segments(spark, monkeypatch, percent):
    monkeypatch.setattr(counts, "CHUNK_BYTES", 20_000)
    rng = random.Random(0)
    segments = _Segments(2, 20, percent)
    lines = []
    variants = []
    for length in range(20, 420):
        line = variant = "".join(rng.choices(ascii_lowercase + "éĩ語🙂", k=length))
        edits = max_allowed_edits(line, line, percent=percent)
        width = int(segments.widths(segments.bands(length))[-1])
        for segment in sorted(rng.sample(range(edits + 1), edits), reverse=True):
            pos, (inserted, num_deleted) = segment * width + 1, rng.choice(
                [("#", 0), ("#", 1)]
            )
            variant = variant[:pos] + inserted + variant[pos + num_deleted :]
        lines.append(line)
        variants.append(variant)
    duplicates = RepeatedLines(
        documents(spark, lines + variants), edit_percent=percent
    ).repeats()
    assert_same_rows(duplicates, [(400 + n, 0, n, 0, False) for n in range(400)])


def test_signature_filter_has_no_false_negatives():
    rng, pairs = random.Random(0), []
    for length in [*range(20, 200), 5_000, 65_530, 65_535, 70_000]:
        line = "".join(rng.choices("abcé🙂", k=length))
        edits = max_allowed_edits(line, line)
        pairs += [
            (line, variant)
            for variant in (
                line[edits:],
                line + "#" * edits,
                "#" * edits + line[edits:],
            )
        ]
    first, second = (
        line_dedup._line_signatures(pa.array(side)) for side in zip(*pairs)
    )
    assert _Segments(2, 20, 5).outlines_allow(first, second).all()


def test_large_cluster_stays_connected_across_chunks_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(counts, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(buckets, "TILE_ROWS", 50)
    texts = make_skewed_lines()
    assert_same_rows(
        RepeatedLines(documents(spark, texts)).repeats(),
        expected_skewed_duplicates(texts),
    )


def test_each_cross_component_pair_appears_in_one_bounded_tile(spark, monkeypatch):
    monkeypatch.setattr(buckets, "TILE_ROWS", 10)
    rows = [
        (key, (node,), min(node // 2, 15))
        for key, size in enumerate([2, 7, 150])
        for node in range(size)
    ]
    postings = corpus.settle(
        spark.createDataFrame(
            rows, "key long, entry struct<node: long>, component long"
        )
    )
    tiles = buckets.cross_component_tiles(postings, lit(1)).collect()
    pairs = [
        sorted([a[:3], b[:3]])
        for a, b in combinations(tiles, 2)
        if a.tile == b.tile and a.party != b.party
    ]
    expected = [
        [a, b] for a, b in combinations(rows, 2) if a[0] == b[0] and a[2] != b[2]
    ]
    assert sorted([a, b] for a, b in pairs if a[2] != b[2]) == expected
    assert not any(a[2] == b[2] == 15 for a, b in pairs)
    assert max(Counter(row.tile for row in tiles).values()) < 40


def test_blank_line_is_not_a_candidate_on_rank_collision():
    chunk = pa.record_batch({"row_id": [0], "doc_id": [0], "text": [" \n "]})
    ranks = line_dedup._line_ranks(pa.array([" "]))
    assert not len(
        line_dedup._suspects(
            chunk, counts.SharedKeyRanks(ranks, ranks, np.array([True]))
        )
    )


@pytest.mark.parametrize(("max_edits", "min_chars"), [(0, 1), (3, 8)])
def test_duplicates_match_brute_force(spark, max_edits, min_chars):
    texts = make_near_duplicate_texts()
    duplicates = RepeatedLines(documents(spark, texts), max_edits, min_chars).repeats()
    assert_same_rows(duplicates, brute_force(texts, max_edits, min_chars))


def test_removes_duplicate_lines_and_preserves_other_data(spark):
    line = generate_text(0, 8)
    long_line = generate_text(1, 40_000)
    rows = [
        (None, f"{line}\nno id", "no id", [0], 1, 0),
        (2, f"own\n\n{line}!\n\nown\n", "own\n\n\n", [2, 4], 1, 1),
        (1, f"{line}\n{long_line}", f"{line}\n{long_line}", [], 0, 0),
        (1, f"{line}\n{long_line}", "", [0, 1], 2, 0),
        (
            3,
            f"x{long_line}x\n{long_line}yyy\n{line}yyyyy",
            f"{line}yyyyy",
            [0, 1],
            0,
            2,
        ),
        (4, "Own\n ", "Own\n ", [], 0, 0),
        (5, None, None, [], 0, 0),
        (6, "", "", [], 0, 0),
    ]
    docs = with_clashing_columns(
        documents(spark, [row[1] for row in rows], [row[0] for row in rows])
    )
    assert_same_rows(
        RepeatedLines(docs).removed(),
        [(doc, *row[2:]) for doc, row in zip(collect_rows(docs), rows)],
    )


def test_long_lines_match_within_five_percent_edit_distance(spark):
    first, second, third, fourth = (generate_text(seed, 200)[:950] for seed in range(4))
    near_duplicates = [
        edited(first, 0, 1),
        second.replace(second.split()[70] + " ", "", 1),
        "#" * 50 + third,
    ]
    texts = [
        "\n".join([first, second, third, fourth]),
        "\n".join([*near_duplicates, "#" * 51 + fourth]),
    ]
    assert_same_rows(
        RepeatedLines(documents(spark, texts)).repeats(),
        [(1, n, 0, n, False) for n in range(3)],
    )


@pytest.mark.parametrize("percent", [0, 5, 25])
def test_near_duplicates_of_any_length_share_an_indexed_key(percent):
    rng = random.Random(0)
    segments = _Segments(2, 20, percent)
    for length in [*range(20, 400), 1_000, 5_000] * 4:
        line = variant = "".join(rng.choices("abcdefghijklmné🙂", k=length))
        edits = max_allowed_edits(line, line, percent=percent)
        edit_ops = rng.sample([("#", 0), ("#", 1), ("", 1)], rng.randint(1, 3))
        # Evenly spread edits leave the fewest segments unchanged.
        step = rng.randint(length // (edits + 1) * 7 // 8, length // edits)
        offset = rng.randrange(length - step * (edits - 1))
        for pos in reversed(range(offset, offset + step * edits, step)):
            inserted, num_deleted = rng.choice(edit_ops)
            variant = variant[:pos] + inserted + variant[pos + num_deleted :]
        line_ids, keys, is_indexed = segments.keys(
            pa.array(sorted([line, variant], key=len))
        )
        assert len(variant) < 20 or set(keys[(line_ids == 0) & is_indexed]) & set(
            keys[line_ids == 1]
        )
        matches = np.flatnonzero(
            np.isin(
                keys,
                np.intersect1d(keys[(line_ids == 0) & is_indexed], keys[line_ids == 1]),
            )
        )
        line_ids, keys, is_indexed = segments.keys(
            pa.array(sorted([line, variant], key=len)),
            lambda _, matches=matches: matches,
        )
        assert len(variant) < 20 or set(keys[(line_ids == 0) & is_indexed]) & set(
            keys[line_ids == 1]
        )


def test_long_lines_emit_far_fewer_keys_than_characters():
    lines = [generate_text(seed, 30 + seed) for seed in range(200)]
    assert len(_Segments(2, 20, 5).keys(pa.array(lines))[1]) < 0.4 * sum(
        map(len, lines)
    )


def test_empty_input_returns_no_rows(spark):
    assert RepeatedLines(documents(spark, [])).removed().isEmpty()


def test_query_keeps_one_line_per_cluster(spark, data_root):
    folder = str(data_root / "sf0.001")
    before = {
        line
        for doc in read_parquet_rows(folder, "documents")
        for line in doc["text"].split("\n")
        if words_of(line)
    }
    texts = collect_rows(queries.deduplicated_lines(spark, folder).select("text"))
    after = [line for (text,) in texts for line in text.split("\n") if words_of(line)]
    assert len(after) == len(set(after)) and set(after) <= before
    eligible_lines = [line for line in after if len(line) >= 20]
    assert not any(
        within_edit_distance(a, b, max_allowed_edits(a, b))
        for a, b in combinations(eligible_lines, 2)
    )
    assert all(
        any(within_edit_distance(a, b, max_allowed_edits(a, b)) for b in before - {a})
        for a in before - set(after)
    )
