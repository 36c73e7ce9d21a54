"""Brute-force reference implementation of table comparison in pure Python, plus edge-case test data."""

import math
import random
from collections import Counter
from datetime import datetime
from fractions import Fraction

from tests.support import comparable

NAN = math.nan
EDGE_CASE_SCHEMA = "id long, name string, code string, amount double, valid boolean, tags array<string>, seen timestamp_ntz"


def make_edge_case_tables(seed: int, size: int = 60) -> tuple[list[tuple], list[tuple]]:
    """Build a source and a mutated target with nulls, NaN, embedded delimiters, shifted values and duplicate skew."""
    rng = random.Random(seed)
    column_values = [
        [None, *range(size)],
        [
            None,
            "",
            "Zoë",
            "zoe",
            "a,b",
            "a",
            "x_y",
            "_",
            "None",
            "line\nbreak",
            "😀",
            "ｚ",
        ],
        [None, "", "b", "a", "y", "k_1", "k_2"],
        [None, NAN, 0.0, 0.25, 5.0, -1.5],
        [None, True, False],
        [
            None,
            [],
            [None],
            ["a"],
            ["a", "b"],
            ["b", None, "a"],
            [None, "a"],
            ["a", None],
        ],
        [
            None,
            datetime(2024, 1, 1),
            datetime(2024, 1, 1, 2, 3, 4, 500000),
            datetime(1969, 12, 31, 23, 59, 59, 1),
        ],
    ]

    def make_row() -> tuple:
        return tuple(rng.choice(values) for values in column_values)

    def mutate(row: tuple) -> tuple:
        position = rng.randrange(len(row))
        return (
            *row[:position],
            rng.choice(column_values[position]),
            *row[position + 1 :],
        )

    source = [make_row() for _ in range(size)]
    target = [
        rng.choice([row, row, mutate(row), mutate(mutate(row)), make_row()])
        for row in source
    ]
    null_row = (None,) * len(column_values)
    source += [
        *rng.choices(source, k=8),
        *[null_row] * size,
        (-1, "a,b", None, *null_row[3:]),
        (-2, "q", None, *null_row[3:]),
    ]
    target += [
        *rng.choices(target, k=8),
        null_row,
        (-1, "a", "b", *null_row[3:]),
        (-2, None, "q", *null_row[3:]),
    ]
    target += [(-3, "hot", "row", *null_row[3:])] * (size // 2)
    return source, target


def value_text(value) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, list):
        return "[" + ", ".join("null" if item is None else item for item in value) + "]"
    if isinstance(value, datetime) and value.microsecond:
        return str(value).rstrip("0")
    return None if value is None else "NaN" if value != value else str(value)


def joined(row: tuple, separator: str) -> str:
    values = [
        item for cell in row for item in (cell if isinstance(cell, list) else [cell])
    ]
    return separator.join(value_text(value) for value in values if value is not None)


def text(row: tuple) -> str:
    return joined(row, ",")


def identifier(row: tuple) -> str:
    return joined(row, "_")


def jaccard(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def similarity(left: str, right: str) -> Fraction:
    return jaccard(set(left.split("_")), set(right.split("_")))


def sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [sort_key(item) for item in value]
    return (0,) if value is None else (2,) if value != value else (1, value)


def distinct(rows: list[tuple]) -> list[tuple]:
    return list({comparable(row): row for row in rows}.values())


def unmatched(rows: list[tuple], other_rows: list[tuple], key=text) -> list[tuple]:
    other_keys = set(map(key, other_rows))
    return [row for row in rows if key(row) not in other_keys]


def duplicates(rows: list[tuple]) -> list[tuple]:
    counts = Counter(map(text, rows))
    return [row for row in rows if counts[text(row)] > 1]


def best_match(row: tuple, candidates: list[tuple]) -> tuple | None:
    scores = [
        (-similarity(identifier(row), identifier(other)), sort_key(other), other)
        for other in candidates
    ]
    best = min(scores, key=lambda score: score[:2], default=None)
    return best[2] if best and best[0] <= -0.5 else None


def similar_identifiers(
    source: list[tuple], target: list[tuple]
) -> dict[tuple[str, str], float]:
    source_ids, target_ids = (
        set(map(identifier, unmatched(*sides)))
        for sides in ((source, target), (target, source))
    )
    scores = {
        (left, right): similarity(left, right)
        for left in source_ids
        for right in target_ids
    }
    return {pair: float(score) for pair, score in scores.items() if score >= 0.5}


def annotated(source_row: tuple, target_row: tuple) -> tuple:
    def format_value(value) -> str:
        return (
            str(value)
            if value is None or isinstance(value, bool)
            else value_text(value)
        )

    return tuple(
        (
            value_text(old)
            if comparable(old) == comparable(new)
            else f"actual: {format_value(old)}\n mismatched: {format_value(new)}"
        )
        for old, new in zip(source_row, target_row, strict=True)
    )


def findings(
    source: list[tuple],
    target: list[tuple],
    pairing: str = "position",
    keep_duplicates: bool = False,
) -> list:
    """Return (section, values as strings) for every report row, excluding the matched sample."""
    removed = unmatched(source, target)
    added = unmatched(target, source)
    changed = [
        [row for row in rows if best_match(row, candidates)]
        for rows, candidates in ((removed, added), (added, removed))
    ]
    if pairing == "position":
        sorted_sides = [
            sorted(rows if keep_duplicates else distinct(rows), key=sort_key)
            for rows in changed
        ]
        pairs = list(zip(*sorted_sides, strict=True))
    else:
        source_matches = [(row, best_match(row, added)) for row in changed[0]]
        pairs = distinct(
            source_matches + [(best_match(row, removed), row) for row in changed[1]]
        )
    sections = {
        "Only in Source": [row for row in removed if not best_match(row, added)],
        "Only In Target": [row for row in added if not best_match(row, removed)],
        "Duplicates_in_source": duplicates(source),
        "Duplicates_in_Target": duplicates(target),
    }
    section_rows = [
        (title, tuple(map(value_text, row)))
        for title, rows in sections.items()
        for row in rows
    ]
    return [("Miss_Matched_Records", annotated(*pair)) for pair in pairs] + section_rows


def apply_fixes(table: list[tuple], fixes: list[tuple]) -> list[tuple]:
    """Deduplicate fixes (id, issued_at, logged_at, kind, *values) by id and apply them in (issued_at, id) order."""
    rows = list(table)
    for _, _, _, kind, *values in sorted(
        {fix[0]: fix for fix in fixes}.values(), key=lambda fix: (fix[1], fix[0])
    ):
        if kind == "insert":
            rows.append(tuple(values))
        elif kind == "delete":
            rows = [row for row in rows if comparable(row) != comparable(values)]
    return rows


def parse_csv_records(lines: list[str]) -> list[tuple]:
    """Return (start line, text, field count) per shortest valid CSV record; a malformed line has a count of None."""
    records, start = [], 0
    while start < len(lines):
        state = "start"
        field_count = 1
        record = (start + 1, lines[start], None)
        for end in range(start, len(lines)):
            for character in lines[end]:
                field_count += character == "," and state != "quoted"
                state = _CSV_TRANSITIONS[state].get(
                    character, _CSV_TRANSITIONS[state][None]
                )
            if state != "quoted":
                record = (
                    record
                    if state == "broken"
                    else (start + 1, "\n".join(lines[start : end + 1]), field_count)
                )
                break
        records.append(record)
        start += record[1].count("\n") + 1
    return records


_CSV_TRANSITIONS = {
    "start": {'"': "quoted", ",": "start", None: "plain"},
    "plain": {'"': "broken", ",": "start", None: "plain"},
    "quoted": {'"': "closed", None: "quoted"},
    "closed": {'"': "quoted", ",": "start", None: "broken"},
    "broken": {None: "broken"},
}
