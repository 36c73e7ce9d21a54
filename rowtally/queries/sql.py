"""Shared fragments of the brute-force DuckDB reference SQL that defines the expected query results."""

from dataclasses import dataclass


@dataclass(frozen=True)
class PairSql:
    """SQL builder for one table pair. `conversions` maps each retyped target column to its cast expression."""

    name: str
    columns: tuple[str, ...]
    conversions: dict[str, str]

    @property
    def names(self) -> str:
        return ", ".join(self.columns)

    def converted(self, table: str, extra_columns: str = "") -> str:
        select_list = ", ".join(
            f"{self.conversions.get(name, name)} AS {name}" for name in self.columns
        )
        return f"(SELECT {extra_columns} {select_list} FROM {table})"

    def joined(self, separator: str, prefix: str = "") -> str:
        """Build an expression that concatenates a row's non-null values with `separator`, flattening lists."""
        list_exprs = [
            prefix + name if name == "flags" else f"[{text(name, prefix)}]"
            for name in self.columns
        ]
        return f"coalesce(list_aggregate(list_concat({', '.join(list_exprs)}), 'string_agg', '{separator}'), '')"

    def tokens(self, prefix: str = "") -> str:
        return f"list_distinct(string_split({self.joined('_', prefix)}, '_'))"

    def order(self, prefix: str = "") -> str:
        sort_keys = [
            (
                f"list_transform({prefix}flags, lambda x: coalesce('+' || x, ''))"
                if name == "flags"
                else prefix + name
            )
            for name in self.columns
        ]
        return ", ".join(f"{key} NULLS FIRST" for key in sort_keys)

    def equal(self, left: str, right: str, but: tuple[str, ...] = ()) -> str:
        compared_columns = [name for name in self.columns if name not in but]
        return " AND ".join(
            f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
            for name in compared_columns
        )

    def steps(self, target_table: str | None = None) -> str:
        """Build a WITH clause defining `stacked`, `unmatched`, `scores`, `alike`, `classified` and `row_pairs`."""
        return f"""
WITH RECURSIVE
stacked AS (
    SELECT *, {self.joined(",")} AS txt, {self.joined("_")} AS identifier
    FROM (SELECT 'source' AS side, {self.names} FROM {self.name}_source
          UNION ALL SELECT 'target', * FROM {self.converted(target_table or f"{self.name}_target")})),
unmatched AS (
    SELECT * FROM stacked a WHERE NOT EXISTS (SELECT 1 FROM stacked b WHERE b.txt = a.txt AND b.side <> a.side)),
tokens AS (
    SELECT side, identifier, unnest(pieces) AS token, len(pieces) AS n
    FROM (SELECT *, list_distinct(string_split(identifier, '_')) AS pieces
          FROM (SELECT DISTINCT side, identifier FROM unmatched))),
scores AS (
    SELECT s.identifier AS source_identifier, t.identifier AS target_identifier,
           count(*) / (s.n + t.n - count(*)) AS jaccard
    FROM tokens s JOIN tokens t ON s.token = t.token AND s.side = 'source' AND t.side = 'target'
    GROUP BY s.identifier, t.identifier, s.n, t.n),
alike AS (SELECT * FROM scores WHERE jaccard >= 0.5),
best AS (
    SELECT 'source' AS side, source_identifier AS identifier, max(jaccard) AS best FROM scores GROUP BY ALL
    UNION ALL SELECT 'target', target_identifier, max(jaccard) FROM scores GROUP BY ALL),
classified AS (
    SELECT unmatched.*, coalesce(best, 0) AS score, score >= 0.5 AS changed
    FROM unmatched LEFT JOIN best USING (side, identifier)),
row_pairs AS (
    SELECT s, t, jaccard,
           row_number() OVER (PARTITION BY s ORDER BY jaccard DESC, {self.order("t.")}) = 1 AS source_picks,
           row_number() OVER (PARTITION BY t ORDER BY jaccard DESC, {self.order("s.")}) = 1 AS target_picks
    FROM alike
    JOIN (SELECT DISTINCT * FROM unmatched WHERE side = 'source') s ON s.identifier = source_identifier
    JOIN (SELECT DISTINCT * FROM unmatched WHERE side = 'target') t ON t.identifier = target_identifier)
"""

    def positions(self, keep_copies: bool = False) -> str:
        """Extend `steps` with CTEs that number (`numbered`), count (`sizes`) and pair (`by_position`) changed rows."""
        return f"""{self.steps()},
numbered AS (
    SELECT row_number() OVER (PARTITION BY side ORDER BY {self.order()}) AS ordinal, *
    FROM (SELECT {"" if keep_copies else "DISTINCT"} * FROM classified WHERE changed)),
sizes AS (SELECT count(*) FILTER (side = 'source') AS n, count(*) FILTER (side = 'target') AS m FROM numbered),
by_position AS (
    SELECT s.ordinal, s, t
    FROM numbered s JOIN numbered t ON s.ordinal = t.ordinal AND s.side = 'source' AND t.side = 'target')
"""

    def annotated(self, source: str = "s.", target: str = "t.") -> str:
        def format_cell(name: str, prefix: str) -> str:
            bool_expr = f"CASE {prefix}insured WHEN true THEN 'True' WHEN false THEN 'False' END"
            return f"coalesce({bool_expr if name == 'insured' else text(name, prefix)}, 'None')"

        return ", ".join(
            f"""CASE WHEN {source}{name} IS NOT DISTINCT FROM {target}{name} THEN {text(name, source)}
                ELSE 'actual: ' || {format_cell(name, source)} || chr(10) || ' mismatched: ' || {format_cell(name, target)}
                END AS {name}"""
            for name in self.columns
        )


def text(name: str, prefix: str = "") -> str:
    """Build a string cast that matches Spark's formatting, except for doubles that need scientific notation."""
    column_ref = prefix + name
    if name == "reading":
        return (
            f"replace(replace({column_ref}::VARCHAR, 'nan', 'NaN'), 'inf', 'Infinity')"
        )
    if name == "flags":
        return f"'[' || array_to_string(list_transform({column_ref}, lambda x: coalesce(x, 'null')), ', ') || ']'"
    return f"{column_ref}::VARCHAR"


def jaccard(left: str, right: str) -> str:
    return f"len(list_intersect({left}, {right})) / len(list_distinct(list_concat({left}, {right})))"


RECORDS = PairSql(
    "records",
    (
        *(
            "record_id",
            "patient_id",
            "facility_id",
            "patient_name",
            "birth_date",
            "admitted_at",
            "stay_days",
        ),
        *(
            "ward",
            "diagnosis",
            "second_diagnosis",
            "fee",
            "insured",
            "claim_ref",
            "notes",
        ),
    ),
    {
        "birth_date": "try_cast(birth_date AS DATE)",
        "stay_days": "try_cast(trunc(stay_days) AS INTEGER)",
        "fee": "try_cast(round(fee, 2) AS DECIMAL(10, 2))",
        "insured": "insured <> 0",
    },
)
LABS = PairSql(
    "labs",
    (
        *("patient_id", "specimen", "facility_id", "test_code", "reading"),
        *("unit_code", "flags", "result_status", "taken_at", "reported_at"),
    ),
    {"taken_at": "try_cast(taken_at AS TIMESTAMP)"},
)
FACILITIES = PairSql(
    "facilities",
    ("facility_id", "facility_name", "facility_kind", "beds", "opened_on"),
    {
        "beds": "try_cast(trunc(beds) AS INTEGER)",
        "opened_on": "try_cast(opened_on AS DATE)",
    },
)

FIXED_TARGET = f"""(
    SELECT {RECORDS.names}
    FROM (SELECT * FROM records_target
          UNION ALL BY NAME SELECT DISTINCT * FROM target_fixes WHERE fix_kind = 'insert') r
    WHERE NOT EXISTS (
        SELECT 1 FROM target_fixes d
        WHERE d.fix_kind = 'delete' AND {RECORDS.equal("d", "r")}
          AND (r.fix_id IS NULL OR (d.issued_at, d.fix_id) > (r.issued_at, r.fix_id))))"""
