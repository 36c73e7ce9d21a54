"""Candidate transformation rules for changed cells, grouped by data type. Within a group, earlier rules win ties."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    decode,
    expr,
    flatten,
    lit,
    nullif,
    substr,
    translate,
    when,
)
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from rowtally.functions.cells import TIME_TYPES, Cell, cell_text
from rowtally.functions.identity import normalize_nfc

# Each rule is (SQL predicate on the strings `old` and `new`, SQL expression for its description).
_TEXT_RULES = [
    ("new = upper(old)", "'upper-case'"),
    ("new = lower(old)", "'lower-case'"),
    ("new = initcap(old)", "'capitalise words'"),
    ("new = trim(old)", "'trim blanks'"),
    ("trim(new) = trim(old) AND length(new) > length(old)", "'pad with blanks'"),
    ("new = replace(old, ' ', '  ')", "'double the blanks'"),
    (r"new = regexp_replace(old, r'\r?\n', '')", "'drop the line breaks'"),
    ("same_composed", "'change the Unicode form'"),
    ("new = misread", "'read UTF-8 as Windows-1252'"),
    (
        "collate(new, 'UNICODE_AI') = collate(old, 'UNICODE_AI') AND NOT same_composed",
        "'drop or change accents'",
    ),
    (
        "startswith(old, new) AND new != ''",
        "concat('cut to ', length(new), ' characters')",
    ),
    (
        "startswith(new, old)",
        """concat('append "', substr(new, length(old) + 1), '"')""",
    ),
    (
        "endswith(new, old)",
        """concat('prepend "', left(new, length(new) - length(old)), '"')""",
    ),
    (
        "startswith(old, new)",
        """concat('drop the ending "', substr(old, length(new) + 1), '"')""",
    ),
    (
        "endswith(old, new)",
        """concat('drop the beginning "', left(old, length(old) - length(new)), '"')""",
    ),
    *[
        (
            f"new = replace(old, substr(old, parting, 1), substr(new, parting, {length}))",
            f"""concat('replace every "', substr(old, parting, 1), '" with "', substr(new, parting, {length}), '"')""",
        )
        for length in (0, 1, 2)
    ],
    (
        "sort_array(split(old, '[ ,_]+')) = sort_array(split(new, '[ ,_]+')) AND parting = 1",
        "'reorder the words'",
    ),
]
_NUMBER_RULES = [
    *[
        (f"new_number = round(old_number, {digits})", f"'round to {digits} decimals'")
        for digits in range(4)
    ],
    ("new_number = floor(old_number)", "'drop the fraction'"),
    ("factor NOT IN (0, 1)", "concat('multiply by ', factor)"),
    ("true", "concat('add ', double(try_subtract(new_number, old_number)))"),
]
_TIME_RULES = [
    *[
        (
            f"new_time = try_cast(left(old, {len(fmt)}) || '{suffix}' AS timestamp_ntz)",
            f"'truncate to the {unit}'",
        )
        for unit, fmt, suffix in [
            ("millisecond", "yyyy-MM-dd HH:mm:ss.SSS", ""),
            ("second", "yyyy-MM-dd HH:mm:ss", ""),
            ("minute", "yyyy-MM-dd HH:mm", ":00"),
            ("day", "yyyy-MM-dd", ""),
            ("month", "yyyy-MM", "-01"),
            ("year", "yyyy", "-01-01"),
        ]
    ],
    (
        r"new = regexp_replace(old, r'^(\d+)-(\d+)-(\d+)', '$1-$3-$2')",
        "'swap day and month'",
    ),
    (
        "substr(new, 5) = substr(old, 5)",
        "concat('shift by ', year(new_time) - year(old_time), ' year(s)')",
    ),
    (
        "true",
        """concat('shift by ', CASE WHEN shift % 86400000000 = 0 THEN concat(shift DIV 86400000000, ' day(s)')
                                    WHEN shift % 3600000000 = 0 THEN concat(shift DIV 3600000000, ' hour(s)')
                                    ELSE concat(shift / 1000000, ' second(s)') END)""",
    ),
]
_BOOLEAN_RULES = [("old != new", "'invert'")]
_GENERAL_RULES = [
    ("new IS NULL", "'set to null'"),
    ("new != ''", "concat('copy from ', donor)"),
    ("startswith(new, old)", "concat('merge with ', merged)"),
    (
        "new = overlay(old, reverse(substr(old, parting, 2)), parting)",
        "'swap two neighbouring characters'",
    ),
    ("old IS NULL", """concat('fill null with "', new, '"')"""),
    ("true", """concat('recode "', old, '" as "', new, '"')"""),
    ("old IS NOT NULL", """concat('set to "', new, '"')"""),
]
_RULES_BY_TYPE = [
    (StringType, _TEXT_RULES),
    (NumericType, _NUMBER_RULES),
    (TIME_TYPES, _TIME_RULES),
    (BooleanType, _BOOLEAN_RULES),
    (DataType, _GENERAL_RULES),
]

# Windows-1252 matches Latin-1, which Spark can decode, except for these bytes.
_WINDOWS_BYTES = bytes(range(0x80, 0xA0))


def proposals(changes_df: DataFrame, source_row: list[Cell]) -> DataFrame:
    """Add a `proposals` array to each changed cell with the description of every matching rule."""
    matches_by_type = [
        when(
            col("column_name").isin(
                [cell.name for cell in source_row if isinstance(cell.type, data_type)]
            ),
            expr(
                "array("
                + ", ".join(
                    f"if({cond}, {description}, NULL)" for cond, description in rules
                )
                + ")"
            ),
        )
        for data_type, rules in _RULES_BY_TYPE
    ]
    matching_rules = array_distinct(
        array_compact(flatten(array_compact(array(*matches_by_type))))
    )
    return _with_rule_inputs(changes_df, source_row).select(
        *changes_df.columns, matching_rules.alias("proposals")
    )


def _with_rule_inputs(changes_df: DataFrame, source_row: list[Cell]) -> DataFrame:
    """Add the columns that the rules reference. `parting` is the first position at which `old` and `new` differ."""
    old = col("source_value")
    new = col("target_value")
    old_as_latin1 = decode(old.cast("binary"), "ISO-8859-1")
    latin1_chars = _WINDOWS_BYTES.decode("latin-1")
    cp1252_chars = _WINDOWS_BYTES.decode("cp1252", "replace")

    def find_source_column(text: Column) -> Column:
        return coalesce(
            *[when(cell_text(cell) == text, cell.name) for cell in source_row]
        )

    return changes_df.withColumns(
        {
            "old": old,
            "new": new,
            "same_composed": normalize_nfc(old) == normalize_nfc(new),
            "misread": translate(old_as_latin1, latin1_chars, cp1252_chars),
            "donor": find_source_column(new),
            "merged": find_source_column(
                nullif(substr(new, F.length(old) + 2), lit(""))
            ),
        }
    ).selectExpr(
        "*",
        "int(array_position(zip_with(split(old, ''), split(new, ''), (a, b) -> a <=> b), false)) AS parting",
        "try_cast(old AS decimal(32, 12)) AS old_number",
        "try_cast(new AS decimal(32, 12)) AS new_number",
        "try_cast(format_string('%.3e', try_divide(double(new_number), double(old_number))) AS double) AS factor",
        "try_cast(old AS timestamp_ntz) AS old_time",
        "try_cast(new AS timestamp_ntz) AS new_time",
        "timestampdiff(MICROSECOND, old_time, new_time) AS shift",
    )
