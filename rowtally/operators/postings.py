"""Prefix filtering, which turns a similarity join into an equi-join.

With tokens sorted in a global order, two similar sets must share a token in their prefixes (Chaudhuri,
Ganti and Kaushik, ICDE 2006; Xiao, Wang, Lin and Yu, WWW 2008). A *posting* is an inverted index entry
that assigns a set to the bucket of one prefix token. Its columns are:

- `id`, `size`: the set's id and token count.
- `bucket`: a hash of the tokens common to all postings in the bucket; `shared` is their count.
- `rest`: the set's suffix after those tokens; `reach` is an upper bound on the overlap.
- `bits`, `span`: a 64-bit bitmap of `span` tokens, which prunes most candidates without reading `rest`
  (Sandes, Teodoro and Melo, Information Systems 2020).

The overlap of two postings in a bucket is `shared` plus the overlap of their suffixes. This is exact in the
bucket of their first common tokens and an underestimate in later ones, so the maximum per pair is correct.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    posexplode,
    when,
    xxhash64,
)

from rowtally.functions.similarity import meets_threshold, shared_tokens
from rowtally.operators.sides import SOURCE, TARGET


def build_prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build one posting per prefix token of each set, flagging tokens that are not rare as `frequent`."""
    initial = sets.withColumnRenamed("tokens", "rest").selectExpr(
        "*", "size AS span", "0L AS bucket", "0 AS shared"
    )
    return (
        extend_prefixes(initial, threshold)
        .withColumn("frequent", expr("size - reach >= rare"))
        .drop("rare")
    )


def extend_prefixes(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each posting into more selective buckets, one for each possible next common token."""
    exploded = postings.select(
        "*",
        posexplode(F.slice("rest", 1, next_prefix_length(threshold))).alias(
            "skipped", "token"
        ),
    )
    return exploded.withColumns(
        {
            "bucket": xxhash64("bucket", "token"),
            "reach": expr("shared + array_size(rest) - skipped"),
            "shared": expr("shared + 1"),
            "rest": expr("slice(rest, skipped + 2, array_size(rest))"),
        }
    ).drop("skipped", "token")


def min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of tokens a set must share with any similar set."""
    return expr(
        f"int((size * {threshold.numerator}L + {threshold.denominator - 1}) DIV {threshold.denominator})"
    )


def next_prefix_length(threshold: Fraction) -> Column:
    """Return how many leading tokens of `rest` can be the next common token and still allow the minimum overlap."""
    return least(
        array_size("rest"),
        expr("shared + array_size(rest) + 1") - min_overlap(threshold),
    )


def is_inner(threshold: Fraction) -> Column:
    """Return whether a posting could match a set of the same size. Outer postings can only match smaller sets."""
    return meets_threshold(col("reach"), col("size") * 2, threshold)


def split_into_sub_buckets(
    postings: DataFrame, threshold: Fraction, condition: Column
) -> DataFrame:
    """Split buckets in two where `condition` holds, to avoid joining outer postings, which cannot match each other.

    One sub-bucket holds the inner source postings and all target postings; the other holds the outer source
    postings and the inner target postings. Frequent tokens sort last, so their postings are mostly outer.
    """
    sub_buckets = expr("""CASE WHEN NOT divided THEN array(0L)
                WHEN side = 'source' THEN array(if(is_inner, 0L, 1L))
                WHEN is_inner THEN array(0L, 1L)
                ELSE array(0L) END""")
    flagged = postings.withColumns(
        {"divided": condition, "is_inner": is_inner(threshold)}
    )
    exploded = flagged.withColumn("lane", explode(sub_buckets))
    return exploded.withColumn("bucket", expr("bucket ^ lane")).drop(
        "divided", "is_inner", "lane"
    )


def join_postings(
    source: DataFrame, target: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the similar pairs within each bucket as (`source_id`, `target_id`, `sizes`, `shared`).

    If either `rest` is null, the pair is an unverified candidate and `shared` is null.
    """
    total_size = expr("source.size + target.size")
    max_overlap = expr(
        "least(source.reach, target.reach, (source.span + target.span - bit_count(source.bits ^ target.bits)) DIV 2)"
    )
    overlap = col("source.shared") + shared_tokens("source.rest", "target.rest")
    is_similar = when(
        meets_threshold(max_overlap, total_size, threshold),
        coalesce(meets_threshold(overlap, total_size, threshold), lit(True)),
    )
    return (
        source.alias(SOURCE)
        .join(target.alias(TARGET), expr("source.bucket = target.bucket") & is_similar)
        .select(
            expr("source.id AS source_id"),
            expr("target.id AS target_id"),
            total_size.alias("sizes"),
            overlap.alias("shared"),
        )
    )
