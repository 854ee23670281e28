"""Candidate pair generation for the similarity join, without enumerating all pairs in a near-duplicate group.

Two sets can only match if their prefixes share a token (prefix filtering). A token's *bucket* is all the sets whose
prefix contains it. Pairs have the columns `doc_id, other_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    max_by,
    min_by,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from diurnal.llm.jaccard.order import SIGNATURE_WORDS
from diurnal.lookup import Lookup
from diurnal.scratch import materialize

# Larger buckets are salted into blocks of about this many sets, so that the join is spread across tasks.
SETS_PER_BLOCK = 200


def leader_candidate_pairs(sets: DataFrame) -> DataFrame:
    """Return at most two candidate pairs per set, enough to connect most of each near-duplicate group.

    Each set is paired with two leaders from its buckets: the set with the most frequent shingles, which tends to be
    the group's original, and the set with the lowest id hash, as a fallback in case the first is a false positive.
    """
    id_hash = xxhash64("doc_id")
    score = shiftleft(
        (col("commonness") * 2**24).cast("bigint"), 32
    ) + shiftrightunsigned(id_hash, 32)
    entries = sets.select(
        "doc_id",
        score.alias("merit"),
        id_hash.alias("draw"),
        explode("prefix").alias("token"),
    )
    leaders = entries.groupBy("token").agg(
        max_by("doc_id", "merit").alias("typical"),
        F.max("merit").alias("merit"),
        min_by("doc_id", "draw").alias("drawn"),
        count("*").alias("n_sets"),
    )
    joined = Lookup.of(leaders.where("n_sets > 1"), ["token"], demand="n_sets").attach(
        entries.select("doc_id", "token")
    )
    top_leaders = array(max_by("typical", "merit"), min_by("drawn", xxhash64("drawn")))
    chosen = joined.groupBy("doc_id").agg(top_leaders.alias("leaders"))
    return chosen.select(
        "doc_id", explode(array_distinct("leaders")).alias("other_id")
    ).where("doc_id != other_id")


def cross_component_candidate_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return all candidate pairs of sets from different `component`s, with no false negatives.

    In any such pair, at least one set is outside the bucket's largest component. Only those sets probe the bucket, so
    a group that is already connected needs no comparisons regardless of its size.
    """
    tokens = sets.select(
        "doc_id", "component", "n_shared", posexplode("prefix").alias("place", "token")
    )
    entries = tokens.select(
        "doc_id", "component", "token", (col("n_shared") - col("place")).alias("n_left")
    )
    buckets = (
        entries.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            *map(
                expr,
                (
                    "max_by(component, count) AS largest",
                    "sum(count) AS n_sets",
                    "max(count) AS most",
                ),
            )
        )
        .where("most < n_sets")
        .select(
            "token",
            "largest",
            "n_sets",
            ceil(col("n_sets") / SETS_PER_BLOCK).alias("n_blocks"),
        )
    )
    mixed_bucket_entries = Lookup.of(buckets, ["token"], demand="n_sets").attach(
        entries
    )
    entries = materialize(
        mixed_bucket_entries.join(
            sets.select("doc_id", "size", "n_shared", "signature"), "doc_id"
        )
    )

    probes = entries.where("component != largest").withColumn(
        "block", expr("explode(sequence(0, n_blocks - 1))")
    )
    targets = entries.withColumn("block", pmod(xxhash64("doc_id"), "n_blocks"))
    is_canonical_pair = expr("b.component = b.largest OR a.component < b.component")
    pairs = (
        probes.alias("a")
        .join(targets.alias("b"), ["token", "block"])
        .where(is_canonical_pair & _passes_overlap_filters(percent))
    )
    id_cols = "a.doc_id", "b.doc_id"
    return pairs.select(
        greatest(*id_cols).alias("doc_id"), least(*id_cols).alias("other_id")
    ).distinct()


def meets_jaccard_threshold(overlap: Column, size_sum: Column, percent: int) -> Column:
    """Check whether two sets with this overlap and combined size have a Jaccard similarity of at least `percent`."""
    return 100 * overlap >= percent * (size_sum - overlap)


def _passes_overlap_filters(percent: int) -> Column:
    """Check two upper bounds on the overlap of entries `a` and `b` against the threshold.

    Positional filter: the sets can only share tokens from their first common token onwards. Signature filter: each
    bit that differs between their signatures implies at least one token that is in only one of the sets.
    """
    size_sum = col("a.size") + col("b.size")
    hamming_distance = expr(
        " + ".join(
            f"bit_count(a.signature[{i}] ^ b.signature[{i}])"
            for i in range(SIGNATURE_WORDS)
        )
    )
    signature_bound = shiftright(
        col("a.n_shared") + col("b.n_shared") - hamming_distance, 1
    )
    return meets_jaccard_threshold(
        least("a.n_left", "b.n_left"), size_sum, percent
    ) & meets_jaccard_threshold(signature_bound, size_sum, percent)
