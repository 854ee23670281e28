"""Near-duplicate detection: match documents with similar shingle sets and group them into connected components.

Texts that are null or have no words match nothing. Long texts are compared in full, and the threshold is inclusive.
Rows with a null id are excluded from matching and get a null component. Rows that share an id are compared as one
document with the union of their shingles. Empty input gives an empty result, and other columns are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    posexplode,
    size,
    struct,
)

from diurnal.llm.jaccard.candidates import (
    meets_jaccard_threshold,
    leader_candidate_pairs,
    cross_component_candidate_pairs,
)
from diurnal.llm.jaccard.components import connected_components
from diurnal.llm.jaccard.order import ShingleIndex, SimilarityOptions, index_shingles
from diurnal.lookup import Lookup


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    The first pass compares each set with up to two likely matches. The second verifies every pair that could still
    merge two components, so the groups are exact even though most pairs within them are never compared.
    """
    index = index_shingles(docs, similarity)
    first_pass = connected_components(
        verify_pairs(leader_candidate_pairs(index.sets), index), index.n_documents
    )
    sets = index.sets.join(first_pass, "doc_id", "left").withColumn(
        "component", coalesce("other_id", "doc_id")
    )
    cross_edges = verify_pairs(
        cross_component_candidate_pairs(sets, index.percent), index
    ).select("doc_id", "other_id")
    components = connected_components(
        first_pass.union(cross_edges), index.n_documents
    ).toDF("set_id", "smallest_id")
    labelled = index.members.join(components, "set_id", "left")
    return labelled.select(
        "doc_id", "n_shingles", coalesce("smallest_id", "set_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Keep the rows whose id is null or the smallest in their near-duplicate group, preserving all columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, similarity)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    return (
        Lookup.of(duplicate_ids, ["doc_id"]).attach(rows, "left_anti").select("row.*")
    )


def similar_pairs(index: ShingleIndex) -> DataFrame:
    """Return every matching pair of distinct sets once. `index.members` maps the sets back to documents.

    Unlike `near_duplicate_groups`, the output is quadratic in the size of a near-duplicate group.
    """
    return verify_pairs(
        cross_component_candidate_pairs(
            index.sets.withColumn("component", col("doc_id")), index.percent
        ),
        index,
    )


def verify_pairs(pairs: DataFrame, index: ShingleIndex) -> DataFrame:
    """Filter the distinct `pairs` to those that meet the threshold, as `doc_id, other_id, n_common, n_union`.

    A pair's segments are joined per fragment, in different tasks, and only the partial overlaps are summed. Sets that
    appear in many pairs are left to Spark's skew join, which by that stage sees the actual size of the joined data.
    """
    segments = index.sets.select(
        "doc_id", "size", posexplode("segments").alias("fragment", "tokens")
    )
    segments = segments.where(size("tokens") > 0)
    joined = pairs.join(segments, "doc_id").join(
        segments.toDF("other_id", "other_size", "fragment", "other_tokens"),
        ["other_id", "fragment"],
    )
    partial_overlap = size(array_intersect("tokens", "other_tokens"))
    size_sum = col("size") + col("other_size")
    totals = joined.groupBy("doc_id", "other_id", size_sum.alias("sizes")).agg(
        F.sum(partial_overlap).alias("n_common")
    )
    matches = totals.where(
        meets_jaccard_threshold(col("n_common"), col("sizes"), index.percent)
    )
    return matches.select(
        "doc_id",
        "other_id",
        "n_common",
        (col("sizes") - col("n_common")).alias("n_union"),
    )
