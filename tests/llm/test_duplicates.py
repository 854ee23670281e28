"""Test exact and near-duplicate detection against brute force, with groups large enough to span several tasks."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from diurnal.llm.exact_dedup import SORT_PREFIX_BYTES, drop_copies, find_copies
from diurnal.llm.jaccard import candidates, order
from diurnal.llm.jaccard.components import connected_components
from diurnal.llm.jaccard.join import near_duplicate_groups, similar_pairs
from diurnal.llm.jaccard.order import SimilarityOptions, index_shingles
from tests import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    lower_words_of,
    generate_text,
)


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["the", f"edit{seed}"])
    return " ".join(words)


def brute_force_similar_pairs(texts, width, threshold_percent):
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in map(lower_words_of, texts)
    ]
    pairs = (
        (j, i, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and b
    )
    return [pair for pair in pairs if 100 * pair[2] >= threshold_percent * pair[3]]


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b, *_ in edges:
        merged = {labels[a], labels[b]}
        labels = [min(merged) if label in merged else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def tangle():
    """Return texts that cover several duplication patterns.

    These are a cluster of near duplicates without their original, a chain of overlapping texts, exact duplicates
    and texts that share a boilerplate passage.
    """
    original = generate_text("original", 80)
    chain_words = generate_text("story", 400).split()
    boilerplate = generate_text("passage", 40)
    texts = [apply_random_edits(original, 1 + i % 4, i) for i in range(120)]
    texts += [" ".join(chain_words[start : start + 90]) for start in range(0, 300, 9)]
    texts += (
        [f"{generate_text(i, i % 12)} {boilerplate}" for i in range(60)]
        + [generate_text("copy", 30)] * 20
        + EDGE_CASE_TEXTS * 2
    )
    random.Random(1).shuffle(texts)
    return texts


@pytest.fixture
def small_limits(monkeypatch):
    """Lower the limits so that a small corpus has frequent shingles and multi-block buckets."""
    monkeypatch.setattr(order, "SAMPLE_EVERY", 4)
    monkeypatch.setattr(candidates, "SETS_PER_BLOCK", 7)


def test_exact_dedup_spreads_skewed_group_and_shared_prefix_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    texts = [
        ("a copy", "x" * SORT_PREFIX_BYTES + str(i), f"pair {i // 6}")[i % 3]
        for i in range(1200)
    ]
    texts[600] = texts[900] = "a\tco py"
    actual = collect_sorted_by_id(
        find_copies(make_documents(spark, texts)).withColumn(
            "task", spark_partition_id()
        )
    )
    expected = [((600, 400), (i, 1), (i // 6 * 6 + 2, 2))[i % 3] for i in range(1200)]
    assert [(row.keep_id, row.group_size) for row in actual] == expected
    assert all(row.kept == (row.doc_id == row.keep_id) for row in actual)
    assert (
        len({row.task for row in actual[0::3]}) >= 3
        and len({row.task for row in actual[1::3]}) >= 3
    )


def test_exact_dedup_ignores_only_ascii_whitespace_and_leaves_kept_rows_unchanged(
    spark, without_broadcasts
):
    docs = make_documents(spark, ["ab", " a\nb ", "a\u00a0b", "AB", None, " "])
    assert collect_sorted_by_id(drop_copies(docs)) == [
        row for row in collect_sorted_by_id(docs) if row.doc_id in (1, 2, 3, 5)
    ]


def test_near_duplicate_groups_match_brute_force(spark, tangle, small_limits):
    groups_df = near_duplicate_groups(
        make_documents(spark, tangle), SimilarityOptions(shingles_per_slice=500)
    )
    assert [
        row.component_id for row in collect_sorted_by_id(groups_df)
    ] == reference_connected_components(
        len(tangle), brute_force_similar_pairs(tangle, 5, 75)
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 90)])
def test_similarity_join_finds_all_pairs_with_exact_overlap_counts(
    spark, tangle, small_limits, width, percent
):
    index = index_shingles(
        make_documents(spark, tangle), SimilarityOptions(width, percent)
    )
    pairs = brute_force_similar_pairs(tangle, width, percent)
    duplicate_ids = {
        larger_id for larger_id, _, n_common, n_union in pairs if n_common == n_union
    }
    assert rows.collect_tuples(similar_pairs(index)) == sorted(
        pair for pair in pairs if not duplicate_ids & set(pair[:2])
    )
    assert {
        row.doc_id for row in index.members.collect() if row.set_id != row.doc_id
    } == duplicate_ids


def test_threshold_is_inclusive_and_rows_with_same_id_form_one_document(spark):
    texts = [
        (1, "a b c"),
        (2, "a b c d"),
        (3, "e f"),
        (4, "e f g"),
        (5, "h i"),
        (5, "i j k"),
        (6, "h i j k"),
    ]
    groups_df = near_duplicate_groups(
        rows.table(spark, texts, "doc_id int, text string"), SimilarityOptions(width=1)
    )
    assert [component for *_, component in rows.collect_tuples(groups_df)] == [
        1,
        1,
        3,
        4,
        5,
        5,
        5,
    ]


def test_candidate_pair_count_is_linear_in_cluster_size(spark):
    original = generate_text("original", 150)
    sets_df = index_shingles(
        make_documents(spark, [apply_random_edits(original, 1, i) for i in range(1500)])
    ).sets
    assert candidates.leader_candidate_pairs(sets_df).count() <= 2 * 1500
    assert candidates.cross_component_candidate_pairs(
        sets_df.withColumn("component", lit(0)), 75
    ).isEmpty()


def test_connected_components_labels_chains_and_stars_with_min_id(spark):
    chain = random.Random(3).sample(range(-20, 40), 60)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(100, 200)), (900, 900)]
    actual = dict(
        rows.collect_tuples(
            connected_components(
                rows.table(spark, edges, "doc_id bigint, other_id bigint"), 200
            )
        )
    )
    assert actual == dict.fromkeys(range(-19, 40), -20) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
