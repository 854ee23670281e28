"""Test source mixing: per-source targets, guaranteed copies and Pareto sampling."""

from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from diurnal.llm import mixing
from diurnal.llm.mixing import MixOptions, mix_documents, plan_mix
from tests import rows
from tests.llm.corpora import collect_sorted_by_id


def make_corpus(spark, sizes_by_source):
    """Create a documents DataFrame from a mapping of each source to the word counts of its documents."""
    texts = [
        ("word " * size, source)
        for source in sizes_by_source
        for size in sizes_by_source[source]
    ]
    return rows.table(
        spark,
        [(i, *row) for i, row in enumerate(texts)],
        "doc_id bigint, text string, source string",
    )


def test_shortfall_of_capped_sources_is_redistributed_iteratively(spark):
    # Source a would get 125 of the 200 words but is capped at 30. Then b would get 113 of the remaining 170
    # but is capped at 90.
    docs = make_corpus(spark, {"a": [10], "b": [10] * 3, None: [10] * 16})
    plan = (
        plan_mix(docs, MixOptions((5, 2, 1)))
        .groupBy("source", "target")
        .agg(F.sum("copies").alias("copies"))
    )
    assert rows.collect_tuples(plan) == [(None, 80, 8), ("a", 30, 3), ("b", 90, 9)]


def test_source_without_weight_is_excluded_even_when_others_are_exhausted(spark):
    docs = make_corpus(spark, {"wanted": [1, 2], "other": [100]})
    assert Counter(
        row.doc_id for row in mix_documents(docs, MixOptions({"wanted": 1})).collect()
    ) == {0: 3, 1: 3}


def test_sample_matches_per_document_rates_and_target_size(spark):
    plan = plan_mix(
        make_corpus(spark, {"web": [2, 10] * 3000}),
        MixOptions((1,), total_share=1.5, full_length=40),
    ).collect()
    assert abs(sum(row.copies * row.size for row in plan) - 1.5 * 36_000) <= 5
    for size, expected in ((2, 1.25), (10, 1.55)):
        same_size_rows = [row for row in plan if row.size == size]
        assert same_size_rows[0].expected_copies == pytest.approx(expected)
        assert mean(row.copies for row in same_size_rows) == pytest.approx(
            expected, abs=0.02
        )
    assert all(abs(row.copies - row.expected_copies) < 1 for row in plan)


def test_sample_depends_on_seed_but_not_on_partitioning(
    spark, monkeypatch, without_broadcasts
):
    def get_copy_counts(docs, seed):
        return [
            row.copies
            for row in collect_sorted_by_id(
                plan_mix(docs, MixOptions((1, 3), full_length=20, seed=seed))
            )
        ]

    docs = make_corpus(
        spark, {"a": [1 + i % 30 for i in range(300)], "b": range(1, 80)}
    )
    baseline = get_copy_counts(docs, seed=0)
    # With a single rank cell, the whole source is sorted by rank, as in textbook Pareto sampling.
    monkeypatch.setattr(mixing, "RANK_CELLS", 1)
    assert (
        baseline
        == get_copy_counts(docs.repartition(5), seed=0)
        != get_copy_counts(docs, seed=1)
    )


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": (-1,)}, {"weights": (1,), "max_copies": 0}],
)
def test_rejects_invalid_mix_options(settings):
    with pytest.raises(ValueError):
        MixOptions(**settings)


def test_mix_documents_shuffles_texts_once(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    mix_documents(make_corpus(spark, {"a": [1, 2]}), MixOptions((1,))).explain()
    assert capsys.readouterr().out.partition("Scan")[0].count("Exchange") == 1
