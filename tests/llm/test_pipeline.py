"""Test the corpus pipeline end to end. All input texts are synthetic."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from diurnal.llm.documents import DOCUMENT_SCHEMA, read_documents
from diurnal.scratch import spill
from tests import rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    generate_text,
    split_words,
)

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    texts = {
        i: generate_text(i, 60) + " stupid worthless idiot" * (i % 10 == 0)
        for i in range(200)
    }
    texts |= {
        200: f"  {texts[1]}",
        201: texts[2],
        202: f"{texts[3]} more",
        203: None,
        204: generate_text("long", 1000),
    }
    input_rows = [(i, text, "en", "ab"[i % 2], None) for i, text in texts.items()]
    rows.table(spark, input_rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(i, 1, int(i % 10 == 0)) for i in range(100)]
    rows.table(spark, labels, LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    stage_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "spill",
        lambda df: stage_dfs.append(spill(df)) or stage_dfs[-1],
    )

    token_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    non_toxic, exact_deduped, near_deduped, mixed, _ = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert non_toxic == Counter(i for i in texts if i % 10 or i == 200)
    assert sorted(non_toxic - exact_deduped) == [1, 201] and sorted(
        exact_deduped - near_deduped
    ) == [202]
    assert set(mixed) < set(near_deduped) and max(mixed.values()) == 2
    words_per_source = [
        sum(len(split_words(texts[i])) for i in mixed.elements() if i % 2 == parity)
        for parity in (0, 1)
    ]
    assert 2.1 < words_per_source[0] / words_per_source[1] < 2.9
    assert all(
        df.dtypes == read_documents(spark, str(tmp_path)).dtypes
        for df in stage_dfs[:-1]
    )
    assert Counter(row.doc_id for row in token_rows) == mixed
    assert all(
        row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()
        for row in token_rows
    )


@pytest.mark.parametrize(
    ("given", "kept"), [([], []), (EDGE_CASE_ROWS, [1])], ids=["no rows", "odd rows"]
)
def test_pipeline_handles_edge_case_rows_column_collisions_and_empty_labels(
    spark, tmp_path, given, kept
):
    docs = rows.table(spark, given, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("own"))
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows.table(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == kept
