"""Test how each operator handles nulls, duplicate rows, column name collisions and empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from diurnal.llm import queries
from diurnal.llm.byte_bpe import encode_and_decode
from diurnal.llm.class_model import ClassModelOptions, fit_class_model, score_texts
from diurnal.llm.documents import DOCUMENT_SCHEMA
from diurnal.llm.exact_dedup import drop_copies, find_copies
from diurnal.llm.jaccard.join import drop_near_duplicates, near_duplicate_groups
from diurnal.llm.languages import fit_language_model, identify_languages
from diurnal.llm.mixing import MixOptions, mix_documents, plan_mix
from diurnal.llm.quality import fit_log_ratios, score_quality
from diurnal.llm.secret_scan import scan_secrets
from diurnal.llm.token_records import read_token_records, write_token_records
from diurnal.llm.toxicity.classifier import (
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from diurnal.scratch import new_scratch_path
from tests import rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, TEXT

UPSAMPLING_MIX = MixOptions(weights={"web": 3, None: 1}, total_share=2)


def stored_and_read(docs):
    path = new_scratch_path(docs.sparkSession, "records")
    write_token_records(
        docs, path, queries.tokenizer_file("byte_bpe_50k.json"), end_id=0
    )
    return read_token_records(docs.sparkSession, path)


def fit_test_toxicity_model(docs):
    labels = rows.table(
        docs.sparkSession,
        [(1, 0), (1, 0), (2, None), (None, 1), (9, 1)],
        "doc_id bigint, toxic int",
    )
    return fit_toxicity_model(docs, labels)


# Each case is (operator, expressions to select, expected rows for `EDGE_CASE_ROWS`).
CASES = {
    "groups": (
        near_duplicate_groups,
        "doc_id, n_shingles, component_id",
        [(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 2, None), (3, 0, 3), (None, 0, None)],
    ),
    "without near copies": (
        drop_near_duplicates,
        "doc_id, row",
        [(i, "own") for i in (1, 1, None, 3, None)],
    ),
    "class model": (
        lambda docs: score_texts(
            docs, fit_class_model(docs, ClassModelOptions(n_classes=3, steps=1))
        ),
        "doc_id, n_tokens, n_known, score < 0",
        [
            (i, n, n, True)
            for i, n in ((1, 7), (1, 7), (2, 7), (None, 7), (3, 1), (None, 1))
        ],
    ),
    "toxicity": (
        lambda docs: score_toxicity(docs, fit_test_toxicity_model(docs)),
        "doc_id, predicted",
        [(row[0], 0) for row in EDGE_CASE_ROWS],
    ),
    "without toxic": (
        lambda docs: drop_toxic(docs, fit_test_toxicity_model(docs)),
        "doc_id, text, score",
        [(*row[:2], "own") for row in EDGE_CASE_ROWS],
    ),
    "byte pairs": (
        lambda docs: encode_and_decode(docs, queries.multilingual_encoding()),
        "doc_id, size(ids)",
        [(1, 6), (1, 6), (2, 6), (None, 6), (3, 0), (None, 0)],
    ),
    "plan": (
        lambda docs: plan_mix(docs, UPSAMPLING_MIX),
        "doc_id, size, target, copies",
        [
            (1, 6, 36, 2),
            (1, 6, 36, 2),
            (2, 6, 12, 2),
            (None, 6, 36, 2),
            (3, 0, 36, 0),
            (None, 0, 12, 0),
        ],
    ),
    "mix": (
        lambda docs: mix_documents(docs, UPSAMPLING_MIX),
        "doc_id, copies",
        [(i, "own") for i in (1, 1, 2, None)] * 2,
    ),
    "records": (
        stored_and_read,
        "doc_id, start, size(ids)",
        [(None, 0, 1), (None, 1, 7), (1, 8, 7), (1, 15, 7), (2, 22, 7), (3, 29, 1)],
    ),
    "languages": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        "doc_id, lang_pred, score",
        [
            (1, "en", 1),
            (1, "en", 1),
            (2, "en", 1),
            (None, "en", 1),
            (3, "und", 0),
            (None, "und", 0),
        ],
    ),
    "copies": (
        find_copies,
        "doc_id, keep_id, group_size, int(kept)",
        [
            (1, 1, 4, 1),
            (1, 1, 4, 0),
            (2, 1, 4, 0),
            (None, 1, 4, 0),
            (3, 3, 2, 1),
            (None, 3, 2, 0),
        ],
    ),
    "without copies": (
        drop_copies,
        "doc_id, text, kept",
        [(1, TEXT, "own"), (3, "", "own")],
    ),
    "quality": (
        lambda docs: score_quality(docs, fit_log_ratios(docs, docs, n_buckets=16)),
        "doc_id, n_words, score, kept",
        [(row[0], 6 if row[1] else 0, 0, False) for row in EDGE_CASE_ROWS],
    ),
    "secrets": (
        scan_secrets,
        "doc_id, size(findings)",
        [(row[0], 0) for row in EDGE_CASE_ROWS],
    ),
}


def run_cases_concurrently(spark, input_rows):
    """Run all cases concurrently, since query planning dominates the runtime on tiny tables."""
    docs = rows.table(spark, input_rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("own"))
    )

    def run_case(operator, select_exprs, _):
        return [
            tuple(row)
            for row in operator(docs).selectExpr(*select_exprs.split(", ")).collect()
        ]

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_case, *case) for name, case in CASES.items()}


@pytest.fixture(scope="module")
def of_odd_rows(spark):
    return run_cases_concurrently(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def of_no_rows(spark):
    return run_cases_concurrently(spark, [])


@pytest.mark.parametrize("name", CASES)
def test_edge_case_rows_produce_expected_output(of_odd_rows, name):
    assert Counter(of_odd_rows[name].result()) == Counter(CASES[name][2])


@pytest.mark.parametrize("name", CASES)
def test_empty_input_returns_no_rows(of_no_rows, name):
    assert of_no_rows[name].result() == []
