"""Test each corpus analysis against reference SQL, a reference implementation or held-out labels."""

import base64
import re
import zlib
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from pathlib import Path
from statistics import mean

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from diurnal.llm import queries, queries_sql
from diurnal.llm.chunks import SPLIT_PATTERN
from diurnal.llm.documents import read_labels
from tests.comparison import assert_same_table
from tests.llm.corpora import split_words

ANALYSES = [
    queries.class_model_scores,
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.source_mix,
    queries.token_record_checksums,
    queries.quality_verdicts,
    queries.exact_copies,
    queries.byte_bpe_round_trip,
    queries.language_mixtures,
    queries.secret_spans,
]
REFERENCE_SQL = {
    queries.class_model_scores: queries_sql.UNIGRAM_SCORES,
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.quality_verdicts: queries_sql.TEXT_MEASURES,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.fixture(scope="module")
def tables(spark, corpus_dir):
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            query: pool.submit(lambda q: q(spark, corpus_dir).toArrow(), query)
            for query in ANALYSES
        }


@pytest.fixture
def result_of(tables, corpus):
    """Return a function that gets a query's rows, sorted by `doc_id` and merged with their documents and labels."""

    def get_results(query):
        results = tables[query].result().sort_by("doc_id").to_pylist()
        assert [row["doc_id"] for row in results] == list(corpus)
        return [corpus[row["doc_id"]] | row for row in results]

    return get_results


def hash_bucket(doc_id, n_buckets):
    return zlib.crc32(str(doc_id).encode()) % n_buckets


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_result_matches_reference_sql(tables, corpus, query):
    documents = [
        row | {"held_out": hash_bucket(doc_id, 7) == 2}
        for doc_id, row in corpus.items()
    ]
    with duckdb.connect() as connection:
        connection.register("documents", pa.Table.from_pylist(documents))
        expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    assert_same_table(
        tables[query].result().select(range(expected.num_columns)), expected
    )


def test_class_model_outperforms_unigram_baseline_on_held_out_texts(result_of):
    held_out_rows = [
        row for row in result_of(queries.class_model_scores) if row["held_out"]
    ]
    assert all(row["score"] < 0 for row in held_out_rows)
    assert mean(row["score"] > row["base_score"] for row in held_out_rows) > 0.9


def test_bpe_token_ids_match_tiktoken_and_round_trip(result_of):
    lines = (
        Path(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for row in result_of(queries.byte_bpe_round_trip):
        text = row["text"] or ""
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        expected = len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == expected


def test_token_records_match_full_text_tokenization_in_document_order(result_of):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    offset = 0
    tokenizer.encode_special_tokens = True
    for row in result_of(queries.token_record_checksums):
        ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (
            offset,
            len(ids),
            zlib.crc32(ids),
        )
        offset += len(ids)


def test_each_source_is_within_half_a_document_of_its_target(result_of):
    rows_by_source = defaultdict(list)
    for row in result_of(queries.source_mix):
        assert row["size"] == len(split_words(row["text"])) and row["taken"] in [
            n * row["size"] for n in range(4)
        ]
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    weights = {
        source: (5, 2, 1)[i % 3]
        for i, source in enumerate([*sorted(set(rows_by_source) - {None}), None])
    }
    targets, remaining = {}, sum(sizes.values())
    while capped := [
        source
        for source in weights
        if remaining * weights[source] / sum(weights.values()) > 3 * sizes[source]
    ]:
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(targets.values())
    targets |= {
        source: remaining * weight / sum(weights.values())
        for source, weight in weights.items()
    }

    for source, source_rows in rows_by_source.items():
        expected = sizes[source], pytest.approx(targets[source])
        assert all(
            (row["source_size"], row["target"]) == expected for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max(row["size"] for row in source_rows) / 2
        )


def test_toxicity_scores_all_texts_with_low_held_out_false_positive_rate(result_of):
    results = result_of(queries.toxicity_scores)
    assert all(
        row["held_out"] == (hash_bucket(row["doc_id"], 5) == 0) for row in results
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in results
    )
    assert (
        mean(
            row["predicted"] for row in results if row["held_out"] and row["toxic"] == 0
        )
        <= 0.03
    )


def test_toxicity_held_out_recall_with_1k_documents(result_of):
    results = result_of(queries.toxicity_scores)
    assert (
        mean(
            row["predicted"] for row in results if row["held_out"] and row["toxic"] == 1
        )
        >= 0.8
    )


def test_toxicity_held_out_recall_and_false_positive_rate_with_10k_documents(
    spark, data_root, record_property
):
    data_dir = str(data_root / "sf0.1")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_labels(spark, data_dir), "doc_id")
    )
    flag_rate_by_label = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    record_property("flagged", flag_rate_by_label)
    assert flag_rate_by_label[1] >= 0.8 and flag_rate_by_label[0] <= 0.03


def test_identifies_language_of_held_out_texts(result_of):
    results = result_of(queries.language_mixtures)
    assert all(
        row["held_out"] == (hash_bucket(row["doc_id"], 3) == 1)
        and 0 <= row["score"] <= 1
        for row in results
    )
    assert all(
        (row["lang_pred"] != "und") == any(map(str.isalpha, row["text"] or ""))
        for row in results
    )
    assert (
        mean(
            row["lang_pred"] == row["lang"]
            for row in results
            if row["held_out"] and row["lang"]
        )
        > 0.97
    )


def test_quality_filter_keeps_high_quality_and_drops_low_quality_texts(result_of):
    results = result_of(queries.quality_verdicts)
    assert not any(row["kept"] for row in results if row["base_failed"])
    base_passed_rows = [row for row in results if not row["base_failed"]]
    assert mean(row["kept"] for row in base_passed_rows if row["quality"] == 1) > 0.98
    assert mean(row["kept"] for row in base_passed_rows if row["quality"] == 0) < 0.1
    assert (
        mean(
            row["kept"]
            for row in base_passed_rows
            if row["quality"] is None and row["n_symbols"] == 0
        )
        > 0.95
    )


def test_plaintext_secrets_match_reference_regexes(result_of):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    results = result_of(queries.secret_spans)
    for row in results:
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, row["text"] or "")
            if len(match[group]) >= min_length
        ]
        formatted_spans = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert (
            row["base_sha256"] == sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in rules] == [
            sum(span[0] == kind for span in spans) for kind in rules
        ]
        assert set(formatted_spans) <= set(row["spans"].split(","))
    assert all(any(row[f"n_{kind}"] for row in results) for kind in rules)
