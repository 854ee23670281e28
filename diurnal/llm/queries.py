"""Queries that run the corpus operators on a data directory with their production settings.

Each query takes `(spark, data_dir)`, reads all of `documents.parquet`, and returns one row per document. Large outputs
are returned as digests, so that runs are cheap to compare.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from diurnal.llm.byte_bpe import BytePairEncoding, encode_and_decode
from diurnal.llm.class_model import fit_class_model, score_texts
from diurnal.llm.documents import in_fold, read_documents, read_labels
from diurnal.llm.exact_dedup import find_copies
from diurnal.llm.jaccard.join import near_duplicate_groups
from diurnal.llm.languages import fit_language_model, identify_languages
from diurnal.llm.mixing import MixOptions, plan_mix
from diurnal.llm.quality import fit_log_ratios, score_quality
from diurnal.llm.secret_scan import DETECTORS, scan_secrets
from diurnal.llm.token_records import read_token_records, write_token_records
from diurnal.llm.toxicity.classifier import (
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from diurnal.lookup import Lookup
from diurnal.scratch import new_scratch_path

SOURCE_MIX = MixOptions(weights=(5, 2, 1), total_share=1.0, max_copies=3)
END_OF_DOCUMENT = 0
N_PACKED_TOKENS = "octet_length(ids) div 4 AS n_tokens"

# The held-out fold for each model, as (fold index, number of folds).
LANGUAGE_MODEL_TEST_FOLD = (2, 7)
TOXICITY_TEST_FOLD = (0, 5)
LANGUAGE_TEST_FOLD = (1, 3)


def tokenizer_file(name: str) -> str:
    """Return the path of `name` in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding both the texts and the labels of the test fold."""
    is_training = ~in_fold(*TOXICITY_TEST_FOLD)
    return fit_toxicity_model(docs.where(is_training), labels.where(is_training))


def multilingual_encoding() -> BytePairEncoding:
    return BytePairEncoding.from_file(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a class-based bigram model trained on 6/7 of the corpus, and with a unigram baseline."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_MODEL_TEST_FOLD)
    model = fit_class_model(docs.where(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return encode_and_decode(
        read_documents(spark, data_dir), multilingual_encoding(), packed=True
    ).selectExpr(
        "doc_id",
        N_PACKED_TOKENS,
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = plan_mix(read_documents(spark, data_dir), SOURCE_MIX)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "expected_copies",
        "copies",
    )


def token_record_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token records, read it back, and return each document's offset, length and checksum."""
    path = new_scratch_path(spark, "token-records")
    write_token_records(
        read_documents(spark, data_dir),
        path,
        tokenizer_file("byte_bpe_50k.json"),
        END_OF_DOCUMENT,
    )
    records = read_token_records(spark, path, packed=True)
    return records.selectExpr(
        "doc_id", "start", N_PACKED_TOKENS, "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text for toxicity with a weakly supervised model trained on 4/5 of the corpus."""
    docs = read_documents(spark, data_dir)
    scores = score_toxicity(
        docs, train_toxicity_model(docs, read_labels(spark, data_dir))
    )
    return scores.select(
        "doc_id", in_fold(*TOXICITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each text's languages and their proportions with a model trained on 2/3 of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_TEST_FOLD)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    return find_copies(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and flag each document for quality, using those labelled `quality = 1` as the trusted corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    trusted_ids = Lookup.of(
        read_labels(spark, data_dir).where("quality = 1").select("doc_id"), ["doc_id"]
    )
    return score_quality(
        docs, fit_log_ratios(trusted=trusted_ids.attach(docs, "left_semi"), raw=docs)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components by Jaccard similarity of at least 0.75 on five-word shingles."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of the plaintext secrets, and the `spans` of all secrets, including encoded ones."""

    def format_spans(findings: Column | str) -> Column:
        return array_join(
            transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end)), ","
        )

    def count_plaintext(kind: str) -> Column:
        return (
            size(F.filter(plaintext_findings, lambda f: f.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    plaintext_findings = F.filter("findings", lambda f: size(f.encodings) == 0)
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_plaintext, DETECTORS),
        sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )
