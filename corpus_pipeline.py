"""Prepare raw documents for training: toxicity filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full output of the
previous stage. Every stage except the last returns the columns of the `documents` table.
"""

from pyspark.sql import DataFrame, SparkSession

from diurnal.llm.byte_bpe import encode_and_decode
from diurnal.llm.documents import read_documents, read_labels
from diurnal.llm.exact_dedup import drop_copies
from diurnal.llm.jaccard.join import drop_near_duplicates
from diurnal.llm.mixing import mix_documents
from diurnal.llm.queries import SOURCE_MIX, multilingual_encoding, train_toxicity_model
from diurnal.llm.toxicity.classifier import drop_toxic
from diurnal.scratch import spill


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on `docs` and the labels in `sf_dir`. Nulls count as empty."""
    return drop_toxic(docs, train_toxicity_model(docs, read_labels(spark, sf_dir)))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace. Null and blank texts are duplicates of each other."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each group of near-duplicates. Rows with no id or no words are retained."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Documents with no words are dropped."""
    return mix_documents(docs, SOURCE_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token `ids` and a hash of the decoded text for each row, duplicates included. Null text has no tokens."""
    return encode_and_decode(docs, multilingual_encoding()).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs
