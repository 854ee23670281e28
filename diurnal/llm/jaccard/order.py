"""Order all shingles in a corpus by ascending document frequency, and split each set into segments by that order.

A *token* is a shingle's sort key: an integer whose high bits encode its document frequency and whose low 56 bits are
its hash. A shingle that occurs in only one document cannot add to any overlap, so it is counted but not stored.

Shingles are counted, and sets reassembled, in *slices*: hash partitions of the corpus small enough for one task.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, min_by

from diurnal.llm.batches import Columns, limit_partitions, map_texts
from diurnal.llm.jaccard.shingles import splitmix64_finalize, shingle_sets
from diurnal.llm.ragged import (
    lengths_to_offsets,
    expand_ranges,
    row_numbers,
    row_sums,
    run_starts,
    to_lists,
)
from diurnal.llm.words import positions_in
from diurnal.lookup import Lookup
from diurnal.scratch import materialize, materialize_with_metrics, spill

HASH_BITS = 56
LEVELS_PER_DOUBLING = 4
MAX_LEVEL = 127
# A new fragment starts each time the document frequency doubles.
N_FRAGMENTS = (MAX_LEVEL + 1) // LEVELS_PER_DOUBLING
SIGNATURE_WORDS = 16

# Sample one in this many occurrences to find the hot keys: shingles too common to count in one task, of which there are
# at most MAX_COMMON_SHINGLES. Sampling only affects performance, as any ordering gives the same matches.
SAMPLE_EVERY = 512
MIN_COMMON_SAMPLES = 8
MAX_COMMON_SHINGLES = 1_000_000

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

POSTING_SCHEMA = (
    "slice int, doc_ids array<bigint>, counts array<int>, values array<bigint>"
)
SET_SCHEMA = (
    "doc_id bigint, size bigint, n_shared bigint, commonness double, prefix array<bigint>, signature array<bigint>, "
    "segments array<array<bigint>>"
)


@dataclass(frozen=True)
class SimilarityOptions:
    """Similarity join options. Sets of `width`-word shingles match if their Jaccard similarity is at least `percent`.

    `shingles_per_slice` is the number of shingles a task holds in memory while counting, at about 60 bytes each.
    """

    width: int = 5
    percent: int = 75
    shingles_per_slice: int = 3_000_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")


@dataclass(frozen=True)
class ShingleIndex:
    """A corpus indexed for the similarity join.

    `members` has `doc_id, n_shingles, set_id` for each input row, where `set_id` is the smallest id with the same set.
    `sets` has one row per distinct set that shares enough shingles with the corpus to have a possible match:

    | Column | Meaning |
    | --- | --- |
    | `doc_id`, `size` | the `set_id` and number of shingles |
    | `n_shared`, `commonness` | the number of shingles also in other documents, and the mean frequency level |
    | `prefix` | the leading tokens; the prefixes of matching sets share at least one token |
    | `signature` | 1024 bits, each the parity of the tokens that hash to it |
    | `segments` | the tokens in each fragment of the ordering |
    """

    members: DataFrame
    sets: DataFrame
    percent: int
    n_documents: int


def index_shingles(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> ShingleIndex:
    """Build the index in two passes, one to collect statistics and one to count shingles. No text is shuffled."""
    catalog, totals = materialize_with_metrics(
        _build_catalog(docs, similarity.width),
        n_documents=count("*"),
        n_shingles=F.sum("n_shingles"),
        n_sampled=F.sum(F.size("sample")),
    )
    valid_docs = catalog.where("doc_id IS NOT NULL AND n_shingles > 0")
    # When different texts share an id, no single digest describes their combined set, so use the id instead.
    digest = expr(
        "if(min(digest) = max(digest), min(digest), binary(string(doc_id))) AS digest"
    )
    doc_digests = valid_docs.groupBy("doc_id").agg(
        F.sum("n_shingles").alias("n_postings"), digest
    )
    doc_digests = materialize(limit_partitions(doc_digests, totals["n_documents"]))
    unique_sets = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        min_by("n_postings", "doc_id").alias("n_postings"),
        count("*").alias("n"),
    )
    unique_sets = limit_partitions(unique_sets, totals["n_documents"])

    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_slices = n_partitions * math.ceil(
        (totals["n_shingles"] or 1) / similarity.shingles_per_slice / n_partitions
    )

    def group_by_slice(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_partitions, "slice").groupBy("slice")

    common = _estimate_common_shingles(valid_docs, totals["n_sampled"] or 0)
    by_shingle = group_by_slice(
        _build_postings(docs, similarity.width, n_slices, common)
    )
    by_document = group_by_slice(
        by_shingle.applyInArrow(
            lambda rows: _find_shared_tokens(rows, n_slices, common), POSTING_SCHEMA
        )
    )
    set_sizes = unique_sets.select(
        _slice_for_doc_id(col("doc_id"), n_slices).cast("int").alias("slice"),
        "doc_id",
        "n_postings",
    )
    sets = by_document.cogroup(group_by_slice(set_sizes)).applyInArrow(
        lambda tokens, sizes: _assemble_sets(tokens, sizes, similarity.percent),
        SET_SCHEMA,
    )

    duplicate_sets = Lookup.of(
        unique_sets.where("n > 1").selectExpr("digest", "doc_id AS set_id", "n"),
        ["digest"],
        demand="n",
    )
    set_ids = duplicate_sets.attach(doc_digests).select("doc_id", "set_id")
    members = catalog.select("doc_id", "n_shingles").join(set_ids, "doc_id", "left")
    members = members.withColumn("set_id", coalesce("set_id", "doc_id"))
    return ShingleIndex(
        members,
        _persist_and_release_shuffles(sets),
        similarity.percent,
        totals["n_documents"],
    )


def _persist_and_release_shuffles(sets: DataFrame) -> DataFrame:
    """Persist the sets and have Spark delete the large upstream shuffle files without waiting for garbage collection."""
    conf = sets.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return spill(sets)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _build_catalog(docs: DataFrame, width: int) -> DataFrame:
    """Compute the size, 128-bit digest and a sample of each row's shingle set."""

    def summarise_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = shingle_sets(batch["text"], width)
        salts = splitmix64_finalize(batch["doc_id"].fill_null(0).to_numpy()).repeat(
            np.diff(offsets)
        )
        sampled = np.flatnonzero((shingles ^ salts) % SAMPLE_EVERY == 0)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ],
            "sample": to_lists(
                shingles[sampled].view(np.int64), np.searchsorted(sampled, offsets)
            ),
        }

    schema = "doc_id bigint, n_shingles bigint, digest binary, sample array<bigint>"
    return map_texts(
        docs.select(col("doc_id").cast("bigint"), "text"),
        summarise_batch,
        schema,
        using=["doc_id"],
    )


def _estimate_common_shingles(catalog: DataFrame, n_sampled: int) -> pa.RecordBatch:
    """Return the common shingles as `shingle, n_docs`, with document frequencies estimated from the sample."""
    sample_counts = (
        catalog.select(explode("sample").alias("shingle")).groupBy("shingle").count()
    )
    common = sample_counts.where(
        col("count") >= max(MIN_COMMON_SAMPLES, n_sampled / MAX_COMMON_SHINGLES)
    ).toArrow()
    estimates = common["count"].to_numpy() * SAMPLE_EVERY
    return pa.record_batch(
        {"shingle": common["shingle"].combine_chunks(), "n_docs": estimates}
    )


def _slice_for_doc_id(
    doc_ids: np.ndarray | Column, n_slices: int
) -> np.ndarray | Column:
    """Hash ids to slices with one step of the Lehmer generator, which gives the same result in Spark and NumPy."""
    prime = 2**31 - 1
    return (doc_ids % prime + prime) * 48271 % prime % n_slices


def _pack_postings(
    slices: np.ndarray, doc_ids: np.ndarray, values: np.ndarray
) -> Columns:
    """Pack postings into one `POSTING_SCHEMA` row per slice to minimise the shuffle's row count and overhead."""
    order = np.argsort(
        slices.astype(np.min_scalar_type(slices.max(initial=0))), kind="stable"
    )
    slices, doc_ids = slices[order], doc_ids[order]
    slice_starts = run_starts(slices)
    doc_starts = run_starts(slices, doc_ids)
    doc_offsets = np.append(np.searchsorted(doc_starts, slice_starts), len(doc_starts))
    return {
        "slice": slices[slice_starts].astype(np.int32),
        "doc_ids": to_lists(doc_ids[doc_starts], doc_offsets),
        "counts": to_lists(
            np.diff(doc_starts, append=len(order)).astype(np.int32), doc_offsets
        ),
        "values": to_lists(values[order], np.append(slice_starts, len(order))),
    }


def _unpack_postings(postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    doc_ids, counts, values = (
        pc.list_flatten(postings[name]).to_numpy()
        for name in ("doc_ids", "counts", "values")
    )
    return doc_ids.repeat(counts), values


def _build_postings(
    docs: DataFrame, width: int, n_slices: int, common: pa.RecordBatch
) -> DataFrame:
    """Build postings sliced by shingle. Common shingles need no counting, so they go by document id to avoid skew."""

    def partition_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = shingle_sets(batch["text"], width)
        shingles = shingles.view(np.int64)
        doc_ids = batch["doc_id"].to_numpy().repeat(np.diff(offsets))
        slices = shingles % n_slices
        is_common = positions_in(pa.array(shingles), common["shingle"]) >= 0
        slices[is_common] = _slice_for_doc_id(doc_ids[is_common], n_slices)
        return _pack_postings(slices, doc_ids, shingles)

    valid_docs = docs.select(col("doc_id").cast("bigint"), "text").where(
        "doc_id IS NOT NULL"
    )
    return map_texts(valid_docs, partition_shingles, POSTING_SCHEMA, using=["doc_id"])


def _find_shared_tokens(
    postings: pa.Table, n_slices: int, common: pa.RecordBatch
) -> pa.Table:
    """Count a slice's shingles and return those found in multiple documents as tokens, sliced by document id."""
    doc_ids, shingles = _unpack_postings(postings)
    common_idx = positions_in(pa.array(shingles), common["shingle"])
    n_docs = _occurrence_counts(shingles)
    n_docs[common_idx >= 0] = common["n_docs"].to_numpy()[common_idx[common_idx >= 0]]
    shared = np.flatnonzero(n_docs > 1)
    levels = np.minimum(
        LEVELS_PER_DOUBLING * np.log2(n_docs[shared]), MAX_LEVEL
    ).astype(np.int64)
    tokens = levels << HASH_BITS | shingles[shared] & (1 << HASH_BITS) - 1
    return pa.table(
        _pack_postings(
            _slice_for_doc_id(doc_ids[shared], n_slices), doc_ids[shared], tokens
        )
    )


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in `values`."""
    order = np.argsort(values)
    counts = np.diff(run_starts(values[order]), append=len(values))
    result = np.empty(len(values), dtype=np.int64)
    result[order] = counts.repeat(counts)
    return result


def _assemble_sets(postings: pa.Table, set_sizes: pa.Table, percent: int) -> pa.Table:
    """Assemble a slice's distinct sets with their tokens sorted.

    Sets that share less than `percent` of their shingles cannot match and are dropped.
    """
    doc_ids, tokens = _unpack_postings(postings)
    rows = positions_in(pa.array(doc_ids), set_sizes["doc_id"])
    n_tokens = np.bincount(rows + 1, minlength=set_sizes.num_rows + 1)[1:]
    n_postings = set_sizes["n_postings"].to_numpy()
    is_candidate = 100 * n_tokens >= percent * n_postings

    candidate_idx = np.flatnonzero(np.append(is_candidate, False)[rows])
    sorted_idx = candidate_idx[np.lexsort((tokens[candidate_idx], rows[candidate_idx]))]
    distinct_idx = sorted_idx[run_starts(tokens[sorted_idx], rows[sorted_idx])]
    offsets = np.append(run_starts(rows[distinct_idx]), len(distinct_idx))
    set_columns = _build_set_columns(
        tokens[distinct_idx], offsets, (n_postings - n_tokens)[is_candidate], percent
    )
    return pa.table({"doc_id": set_sizes["doc_id"].filter(is_candidate), **set_columns})


def _build_set_columns(
    tokens: np.ndarray, offsets: np.ndarray, n_unshared: np.ndarray, percent: int
) -> Columns:
    rows = row_numbers(offsets)
    n_shared = np.diff(offsets)
    levels = tokens >> HASH_BITS
    size = n_unshared + n_shared

    # Prefix filter: a match shares at least k = ceil(size * percent / 100) tokens, so one must precede the last k - 1.
    prefix_lengths = np.maximum(n_shared - (percent * size + 99) // 100 + 1, 0)
    signatures = np.zeros((len(size), SIGNATURE_WORDS), dtype=np.int64)
    np.bitwise_xor.at(
        signatures, (rows, (tokens >> 6) % SIGNATURE_WORDS), 1 << (tokens & 63)
    )
    segment_lengths = np.bincount(
        rows * N_FRAGMENTS + levels // LEVELS_PER_DOUBLING,
        minlength=len(size) * N_FRAGMENTS,
    )
    row_starts = np.arange(len(size) + 1)
    return {
        "size": size,
        "n_shared": n_shared,
        "commonness": row_sums(levels, offsets) / size,
        "prefix": to_lists(
            tokens[expand_ranges(offsets[:-1], prefix_lengths)],
            lengths_to_offsets(prefix_lengths),
        ),
        "signature": to_lists(signatures.ravel(), row_starts * SIGNATURE_WORDS),
        "segments": to_lists(
            to_lists(tokens, lengths_to_offsets(segment_lengths)),
            row_starts * N_FRAGMENTS,
        ),
    }
