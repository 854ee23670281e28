"""Exact deduplication that sorts by text, so that duplicates are adjacent and can be compared in full.

Two texts are duplicates if they are identical after removing ASCII whitespace. Each duplicate group keeps the row with
the longest original text, breaking ties by smallest id.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    replace,
    sha2,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from diurnal.llm.batches import map_partitions
from diurnal.llm.documents import WHITESPACE, text_or_empty
from diurnal.lookup import Lookup
from diurnal.scratch import materialize

# Length of the text prefix in the range-partitioning key. Spark collects up to three million sampled keys in one place.
SORT_PREFIX_BYTES = 64
# A row's global sort position is its partition id followed by this many bits for its offset within the partition.
POSITION_BITS = 40

RUN_COLUMNS = "place bigint, run bigint, edge_content binary"


def normalised_bytes(text: Column) -> Column:
    """Return the text as UTF-8 bytes with all ASCII whitespace removed."""
    for character in WHITESPACE:
        text = replace(text, lit(character))
    return text.cast("binary")


def find_copies(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, its duplicate group's `keep_id` and `group_size`, `kept`, and `text_sha256`.

    `text_sha256` is the hash of the normalised text. Null, empty and blank texts are duplicates of each other, and long
    texts are compared in full. Null ids rank last in ties. Rows with the same id and text are all counted, and only one
    is kept. Empty input gives an empty result, and other columns are ignored.
    """
    rows = _group_duplicates(docs, payload=lit(True))
    keep_id = F.max(when(col("kept"), col("doc_id")))
    groups = rows.groupBy("run").agg(
        keep_id.alias("keep_id"), count("*").alias("group_size")
    )
    return (
        Lookup.of(groups.where("group_size > 1"), ["run"], demand="group_size")
        .attach(rows, "left")
        .select(
            "doc_id",
            when(col("kept"), col("doc_id")).otherwise(col("keep_id")).alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            "kept",
            "text_sha256",
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """Drop exact duplicates, returning the rows that `find_copies` marks as kept with all columns unchanged."""
    return (
        _group_duplicates(docs, payload=struct("*")).where("kept").select("payload.*")
    )


def _group_duplicates(docs: DataFrame, payload: Column) -> DataFrame:
    """Return `doc_id, payload, text_sha256`, the duplicate group id `run`, and `kept` for each group's first row."""
    sorted_docs = _sort_by_content(docs, payload)
    schema = StructType(
        [*sorted_docs.drop("content").schema, *StructType.fromDDL(RUN_COLUMNS)]
    )
    rows = materialize(map_partitions(sorted_docs, _mark_duplicate_runs, schema))

    # A large group can span several partitions. Merge its runs by matching the first and last text of each partition.
    boundaries = (
        rows.where("edge_content IS NOT NULL")
        .groupBy("edge_content")
        .agg(collect_set("run").alias("runs"))
    )
    run_mapping = boundaries.select(
        explode("runs").alias("run"), array_min("runs").alias("first_run")
    )
    run_id = coalesce("first_run", "run")
    return (
        Lookup.of(run_mapping.where("run != first_run"), ["run"])
        .attach(rows, "left")
        .select(
            "doc_id",
            "payload",
            "text_sha256",
            run_id.alias("run"),
            (col("place") == run_id).alias("kept"),
        )
    )


def _sort_by_content(docs: DataFrame, payload: Column) -> DataFrame:
    """Range-partition and sort the rows so that duplicates are adjacent, with the row to keep first.

    Texts with the same sort prefix are ordered by digest, and duplicates by length and id. This avoids skew, because a
    partition boundary can fall inside a common prefix or a large duplicate group. The normalised content is recomputed
    after the shuffle so that each text is shuffled only once.
    """
    content = normalised_bytes(text_or_empty())
    length = F.length(text_or_empty())
    shuffled = docs.repartitionByRange(
        *_prefix_sort_keys(content).values(), length.desc(), asc_nulls_last("doc_id")
    )
    keyed = shuffled.select(
        "doc_id",
        payload.alias("payload"),
        content.alias("content"),
        length.alias("length"),
    )
    keyed = keyed.withColumns(_prefix_sort_keys(col("content")))
    sort_keys = (
        "opening",
        "text_sha256",
        "content",
        desc("length"),
        asc_nulls_last("doc_id"),
    )
    return keyed.sortWithinPartitions(*sort_keys).drop("opening", "length")


def _prefix_sort_keys(content: Column) -> dict[str, Column]:
    return {
        "opening": substring(content, 1, SORT_PREFIX_BYTES),
        "text_sha256": sha2(content, 256),
    }


def _mark_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label runs of consecutive equal texts in a sorted partition. A run's id is the position of its first row."""
    first_position = next_position = run_id = (
        TaskContext.get().partitionId() << POSITION_BITS
    )
    prev_content = None
    for batch, next_batch in pairwise(chain(batches, [None])):
        content = batch["content"]
        positions = next_position + np.arange(batch.num_rows)
        differs = np.append(
            content[0].as_py() != prev_content, pc.not_equal(content[1:], content[:-1])
        ).astype(bool)
        runs = np.maximum.accumulate(np.where(differs, positions, run_id))
        prev_content = content[-1].as_py()
        run_id = runs[-1]
        next_position = positions[-1] + 1
        is_boundary = (positions == first_position) | (
            (positions == positions[-1]) & (next_batch is None)
        )
        run_columns = {
            "place": pa.array(positions),
            "run": pa.array(runs),
            "edge_content": pc.if_else(is_boundary, content, None),
        }
        passthrough_columns = {
            name: batch[name] for name in batch.schema.names if name != "content"
        }
        yield pa.record_batch(passthrough_columns | run_columns)
