"""Run vectorized Python code over a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from diurnal.llm.documents import text_or_empty
from diurnal.llm.ragged import lengths_to_offsets, run_starts

# Kept small because the arrays derived from a text take tens of times as much memory as the text itself.
BATCH_BYTES = 4 * 2**20
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ROWS_PER_TASK = 1_000_000

Columns = Mapping[str, Any]


def limit_partitions(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce a DataFrame of up to about `n_rows` rows to one partition per core, or more if its size requires.

    The session's shuffle partition count is tuned for text data. A narrow table would get many tiny tasks and files.
    """
    return df.coalesce(
        max(df.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Call `mapInArrow`, first capping the session's Arrow batch size at `BATCH_BYTES` unless a limit is already set.

    With Spark's default, a batch of texts can reach tens of megabytes, and each task holds several off-heap copies.
    The setting is read at execution time, so it cannot be restored afterwards.
    """
    if df.sparkSession.conf.get(ARROW_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(ARROW_BYTES_SETTING, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries, so that each slice exceeds `limit` by less than the size of its last row."""
    starts = run_starts(lengths_to_offsets(row_sizes)[:-1] // limit)
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    row_bytes: Callable[[pa.RecordBatch], np.ndarray] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each batch to the columns of `schema`. If `row_bytes` is given, first split it to about `batch_bytes`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in (
                split_batch(batch, row_bytes(batch), batch_bytes)
                if row_bytes
                else [batch]
            ):
                yield pa.RecordBatch.from_pydict(func(sub_batch), arrow_schema)

    return map_partitions(df, process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    using: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each batch of whole texts to any number of rows. Batches have the `using` columns and a non-null `text`."""
    texts_df = docs.select(*using, text_or_empty().alias("text"))
    return map_batches(
        texts_df,
        func,
        schema,
        lambda batch: pc.binary_length(batch["text"]).to_numpy(),
        batch_bytes,
    )


def map_text_features(
    docs: DataFrame,
    extract_features: Callable[[pa.Array], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return one row per input row, with `doc_id` and the columns that `extract_features` computes from the text."""
    return map_texts(
        docs.select(col("doc_id").cast("bigint"), "text"),
        lambda batch: {"doc_id": batch["doc_id"], **extract_features(batch["text"])},
        f"doc_id bigint, {schema}",
        using=["doc_id"],
        batch_bytes=batch_bytes,
    )
