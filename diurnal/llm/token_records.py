"""Store a tokenized corpus as sharded files of checksummed records, with an offset index for random access.

    records/part-00000.tfrecord   one frame per document (see `framing`), in ascending doc_id order across the files
    index/                        Parquet: doc_id, shard, offset, n_bytes, n_tokens, tokens_before (within its shard)
    shards/                       Parquet: shard, n_records, n_tokens, first_token; written last

A record's payload is `PAYLOAD_HEADER` followed by the token ids. Tasks access the record files through PyArrow
filesystems, so the directory must be on a shared mount, HDFS, S3, GCS or Azure.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring, xxhash64

from diurnal.llm.batches import (
    BATCH_BYTES,
    Columns,
    map_batches,
    map_partitions,
    split_batch,
)
from diurnal.llm.chunks import pack_ids
from diurnal.llm.documents import text_or_empty
from diurnal.llm.framing import concatenate, to_fixed_width_binary, frame, decode_frames
from diurnal.llm.ragged import (
    flat_bytes,
    list_offsets,
    lengths_to_offsets,
    run_starts,
    to_binaries,
    to_lists,
)
from diurnal.llm.text_encoder import TextEncoder
from diurnal.lookup import Lookup
from diurnal.sources.files import HadoopFolder

PAYLOAD_HEADER = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("bytes_per_token", "u1")]
)
INDEX_SCHEMA = "doc_id bigint, shard int, offset bigint, n_bytes bigint, n_tokens bigint, tokens_before bigint"


def write_token_records(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each text with a local `tokenizer.json`, append `end_id`, and write to `path`, which must be empty.

    Every row becomes one record, regardless of length. A null or empty text yields only `end_id`. Null ids sort first,
    and rows with the same id are sorted by text. Empty input produces a dataset with no records. Other columns are
    ignored. One file is written per range partition, so the file count depends on Spark's shuffle settings.
    """
    spark = docs.sparkSession
    if HadoopFolder(spark, path).names():
        raise FileExistsError(f"{path} is not empty")
    if end_id < 0:
        raise ValueError("end_id must not be negative")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    # Partitioning on a text prefix spreads out skewed ids while keeping the sampled range bounds small.
    sorted_df = texts.repartitionByRange(
        "doc_id", substring("text", 1, 16)
    ).sortWithinPartitions("doc_id", "text")
    index = map_partitions(
        sorted_df,
        lambda batches: _write_shard(batches, path, tokenizer_json, end_id),
        INDEX_SCHEMA,
    )
    index.write.parquet(f"{path}/index")

    totals = count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens")
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards = (
        read_index(spark, path)
        .groupBy("shard")
        .agg(*totals)
        .withColumn("first_token", first_token)
    )
    shards.write.parquet(f"{path}/shards")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_records(
    spark: SparkSession,
    path: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return `doc_id, start, ids` for every record, where `start` is the number of tokens stored before it.

    Records are returned in storage order, or in a random order determined solely by `shuffle_seed`. Only the index is
    shuffled, not the records. A corrupt record fails the job with `CorruptRecordError`. `ids` is an array or, if
    `packed` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    shards = Lookup.of(
        spark.read.parquet(f"{path}/shards").select("shard", "first_token"),
        ["shard"],
        n=count("*"),
    )
    start = col("first_token") + col("tokens_before")
    entries = shards.attach(read_index(spark, path)).select(
        "shard", "offset", "n_bytes", start.alias("start")
    )
    sort_key = (
        col("start") if shuffle_seed is None else xxhash64(lit(shuffle_seed), "start")
    )
    return map_batches(
        entries.repartitionByRange(
            max(1, shards.stats["n"]), sort_key
        ).sortWithinPartitions(sort_key),
        lambda batch: {
            "start": batch["start"],
            **_parse_payloads(decode_frames(_read_frames(batch, path)), packed),
        },
        f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}",
        row_bytes=lambda batch: batch["n_bytes"].to_numpy(),
    )


def _shard_file(shard: int) -> str:
    return f"part-{shard:05d}.tfrecord"


def _write_shard(
    batches: Iterator[pa.RecordBatch], path: str, tokenizer_json: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Write one partition and yield its index. Each task attempt uses its own hidden temp file, renamed on success."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = TextEncoder(tokenizer_json)
    shard = TaskContext.get().partitionId()
    bytes_per_token = 2 if max(encoder.vocabulary_size - 1, end_id) < 2**16 else 4
    fs, records_dir = FileSystem.from_uri(f"{path}/records")
    fs.create_dir(records_dir)
    temp_path = f"{records_dir}/.{uuid.uuid4().hex}.draft"
    n_tokens = 0
    with fs.open_output_stream(temp_path) as stream:
        for batch in chain([first_batch], batches):
            for part in split_batch(
                batch, pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
            ):
                ids = _append_end_id(encoder.encode(part["text"]), end_id)
                data, byte_offsets = flat_bytes(
                    frame(_serialize_payloads(part["doc_id"], ids, bytes_per_token))
                )
                token_offsets = list_offsets(ids)
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"],
                        "shard": np.full(part.num_rows, shard, dtype=np.int32),
                        "offset": stream.tell() + byte_offsets[:-1],
                        "n_bytes": np.diff(byte_offsets),
                        "n_tokens": np.diff(token_offsets),
                        "tokens_before": n_tokens + token_offsets[:-1],
                    }
                )
                stream.write(data)
                n_tokens += token_offsets[-1]
    fs.move(temp_path, f"{records_dir}/{_shard_file(shard)}")


def _append_end_id(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = list_offsets(ids)
    return to_lists(
        np.insert(ids.flatten().to_numpy(), offsets[1:], end_id),
        offsets + np.arange(len(offsets)),
    )


def _serialize_payloads(
    doc_ids: pa.Array, ids: pa.ListArray, bytes_per_token: int
) -> pa.BinaryArray:
    headers = np.zeros(len(doc_ids), PAYLOAD_HEADER)
    headers["doc_id"], headers["id_is_null"] = doc_ids.fill_null(0), doc_ids.is_null()
    headers["bytes_per_token"] = bytes_per_token
    return concatenate(to_fixed_width_binary(headers), pack_ids(ids, bytes_per_token))


def _parse_payloads(payloads: pa.BinaryArray, packed: bool) -> Columns:
    headers = flat_bytes(pc.binary_slice(payloads, 0, PAYLOAD_HEADER.itemsize))[0].view(
        PAYLOAD_HEADER
    )
    data, offsets = flat_bytes(
        pc.binary_replace_slice(payloads, 0, PAYLOAD_HEADER.itemsize, b"")
    )
    bytes_per_token = int(headers["bytes_per_token"][0])
    ids = to_lists(
        data.view(f"<u{bytes_per_token}").astype(np.int32), offsets // bytes_per_token
    )
    return {
        "doc_id": pa.array(headers["doc_id"].copy(), mask=headers["id_is_null"].copy()),
        "ids": pack_ids(ids) if packed else ids,
    }


def _read_frames(entries: pa.RecordBatch, path: str) -> pa.BinaryArray:
    """Read the frames for the given index entries, opening each file once and coalescing adjacent reads."""
    read_order = pc.sort_indices(
        entries, [("shard", "ascending"), ("offset", "ascending")]
    ).to_numpy()
    shards, offsets, lengths = (
        entries[name].to_numpy()[read_order] for name in ("shard", "offset", "n_bytes")
    )
    buffer_offsets = lengths_to_offsets(lengths)
    data = np.zeros(buffer_offsets[-1], dtype=np.uint8)
    fs, records_dir = FileSystem.from_uri(f"{path}/records")
    for shard_start, shard_end in pairwise([*run_starts(shards), len(shards)]):
        with fs.open_input_file(
            f"{records_dir}/{_shard_file(shards[shard_start])}"
        ) as file:
            offset_deltas = (
                offsets[shard_start:shard_end] - buffer_offsets[shard_start:shard_end]
            )
            for start, end in pairwise(
                [*(shard_start + run_starts(offset_deltas)), shard_end]
            ):
                file.seek(offsets[start])
                file.readinto(data[buffer_offsets[start] : buffer_offsets[end]])
    return to_binaries(data, buffer_offsets).take(np.argsort(read_order))
