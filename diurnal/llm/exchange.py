"""Exchange clustering: assign symbols to classes to maximise the corpus likelihood under a class bigram model.

Each symbol is moved to the class that increases the likelihood most (Martin, Liermann and Ney, "Algorithms for bigram
and trigram word clustering", 1998). Tasks process their own symbols in parallel and cannot see each other's moves, so
only a subset of the symbols may move in each step (Uszkoreit and Brants, "Distributed Word Clustering for Large Scale
Class-Based Language Modeling", 2008). A step that does not improve the likelihood is discarded.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from diurnal.llm.batches import map_partitions
from diurnal.llm.ragged import run_starts
from diurnal.scratch import materialize

# Separator between texts. It is the only member of the class with the same id.
BOUNDARY_SYMBOL = 0

SYMBOLS_PER_BLOCK = 10_000
# Number of bigrams a task buffers before serializing them.
BIGRAMS_PER_BATCH = 500_000

# Keys encoded as `(2 * symbol + precedes) * n_symbols + neighbour`, and their counts.
Contexts = tuple[np.ndarray, np.ndarray]


def cluster_symbols(
    bigrams: DataFrame, n_symbols: int, n_classes: int, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the symbols, returning each symbol's class and the class bigram counts.

    `bigrams` has columns `first, second, n` and may contain the same bigram more than once. Classes are initialised
    round-robin. Only proposed moves and class counts are collected to the driver.
    """
    contexts = _build_context_blocks(bigrams, n_symbols)
    classes = np.append(
        BOUNDARY_SYMBOL, 1 + np.arange(n_symbols - 1) % (n_classes - 1)
    ).astype(np.int16)
    counts = _count_class_bigrams(contexts, classes, n_classes)
    permutation = np.random.default_rng(0).permutation(n_symbols)
    n_subsets = 2
    for step in range(steps):
        proposed = _propose_moves(
            contexts,
            classes,
            counts,
            may_move=permutation % n_subsets == step % n_subsets,
        )
        if np.array_equal(proposed, classes):
            continue
        proposed_counts = _count_class_bigrams(contexts, proposed, n_classes)
        if log_likelihood(proposed_counts) > log_likelihood(counts):
            classes, counts = proposed, proposed_counts
        else:
            n_subsets *= 2
    return classes, counts


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the part of the corpus log-likelihood that depends on the class assignment."""
    return _n_log_n(class_bigrams).sum() - 2 * _n_log_n(class_bigrams.sum(axis=1)).sum()


def exchange_gains(
    counts: np.ndarray,
    own_class: np.ndarray | int,
    n_next: np.ndarray,
    n_prev: np.ndarray,
    n_self: np.ndarray | float,
) -> np.ndarray:
    """Return the `log_likelihood` gain from adding a symbol to each class after removing it from `own_class`.

    `n_next` and `n_prev` count, by class, the other symbols that follow and precede it; `n_self` is how often it
    follows itself. Given one row per symbol, the result has one row per symbol, each computed as if only it moved.
    """
    shape, n_classes = n_next.shape, len(counts)
    own_class, n_self = np.reshape(own_class, -1), np.reshape(n_self, (-1, 1))
    n_next, n_prev = np.atleast_2d(n_next, n_prev)
    is_own = own_class[:, None] == np.arange(n_classes)
    symbol_totals = n_next.sum(axis=1, keepdims=True) + n_self
    class_totals = counts.sum(axis=1) - is_own * symbol_totals
    diagonal = counts.diagonal() - is_own * (n_next + n_prev + n_self)
    own_row = np.where(is_own, diagonal, counts[own_class] - n_next)
    own_column = np.where(is_own, diagonal, counts.T[own_class] - n_prev)

    def compute_row_gains(
        matrix: np.ndarray, added: np.ndarray, row: np.ndarray, column: np.ndarray
    ) -> np.ndarray:
        # Outside a symbol's own row and column the matrix is shared, so evaluate each distinct increment only once.
        symbols, neighbours = np.nonzero(added * ~is_own)
        increment_keys = (
            added[symbols, neighbours].astype(np.int64) * n_classes + neighbours
        )
        unique_keys, inverse = np.unique(increment_keys, return_inverse=True)
        gains = _n_log_n_delta(column, added[is_own][:, None])
        for target, deltas in enumerate(
            _n_log_n_delta(matrix[:, unique_keys % n_classes], unique_keys // n_classes)
        ):
            gains[:, target] += np.bincount(symbols, deltas[inverse], len(own_class))
        gains[is_own] = _n_log_n_delta(row, added).sum(axis=1)
        return gains

    row_gains = compute_row_gains(counts, n_next, own_row, own_column)
    column_gains = compute_row_gains(counts.T, n_prev, own_column, own_row)
    # Correct for the diagonal cell, which receives the row and column increments at the same time.
    joint = _n_log_n(diagonal + n_next + n_prev + n_self) + _n_log_n(diagonal)
    separate = _n_log_n(diagonal + n_next) + _n_log_n(diagonal + n_prev)
    return (
        row_gains
        + column_gains
        + joint
        - separate
        - 2 * _n_log_n_delta(class_totals, symbol_totals)
    ).reshape(shape)


def _n_log_n_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + added) - _n_log_n(counts)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _sum_by_key(parts: Iterable[Contexts]) -> Contexts:
    """Return the distinct keys in ascending order with their summed counts."""
    keys, counts = map(np.concatenate, zip(*parts, strict=True))
    order = keys.argsort()
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _serialize_contexts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    table = pa.table({"key": keys, "n": counts})
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        use_dictionary=False,
        column_encoding="DELTA_BINARY_PACKED",
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_contexts(blob: pa.BinaryScalar) -> Contexts:
    table = pq.ParquetFile(pa.BufferReader(blob.as_buffer())).read(use_threads=False)
    return table["key"].to_numpy(), table["n"].to_numpy()


def _build_context_blocks(bigrams: DataFrame, n_symbols: int) -> DataFrame:
    """Build one row per block of symbols, holding the neighbour counts of every symbol in the block.

    A symbol has at most `2 * n_symbols` entries regardless of its frequency. Most bigrams of rare words occur only
    once, so they are shuffled as serialized blobs, at a few bytes per bigram, rather than as individual rows.
    """
    n_blocks = math.ceil(n_symbols / SYMBOLS_PER_BLOCK)

    def serialize_by_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        first, second, n = (
            column.to_numpy().astype(np.int64)
            for column in pa.Table.from_batches(batches).columns
        )
        keys, n = _sum_by_key(
            [
                (2 * first * n_symbols + second, n),
                ((2 * second + 1) * n_symbols + first, n),
            ]
        )
        blocks = (keys // (2 * n_symbols) % n_blocks).astype(
            np.min_scalar_type(n_blocks)
        )
        order = blocks.argsort(kind="stable")
        starts = run_starts(blocks[order])
        blobs = [
            _serialize_contexts(keys[indices], n[indices])
            for indices in np.split(order, starts[1:])
        ]
        return pa.record_batch(
            {"block": blocks[order[starts]].astype(np.int32), "contexts": blobs}
        )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= BIGRAMS_PER_BATCH:
                yield serialize_by_block(buffer)
                buffer = []
        if buffer:
            yield serialize_by_block(buffer)

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["contexts"], strict=True)
        )
        for _, block_rows in groupby(rows, itemgetter(0)):
            parts, n_buffered = [], 0
            for _, blob in block_rows:
                parts.append(_deserialize_contexts(blob))
                n_buffered += len(parts[-1][0])
                if n_buffered > max(BIGRAMS_PER_BATCH, len(parts[0][0])):
                    parts, n_buffered = [_sum_by_key(parts)], 0
            yield pa.record_batch(
                {"contexts": [_serialize_contexts(*_sum_by_key(parts))]}
            )

    partials = map_partitions(
        bigrams.select("first", "second", "n"),
        pre_aggregate,
        "block int, contexts binary",
    )
    shuffled = (
        partials.repartition("block").coalesce(n_blocks).sortWithinPartitions("block")
    )
    return materialize(map_partitions(shuffled, merge_blocks, "contexts binary"))


def _aggregate_contexts_by_class(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray, n_classes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block's symbols with their `n_next`, `n_prev` and `n_self` counts, as used by `exchange_gains`."""
    for keys, n in (
        _deserialize_contexts(blob) for batch in batches for blob in batch["contexts"]
    ):
        symbol_sides = keys // len(classes)
        key_symbols = symbol_sides >> 1
        neighbours = keys - symbol_sides * len(classes)
        starts = run_starts(symbol_sides)
        symbols, rows = np.unique(key_symbols[starts], return_inverse=True)
        cells = np.repeat(
            (2 * rows + symbol_sides[starts] % 2) * (n_classes + 1),
            np.diff(starts, append=len(keys)),
        )
        cells += np.where(neighbours == key_symbols, n_classes, classes[neighbours])
        shape = len(symbols), 2, n_classes + 1
        counts = np.bincount(cells, n, math.prod(shape)).reshape(shape)
        yield symbols, counts[:, 0, :-1], counts[:, 1, :-1], counts[:, 0, -1]


def _count_class_bigrams(
    contexts: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_classes, n_classes))
        for symbols, n_next, _, n_self in _aggregate_contexts_by_class(
            batches, classes, n_classes
        ):
            own_class = classes[symbols]
            np.add.at(counts, own_class, n_next)
            np.add.at(counts, (own_class, own_class), n_self)
        yield pa.record_batch({"n": counts.ravel()})

    partition_counts = (
        map_partitions(contexts, count_partition, "n double").toArrow()["n"].to_numpy()
    )
    return partition_counts.reshape(-1, n_classes, n_classes).sum(axis=0)


def _propose_moves(
    contexts: DataFrame, classes: np.ndarray, counts: np.ndarray, may_move: np.ndarray
) -> np.ndarray:
    def find_best_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for symbols, *context_counts in _aggregate_contexts_by_class(
            batches, classes, len(counts)
        ):
            is_movable = may_move[symbols] & (symbols != BOUNDARY_SYMBOL)
            gains = exchange_gains(
                counts,
                classes[symbols[is_movable]],
                *(arr[is_movable] for arr in context_counts),
            )
            gains[:, BOUNDARY_SYMBOL] = -np.inf
            yield pa.record_batch(
                {
                    "symbol": symbols[is_movable],
                    "best": gains.argmax(axis=1).astype(np.int16),
                }
            )

    moves = map_partitions(
        contexts, find_best_classes, "symbol bigint, best smallint"
    ).toArrow()
    proposed = classes.copy()
    proposed[moves["symbol"].to_numpy()] = moves["best"].to_numpy()
    return proposed
