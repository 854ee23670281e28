"""Per-month matrix operations on profiles.

Spark has no matrix product, so these functions pass Arrow batches to NumPy within the existing partitions. Input
rows are never shuffled by month; only the partial sums are, and each task emits at most twelve matrices.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, theta_sketch_agg, theta_sketch_estimate

from diurnal.functions.exact import FIXED_POINT_SCALE

MonthFunction = Callable[[int, np.ndarray], np.ndarray]


def approx_count_distinct_vectors() -> Column:
    """Aggregate function: count distinct vectors with a fixed-size sketch. Exact up to 32, approximate beyond."""
    return theta_sketch_estimate(theta_sketch_agg("vector", 5))


def sum_by_month(points: DataFrame, summarize: MonthFunction) -> dict[int, np.ndarray]:
    """Sum the matrices `summarize(month, values)` over all batches by month. `values` has one profile per row."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for month, _, values in _split_by_month(batch):
                sums[month] = sums.get(month, 0) + summarize(month, values)
        for month, matrix in sums.items():
            rows, columns = np.indices(matrix.shape).reshape(2, -1)
            yield pa.record_batch(
                {
                    "month": np.full_like(rows, month),
                    "i": rows,
                    "j": columns,
                    "part": matrix.ravel(),
                }
            )

    partial_sums = points.select("month", "vector").mapInArrow(
        sum_partition, "month bigint, i bigint, j bigint, part double"
    )
    totals_pdf = (
        partial_sums.groupBy("month", "i", "j")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .to_pandas()
    )
    return {
        int(month): matrix.pivot(index="i", columns="j", values="total").to_numpy()
        for month, matrix in totals_pdf.groupby("month")
    }


def with_array_by_month(
    points: DataFrame, output_col: str, compute: MonthFunction
) -> DataFrame:
    """Add an `array<double>` column with each row's result from `compute(month, values)`. Null features become NaN."""

    def append_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for month, mask, values in _split_by_month(batch):
                result = compute(month, values)
                offsets = np.arange(0, result.size + 1, result.shape[1], dtype=np.int32)
                yield batch.filter(mask).append_column(
                    output_col, pa.ListArray.from_arrays(offsets, result.ravel())
                )

    return points.mapInArrow(
        append_results,
        points.withColumn(output_col, lit(None).cast("array<double>")).schema,
    )


def gram_matrix(values: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of `values` with a column of ones appended, which yields the column sums and row count."""
    augmented = np.column_stack([values, np.ones(len(values))])
    return augmented.T @ augmented


def _split_by_month(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    months = batch["month"].to_numpy()
    units = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    for month in np.unique(months):
        mask = months == month
        yield int(month), mask, units.reshape(len(months), -1)[mask] / FIXED_POINT_SCALE
