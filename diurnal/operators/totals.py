"""Sums and counts of the measures, and the means derived from them.

*Totals* are `n_observations` plus the sum and count of each measure's non-missing values.
Unlike means, totals are additive, so one scan supports every rollup and incremental update.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from diurnal.functions.exact import floored_mean, or_zero
from diurnal.weather import MEASURES

EmptyMeanPolicy = Literal["zero", "null"]

TOTAL_COLUMNS = (
    "n_observations",
    *(name for measure in MEASURES for name in (measure.total, measure.count)),
)
TOTALS_SCHEMA = "n_observations bigint, " + ", ".join(
    f"{m.total} decimal(28,4), {m.count} bigint" for m in MEASURES
)


def build_total_aggregates() -> list[Column]:
    """Build the aggregate expressions that compute totals from observations."""
    exprs = ["count(*) AS n_observations"]
    for measure in MEASURES:
        exprs.append(
            f"coalesce(sum(cast({measure.name} AS decimal(18,4))), 0) AS {measure.total}"
        )
        exprs.append(f"count({measure.name}) AS {measure.count}")
    return [F.expr(expr) for expr in exprs]


def build_merge_aggregates() -> list[Column]:
    """Build the aggregate expressions that roll totals up to a coarser grain."""
    return [F.expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS]


def compute_measure_totals(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute totals per key. Map-side partial aggregation keeps high-volume stations from skewing the shuffle."""
    return observations.groupBy(*keys).agg(*build_total_aggregates())


def merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the totals that share a key."""
    return totals.groupBy(*keys).agg(*build_merge_aggregates())


def with_means(totals: DataFrame, empty: EmptyMeanPolicy = "null") -> DataFrame:
    """Add the three floored means. `empty` sets whether a measure with no values yields zero or null."""
    if empty not in ("zero", "null"):
        raise ValueError(f"empty must be 'zero' or 'null', not {empty!r}")
    means = {
        measure.mean: floored_mean(col(measure.total), col(measure.count))
        for measure in MEASURES
    }
    if empty == "zero":
        means = {name: or_zero(mean) for name, mean in means.items()}
    return totals.withColumns(means)
