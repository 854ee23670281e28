"""Helpers for building small test inputs and collecting results."""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from diurnal.sources.centroids import CENTROID_SCHEMA
from diurnal.sources.lines import NUMBERED_LINE_SCHEMA, parse_valid_observations
from diurnal.sources.stage_tables import PROFILES


def to_decimals(*values: object) -> list[Decimal | None]:
    return [None if value is None else Decimal(str(value)) for value in values]


def constant_profile(value: object) -> list[Decimal]:
    """Return a profile with all 12 features set to `value`."""
    return to_decimals(value) * 12


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with two partitions, so that tests exercise the merging of partial results."""
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def lines(spark: SparkSession, texts: Iterable[str]) -> DataFrame:
    return table(
        spark,
        ((line_number, "file", text) for line_number, text in enumerate(texts)),
        NUMBERED_LINE_SCHEMA,
    )


def observations(spark: SparkSession, texts: Iterable[str]) -> DataFrame:
    return parse_valid_observations(lines(spark, texts))


def profiles(
    spark: SparkSession, features: Mapping[tuple[int, str], Sequence]
) -> DataFrame:
    """Create a profiles DataFrame from a `{(month, station): 12 feature values}` mapping."""
    rows = (
        (*key, to_decimals(*values), None not in values)
        for key, values in features.items()
    )
    return table(spark, rows, PROFILES.schema)


def make_constant_profiles(
    spark: SparkSession, values_by_month: Mapping[int, Sequence]
) -> DataFrame:
    """Create one constant profile per value, naming the stations A, B, C... within each month."""
    features = {
        (month, chr(ord("A") + i)): constant_profile(x)
        for month, values in values_by_month.items()
        for i, x in enumerate(values)
    }
    return profiles(spark, features)


def make_constant_centroids(
    spark: SparkSession, values_by_month: Mapping[int, Sequence]
) -> DataFrame:
    rows = (
        (month, i, constant_profile(x))
        for month, values in values_by_month.items()
        for i, x in enumerate(values, start=1)
    )
    return table(spark, rows, CENTROID_SCHEMA)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions (all columns by default) as sorted tuples."""
    selected_df = df.selectExpr(*(columns or df.columns))
    renamed_df = selected_df.toDF(*(f"c{i}" for i in range(len(selected_df.columns))))
    return [tuple(row) for row in renamed_df.orderBy(*renamed_df.columns).collect()]


def write_text(directory: Path, texts: Iterable[str]) -> str:
    directory.mkdir(exist_ok=True)
    (directory / "input.txt").write_text("".join(f"{text}\n" for text in texts))
    return str(directory)


def read_text(directory: str) -> list[str]:
    return sorted(
        text
        for part_file in Path(directory).glob("part-*")
        for text in part_file.read_text().splitlines()
    )
