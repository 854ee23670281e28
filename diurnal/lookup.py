"""Join a large DataFrame to a lookup table of unknown size, using a broadcast or salted join."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from diurnal.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.diurnal.lookup.broadcastBytes"
ROWS_PER_SALT_SETTING = "spark.diurnal.lookup.rowsPerSalt"
DEFAULT_SETTINGS = {
    BROADCAST_BYTES_SETTING: 64 * 2**20,
    ROWS_PER_SALT_SETTING: 1_000_000,
}

# The salted keys are broadcast at 16 bytes each. Any key beyond this limit has under 1/100,000 of the rows.
MAX_SALTED_KEYS = 100_000
ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with its measured size, ready to be joined to other DataFrames by key.

    A small table is broadcast. Otherwise both sides are shuffled, and each skewed key is salted to spread it
    over a number of tasks proportional to its row count.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    stats: dict[str, Any]
    demand: str | None = None

    @classmethod
    def of(
        cls,
        lookup_df: DataFrame,
        keys: Sequence[str],
        demand: str | None = None,
        **aggregates: Column,
    ) -> "Lookup":
        """Materialize `lookup_df` and measure its size. The results of any extra `aggregates` are stored in `stats`.

        `demand` names a column that estimates how many rows will join to each key. It avoids counting them,
        and is required to join a large table to a streaming DataFrame, which cannot be counted.
        """
        row_bytes = expr(
            f"octet_length(cast(struct(*) AS string)) + {ROW_OVERHEAD_BYTES}"
        )
        materialized_df, stats = materialize_with_metrics(
            lookup_df, n_bytes=F.sum(row_bytes), **aggregates
        )
        return cls(materialized_df, tuple(keys), stats, demand)

    @property
    def is_empty(self) -> bool:
        return self.stats["n_bytes"] is None

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table; `how` is `inner`, `left`, `left_semi` or `left_anti`."""
        if self.is_empty or self.stats["n_bytes"] <= self._setting(
            BROADCAST_BYTES_SETTING
        ):
            return df.join(broadcast(self.frame), list(self.keys), how)
        return self._attach_salted(df, how)

    def _attach_salted(self, df: DataFrame, how: str) -> DataFrame:
        # Hashes depend on the input type, so cast the join keys on both sides to their common type before hashing.
        key_schema = df.select(*self.keys).union(self.frame.select(*self.keys)).schema
        key_hash = xxhash64(*(col(key.name).cast(key.dataType) for key in key_schema))
        skewed_keys = broadcast(materialize(self._busy_keys(df, key_hash)))
        n_salts = coalesce("_salts", lit(1))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            with_salt_counts = side_df.withColumn("_key", key_hash).join(
                skewed_keys, "_key", "left"
            )
            return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

        # Derive the salt from the row's values, so that a retried task sends each row to the same partition.
        salted_df = add_salt(df, pmod(xxhash64(*df.columns), n_salts))
        replicated_df = add_salt(self.frame, explode(sequence(lit(0), n_salts - 1)))
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")

    def _busy_keys(self, df: DataFrame, key_hash: Column) -> DataFrame:
        source_df, row_count = (
            (self.frame, F.max(self.demand)) if self.demand else (df, count("*"))
        )
        n_salts = ceil(row_count / self._setting(ROWS_PER_SALT_SETTING)).alias("_salts")
        salt_counts = source_df.groupBy(key_hash.alias("_key")).agg(n_salts)
        return (
            salt_counts.where("_salts > 1")
            .orderBy(desc("_salts"), "_key")
            .limit(MAX_SALTED_KEYS)
        )

    def _setting(self, name: str) -> int:
        return int(self.frame.sparkSession.conf.get(name, str(DEFAULT_SETTINGS[name])))
