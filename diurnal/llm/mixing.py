"""Source mixing to target weights using Pareto order sampling (Rosén, "On sampling with probability proportional to
size", 1997).

Each document has an expected number of copies. The integer part is guaranteed, and the fractional part p is the
inclusion probability of one extra copy. Documents are ranked within each source by the odds of a uniform random draw
divided by the odds of p, and the lowest ranks are sampled. The sample size in words is fixed in advance, so each source
is within half a document of its target, whereas independent draws would add sampling variance.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from diurnal.llm.batches import Columns, map_texts
from diurnal.llm.documents import WHITESPACE
from diurnal.llm.ragged import flat_bytes
from diurnal.lookup import Lookup
from diurnal.scratch import materialize

# Number of rank histogram cells per source. Only the cell containing the sample cutoff needs to be sorted.
RANK_CELLS = 2**12

IS_SPACE = np.array([chr(byte) in WHITESPACE for byte in range(256)])


@dataclass(frozen=True)
class MixOptions:
    """Configuration for source mixing.

    `weights` maps each source to its weight; unlisted sources get 0. A sequence is assigned round-robin to the sources
    in code point order, nulls last. The target size is `total_share` times the corpus word count. No document appears
    more than `max_copies` times, and any shortfall in a source is redistributed to the others by weight.

    Within a source, documents under `full_length` words are downweighted the shorter they are, since fragments have
    little training value. Set it to 1 to sample uniformly within each source.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_copies: int = 3
    full_length: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            min(weights, default=-1) < 0
            or self.total_share < 0
            or min(self.max_copies, self.full_length) < 1
        ):
            raise ValueError(
                "a mix needs weights and a share of at least 0, and copies and a length of at least 1"
            )


def plan_mix(docs: DataFrame, mix: MixOptions) -> DataFrame:
    """Compute the number of copies to sample for each row of `doc_id, text, source`.

    Returns `doc_id`, `source`, `fingerprint` (a hash of id, source and text), `size` in words, the source's
    `source_size` and `target`, `expected_copies` and `copies`. The result is independent of row order and partitioning.

    A null source is treated as its own source. Texts with no words have size 0 and are never sampled, and long texts
    are never split. Rows with null or duplicate ids are planned individually; exact duplicates share a rank, and the
    cutoff may fall between them. Empty input returns an empty plan, and other columns are ignored.
    """
    sizes = materialize(_measure_documents(docs))
    sizes = sizes.withColumns(
        {
            "stratum": _source_join_key(),
            "fullness": least(col("size"), lit(mix.full_length)),
        }
    )
    targets = Lookup.of(_source_targets(sizes, mix), ["stratum"], demand="n_documents")
    ranked = _rank_for_sampling(targets.attach(sizes), mix)
    with_cutoffs = Lookup.of(_find_cutoff_cells(ranked), ["stratum"]).attach(
        ranked, "left"
    )

    # In the cutoff cell, a document is sampled if its midpoint falls within the remaining word budget.
    cumulative = (
        Window.partitionBy("stratum")
        .orderBy("rank", "fingerprint")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_budget = F.sum("size").over(cumulative) - col("size") / 2 < col("words_left")
    in_cutoff_cell = coalesce(col("cell") == col("last_cell"), lit(False))
    outside_cutoff_cell = with_cutoffs.where(~in_cutoff_cell).withColumn(
        "sampled", col("cell") < col("last_cell")
    )
    flagged = outside_cutoff_cell.unionByName(
        with_cutoffs.where(in_cutoff_cell).withColumn("sampled", within_budget)
    )
    copies = col("certain") + coalesce(col("sampled").cast("int"), lit(0))
    return flagged.select(
        "doc_id",
        "source",
        "fingerprint",
        "size",
        "source_size",
        "target",
        "expected_copies",
        copies.alias("copies"),
    )


def mix_documents(docs: DataFrame, mix: MixOptions) -> DataFrame:
    """Return the mixed corpus with all input columns, replicating each row as specified by `plan_mix`.

    Rows with the same id, source and text are deduplicated to one representative before replication.
    """

    def join_key(fingerprint: Column) -> Column:
        return (
            struct("doc_id", fingerprint)
            .cast("struct<doc_id bigint, fingerprint bigint>")
            .alias("key")
        )

    plan = plan_mix(docs, mix).where("copies > 0")
    copy_counts = plan.groupBy(join_key(col("fingerprint"))).agg(
        F.sum("copies").alias("copies")
    )
    keyed_docs = docs.select(join_key(_fingerprint()), struct("*").alias("row"))
    # Spark deduplicates within each task before the shuffle, and the join reuses that shuffle.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(lit(0)))
    deduped = keyed_docs.withColumn("number", row_number).where("number = 1")
    return (
        deduped.join(copy_counts, "key")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _fingerprint() -> Column:
    return xxhash64(col("doc_id").cast("bigint"), col("source").cast("string"), "text")


def _source_join_key() -> Column:
    """Encode `source` as a non-null join key."""
    return coalesce(concat(lit("="), "source"), lit(""))


def _measure_documents(docs: DataFrame) -> DataFrame:
    passthrough = ["doc_id", "source", "fingerprint"]

    def count_words(batch: pa.RecordBatch) -> Columns:
        data, offsets = flat_bytes(batch["text"])
        is_space = IS_SPACE[data]
        follows_boundary = np.append(True, is_space)
        follows_boundary[offsets] = True
        word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_space)
        return {name: batch[name] for name in passthrough} | {
            "size": np.diff(np.searchsorted(word_starts, offsets))
        }

    typed = docs.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        _fingerprint().alias("fingerprint"),
        "text",
    )
    return map_texts(
        typed,
        count_words,
        "doc_id bigint, source string, fingerprint bigint, size bigint",
        passthrough,
    )


def _source_targets(sizes: DataFrame, mix: MixOptions) -> DataFrame:
    """Return one row per source with its target word count, proportional to its weight and capped at its supply.

    Uses water-filling: order the sources by supply per unit of weight. Each candidate allocation assumes that a prefix
    of them is exhausted and splits the remaining words among the rest. The correct candidate is the one with the most
    words per unit of weight.
    """
    sources = sizes.groupBy("stratum", "source").agg(
        count("*").alias("n_documents"),
        F.sum("size").alias("source_size"),
        try_divide(F.sum(col("size") * col("fullness")), F.sum("size")).alias(
            "mean_fullness"
        ),
    )
    weight, supply = col("weight"), col("supply")
    sources = sources.withColumn("weight", _source_weight(mix)).withColumn(
        "supply", when(weight > 0, col("source_size") * mix.max_copies).otherwise(0)
    )
    all_sources = Window.partitionBy()
    exhaustion_order = Window.orderBy(try_divide(supply, weight), "stratum")
    exhausted_supply = F.sum(supply).over(exhaustion_order) - supply
    active_weight = (
        F.sum(weight).over(all_sources) - F.sum(weight).over(exhaustion_order) + weight
    )
    candidate = try_divide(
        mix.total_share * F.sum("source_size").over(all_sources) - exhausted_supply,
        active_weight,
    )
    target = least(supply.cast("double"), weight * F.max("guess").over(all_sources))
    return sources.withColumn("guess", candidate).select(
        "stratum", "n_documents", "source_size", "mean_fullness", target.alias("target")
    )


def _source_weight(mix: MixOptions) -> Column:
    if isinstance(mix.weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in mix.weights.items()
        )
        return coalesce(*cases, lit(0.0))
    weight_index = (
        F.row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(mix.weights)
    return lit([float(weight) for weight in mix.weights])[weight_index]


def _rank_for_sampling(sizes: DataFrame, mix: MixOptions) -> DataFrame:
    """Add `expected_copies`, its floor `certain`, and the Pareto `rank` and `cell` if an extra copy is possible."""
    # The length bias averages to zero over a source's words and keeps expected copies within [0, max_copies].
    rate = try_divide("target", "source_size")
    length_bias = (
        least(rate, mix.max_copies - rate)
        * (col("fullness") - col("mean_fullness"))
        / mix.full_length
    )
    df = sizes.withColumn(
        "expected_copies", when(col("size") > 0, rate + length_bias).otherwise(0.0)
    )
    df = df.withColumn("certain", floor("expected_copies"))

    inclusion_prob = col("expected_copies") - col("certain")
    draw = (
        shiftrightunsigned(xxhash64(lit(mix.seed), "fingerprint"), 12) + 0.5
    ) / 2**52
    rank = when(
        inclusion_prob > 0,
        (draw / (1 - draw)) / (inclusion_prob / (1 - inclusion_prob)),
    )
    cell = floor(RANK_CELLS * (1 - 1 / (1 + col("rank"))))
    return df.withColumn("rank", rank).withColumn("cell", cell)


def _find_cutoff_cells(ranked: DataFrame) -> DataFrame:
    """Return each sampled source's cutoff cell (`last_cell`) and the word budget left at its start (`words_left`)."""
    cells = ranked.groupBy("stratum", "target", "cell").agg(
        F.sum(col("certain") * col("size")).alias("certain_words"),
        F.sum(when(col("cell").isNotNull(), col("size")).otherwise(0)).alias("words"),
    )
    by_source = Window.partitionBy("stratum")
    sample_size = col("target") - F.sum("certain_words").over(by_source)
    words_left = sample_size - (
        F.sum("words").over(by_source.orderBy("cell")) - col("words")
    )
    eligible = cells.withColumn("words_left", words_left).where(
        "cell IS NOT NULL AND words_left > 0"
    )
    return eligible.groupBy("stratum").agg(
        F.max("cell").alias("last_cell"), F.min("words_left").alias("words_left")
    )
