"""A class bigram language model (Brown et al., "Class-Based n-gram Models of Natural Language", 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | class of word)

Each text is tokenized into ASCII-lowercased words followed by an end token. Both factors use add-one smoothing, and
each class reserves one pseudo-count for out-of-vocabulary words.

Classes are assigned by `exchange`, which normally clusters each word individually. Words seen only a few times have too
few contexts, so they are bucketed by suffix and clustered as a group. Unseen words use the same suffix buckets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftright,
    when,
)

from diurnal.llm.batches import Columns, map_text_features, map_batches, map_texts
from diurnal.llm.exchange import BOUNDARY_SYMBOL, cluster_symbols
from diurnal.llm.ragged import (
    flat_bytes,
    list_offsets,
    lengths_to_offsets,
    expand_ranges,
    row_numbers,
    row_sums,
    to_lists,
)
from diurnal.llm.words import Words, positions_in
from diurnal.lookup import Lookup
from diurnal.scratch import materialize, materialize_with_metrics

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
SUFFIX_BYTES = 3
N_SUFFIX_BUCKETS = 2039
# Only words up to this length are broadcast, which also bounds the broadcast size in bytes.
MAX_BROADCAST_WORD_BYTES = 32
# `monotonically_increasing_id` stores the partition id above this many bits of row position within the partition.
POSITION_BITS = 33


@dataclass(frozen=True)
class ClassModelOptions:
    """Training options. `n_classes` includes the end token's class; each of the `steps` reassigns up to half the words.

    A word with at least `min_count` occurrences is clustered individually, regardless of corpus size. It is broadcast
    if it also accounts for at least `shared_share` of all tokens, which limits the broadcast to `1 / shared_share`
    words. The remaining words are resolved with a join.
    """

    n_classes: int = 64
    steps: int = 8
    shared_share: float = 5e-7
    min_count: int = 5

    def __post_init__(self) -> None:
        if self.n_classes < 2 or not 0 < self.shared_share <= 1:
            raise ValueError(
                "there must be two classes or more, and 0 < shared_share <= 1"
            )


@dataclass(frozen=True)
class FrequentWords:
    """The most frequent words and their counts, sorted by descending count.

    Symbol ids are ordered: the boundary, these words, the suffix buckets, then (from `n_symbols`) the joined words.
    """

    words: pa.Array
    counts: np.ndarray

    @property
    def n_symbols(self) -> int:
        return 1 + len(self.words) + N_SUFFIX_BUCKETS

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Return each word's symbol id, falling back to its suffix bucket if it is not a frequent word."""
        data, offsets = flat_bytes(
            pc.binary_slice(words.cast(pa.binary()), -SUFFIX_BYTES)
        )
        suffix_codes = row_sums(
            data.astype(np.int64) << 8 * expand_ranges(0, np.diff(offsets)), offsets
        )
        word_indices = positions_in(words, self.words)
        return 1 + np.where(
            word_indices >= 0,
            word_indices,
            len(self.words) + suffix_codes % N_SUFFIX_BUCKETS,
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted class bigram model. `vocabulary` holds `word, n, symbol` for all training tokens and stays distributed.

    `symbol` is null for words whose symbol can be resolved from `frequent`.
    """

    vocabulary: DataFrame
    frequent: FrequentWords
    symbol_classes: np.ndarray
    class_bigrams: np.ndarray
    class_types: np.ndarray
    n_tokens: int
    n_types: int
    n_texts: int

    def classes(self, words: pa.Array) -> np.ndarray:
        """Look up the class of each word. Intended for inspecting a small number of words."""
        matches = self.vocabulary.where(col("word").isin(words.to_pylist())).toArrow()
        joined_symbols = (
            matches["symbol"]
            .combine_chunks()
            .take(pc.index_in(words, matches["word"].combine_chunks()))
        )
        return self.symbol_classes[
            _resolve_symbols(words, joined_symbols, self.frequent)
        ]

    def step_scores(self) -> np.ndarray:
        """Return, for each class pair, the log10 probability of moving from the first to an unseen word of the second.

        A word seen `n` times in training is `n + 1` times as likely.
        """
        class_counts = self.class_bigrams.sum(axis=1)
        transitions = (self.class_bigrams + 1) / (class_counts + len(class_counts))[
            :, None
        ]
        return np.log10(transitions / (class_counts + self.class_types + 1))


def fit_class_model(
    docs: DataFrame, options: ClassModelOptions = ClassModelOptions()
) -> ClassModel:
    """Count the words and bigrams in `docs` and cluster the words. Null text is treated as empty; every row counts."""
    counts_df = map_texts(docs, _count_words, "word string, n bigint")
    vocabulary, totals = materialize_with_metrics(
        counts_df.groupBy("word").agg(F.sum("n").alias("n")),
        n_tokens=F.sum("n"),
        n_types=count("*"),
        n_texts=F.sum(when(col("word") == END_TOKEN, col("n"))),
    )
    totals = {name: value or 0 for name, value in totals.items()}
    is_word = col("word") != END_TOKEN
    has_own_symbol = is_word & (col("n") >= options.min_count)
    is_short = octet_length("word") <= MAX_BROADCAST_WORD_BYTES
    is_broadcastable = is_short & (
        col("n") >= options.shared_share * totals["n_tokens"]
    )
    frequent = _collect_frequent_words(
        vocabulary.where(has_own_symbol & is_broadcastable)
    )
    symbols_df, n_symbols = _assign_symbol_ids(
        vocabulary.where(has_own_symbol & ~is_broadcastable), frequent.n_symbols
    )
    vocabulary = symbols_df.unionByName(
        vocabulary.where(~has_own_symbol | is_broadcastable), allowMissingColumns=True
    )
    bigrams_df = _count_bigrams(
        docs, frequent, Lookup.of(symbols_df.select("word", "symbol"), ["word"])
    )
    classes, class_bigrams = cluster_symbols(
        bigrams_df, n_symbols, options.n_classes, options.steps
    )
    class_types = _count_types_per_class(
        vocabulary.where(is_word), frequent, classes, options.n_classes
    )
    return ClassModel(
        vocabulary, frequent, classes, class_bigrams, class_types, **totals
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (seen in training), `base_score`, `score` and `perplexity` for each row.

    `score` is the text's log10 probability, and `base_score` is the same under an add-one unigram baseline.

    Null or empty text is scored as a single end token, and long texts are never truncated. Rows with a null `doc_id`
    and duplicate rows are scored independently. A model trained on an empty corpus treats every token as unknown but
    returns finite scores. Empty input returns an empty result, and extra columns are ignored.
    """
    frequent = model.frequent
    symbol_classes = model.symbol_classes
    transition_scores = model.step_scores()
    n_texts = model.n_texts

    def score_frequent_words(texts: pa.Array) -> Columns:
        words = Words.of(pc.ascii_lower(texts))
        symbols = frequent.symbols(words.vocabulary)
        counts = np.append(frequent.counts, 0)[
            np.minimum(symbols - 1, len(frequent.words))
        ]
        is_rare = (counts == 0)[words.codes]
        n_rare = row_sums(is_rare, words.offsets)
        return {
            "n_tokens": words.lengths + 1,
            "n_known": words.lengths - n_rare + (n_texts > 0),
            "log_counts": row_sums(np.log10(counts + 1)[words.codes], words.offsets)
            + math.log10(n_texts + 1),
            "classes": to_lists(symbol_classes[symbols][words.codes], words.offsets),
            "rare_words": to_lists(
                words.vocabulary.take(words.codes[is_rare]), lengths_to_offsets(n_rare)
            ),
            "rare_places": to_lists(
                expand_ranges(0, words.lengths)[is_rare].astype(np.int32),
                lengths_to_offsets(n_rare),
            ),
        }

    def score_transitions(batch: pa.RecordBatch) -> Columns:
        offsets = list_offsets(batch["classes"])
        packed_symbols = batch["joined"].flatten().to_numpy()
        classes = batch["classes"].flatten().to_numpy().copy()
        positions = offsets[row_numbers(list_offsets(batch["joined"]))] + (
            packed_symbols >> 32
        )
        classes[positions] = symbol_classes[packed_symbols & 0xFFFFFFFF]
        classes = np.insert(classes, offsets, BOUNDARY_SYMBOL)
        log_transitions = row_sums(
            transition_scores[classes[:-1], classes[1:]],
            lengths_to_offsets(np.diff(offsets) + 1),
        )
        return dict(zip(batch.column_names, batch.columns, strict=True)) | {
            "log_steps": log_transitions
        }

    totals_schema = "n_tokens bigint, n_known bigint, log_counts double"
    schema = f"{totals_schema}, classes array<smallint>, rare_words array<string>, rare_places array<int>"
    partial_scores_df = map_text_features(docs, score_frequent_words, schema)
    indexed_df = materialize(
        partial_scores_df.withColumn("row", monotonically_increasing_id())
    )
    # Frequent words were resolved map-side. Words that are hot keys only in the scored texts rely on Spark's skew join.
    rare_stats_df = (
        indexed_df.select(
            "row",
            inline(arrays_zip("rare_words", "rare_places")).alias("word", "place"),
        )
        .join(model.vocabulary, "word")
        .repartition("row")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare_known"),
            F.sum(log10(col("n") + 1)).alias("rare_log_counts"),
            collect_list(
                shiftleft(col("place").cast("bigint"), 32) + col("symbol")
            ).alias("joined"),
        )
    )
    combined_df = indexed_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_rare_known", lit(0))).alias("n_known"),
        (col("log_counts") + coalesce("rare_log_counts", lit(0.0))).alias("log_counts"),
        "classes",
        "joined",
    )
    log_counts = col("log_counts")
    score = log_counts + col("log_steps")
    return map_batches(
        combined_df,
        score_transitions,
        f"doc_id bigint, {totals_schema}, log_steps double",
    ).select(
        "doc_id",
        "n_tokens",
        "n_known",
        (
            log_counts
            - col("n_tokens") * math.log10(model.n_tokens + model.n_types + 1)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _count_words(batch: pa.RecordBatch) -> Columns:
    words = Words.of(pc.ascii_lower(batch["text"]))
    return {
        "word": pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])]),
        "n": np.append(np.bincount(words.codes), batch.num_rows),
    }


def _collect_frequent_words(words_df: DataFrame) -> FrequentWords:
    sorted_words = words_df.toArrow().sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    return FrequentWords(
        sorted_words["word"].combine_chunks(), sorted_words["n"].to_numpy()
    )


def _assign_symbol_ids(words_df: DataFrame, start_id: int) -> tuple[DataFrame, int]:
    """Assign consecutive `symbol` ids from `start_id` by descending count. Return the words and the next unused id."""
    ranked_df = materialize(
        words_df.orderBy(desc("n"), "word").withColumn(
            "place", monotonically_increasing_id()
        )
    )
    partition_id = shiftright("place", POSITION_BITS).cast("int")
    partition_sizes = dict(ranked_df.groupBy(partition_id).count().collect())
    partition_offsets = (
        start_id
        + lengths_to_offsets(
            [
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ]
        )
    ).tolist()
    symbol = get(lit(partition_offsets), partition_id) + col("place") % 2**POSITION_BITS
    return (
        ranked_df.select("word", "n", symbol.cast("int").alias("symbol")),
        partition_offsets[-1],
    )


def _resolve_symbols(
    words: pa.Array, joined_symbols: pa.Array, frequent: FrequentWords
) -> np.ndarray:
    return pc.coalesce(
        joined_symbols, pa.array(frequent.symbols(words), pa.int32())
    ).to_numpy()


def _count_bigrams(
    docs: DataFrame, frequent: FrequentWords, symbol_lookup: Lookup
) -> DataFrame:
    """Count symbol bigrams as `first, second, n`. Only bigrams containing a rare word go through the join."""

    def count_batch_bigrams(batch: pa.RecordBatch, with_rare: bool) -> Columns:
        words = Words.of(pc.ascii_lower(batch["text"]))
        symbols = np.append(frequent.symbols(words.vocabulary), BOUNDARY_SYMBOL)
        codes = np.insert(
            words.codes.astype(np.int64), words.offsets, len(words.vocabulary)
        )
        is_rare = symbols > len(frequent.words)
        pair_mask = (is_rare[codes[:-1]] | is_rare[codes[1:]]) == with_rare
        pairs, counts = np.unique(
            (codes[:-1] << 32 | codes[1:])[pair_mask], return_counts=True
        )
        columns = {"n": counts}
        for side, side_codes in (
            ("first", pairs >> 32),
            ("second", pairs & 0xFFFFFFFF),
        ):
            columns[side] = symbols[side_codes]
            if with_rare:
                columns[f"{side}_word"] = words.vocabulary.take(
                    pa.array(side_codes, mask=~is_rare[side_codes])
                )
        return columns

    schema = "first int, second int, n bigint"
    rare_df = map_texts(
        docs,
        lambda batch: count_batch_bigrams(batch, True),
        f"{schema}, first_word string, second_word string",
    )
    for side in ("first", "second"):
        rare_df = symbol_lookup.attach(
            rare_df.withColumnRenamed(f"{side}_word", "word"), "left"
        )
        rare_df = rare_df.withColumn(side, coalesce("symbol", side)).drop(
            "word", "symbol"
        )
    return map_texts(
        docs, lambda batch: count_batch_bigrams(batch, False), schema
    ).unionByName(rare_df)


def _count_types_per_class(
    words_df: DataFrame, frequent: FrequentWords, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    classified_df = map_batches(
        words_df,
        lambda batch: {
            "class": classes[_resolve_symbols(batch["word"], batch["symbol"], frequent)]
        },
        "class int",
    )
    type_counts = dict(classified_df.groupBy("class").count().collect())
    return np.array([type_counts.get(class_id, 0) for class_id in range(n_classes)])
