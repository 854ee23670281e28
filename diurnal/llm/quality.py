"""Text quality scoring by similarity to a trusted corpus relative to the raw one, using only built-in Spark functions.

Word unigrams and bigrams are hashed into buckets, and both corpora are modelled as multinomials over those buckets (Xie
et al., "Data Selection for Language Models via Importance Resampling", 2023). A text's score is its log-likelihood
ratio per n-gram. Texts that are too short or too repetitive are rejected regardless of score.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from diurnal.frames import with_columns_evaluated_once
from diurnal.llm.documents import WORD_PATTERN, text_or_empty

SYMBOL_PATTERN = r"[#*$%&|<>]+"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds.

    A text passes if it has at least `min_words` words, at most `max_repeat_percent` percent of them in repeated
    windows, and a score of at least `min_score`.

    A score of 0 means the text is equally likely under both models. The default `min_score` only rejects texts whose
    n-grams are on average over 10% less likely in the trusted corpus than in the raw corpus.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = -0.1


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, n_buckets: int = 2**16, prior: float = 5.0
) -> list[float]:
    """Return the log ratio of each bucket's probability in the `trusted` corpus to that in the `raw` corpus.

    All texts in both inputs are counted, and each task shuffles at most `n_buckets` rows. Raw counts are scaled to the
    trusted total, and both are smoothed by adding `prior` per bucket, which shrinks the log ratios of rare buckets
    towards 0. All log ratios are 0 if either input has no words.
    """
    ngrams = _ngram_buckets(trusted, n_buckets, True).unionByName(
        _ngram_buckets(raw, n_buckets, False)
    )
    counts = ngrams.groupBy("bucket").agg(
        expr("count_if(trusted) AS seen"), expr("count_if(NOT trusted) AS raw")
    )
    all_buckets = Window.partitionBy()
    expected = col("raw") * try_divide(
        F.sum("seen").over(all_buckets), F.sum("raw").over(all_buckets)
    )
    log_ratio = coalesce(log((col("seen") + prior) / (expected + prior)), lit(0.0))
    ratio_by_bucket = dict(counts.select("bucket", log_ratio).collect())
    return [ratio_by_bucket.get(bucket, 0.0) for bucket in range(n_buckets)]


def score_quality(
    docs: DataFrame, log_ratios: list[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a pass/fail flag for each row, without a shuffle.

    | Column | Meaning |
    | --- | --- |
    | `n_words`, `word_chars` | number of words, and total code points in them |
    | `n_symbols` | number of characters matching `SYMBOL_PATTERN` |
    | `n_dup_lines` | number of non-blank lines that duplicate an earlier line |
    | `n_repeat_words` | number of words in a five-word window that occurs more than once |
    | `base_failed` | whether the text is too short or too repetitive |
    | `kept`, `score` | whether the text passes, and the mean log ratio of its n-grams |

    Null or empty texts get 0 for every metric and the score, and fail. Long texts are not truncated, and the score
    threshold is inclusive. Null ids and duplicate rows are preserved, empty input returns an empty result, and other
    columns are ignored.
    """
    # Spark constant-folds this into a single array; one literal per bucket would take minutes to plan.
    ratio_table = split(
        lit(",".join(f"{ratio:.4f}" for ratio in log_ratios)), ","
    ).cast("array<double>")
    metrics = _evaluate_once(
        _words(),
        lambda words: _compute_text_metrics(words, ratio_table, len(log_ratios)),
    )
    df = with_columns_evaluated_once(
        docs.select("doc_id", text_or_empty().alias("text")), measures=metrics
    )
    df = df.select("doc_id", "measures.*")
    n_words = col("n_words")
    failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    flags = {"base_failed": failed, "kept": ~failed & (col("score") >= rules.min_score)}
    return df.withColumns(flags).select(*df.drop("score").columns, *flags, "score")


def _words() -> Column:
    return regexp_extract_all("text", lit(WORD_PATTERN), 0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), lambda x: func(x))[0]


def _hash_bucket(n_buckets: int, *word_hashes: Column) -> Column:
    return pmod(F.hash(*word_hashes), lit(n_buckets))


def _next_word_hash(word_hash: Column) -> Column:
    """Replace a null hash with an end-of-text sentinel, so that the last word also forms a bigram."""
    return coalesce(word_hash, xxhash64(lit(None)))


def _ngram_buckets(docs: DataFrame, n_buckets: int, trusted: bool) -> DataFrame:
    """Return one `bucket, trusted` row per unigram and per bigram."""
    texts = with_columns_evaluated_once(
        docs.select(text_or_empty().alias("text")), words=_words()
    )
    words = texts.select("words", posexplode("words").alias("at", "word"))
    hashes = words.select(
        xxhash64("word").alias("own"),
        xxhash64(get("words", col("at") + 1)).alias("next"),
    )
    word_hash, next_hash = col("own"), col("next")
    buckets = array(
        _hash_bucket(n_buckets, word_hash),
        _hash_bucket(n_buckets, word_hash, next_hash),
    )
    return hashes.select(
        explode(buckets).alias("bucket"), lit(trusted).alias("trusted")
    )


def _compute_text_metrics(words: Column, ratio_table: Column, n_buckets: int) -> Column:
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(hashes: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": octet_length("text")
            - octet_length(regexp_replace("text", SYMBOL_PATTERN, "")),
            "n_dup_lines": _evaluate_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(hashes),
        }
        score = _mean_log_ratio(hashes, ratio_table, n_buckets)
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            score.alias("score"),
        )

    return _evaluate_once(transform(words, lambda word: xxhash64(word)), build_metrics)


def _mean_log_ratio(hashes: Column, ratio_table: Column, n_buckets: int) -> Column:
    def score_ngrams(word_hash: Column, pos: Column) -> Column:
        return (
            ratio_table[_hash_bucket(n_buckets, word_hash)]
            + ratio_table[
                _hash_bucket(
                    n_buckets, word_hash, _next_word_hash(get(hashes, pos + 1))
                )
            ]
        )

    total = aggregate(
        transform(hashes, score_ngrams), lit(0.0), lambda acc, ratio: acc + ratio
    )
    return total / greatest(2 * size(hashes), lit(1))


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once. Windows are compared by 64-bit hash."""
    starts = sequence(lit(0), size(hashes) - REPEAT_WINDOW)
    windows = transform(
        starts,
        lambda pos: xxhash64(*(get(hashes, pos + i) for i in range(REPEAT_WINDOW))),
    )

    def count_repeats(window_hashes: Column) -> Column:
        sorted_windows = sort_array(
            transform(
                window_hashes,
                lambda window, pos: struct(window.alias("window"), pos.alias("at")),
            )
        )
        has_repeats = size(array_distinct(window_hashes)) < size(window_hashes)
        return when(
            has_repeats,
            _evaluate_once(
                _evaluate_once(sorted_windows, _repeated_window_starts),
                _count_covered_words,
            ),
        ).otherwise(0)

    return when(
        size(hashes) > REPEAT_WINDOW, _evaluate_once(windows, count_repeats)
    ).otherwise(0)


def _repeated_window_starts(sorted_windows: Column) -> Column:
    """Return the start positions of duplicate windows in ascending order. The input must be sorted by hash."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            get(sorted_windows, i - 1)["window"], get(sorted_windows, i + 1)["window"]
        )

    return sort_array(F.filter(sorted_windows, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, clipping each at the next start so that overlaps count once."""
    lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
