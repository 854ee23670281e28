"""Language identification for multilingual text, with per-language proportions (based on Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents", 2014).

Each language is modelled as a multinomial over hashed byte n-grams, and each text as a mixture in which every word
comes from one language. Expectation-maximisation (EM) estimates the proportions. Languages are then selected greedily,
in descending order of proportion, as long as each improves the log-likelihood by more than a penalty.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from diurnal.llm.batches import BATCH_BYTES, Columns, map_text_features, map_texts
from diurnal.llm.ragged import (
    flat_bytes,
    lengths_to_offsets,
    row_numbers,
    row_sums,
    to_lists,
)
from diurnal.llm.words import Words

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
# Caps the model size at 128 MiB, given 2**BUCKET_BITS float32 values per language.
MAX_LANGUAGES = 512

# Likelihood floor that limits the influence of a single word, since names and loanwords occur in any language.
FOREIGN_WORD_ODDS = 1e-3
MAX_EM_STEPS = 50
EM_TOLERANCE = 1e-3
# Reduce the batch size above this many languages, since each word stores one likelihood per language.
LANGUAGES_PER_FULL_BATCH = 8


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram model. `log_probabilities[i, b]` is the log probability of bucket `b` in `languages[i]`."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class WordEvidence:
    """The `likelihoods` (one row per language) and `counts` of the distinct words in each text."""

    likelihoods: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> "WordEvidence":
        lengths = np.diff(self.offsets)
        mask = text_mask.repeat(lengths)
        return WordEvidence(
            self.likelihoods[:, mask],
            self.counts[mask],
            lengths_to_offsets(lengths[text_mask]),
        )

    def joint(self, proportions: np.ndarray) -> np.ndarray:
        return self.likelihoods * proportions.astype(np.float32).repeat(
            np.diff(self.offsets), axis=1
        )

    def log_likelihood(self, proportions: np.ndarray) -> np.ndarray:
        return row_sums(
            self.counts * np.log(self.joint(proportions).sum(axis=0), dtype=np.float64),
            self.offsets,
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of all rows with a non-null `lang`. Rows are not deduplicated."""
    labelled = docs.where(col("lang").isNotNull())
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        counts = {}
        for language in batch["lang"].unique().to_pylist():
            words = Words.of(batch["text"].filter(pc.equal(batch["lang"], language)))
            data, offsets = flat_bytes(_normalize_words(words.vocabulary))
            weights = np.bincount(words.codes).repeat(np.diff(offsets))
            by_length = (
                np.bincount(buckets, weights, 2**BUCKET_BITS + 1)
                for buckets in _ngram_buckets(data, offsets)
            )
            counts[languages.index(language)] = sum(by_length)[:-1].astype(np.int64)
        language_ids = np.array(list(counts))
        count_matrix = np.array(list(counts.values()))
        rows, buckets = count_matrix.nonzero()
        return {
            "language": language_ids[rows],
            "bucket": buckets,
            "n": count_matrix[rows, buckets],
        }

    partial_counts = map_texts(
        labelled, count_ngrams, "language int, bucket int, n bigint", using=["lang"]
    )
    totals = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**BUCKET_BITS))
    counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    # Interpolate with the uniform distribution, since additive smoothing would favour low-resource languages.
    probabilities = (
        0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + 0.01 / 2**BUCKET_BITS
    )
    return LanguageModel(tuple(languages), np.log(probabilities).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Return each row's `doc_id`, primary language (`lang_pred`), its proportion (`score`) and all `languages`.

    `languages` holds `lang, proportion` structs in descending order of proportion. Each additional language must
    improve the log-likelihood by more than `penalty * log(1 + word count)`. No shuffle is required.

    Null, empty and letterless texts are labelled `und` with score 0, as is every text if the model has no languages.
    Long texts are not truncated, and ties go to the first language in code point order. Null ids and duplicate rows
    are preserved, empty input returns an empty result, and other columns, including `lang`, are ignored.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def identify_batch(texts: pa.Array) -> Columns:
        evidence = _compute_word_evidence(Words.of(texts), model)
        has_evidence = (np.diff(evidence.offsets) > 0) & bool(model.languages)
        proportions = np.zeros((len(texts), len(labels)))
        if has_evidence.any():
            proportions[has_evidence, :-1] = select_languages(
                evidence.of_texts(has_evidence), penalty
            ).T
        order = np.argsort(-proportions, axis=1, kind="stable")
        descending = np.take_along_axis(proportions, order, axis=1)
        present = descending > 0
        entries = pa.StructArray.from_arrays(
            [labels.take(order[present]), descending[present]], ["lang", "proportion"]
        )
        return {
            "lang_pred": labels.take(
                np.where(has_evidence, order[:, 0], len(model.languages))
            ),
            "score": descending[:, 0],
            "languages": to_lists(entries, lengths_to_offsets(present.sum(axis=1))),
        }

    schema = "lang_pred string, score double, languages array<struct<lang string, proportion double>>"
    return map_text_features(
        docs,
        identify_batch,
        schema,
        BATCH_BYTES // math.ceil(len(labels) / LANGUAGES_PER_FULL_BATCH),
    )


def select_languages(evidence: WordEvidence, penalty: float) -> np.ndarray:
    """Select languages greedily by penalised likelihood and return their proportions, one column per text."""
    n_languages = len(evidence.likelihoods)
    n_texts = len(evidence.offsets) - 1
    unrestricted = estimate_proportions(
        evidence, np.ones((n_languages, n_texts), dtype=bool)
    )
    ranks = np.argsort(np.argsort(-unrestricted, axis=0, kind="stable"), axis=0)
    min_gain = penalty * np.log1p(row_sums(evidence.counts, evidence.offsets))
    upper_bound = evidence.log_likelihood(unrestricted)

    proportions = (ranks == 0).astype(float)
    best_loglik = evidence.log_likelihood(proportions)
    active = np.ones(n_texts, dtype=bool)
    for n_selected in range(2, n_languages + 1):
        active &= upper_bound - best_loglik > min_gain
        if not active.any():
            break
        indices = np.flatnonzero(active)
        active_evidence = evidence.of_texts(active)
        candidate = estimate_proportions(
            active_evidence, ranks[:, indices] < n_selected
        )
        loglik = active_evidence.log_likelihood(candidate)
        active[indices] = accepted = loglik - best_loglik[indices] > min_gain[indices]
        proportions[:, indices[accepted]], best_loglik[indices[accepted]] = (
            candidate[:, accepted],
            loglik[accepted],
        )
    return proportions


def estimate_proportions(evidence: WordEvidence, allowed: np.ndarray) -> np.ndarray:
    """Run EM from uniform proportions over the `allowed` languages. Convergence is checked per text."""
    proportions = allowed / allowed.sum(axis=0)
    active_indices = np.arange(allowed.shape[1])
    for _ in range(MAX_EM_STEPS):
        joint = evidence.joint(proportions[:, active_indices])
        expected_counts = row_sums(
            joint * (evidence.counts / joint.sum(axis=0)), evidence.offsets
        ).astype(float)
        updated = expected_counts / expected_counts.sum(axis=0)
        unconverged = (
            np.abs(updated - proportions[:, active_indices]).max(axis=0) > EM_TOLERANCE
        )
        proportions[:, active_indices] = updated
        if not unconverged.any():
            break
        if not unconverged.all():
            active_indices = active_indices[unconverged]
            evidence = evidence.of_texts(unconverged)
    return proportions


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase and space-pad each word, replacing runs of characters other than letters and marks with one space."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(words), "", " ")
    return pc.replace_substring_regex(padded, r" ?[^\pL\pM ][^\pL\pM]*", " ")


def _ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each n-gram length, the hash bucket of the n-gram starting at every byte.

    N-grams that cross a word boundary get the sentinel bucket `2**BUCKET_BITS`.
    """
    bytes_left = offsets[1:][row_numbers(offsets)] - np.arange(len(data))
    ngrams = np.zeros(len(data), dtype=np.uint32)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        ngrams = ngrams << 8 | np.roll(data, 1 - length)
        yield np.where(
            bytes_left >= length,
            ngrams * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS,
            2**BUCKET_BITS,
        )


def _compute_word_evidence(words: Words, model: LanguageModel) -> WordEvidence:
    """Compute likelihoods and counts for the distinct words in each text, skipping words that contain no letters.

    Scores are divided by `MAX_NGRAM_LENGTH` so that each byte counts once rather than once per n-gram length.
    """
    data, offsets = flat_bytes(_normalize_words(words.vocabulary))
    log_probs = np.pad(model.log_probabilities, ((0, 0), (0, 1)))
    scores = row_sums(
        sum(
            log_probs.take(buckets, axis=1) for buckets in _ngram_buckets(data, offsets)
        ),
        offsets,
    )
    likelihoods = (
        np.exp((scores - scores.max(axis=0, initial=-np.inf)) / MAX_NGRAM_LENGTH)
        + FOREIGN_WORD_ODDS
    )

    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    packed_keys, counts = np.unique(
        (words.rows << 32 | words.codes)[has_letter[words.codes]], return_counts=True
    )
    text_offsets = np.searchsorted(packed_keys, np.arange(len(words.offsets)) << 32)
    return WordEvidence(
        likelihoods.take(packed_keys & 0xFFFFFFFF, axis=1),
        counts.astype(np.float32),
        text_offsets,
    )
