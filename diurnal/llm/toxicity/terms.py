"""Extract terms from texts and select those associated with the toxic label.

A term is either a lowercased word stripped of surrounding punctuation, or a stem such as `idio*`, which matches every
word with that prefix.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from diurnal.llm.batches import Columns, map_texts
from diurnal.llm.ragged import list_offsets, row_numbers, to_lists
from diurnal.llm.words import Words, positions_in

PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
STEM_MARKER = "*"
STEM_LENGTHS = (4, 5, 7)
# Longer words are represented only by their stems, which bounds the model size.
MAX_WORD_LENGTH = 64

# A long text contains almost any term by chance, so term frequencies are normalized per passage of this many words.
PASSAGE_WORDS = 200
# Cap on a term's frequency in one example, since further occurrences add no information.
MAX_TERM_FREQUENCY = 3

# A term is a candidate if toxic examples account for at least this count and share of its texts or occurrences.
MIN_TOXIC_SUPPORT = 2.5
MIN_TOXIC_SHARE = {"texts": 0.9, "uses": 0.7}
# A candidate is selected if its total attribution is at least this fraction of one example.
MIN_ATTRIBUTION = 0.15
ATTRIBUTION_STEPS = 3


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term matrix, sorted by row: text `rows[i]` contains term id `terms[i]`, `counts[i]` times."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, known_terms: pa.Array) -> "TermCounts":
        """Count the occurrences of `known_terms` in each text."""
        words = Words.of(texts)
        return cls._count(
            words, positions_in(_expand_to_terms(words.vocabulary), known_terms)
        )

    @classmethod
    def of_all(cls, texts: pa.Array) -> tuple["TermCounts", pa.Array]:
        """Count every term in each text, and return the counts with the term vocabulary."""
        words = Words.of(texts)
        encoded = _expand_to_terms(words.vocabulary).dictionary_encode()
        return (
            cls._count(words, encoded.indices.fill_null(-1).to_numpy()),
            encoded.dictionary,
        )

    @classmethod
    def _count(cls, words: Words, term_ids: np.ndarray) -> "TermCounts":
        term_ids = term_ids.reshape(1 + len(STEM_LENGTHS), len(words.vocabulary))
        match_indices = np.flatnonzero((term_ids >= 0).any(axis=0)[words.codes])
        terms = term_ids[:, words.codes[match_indices]]
        packed_keys, counts = np.unique(
            (words.rows[match_indices] << 32 | terms)[terms >= 0], return_counts=True
        )
        return cls(packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts, words.lengths)

    @property
    def rates(self) -> np.ndarray:
        """The `counts` normalized per passage. A text shorter than `PASSAGE_WORDS` counts as one passage."""
        return self.counts * np.minimum(1, PASSAGE_WORDS / self.n_words[self.rows])


def stem_length(term: str) -> int | None:
    """Return the prefix length of a stem, or None for a whole word."""
    return len(term) - 1 if term.endswith(STEM_MARKER) else None


def find_candidate_terms(examples: DataFrame) -> pa.Table:
    """Return all candidate toxic terms in `examples` (`text, label`) as `term, by_texts, by_uses`, sorted by term.

    `by_texts` (document frequency) means that almost only toxic texts contain the term, which is precise but needs many
    examples. `by_uses` (term frequency) means that toxic texts use it far more often, which needs only a few. Labels
    are probabilities of toxicity.
    """

    def count_terms(batch: pa.RecordBatch) -> Columns:
        counts, terms = TermCounts.of_all(batch["text"])
        freqs = np.minimum(counts.rates, MAX_TERM_FREQUENCY)
        labels = batch["label"].to_numpy()[counts.rows]
        weights = {
            "texts": None,
            "toxic_texts": labels,
            "uses": freqs,
            "toxic_uses": freqs * labels,
        }
        return {"term": terms} | {
            name: np.bincount(counts.terms, weight) for name, weight in weights.items()
        }

    def is_candidate(metric: str) -> Column:
        threshold = greatest(
            lit(MIN_TOXIC_SUPPORT), MIN_TOXIC_SHARE[metric] * col(metric)
        )
        return (col(f"toxic_{metric}") >= threshold).alias(f"by_{metric}")

    schema = (
        "term string, texts bigint, toxic_texts double, uses double, toxic_uses double"
    )
    partials = map_texts(examples, count_terms, schema, using=["label"])
    totals = partials.groupBy("term").agg(
        *(F.round(F.sum(name), 6).alias(name) for name in partials.columns[1:])
    )
    candidates = totals.select("*", *map(is_candidate, MIN_TOXIC_SHARE)).where(
        "by_texts OR by_uses"
    )
    return candidates.select("term", "by_texts", "by_uses").toArrow().sort_by("term")


def select_terms_by_attribution(
    terms: pa.Array, is_candidate: np.ndarray, counts: TermCounts, labels: np.ndarray
) -> list[str]:
    """Return the candidate terms that explain the toxic labels rather than merely co-occur with them.

    Each toxic example distributes its label over its candidates, in proportion to their total attribution across all
    examples, so harmless words that co-occur with a common insult get almost none. An example contributes at most 1,
    so at most `1 / MIN_ATTRIBUTION` terms are selected per example, regardless of the number of candidates.
    """
    attribution = is_candidate.astype(float)
    for _ in range(ATTRIBUTION_STEPS):
        weights = counts.counts * attribution[counts.terms]
        shares = weights / np.maximum(
            np.bincount(counts.rows, weights)[counts.rows], 1e-9
        )
        attribution = np.bincount(
            counts.terms, shares * labels[counts.rows], len(terms)
        )
    return terms.filter(attribution >= MIN_ATTRIBUTION).to_pylist()


def collect_term_counts(
    examples: DataFrame, terms: pa.Array
) -> tuple[TermCounts, np.ndarray]:
    """Collect the counts of `terms` and the labels from a bounded `draw, text, label` DataFrame, sorted by `draw`."""

    def count_terms(batch: pa.RecordBatch) -> Columns:
        counts = TermCounts.of(batch["text"], terms)
        offsets = np.searchsorted(counts.rows, np.arange(batch.num_rows + 1))
        return {
            "draw": batch["draw"],
            "label": batch["label"],
            "n_words": counts.n_words,
            "terms": to_lists(counts.terms.astype(np.int32), offsets),
            "counts": to_lists(counts.counts.astype(np.int32), offsets),
        }

    schema = (
        "draw bigint, label double, n_words bigint, terms array<int>, counts array<int>"
    )
    table = (
        map_texts(examples, count_terms, schema, using=["draw", "label"])
        .toArrow()
        .sort_by("draw")
    )
    term_ids = table["terms"].combine_chunks()
    counts = table["counts"].combine_chunks()
    entries = (
        row_numbers(list_offsets(term_ids)),
        term_ids.flatten().to_numpy(),
        counts.flatten().to_numpy(),
    )
    return TermCounts(*entries, table["n_words"].to_numpy()), table["label"].to_numpy()


def _expand_to_terms(vocabulary: pa.Array) -> pa.Array:
    """Return the normalized words followed by their stems of each length, with null where a word has no such term."""
    words = pc.utf8_trim(pc.utf8_lower(vocabulary), PUNCTUATION)
    lengths = pc.utf8_length(words).to_numpy()
    terms = [pc.if_else((lengths > 0) & (lengths <= MAX_WORD_LENGTH), words, None)]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), STEM_MARKER, ""
        )
        terms.append(pc.if_else(lengths >= length, stems, None))
    return pa.concat_arrays(terms)
