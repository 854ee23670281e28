"""Train and apply a linear toxicity classifier, using the label model's probabilities as soft labels."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, count, xxhash64

from diurnal.frames import top_n_per_group
from diurnal.llm.batches import (
    BATCH_BYTES,
    Columns,
    limit_partitions,
    map_texts,
    split_batch,
)
from diurnal.llm.documents import text_or_empty
from diurnal.llm.exact_dedup import normalised_bytes
from diurnal.llm.toxicity.label_model import LabelModel, fit_label_model, sigmoid
from diurnal.llm.toxicity.terms import (
    TermCounts,
    select_terms_by_attribution,
    collect_term_counts,
    find_candidate_terms,
)
from diurnal.llm.toxicity.voters import (
    LEXICONS,
    PATTERNS,
    LabelingFunctions,
    terms_to_lexicons,
)
from diurnal.scratch import materialize, materialize_with_metrics

TOXICITY_THRESHOLD = 0.5

# L2 regularization strength, relative to the loss summed (not averaged) over the examples.
L2_PENALTY = 0.01
GRADIENT_STEPS = 600
# Term features are scaled down relative to lexicon features, so a term needs more examples to have the same effect.
TERM_SCALE = 0.25


class SparseMatrix(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ToxicityOptions:
    """The initial labeling functions and the limit on training examples collected to the driver.

    Additional lexicons are learned from at most `max_examples` labeled texts, and the classifier from at most as many
    texts labeled by the label model. Both consider every term in them. The label model uses the votes on all texts.
    """

    voters: LabelingFunctions = LabelingFunctions(LEXICONS, PATTERNS)
    max_examples: int = 20_000


@dataclass(frozen=True)
class Features:
    """The classifier's input features: term counts, lexicon match counts, text length and an intercept.

    `membership[i, j]` is true if term `i` is in lexicon `j`. This lets rare insults share a weight with common ones.
    """

    terms: pa.Array
    membership: np.ndarray

    @classmethod
    def of(cls, terms: list[str], labeling_functions: LabelingFunctions) -> "Features":
        lexicons = [
            set(lexicon.split()) for lexicon in labeling_functions.lexicons.values()
        ]
        vocabulary = sorted(set(terms).union(*lexicons))
        membership = np.array(
            [[term in lexicon for term in vocabulary] for lexicon in lexicons]
        ).T
        return cls(pa.array(vocabulary, pa.string()), membership)

    @property
    def width(self) -> int:
        return sum(self.membership.shape) + 2

    def matrix(self, counts: TermCounts) -> SparseMatrix:
        n_texts = len(counts.n_words)
        hits = [
            np.bincount(counts.rows, counts.counts * mask[counts.terms], n_texts)
            for mask in self.membership.T
        ]
        dense = np.column_stack(
            [
                *np.log2(1 + np.array(hits)),
                np.log10(1 + counts.n_words) / 4,
                np.ones(n_texts),
            ]
        )
        rows, columns = dense.nonzero()
        return SparseMatrix(
            np.append(counts.rows, rows),
            np.append(counts.terms, len(self.terms) + columns),
            np.append(TERM_SCALE * np.log2(1 + counts.counts), dense[rows, columns]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model, with the labeling functions and label model used to train it."""

    features: Features
    weights: np.ndarray
    voters: LabelingFunctions
    label_model: LabelModel

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, columns, values = self.features.matrix(
            TermCounts.of(texts, self.features.terms)
        )
        return sigmoid(np.bincount(rows, values * self.weights[columns], len(texts)))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, options: ToxicityOptions = ToxicityOptions()
) -> ToxicityModel:
    """Train on the texts in `docs` and on `labels` (`doc_id, toxic`), which may cover few or none of them.

    Null labels and labels for unknown documents are ignored. A document with several labels is toxic if any is toxic.

    Texts that differ only in whitespace share a content hash (`draw`) and are deduplicated in every step, since
    duplicates add no evidence. Their label is the fraction of the labeled duplicates that are toxic.
    """
    doc_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("double").alias("label")
    )
    text_hash = xxhash64(normalised_bytes(text_or_empty())).alias("draw")
    hashes, metrics = materialize_with_metrics(
        docs.select("doc_id", text_hash)
        .join(doc_labels, "doc_id", "left")
        .groupBy("draw")
        .agg(avg("label").alias("label")),
        n=count("*"),
        n_judged=count("label"),
    )
    gold_labels = materialize(
        _sample_by_hash(
            hashes.where("label IS NOT NULL"), metrics["n_judged"], options.max_examples
        )
    )
    texts = docs.select(text_hash, text_or_empty().alias("text")).join(
        broadcast(gold_labels), "draw", "left"
    )

    _, precise_terms, overused_terms = _learn_toxic_terms(
        _deduplicate_by_hash(texts.where("label IS NOT NULL")), options
    )
    learned_lexicons = terms_to_lexicons(precise_terms, "learned") | terms_to_lexicons(
        overused_terms, "overused"
    )
    labeling_functions = LabelingFunctions(
        {**options.voters.lexicons, **learned_lexicons}, options.voters.patterns
    )
    label_model = _fit_label_model_to_votes(texts, labeling_functions)

    def fill_missing_labels(batch: pa.RecordBatch) -> Columns:
        posterior = pa.array(
            label_model.posterior(labeling_functions.vote(batch["text"]))
        )
        return {
            "draw": batch["draw"],
            "text": batch["text"],
            "label": pc.coalesce(batch["label"], posterior),
        }

    [max_hash] = (
        _sample_by_hash(hashes, metrics["n"], options.max_examples)
        .agg(F.max("draw"))
        .first()
    )
    sample = _deduplicate_by_hash(texts.where(col("draw") <= max_hash))
    labeled = map_texts(
        sample,
        fill_missing_labels,
        "draw bigint, text string, label double",
        using=["draw", "label"],
    )
    examples, terms, _ = _learn_toxic_terms(labeled, options)
    features = Features.of(terms, labeling_functions)
    counts, posteriors = collect_term_counts(examples, features.terms)
    weights = _fit_logistic(features.matrix(counts), posteriors, features.width)
    return ToxicityModel(features, weights, labeling_functions, label_model)


def toxicity_probability(model: ToxicityModel) -> Column:
    """Return the probability that `text` is toxic. Null texts are scored as empty, and long texts are not truncated."""

    def score(texts: pa.Array) -> pa.Array:
        parts = split_batch(
            pa.record_batch({"text": texts}),
            pc.binary_length(texts).to_numpy(),
            BATCH_BYTES,
        )
        return pa.array(np.concatenate([model.score(part["text"]) for part in parts]))

    return arrow_udf(score, "double")(text_or_empty())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id, score, predicted` for each row, without a shuffle. A score of exactly 0.5 is predicted toxic.

    Null ids and duplicate rows pass through, empty input gives an empty result, and other columns are ignored.
    """
    scored = docs.select("doc_id", toxicity_probability(model).alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts as toxic, leaving all columns unchanged."""
    return docs.where(toxicity_probability(model) < TOXICITY_THRESHOLD)


def _sample_by_hash(df: DataFrame, n_rows: int, limit: int) -> DataFrame:
    """Return the `limit` rows with the lowest hashes.

    Hashes are uniform, so a threshold filter cuts the input to about `2 * limit` rows before any leave their tasks.
    """
    fraction = (2 * limit + 100) / max(n_rows, 1)
    return (
        df.where(col("draw") / 2.0**64 + 0.5 <= fraction).orderBy("draw").limit(limit)
    )


def _deduplicate_by_hash(texts: DataFrame) -> DataFrame:
    """Keep one row per content hash, since duplicates of a toxic text would make all its words candidate terms."""
    return top_n_per_group(
        texts.select("draw", "text", "label"), ["draw"], ["text"], 1, "number"
    ).drop("number")


def _learn_toxic_terms(
    examples: DataFrame, options: ToxicityOptions
) -> tuple[DataFrame, list[str], list[str]]:
    """Return the materialized examples and the toxic terms selected by document frequency and by term frequency."""
    examples = materialize(limit_partitions(examples, options.max_examples))
    candidates = find_candidate_terms(examples)
    terms = candidates["term"].combine_chunks()
    counts, labels = collect_term_counts(examples, terms)
    return examples, *(
        select_terms_by_attribution(terms, candidates[name].to_numpy(), counts, labels)
        for name in ("by_texts", "by_uses")
    )


def _fit_label_model_to_votes(
    texts: DataFrame, labeling_functions: LabelingFunctions
) -> LabelModel:
    votes = map_texts(
        texts,
        lambda batch: {
            "draw": batch["draw"],
            "ballot": labeling_functions.vote(batch["text"]),
            "label": batch["label"],
        },
        "draw bigint, ballot bigint, label double",
        using=["draw", "label"],
    )
    counts = votes.distinct().groupBy("ballot", "label").count().toArrow()
    counts = counts.sort_by([("ballot", "ascending"), ("label", "ascending")])
    return fit_label_model(
        *(counts[name].to_numpy() for name in ("ballot", "count", "label")),
        len(labeling_functions.names),
    )


def _fit_logistic(
    matrix: SparseMatrix, labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Minimize L2-regularized cross-entropy with projected AdaGrad, keeping term and lexicon weights non-negative."""
    rows, columns, values = matrix
    is_lexical = np.arange(n_features) < n_features - 2
    weights = np.zeros(n_features)
    squared_grad_sum = np.ones(n_features)
    weights[-1] = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1))
    for _ in range(GRADIENT_STEPS):
        errors = (
            sigmoid(np.bincount(rows, values * weights[columns], len(labels))) - labels
        )
        gradient = (
            np.bincount(columns, values * errors[rows], len(weights))
            + L2_PENALTY * weights * is_lexical
        )
        squared_grad_sum += gradient**2
        weights -= gradient / np.sqrt(squared_grad_sum)
        weights[is_lexical & (weights < 0)] = 0
    return weights
