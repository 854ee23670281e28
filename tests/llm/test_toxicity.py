"""Tests for the labeling functions, label model and toxicity classifier. The abusive texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from diurnal.llm.documents import in_fold
from diurnal.llm.queries import TOXICITY_TEST_FOLD, train_toxicity_model
from diurnal.llm.toxicity.classifier import ToxicityOptions, fit_toxicity_model
from diurnal.llm.toxicity.label_model import fit_label_model
from diurnal.llm.toxicity.terms import PASSAGE_WORDS, TermCounts
from diurnal.llm.toxicity.voters import LEXICONS, PATTERNS, LabelingFunctions
from tests import rows
from tests.llm.corpora import make_documents, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"


def predict_toxic(model, *texts):
    return (model.score(pa.array(texts)) >= 0.5).tolist()


def test_labeling_functions_flag_expected_categories():
    labeling_functions = LabelingFunctions(LEXICONS, PATTERNS)
    expected = {
        "You are such an IDIOT.": {"insults", "name_calling"},
        "shut up, or I will hurt you": {"dismissal", "threat"},
        "fucking sh*t": {"profanity", "masked_profanity"},
        "THIS IS TOO LOUD!": {"shouting"},
        "a foolproof scumble": set(),
        "": set(),
    }
    vote_masks = labeling_functions.vote(pa.array(list(expected)))
    actual = [
        {name for bit, name in enumerate(labeling_functions.names) if mask >> bit & 1}
        for mask in vote_masks
    ]
    assert actual == list(expected.values())


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    rates = np.array([[0.02, 0.05, 0.01, 0.1, 0.1], [0.8, 0.6, 0.5, 0.3, 0.3]])
    votes = rng.random((200_000, 5)) < rates[(rng.random(200_000) < 0.2).astype(int)]
    votes[:, 4] = votes[:, 3]
    vote_masks, counts = np.unique(votes @ (1 << np.arange(5)), return_counts=True)
    model = fit_label_model(
        vote_masks, counts, np.full(len(vote_masks), np.nan), n_voters=5
    )

    assert model.toxic_share == pytest.approx(0.2, abs=0.02)
    np.testing.assert_allclose(model.flag_rates, rates, atol=0.05)
    assert model.accuracies.argmax() == 0 and (model.correlations[:, 3, 4] > 0.99).all()
    # Two perfectly correlated labeling functions count as one weak signal, unlike two independent ones.
    correlated, independent = model.posterior(np.array([0b11000, 0b00011]))
    assert correlated < 0.1 and independent > 0.9


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    abusive_phrases = [
        "stupid worthless scum grobnik",
        "pathetic idiot",
        "grobnik vile trash",
        "disgusting moron grobnik",
    ]
    texts = [
        f"{generate_text(i, 30)} {abusive_phrases[i // 5 % 4] if i % 5 == 0 else ''}"
        for i in range(400)
    ]
    model = fit_toxicity_model(
        make_documents(spark, texts), rows.table(spark, [], LABEL_SCHEMA)
    )
    clean_text = generate_text("new", 30)
    assert predict_toxic(model, f"{clean_text} pathetic idiot", clean_text, "") == [
        True,
        False,
        False,
    ]
    clean_score, jargon_score = model.score(
        pa.array([clean_text, f"{clean_text} grobnik"])
    )
    assert jargon_score > 10 * clean_score


def test_learns_stems_from_capped_label_sample_without_builtin_labeling_functions(
    spark,
):
    texts = [
        f"{generate_text(i, 50)} {f'zorg{i} Zorg{i % 7}!' if i % 5 == 0 else ''}"
        for i in range(600)
    ]
    labels = rows.table(spark, [(i, int(i % 5 == 0)) for i in range(400)], LABEL_SCHEMA)
    model = fit_toxicity_model(
        make_documents(spark, texts),
        labels,
        ToxicityOptions(LabelingFunctions({}, {}), max_examples=200),
    )
    assert model.voters.lexicons["learned_stems_4"] == "zorg*"
    assert predict_toxic(
        model, f"zorgful {generate_text('new', 50)} zorgish", generate_text("new", 50)
    ) == [True, False]


def test_term_rates_are_normalized_per_passage():
    texts = pa.array(
        ["zorg and zorg", "", "zorg " * 2 + "word " * (4 * PASSAGE_WORDS - 2)]
    )
    counts = TermCounts.of(texts, pa.array(["zorg"]))
    assert (counts.rows.tolist(), counts.counts.tolist(), counts.rates.tolist()) == (
        [0, 2],
        [2, 2],
        [2, 0.5],
    )


def test_learns_overused_word_despite_rare_occurrences_in_long_clean_texts(spark):
    toxic_texts = [f"zorg {generate_text(i, 30)} zorg zorg" for i in range(4)]
    long_clean_texts = [f"{generate_text(i, 3000)} zorg" for i in range(4, 6)]
    texts = [
        *toxic_texts,
        *long_clean_texts,
        *(generate_text(i, 50) for i in range(6, 200)),
    ]
    labels = rows.table(
        spark,
        [(i, int(text in toxic_texts)) for i, text in enumerate(texts)],
        LABEL_SCHEMA,
    )
    model = fit_toxicity_model(
        make_documents(spark, texts), labels, ToxicityOptions(LabelingFunctions({}, {}))
    )
    assert (
        model.voters.lexicons["learned_words"],
        model.voters.lexicons["overused_words"],
    ) == ("", "zorg")
    assert predict_toxic(
        model,
        f"zorg zorg {generate_text('new', 30)} zorg",
        f"zorg {generate_text('new', 3000)}",
    ) == [True, False]


def fit_with_extra_rows(spark, extra_rows, **options):
    """Fit a model on 400 synthetic texts (20% toxic) plus the `(text, toxic)` pairs in `extra_rows`."""
    examples = [
        (f"{generate_text(i, 50)} {'zorg zorg' * (i % 5 == 0)}", int(i % 5 == 0))
        for i in range(400)
    ] + extra_rows
    labels = rows.table(
        spark, [(i, toxic) for i, (_, toxic) in enumerate(examples)], LABEL_SCHEMA
    )
    return fit_toxicity_model(
        make_documents(spark, [text for text, _ in examples]),
        labels,
        ToxicityOptions(**options),
    )


@pytest.mark.parametrize("max_examples", [20_000, 200])
def test_training_deduplicates_repeated_long_toxic_text(spark, max_examples):
    long_text = f"stupid scum {generate_text('long', 3000, 'bcdfhlmpu')}"
    duplicates_model = fit_with_extra_rows(
        spark,
        [(long_text + " " * (i % 50), 1) for i in range(200)],
        max_examples=max_examples,
    )
    clean_text = generate_text("new", 50)
    assert predict_toxic(
        duplicates_model, f"{clean_text} zorg zorg", clean_text, long_text[-300:]
    ) == [True, False, False]

    baseline_model = fit_with_extra_rows(
        spark, [(long_text, 1)], max_examples=max_examples
    )
    assert (
        duplicates_model.voters == baseline_model.voters
        and duplicates_model.label_model.toxic_share
        == baseline_model.label_model.toxic_share
    )
    assert np.array_equal(duplicates_model.weights, baseline_model.weights)


def test_single_mislabeled_duplicate_does_not_make_text_toxic(spark):
    text = generate_text("copied", 50)
    model = fit_with_extra_rows(spark, [(text, int(i == 0)) for i in range(200)])
    assert model.label_model.toxic_share == pytest.approx(81.005 / 403)
    assert predict_toxic(model, text) == [False]


def test_learns_all_toxic_terms_without_lexicon_size_limit(spark):
    insults = [f"{i:03x}" for i in range(2100)]
    texts = [f"{insult} {filler}" for insult in insults for filler in "xyz"]
    texts += [f"{generate_text(i, 3, 'mnopq')} {'x y z ' * 3}" for i in range(1000)]
    labels = rows.table(
        spark, [(i, int(i < 3 * len(insults))) for i in range(len(texts))], LABEL_SCHEMA
    )
    model = fit_toxicity_model(
        make_documents(spark, texts), labels, ToxicityOptions(LabelingFunctions({}, {}))
    )
    assert model.voters.lexicons["learned_words"].split() == insults
    assert all(predict_toxic(model, *insults))


def test_holdout_labels_do_not_leak_into_training(spark):
    docs = make_documents(
        spark,
        [f"{generate_text(i, 20)} {'zorg zorg' * (i % 4 == 0)}" for i in range(200)],
    )
    labels = docs.select("doc_id", (col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    flipped_labels = labels.withColumn(
        "toxic", col("toxic").bitwiseXOR(in_fold(*TOXICITY_TEST_FOLD).cast("int"))
    )
    assert np.array_equal(
        train_toxicity_model(docs, labels).weights,
        train_toxicity_model(docs.repartition(3), flipped_labels).weights,
    )
