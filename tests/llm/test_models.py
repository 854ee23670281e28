"""Test the class bigram model, language identification and quality scoring on corpora with known structure."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from diurnal.llm.class_model import ClassModelOptions, fit_class_model, score_texts
from diurnal.llm.exchange import exchange_gains, log_likelihood
from diurnal.llm.languages import (
    WordEvidence,
    estimate_proportions,
    fit_language_model,
    identify_languages,
)
from diurnal.llm.quality import QualityRules, fit_log_ratios, score_quality
from tests import rows
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents,
    lower_words_of,
    generate_text,
)

PARTS_OF_SPEECH = [
    ["the", "a", "some"],
    ["cat", "dog", "bird", "fish"],
    ["runs", "sleeps", "eats"],
]
ALPHABETS = {"aa": "aeinrst", "bb": "aoulmkt", "cc": "иаеонт"}


def generate_sentences(count):
    rng = random.Random(0)
    return [
        " ".join(rng.choice(pos_words) for pos_words in PARTS_OF_SPEECH * 2)
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def language_model(spark):
    texts = [
        (generate_text((lang, i), 100, letters), lang)
        for lang, letters in ALPHABETS.items()
        for i in range(20)
    ]
    return fit_language_model(rows.table(spark, texts, "text string, lang string"))


def test_exchange_gain_equals_change_in_log_likelihood():
    bigrams = np.random.default_rng(0).integers(0, 9, (8, 8)).astype(float)
    bigrams += bigrams.T + 5 * np.roll(np.eye(8), 1, axis=1)

    def count_class_bigrams(last_word_class):
        membership = np.eye(4)[[0, 1, 2, 3, 1, 2, 3, last_word_class]]
        return membership.T @ bigrams @ membership

    other_membership = np.eye(4)[[0, 1, 2, 3, 1, 2, 3]]
    gains = exchange_gains(
        count_class_bigrams(1),
        1,
        bigrams[7, :7] @ other_membership,
        bigrams[:7, 7] @ other_membership,
        bigrams[7, 7],
    )
    likelihoods = np.array(
        [log_likelihood(count_class_bigrams(target)) for target in range(4)]
    )
    np.testing.assert_allclose(
        gains - gains[1], likelihoods - likelihoods[1], atol=1e-8
    )


def test_exchange_clustering_recovers_parts_of_speech(spark):
    model = fit_class_model(
        make_documents(spark, generate_sentences(300)),
        ClassModelOptions(n_classes=6, steps=10),
    )
    classes = [set(model.classes(pa.array(pos_words))) for pos_words in PARTS_OF_SPEECH]
    assert sum(map(len, classes)) == len(set().union(*classes))
    assert (model.symbol_classes == 0).sum() == 1


def test_rare_words_in_large_corpus_are_clustered_by_context_not_suffix(
    spark, without_broadcasts
):
    nouns = ["duckling", "x" * 40 + "ling"]
    verbs = ["waddling", "y" * 40 + "ling"]
    rare_word_texts = [
        f"the {noun} runs a dog {verb}" for noun, verb in zip(nouns, verbs, strict=True)
    ]
    docs = make_documents(
        spark, [" ".join(generate_sentences(1000))] * 100 + rare_word_texts * 5
    )
    model = fit_class_model(docs, ClassModelOptions(n_classes=6, steps=10))
    assert model.n_tokens > 600_000 and model.class_bigrams.sum() == model.n_tokens
    classes = model.classes(pa.array(nouns + verbs))
    assert set(classes[:2]).isdisjoint(classes[2:])


def test_scores_match_reference_for_broadcast_and_joined_counts(spark):
    train_texts, test_texts = [
        *generate_sentences(30),
        *(generate_text(i, 20) for i in range(30)),
        None,
    ], ["The cat zzz", generate_text(1, 40), ""]
    test_texts += train_texts[30:60]
    options = ClassModelOptions(n_classes=5, steps=2, shared_share=0.01)
    model = fit_class_model(make_documents(spark, train_texts), options)

    words = sorted(
        {word for text in train_texts + test_texts for word in lower_words_of(text)}
    )
    class_by_word = dict(zip(words, model.classes(pa.array(words)), strict=True))

    def tokenize(text):
        return [
            (None, 0),
            *((word, class_by_word[word]) for word in lower_words_of(text)),
            (None, 0),
        ]

    token_counts = Counter(
        token for text in train_texts for token in tokenize(text)[1:]
    )
    transition_counts = Counter(
        (a[1], b[1]) for text in train_texts for a, b in pairwise(tokenize(text))
    )
    tokens_per_class = Counter(c for _, c in token_counts.elements())
    types_per_class = Counter(c for word, c in token_counts if word)

    def bigram_probability(a, b):
        return (
            (transition_counts[a[1], b[1]] + 1)
            / (tokens_per_class[a[1]] + 5)
            * (token_counts[b] + 1)
            / (tokens_per_class[b[1]] + types_per_class[b[1]] + 1)
        )

    expected = [
        sum(
            math.log10(bigram_probability(*bigram))
            for bigram in pairwise(tokenize(text))
        )
        for text in test_texts
    ]
    n_broadcast = len(model.frequent.words)
    n_joined = model.vocabulary.where("symbol IS NOT NULL").count()
    assert 0 < n_broadcast < n_broadcast + n_joined < model.n_types
    assert [
        row.score
        for row in collect_sorted_by_id(
            score_texts(make_documents(spark, test_texts), model)
        )
    ] == pytest.approx(expected)


def test_model_fit_on_empty_corpus_scores_all_tokens_as_unknown(spark):
    model = fit_class_model(
        make_documents(spark, []), ClassModelOptions(n_classes=10, steps=1)
    )
    [actual] = score_texts(make_documents(spark, ["two words"]), model).collect()
    assert (actual.n_tokens, actual.n_known, actual.base_score, actual.score) == (
        3,
        0,
        0,
        -3,
    )


def test_expectation_maximisation_finds_maximum_likelihood_proportions():
    evidence = WordEvidence(
        np.array([[0.9, 0.1], [0.2, 0.8]]), np.array([55.0, 45.0]), np.array([0, 2])
    )
    assert estimate_proportions(
        evidence, np.ones((2, 1), dtype=bool)
    ).ravel() == pytest.approx([0.5, 0.5])
    skewed_evidence = WordEvidence(
        evidence.likelihoods, np.array([76.0, 24.0]), evidence.offsets
    )
    assert estimate_proportions(
        skewed_evidence, np.ones((2, 1), dtype=bool)
    ).ravel() == pytest.approx([0.8, 0.2], abs=0.01)


def test_detects_mixed_languages_but_ignores_single_foreign_word(spark, language_model):
    mixtures = [
        {"bb": 140, "aa": 60},
        {"cc": 150, "aa": 90, "bb": 60},
        {"aa": 199, "cc": 1},
    ]
    texts = [
        " ".join(generate_text(n, n, ALPHABETS[lang]) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    actual = collect_sorted_by_id(
        identify_languages(make_documents(spark, texts), language_model)
    )
    expected = [{"bb": 0.7, "aa": 0.3}, {"cc": 0.5, "aa": 0.3, "bb": 0.2}, {"aa": 1}]
    assert [dict(row.languages) for row in actual] == [
        pytest.approx(proportions, abs=0.03) for proportions in expected
    ]
    assert all((row.lang_pred, row.score) == row.languages[0] for row in actual)


def test_language_ties_break_alphabetically_and_empty_model_predicts_undetermined(
    spark,
):
    tied_df = rows.table(
        spark, [("same text", "b"), ("same text", "a")], "text string, lang string"
    )
    for train_df, expected in ((tied_df, "a"), (tied_df.limit(0), "und")):
        predictions_df = identify_languages(
            make_documents(spark, ["text"]), fit_language_model(train_df)
        )
        assert predictions_df.first().lang_pred == expected


def test_quality_score_is_length_normalised_log_ratio(spark, capsys):
    # The trusted corpus has 20 n-grams and the raw corpus has 60, so each n-gram of "good" has an observed count
    # of 10 and an expected count of 10/3.
    trusted_df = make_documents(spark, ["good"] * 10)
    raw_df = make_documents(spark, ["good"] * 10 + ["junk"] * 20)
    log_ratios = fit_log_ratios(trusted_df, raw_df, n_buckets=1024, prior=1)
    good_score = math.log(11 / (10 / 3 + 1))
    junk_score = math.log(1 / (20 / 3 + 1))
    docs = make_documents(spark, ["good", "junk", "junk " * 1000, "unknown"])
    scored_df = score_quality(
        docs, log_ratios, QualityRules(min_words=1, max_repeat_percent=100, min_score=0)
    )
    assert [row.score for row in collect_sorted_by_id(scored_df)] == pytest.approx(
        [good_score, junk_score, junk_score * 1001 / 2000, 0], abs=1e-4
    )
    assert [row.kept for row in collect_sorted_by_id(scored_df)] == [
        True,
        False,
        False,
        True,
    ]
    scored_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_repeated_word_limit_of_20_percent_is_inclusive(spark):
    texts = [
        " ".join(["a b c d e", *map(str, range(n)), "a b c d e"]) for n in (40, 39)
    ]
    actual = collect_sorted_by_id(score_quality(make_documents(spark, texts), [0.0]))
    assert [(row.n_repeat_words, row.kept) for row in actual] == [
        (10, True),
        (10, False),
    ]
