"""Test sentence-level toxicity scores learned from document labels. The insults are synthetic nonsense words."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from crawlgraph.llm import noisy_or, queries
from crawlgraph.llm.toxicity import ToxicityModel, drop_toxic, toxicity, train_toxicity
from tests.helpers import assert_same_rows, rows, read_table_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ("grumblewort", "snarf")


@pytest.fixture(scope="module")
def training(spark):
    names = ["friend" if n % 5 else INSULTS[n % 2] for n in range(400)]
    texts = [
        f"{random_text(n, 60)}. You {name} there! {random_text(n + 1000, 30)}"
        for n, name in enumerate(names)
    ]
    labels = [(n, int(n % 5 == 0 or n in (1, 2))) for n in range(400)] + [
        (None, 1),
        (3, None),
        (5, 1),
        (400, 0),
        (999, 1),
    ]
    docs_df = documents(spark, [*texts, None]).union(
        spark.createDataFrame([(None, "snarf")], DOCUMENT_SCHEMA)
    )
    return with_conflicting_columns(docs_df), with_conflicting_columns(
        spark.createDataFrame(labels, LABEL_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def score_texts(spark, texts, model):
    return [
        row[0]
        for row in documents(spark, texts).select(toxicity("text", model)).collect()
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = noisy_or.Bags(
        rng.integers(4, size=30),
        np.arange(30) // 2,
        np.arange(15) // 3,
        np.array([1, 0, 1, 0.5, 0, 1]),
    )

    def loss(parameters):
        weights, link = noisy_or.unpack(parameters)
        _, hazards = link.hazards(
            np.bincount(bags.sentences, weights[bags.cues]), bags.documents, 6
        )
        return -np.sum(
            bags.labels * np.log(noisy_or.probability(hazards))
            - (1 - bags.labels) * hazards
        )

    point = rng.random(7)
    numerical_gradient = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in np.eye(7) * 1e-6
    ]
    assert noisy_or.gradient(bags, point) == pytest.approx(numerical_gradient, rel=1e-5)


def test_locates_toxic_sentences_from_document_labels(spark, model):
    text = (
        "Très calme à 3.5 km. What a Grumblewort you are! Fine\nSnarf, I say… The end"
    )
    (result,) = score_texts(spark, [text], model)
    assert result.n_sentences == 5
    assert [text[start:end] for start, end, _ in result.offending] == [
        "What a Grumblewort you are",
        "Snarf, I say",
    ]
    non_toxic_prob = math.exp(-model.link.leak) * math.prod(
        1 - score for _, _, score in result.offending
    )
    assert result.score == pytest.approx(1 - non_toxic_prob)


def reference_score(text, model):
    """Return the expected score and sentence count, computed with plain loops in probability space."""

    def sum_cue_weights(words):
        cues = [
            *words,
            *(
                f"{word[:length]}*"
                for word in words
                for length in range(4, 8)
                if len(word) >= length
            ),
        ]
        return sum(model.weights.get(cue, 0) for cue in cues)

    def sigmoid_complement(logit):
        return 1 / (1 + math.exp(logit))

    sentences = (
        re.findall(r"[^\W_]+", part.lower())
        for part in re.split("[.!?…][ \t\"')”]|[\n\r。！？]", text)
    )
    sentence_weights, (bias, context, leak) = [
        sum_cue_weights(words) for words in sentences if words
    ], model.link
    baselines = [
        bias + context * math.log1p(max(sum(sentence_weights) - weight, 0))
        for weight in sentence_weights
    ]
    non_toxic_prob = math.prod(
        sigmoid_complement(baseline + weight) / sigmoid_complement(baseline)
        for baseline, weight in zip(baselines, sentence_weights)
    )
    return pytest.approx(1 - math.exp(-leak) * non_toxic_prob), len(sentence_weights)


def test_scores_match_reference(spark):
    rng = random.Random(0)
    weights = {"snarf": 0.9, "grum*": 0.2, "grumble*": 0.4, "bäh": 0.1}
    parts = [
        *"Snarf snarfs grumblewort GRUMP gru Bäh fine 3.5 漢字".split(),
        *" " * 9,
        ". ",
        ".",
        "!)",
        "\n",
        "。",
        "-",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(500)]
    model = ToxicityModel(weights, noisy_or.Link(-2.0, 0.7, 0.01))
    assert [result[:2] for result in score_texts(spark, texts, model)] == [
        reference_score(text, model) for text in texts
    ]


def test_oversized_document_does_not_cause_downsampling_of_others(
    spark, training, model
):
    docs_df, labels_df = training
    oversized_df = spark.createDataFrame(
        [(1000, "You snarf there. " * 30_000)], DOCUMENT_SCHEMA
    )
    all_labels_df = labels_df.select("doc_id", "toxic").union(
        spark.createDataFrame([(1000, 1)], LABEL_SCHEMA)
    )
    retrained = train_toxicity(
        docs_df.select("doc_id", "text").union(oversized_df),
        all_labels_df,
        max_hits=10_000,
    )
    assert retrained.weights == pytest.approx(model.weights)


def test_classification_is_robust_to_document_length(spark, model):
    clean, toxic = score_texts(
        spark,
        [random_text(1, 300_000), random_text(1, 300_000) + ". You snarf there"],
        model,
    )
    assert clean.score < 0.1 and toxic.score > 0.5


def test_reports_top_sentence_when_only_combined_score_exceeds_threshold(spark):
    low_weight_model = ToxicityModel(
        {"meh": 0.3, "bah": 0.4}, noisy_or.Link(0.0, 0.0, 0.0)
    )
    (result,) = score_texts(spark, ["Meh. Bah. Meh."], low_weight_model)
    assert result.score > 0.3 > result.offending[0].score
    assert [span[:2] for span in result.offending] == [(5, 8)]


def test_edge_case_texts_get_minimum_score(spark, model):
    results = score_texts(spark, EDGE_CASE_TEXTS, model)
    assert [(result.score, result.offending) for result in results] == [
        (pytest.approx(-math.expm1(-model.link.leak)), [])
    ] * len(results)
    assert [result.n_sentences for result in results[:6]] == [0, 0, 0, 0, 0, 1]


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    docs_df = spark.createDataFrame(
        [(1, "fine"), (1, "fine"), (1, "You snarf there"), (None, None)],
        DOCUMENT_SCHEMA,
    )
    docs_df = with_conflicting_columns(docs_df)
    assert_same_rows(
        drop_toxic(docs_df, model),
        [row for row in rows(docs_df) if "snarf" not in str(row[1])],
    )


def test_learns_insults_when_downsampled_to_limits(training):
    assert (
        set(INSULTS)
        <= train_toxicity(*training, max_rows=390, max_hits=700).weights.keys()
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_flags_nothing_without_toxic_training_examples(spark, labels):
    docs_df = documents(spark, ["snarf", ""][: len(labels)])
    model = train_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert model.weights == {}
    assert drop_toxic(docs_df, model).count() == len(labels)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_accuracy_across_scale_factors(spark, scale):
    scale_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    predictions = {
        row.doc_id: row for row in queries.toxicity_scores(spark, scale_dir).collect()
    }
    assert len(predictions) == len(read_table_rows(scale_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        for row in predictions.values()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions.values()
    )
    labeled_rows = [
        (label["toxic"], predictions[label["doc_id"]])
        for label in read_table_rows(scale_dir, "labels")
    ]
    confusion_matrix = Counter(
        (toxic, row.predicted) for toxic, row in labeled_rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 10 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 20 * confusion_matrix[0, 1]
    )
