"""Personal data (PII) detection and redaction, using a weakly supervised model that needs no manual labels.

1. The :mod:`span_labelers` vote on every candidate span in the corpus, and Spark counts each vote pattern.
2. The :mod:`label_model` uses these counts to estimate each labeler's accuracy for each kind of span.
3. Its probabilities are the targets of a logistic regression on the votes and on features of the span and its
   context. The regression is also trained with the votes masked, so it generalizes to spans where labelers abstain.
"""

from __future__ import annotations

import hmac
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.llm import ragged
from crawlgraph.llm.label_model import estimate_accuracies, log_odds, posterior, sigmoid
from crawlgraph.llm.span_labelers import (
    KINDS,
    LABELERS,
    Candidate,
    Coverage,
    candidates,
)
from crawlgraph.llm.texts import map_texts
from crawlgraph.operators.skew import top_n_per_group
from crawlgraph.runtime import staged

RULE_KINDS = tuple(kind.name for kind in KINDS if kind.rule)
THRESHOLD = 0.7
EXAMPLES_PER_PATTERN = 200

_EXAMPLES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.int32(),
            "votes": pa.list_(pa.int32()),
            "features": pa.list_(pa.int32()),
        }
    )
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": "string",
            "start": "int64",
            "end": "int64",
            "by_rule": "bool",
            "score": "double",
        }
    )
)
_PATTERN_KEY = ["kind", "votes"]
_FEATURE_BUCKETS = 1 << 16
# Logit of a span with no evidence from votes or features.
_PRIOR_LOGIT = -0.5
_RIDGE, _STEP_SIZE, _STEPS = 1.0, 0.3, 300
# Kinds in which whitespace and punctuation are only separators.
_GROUPED_KINDS = ("card", "phone", "iban", "ssn")
_PSEUDONYM_BYTES, _LEAST_KEY_BYTES = 10, 16


class SpanModel(NamedTuple):
    """Per-kind labeler ``accuracies``, plus the classifier's per-kind ``vote_weights`` and shared ``feature_weights``."""

    accuracies: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def score(self, span: Candidate) -> float:
        """Return the probability that a candidate is personal data."""
        feature_logit = self.feature_weights.take(span.features, mode="wrap").sum()
        return float(
            sigmoid(
                _PRIOR_LOGIT + self.vote_weights[span.kind] @ span.votes + feature_logit
            )
        )

    def reliabilities(self) -> dict[str, dict[str, float]]:
        """Return the estimated accuracy by kind and labeler."""
        return {
            kind.name: dict(zip(LABELERS, row))
            for kind, row in zip(KINDS, self.accuracies.tolist())
        }


def train_span_model(
    docs: DataFrame,
    text_column: str = "text",
    examples_per_pattern: int = EXAMPLES_PER_PATTERN,
) -> SpanModel:
    """Estimate labeler accuracies from all of ``docs`` and train a span classifier on the weighted votes.

    Identical spans in identical contexts are deduplicated, so duplicate texts and rows have no effect. The classifier
    is fitted on a stratified sample of at most ``examples_per_pattern`` spans per kind and vote pattern (at most
    2,430 combinations). If there are no candidates, as with empty input, the model is an unweighted vote.
    """

    def extract_examples(texts: pa.Array) -> pa.Array:
        examples_per_text = (
            [(span.kind, span.votes, span.features) for span in spans]
            for spans in candidates(texts)
        )
        return pa.array(examples_per_text, _EXAMPLES_TYPE)

    examples = map_texts(
        text_column,
        extract_examples,
        "array<struct<kind int, votes array<int>, features array<int>>>",
    )
    with staged(docs.select(F.inline(examples)).distinct()) as spans:
        patterns = spans.groupBy(*_PATTERN_KEY).count().orderBy(*_PATTERN_KEY).toArrow()
        sample = _sample_per_pattern(
            spans, docs.sparkSession.createDataFrame(patterns), examples_per_pattern
        )
    kinds = patterns["kind"].to_numpy()
    votes = _vote_matrix(patterns)
    counts = patterns["count"].to_numpy()
    accuracies = np.array(
        [
            estimate_accuracies(votes[kinds == kind], counts[kinds == kind])
            for kind in range(len(KINDS))
        ]
    )
    return _fit_classifier(sample, accuracies)


def detect_personal_data(
    text: Column | str, model: SpanModel, threshold: float = THRESHOLD
) -> Column:
    """Return each text's personal data spans, sorted by ``start`` and ``kind``. Offsets are code points, ``end`` exclusive.

    ``by_rule`` spans are well-formed email addresses, IPv4 addresses, card numbers and international phone numbers.
    They are kept regardless of ``score`` and may overlap if their kinds differ. The model adds spans that reach
    ``threshold`` and overlap neither a rule-based span nor a higher-scoring one; ties go to the earliest span. Texts
    are never truncated, and null or empty texts have no spans. The result is a column expression, so it preserves all
    rows and other columns, including for empty input or duplicate rows.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                list(_select_spans(spans, model, threshold))
                for spans in candidates(texts)
            ),
            _SPANS_TYPE,
        )

    return map_texts(
        text,
        detect_spans,
        "array<struct<kind string, start long, end long, by_rule boolean, score double>>",
    )


def redact(
    text: Column | str,
    model: SpanModel,
    threshold: float = THRESHOLD,
    key: bytes | None = None,
) -> Column:
    """Replace the spans found by :func:`detect_personal_data` with placeholders such as ``<EMAIL>``.

    Overlapping spans are replaced by the first span's placeholder. With a secret ``key``, each placeholder includes an
    HMAC pseudonym, as in ``<EMAIL:3fa9...>``. A value always gets the same pseudonym, regardless of digit grouping and,
    except for secrets, of letter case. This needs no lookup table and no shuffle. Anyone with the key can verify a
    guessed value, so keys shorter than 16 bytes are rejected.
    """
    if key is not None and len(key) < _LEAST_KEY_BYTES:
        raise ValueError(f"a key must have at least {_LEAST_KEY_BYTES} bytes")

    def redact_text(text_scalar: pa.Scalar, spans: Sequence[Candidate]) -> str:
        original = text_scalar.as_py()
        parts = []
        cursor = 0
        for kind, start, end, _, _ in _select_spans(spans, model, threshold):
            if start >= cursor:
                parts += original[cursor:start], _redaction_placeholder(
                    kind, original[start:end], key
                )
            cursor = max(cursor, end)
        return "".join(parts) + original[cursor:]

    return map_texts(
        text,
        lambda texts: pa.array(map(redact_text, texts, candidates(texts)), pa.string()),
        "string",
    )


def _redaction_placeholder(kind: str, value: str, key: bytes | None) -> str:
    if key is None:
        return f"<{kind.upper()}>"
    if kind in _GROUPED_KINDS:
        value = "".join(filter(str.isalnum, value))
    message = f"{kind} {value if kind == 'secret' else value.casefold()}"
    return f"<{kind.upper()}:{hmac.digest(key, message.encode(), 'sha256')[:_PSEUDONYM_BYTES].hex()}>"


def _sample_per_pattern(spans: DataFrame, patterns: DataFrame, limit: int) -> pa.Table:
    """Sample up to ``limit`` spans per pattern by lowest hash, using the pattern's ``count`` to prefilter unlikely spans."""
    uniform_hash = F.xxhash64("features") / 2.0**64 + 0.5
    prefiltered = spans.join(F.broadcast(patterns), _PATTERN_KEY).where(
        uniform_hash * F.col("count") <= 2 * limit
    )
    return (
        top_n_per_group(prefiltered, _PATTERN_KEY, [uniform_hash, "features"], limit)
        .orderBy(*_PATTERN_KEY, "rank")
        .toArrow()
    )


def _select_spans(
    spans: Sequence[Candidate], model: SpanModel, threshold: float
) -> Iterator[tuple]:
    coverage, selected = Coverage(), []
    for span, score in sorted(
        ((span, model.score(span)) for span in sorted(spans)),
        key=lambda scored: -scored[1],
    ):
        if span.by_rule or score >= threshold and not coverage.overlaps(span):
            coverage.add(span)
            selected.append((span, score))
    return (
        (KINDS[span.kind].name, span.start, span.end, span.by_rule, score)
        for span, score in sorted(selected)
    )


def _vote_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(LABELERS))
    )


def _fit_classifier(sample: pa.Table, accuracies: np.ndarray) -> SpanModel:
    """Minimize cross-entropy against the label model's probabilities using AdaGrad, both with and without the votes.

    The ridge penalty shrinks each vote weight towards its labeler's log-odds, and all other weights towards zero.
    """
    kinds = sample["kind"].to_numpy()
    votes = _vote_matrix(sample)
    features = sample["features"].combine_chunks()
    row_indices = ragged.offsets_to_row_indices(
        ragged.lengths_to_offsets(features.value_lengths().to_numpy())
    )
    feature_indices = features.flatten().to_numpy() % _FEATURE_BUCKETS
    vote_indices = (
        _FEATURE_BUCKETS + kinds[:, None] * len(LABELERS) + np.arange(len(LABELERS))
    )
    targets = posterior(votes, accuracies[kinds])
    has_votes = votes.any(axis=1)

    prior_weights = np.concatenate(
        [np.zeros(_FEATURE_BUCKETS), log_odds(accuracies).ravel()]
    )
    weights = prior_weights.copy()
    squared_grad_sum = np.full(len(prior_weights), 1.0)
    for _ in range(_STEPS):
        feature_logits = _PRIOR_LOGIT + np.bincount(
            row_indices, weights[feature_indices], len(kinds)
        )
        errors = has_votes * (
            sigmoid(feature_logits + (weights[vote_indices] * votes).sum(axis=1))
            - targets
        )
        feature_errors = has_votes * (sigmoid(feature_logits) - targets)
        gradient = _RIDGE * (weights - prior_weights) + np.bincount(
            feature_indices, (errors + feature_errors)[row_indices], len(weights)
        )
        gradient += np.bincount(
            vote_indices.ravel(), (errors[:, None] * votes).ravel(), len(weights)
        )
        squared_grad_sum += gradient**2
        weights -= _STEP_SIZE * gradient / np.sqrt(squared_grad_sum)
    return SpanModel(
        accuracies,
        weights[_FEATURE_BUCKETS:].reshape(accuracies.shape),
        weights[:_FEATURE_BUCKETS],
    )
