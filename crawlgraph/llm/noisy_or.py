"""Noisy-OR model for multiple-instance learning: a document is toxic if any of its sentences is toxic.

Probabilities are represented as hazards, ``-log(1 - p)``, so the noisy-OR of sentences is the sum of their hazards.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NUM_ITERATIONS = 400
# Strength of the L2 penalty relative to the L1 penalty. It spreads weight across co-occurring cues.
_L2_PENALTY = 12.0
# Precision and means of the Gaussian priors on bias, context and log(leak).
_PRIOR_PRECISION = 0.2
_PRIOR_MEANS = np.array([0.0, 0.0, -5.0])


class Link(NamedTuple):
    """Link function that maps a sentence's evidence (the sum of its cue weights) to a probability.

    The sentence model is logistic. ``context`` increases a cue's effect when other sentences also contain
    cues. The model is shifted so that a sentence without evidence has probability 0, and length alone
    never makes a text toxic. ``leak`` is the document-level hazard not explained by any sentence.
    """

    bias: float
    context: float
    leak: float

    def baselines(
        self, evidence: np.ndarray, documents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's logit excluding its own evidence, and the evidence in the rest of its document."""
        context_evidence = np.maximum(
            np.bincount(documents, evidence)[documents] - evidence, 0
        )
        return self.bias + self.context * np.log1p(context_evidence), context_evidence

    def hazards(
        self, evidence: np.ndarray, documents: np.ndarray, num_documents: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-sentence and per-document hazards."""
        baselines, _ = self.baselines(evidence, documents)
        hazards = np.logaddexp(0, baselines + evidence) - np.logaddexp(0, baselines)
        return hazards, self.leak + np.bincount(documents, hazards, num_documents)


class Bags(NamedTuple):
    """Training data: the cue and sentence of each match, the document of each sentence, and the label of each document."""

    cues: np.ndarray
    sentences: np.ndarray
    documents: np.ndarray
    labels: np.ndarray


def probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def fit(bags: Bags, penalties: np.ndarray) -> tuple[np.ndarray, Link]:
    """Fit non-negative cue weights and the link function to the labels, regularized by per-cue ``penalties``.

    Resilient propagation (Rprop) adapts the step size per parameter, which suits cues with very different frequencies.
    A cue with an infinite penalty stays at weight 0.
    """
    parameters = np.concatenate([_PRIOR_MEANS, np.zeros(len(penalties))])
    lower_bounds = np.concatenate([[-np.inf, 0, -np.inf], np.zeros(len(penalties))])
    step_sizes = np.full(len(parameters), 0.01)
    prev_direction = np.zeros(len(parameters))
    for _ in range(_NUM_ITERATIONS):
        prior_grad = np.concatenate(
            [
                _PRIOR_PRECISION * (parameters[:3] - _PRIOR_MEANS),
                penalties * (1 + _L2_PENALTY * parameters[3:]),
            ]
        )
        direction = -np.sign(gradient(bags, parameters) + prior_grad)
        direction[(parameters <= lower_bounds) & (direction < 0)] = 0
        sign_agreement = direction * prev_direction
        step_sizes = np.clip(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            1e-4,
            0.2,
        )
        prev_direction = np.where(sign_agreement < 0, 0, direction)
        parameters = np.maximum(parameters + step_sizes * prev_direction, lower_bounds)
    return unpack(parameters)


def unpack(parameters: np.ndarray) -> tuple[np.ndarray, Link]:
    """Split a ``[bias, context, log(leak), *weights]`` vector into the cue weights and the link function."""
    bias, context, log_leak = parameters[:3].tolist()
    return parameters[3:], Link(bias, context, float(np.exp(log_leak)))


def gradient(bags: Bags, parameters: np.ndarray) -> np.ndarray:
    """Return the gradient of the labels' negative log-likelihood."""
    weights, link = unpack(parameters)
    documents = bags.documents
    evidence = np.bincount(bags.sentences, weights[bags.cues], len(documents))
    baselines, context_evidence = link.baselines(evidence, documents)
    _, hazards = link.hazards(evidence, documents, len(bags.labels))

    grad_hazard = 1 - bags.labels / probability(hazards)
    grad_logit = grad_hazard[documents] * _sigmoid(baselines + evidence)
    grad_baseline = grad_logit - grad_hazard[documents] * _sigmoid(baselines)
    grad_context_evidence = grad_baseline * link.context / (1 + context_evidence)
    grad_evidence = (
        grad_logit
        + np.bincount(documents, grad_context_evidence)[documents]
        - grad_context_evidence
    )
    grad_link = [
        grad_baseline.sum(),
        (grad_baseline * np.log1p(context_evidence)).sum(),
        grad_hazard.sum() * link.leak,
    ]
    return np.concatenate(
        [grad_link, np.bincount(bags.cues, grad_evidence[bags.sentences], len(weights))]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
