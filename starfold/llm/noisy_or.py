"""Leaky noisy-OR model for learning sentence scores from document labels.

A sentence is positive with probability ``sigmoid(bias + sum of its cue word weights)``. A document
is positive if any sentence is, or with a small background probability, the ``leak``. Weights are
non-negative, so padding a text with benign words cannot lower its score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_STEPS = 600
_LEARNING_RATE = 0.2
_FIRST_BIAS = -6.0
_FIRST_LEAK_LOGIT = -4.0
_FIRST_WEIGHT = 1.0


class Bags(NamedTuple):
    """Labelled documents, each represented as a bag of its sentences that contain a cue word.

    ``labels`` has one entry per document, ``document`` one per sentence, and ``sentence`` and
    ``cue`` one per cue word occurrence.
    """

    labels: np.ndarray
    document: np.ndarray
    sentence: np.ndarray
    cue: np.ndarray


def hazard(logits: np.ndarray | float) -> np.ndarray:
    """Return ``-log(1 - sigmoid(logit))`` (softplus). Hazards are additive under a noisy-OR."""
    return np.logaddexp(0, logits)


def probability(hazards: np.ndarray) -> np.ndarray:
    """Convert hazards to probabilities: ``1 - exp(-hazard)``."""
    return -np.expm1(-hazards)


def fit(bags: Bags, cues: int, penalty: float) -> tuple[np.ndarray, float, float]:
    """Maximize the L2-penalized likelihood with Adam and return the weights, bias and leak logit."""
    params = np.append(np.full(cues, _FIRST_WEIGHT), [_FIRST_BIAS, _FIRST_LEAK_LOGIT])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        grad = loss_gradient(bags, params[:-2], *params[-2:])
        grad[:-2] += penalty * params[:-2]
        grad[-2:] += params[-2:] - [_FIRST_BIAS, _FIRST_LEAK_LOGIT]
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * (1 - step / _STEPS) * update
        params[:-2] = params[:-2].clip(min=0)
    return params[:-2], float(params[-2]), float(params[-1])


def loss_gradient(
    bags: Bags, weights: np.ndarray, bias: float, leak_logit: float
) -> np.ndarray:
    """Return the negative log-likelihood gradient for the weights, bias and leak logit."""
    logits = bias + np.bincount(bags.sentence, weights[bags.cue], len(bags.document))
    hazards = hazard(logits)
    leak_hazard = hazard(leak_logit)
    doc_probs = probability(
        leak_hazard + np.bincount(bags.document, hazards, len(bags.labels))
    )
    doc_grad = 1 - bags.labels / doc_probs
    sentence_grad = doc_grad[bags.document] * probability(hazards)
    weight_grad = np.bincount(bags.cue, sentence_grad[bags.sentence], len(weights))
    return np.append(
        weight_grad, [sentence_grad.sum(), doc_grad.sum() * probability(leak_hazard)]
    )
