"""Averaged hashed embeddings with a linear softmax, trained by stochastic gradient descent.

A document is a set of table rows with weights that add up to one. Its average
embedding goes through a linear layer to one score per class; embeddings and layer
are learnt together. One document in five is kept aside: when the loss on these no
longer falls, the step size is halved, and after a few halvings training ends. It is
measured after a fixed number of steps, for which a small sample is gone through several
times, so that small samples get as many passes as they need and large ones no more.

The scores are calibrated on the same part, so that a probability of 0.9 is right
about nine times in ten. One more document is counted as wrong, which keeps scores from
being surer than the size of that part allows. For use, embeddings and layer are multiplied into one table
with a number per row and class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIMENSIONS = 16
RATE = 0.2
HALVINGS = 2
#: Steps between two measurements, and how many measurements there are at most.
STEPS = 2000
MOST_ROUNDS = 40
#: By how much the loss on the part kept aside must fall to count as progress.
PROGRESS = 0.005

Features = tuple[np.ndarray, np.ndarray]  # table rows and their weights


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SoftmaxTable:
    table: np.ndarray  # (rows, classes)
    bias: np.ndarray
    sharpness: float = 1.0


def _loss(logits: np.ndarray, target: np.ndarray) -> float:
    return float(-np.log(softmax(logits)[np.arange(len(target)), target] + 1e-9).mean())


def train(features: list[Features], target: np.ndarray, classes: int, rows: int, seed: int = 1) -> SoftmaxTable:
    """Learn to tell ``classes`` classes apart; ``target`` has the class of each document."""
    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (rows, DIMENSIONS))
    linear, bias = np.zeros((classes, DIMENSIONS)), np.zeros(classes)
    order = rng.permutation(len(features))
    aside, used = (order[::5], np.delete(order, np.s_[::5])) if len(order) >= 50 else (order, order)

    def logits() -> np.ndarray:
        return np.array([(features[i][1] @ embeddings[features[i][0]]) @ linear.T + bias for i in aside]).reshape(-1, classes)

    rate, halvings, best = RATE, 0, np.inf
    for _ in range(MOST_ROUNDS if len(aside) else 0):
        for i in np.concatenate([rng.permutation(used) for _ in range(-(-STEPS // len(used)))]):
            at, weights = features[i]
            mean = weights @ embeddings[at]
            error = softmax(linear @ mean + bias)
            error[target[i]] -= 1
            step = error @ linear
            linear -= rate * np.outer(error, mean)
            bias -= 0.1 * rate * error
            embeddings[at] -= rate * np.sqrt(weights)[:, None] * step
        loss = _loss(logits(), target[aside])
        if loss > best - PROGRESS:
            rate, halvings = rate / 2, halvings + 1
            if halvings > HALVINGS:
                break
        best = min(best, loss)
    table = (embeddings @ linear.T).astype(np.float32)
    if not len(aside):
        return SoftmaxTable(table, bias)
    found, doubt = logits(), 1 / (len(aside) + 1)

    def doubted_loss(sharpness: float) -> float:
        return (1 - doubt) * _loss(sharpness * found, target[aside]) - doubt * np.log(softmax(sharpness * found) + 1e-9).mean()

    return SoftmaxTable(table, bias, float(min(np.geomspace(0.1, 20, 40), key=doubted_loss)))
