"""Semi-Markov conditional random field over a few types of segments, in NumPy.

A sequence of tokens is cut into segments: runs of up to ``longest`` tokens
with a type, or single tokens of type 0 (outside). The score of a cut is the
sum over its segments of a weight vector per type times the features of the
whole segment, plus a weight for each pair of neighbouring types. ``train``
maximises the likelihood of given cuts, ``best`` finds the cut of the highest score.
"""

from typing import NamedTuple

import numpy as np

_NEVER = -1e9


class Model(NamedTuple):
    """Weights by type and feature, and by pair of neighbouring types."""

    features: np.ndarray
    follows: np.ndarray


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def _allowed(scores: np.ndarray) -> np.ndarray:
    """Scores [..., length - 1, type] with outside segments longer than one token ruled out."""
    scores[..., 1:, 0] = _NEVER
    return scores


def train(features: np.ndarray, lengths: np.ndarray, cuts: list[list[tuple[int, int, int]]], types: int, steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> Model:
    """Fit by gradient ascent.

    ``features``: [sequence, first token, length - 1, feature]; ``lengths``: tokens
    of each sequence; ``cuts``: (first token, end, type) of all its segments.
    """
    count, size, longest, _ = features.shape
    gold, gold_follows = np.zeros((count, size, longest, types)), np.zeros((types, types))
    for k, cut in enumerate(cuts):
        for n, (start, end, kind) in enumerate(cut):
            gold[k, start, end - start - 1, kind] = 1
            gold_follows[cut[n - 1][2] if n else 0, kind] += 1
    inside = np.arange(size)[None, :, None] + np.arange(1, longest + 1)[None, None, :] <= lengths[:, None, None]
    weights, follows = np.zeros((types, features.shape[3])), np.zeros((types, types))
    moments = [np.zeros_like(x) for x in (weights, weights, follows, follows)]
    for step in range(1, steps + 1):
        score = np.where(inside[..., None], _allowed(features @ weights.T), _NEVER)
        # ahead[:, i, t]: all cuts of the tokens before i whose last segment has type t; behind: of those from i on.
        ahead = np.full((count, size + 1, types), _NEVER)
        ahead[:, 0, 0] = 0
        into = np.full((count, size, types), _NEVER)
        for i in range(size + 1):
            if i:
                ahead[:, i] = _log_sum(np.stack([into[:, i - d] + score[:, i - d, d - 1] for d in range(1, min(longest, i) + 1)]), 0)
            if i < size:
                into[:, i] = _log_sum(ahead[:, i, :, None] + follows, 1)
        behind = np.full((count, size + 1, types), _NEVER)
        after = np.full((count, size, types), _NEVER)
        behind[np.arange(count), lengths] = 0
        for i in range(size - 1, -1, -1):
            after[:, i] = _log_sum(np.stack([score[:, i, d - 1] + behind[:, i + d] for d in range(1, min(longest, size - i) + 1)]), 0)
            behind[:, i] = np.where((i == lengths)[:, None], behind[:, i], _log_sum(follows + after[:, i, None, :], 2))
        total = behind[:, 0, 0]
        expected = np.zeros_like(gold)
        for d in range(1, longest + 1):
            n = size - d + 1
            expected[:, :n, d - 1] = np.exp(np.minimum(into[:, :n] + score[:, :n, d - 1] + behind[:, d:] - total[:, None, None], 0))
        pairs = np.exp(np.minimum(ahead[:, :size, :, None] + follows + after[:, :, None, :] - total[:, None, None, None], 0)).sum((0, 1))
        gradients = (np.tensordot(gold - expected, features, ((0, 1, 2), (0, 1, 2))) / count - decay * weights, (gold_follows - pairs) / count - decay * follows)
        for k, (w, g) in enumerate(zip((weights, follows), gradients, strict=True)):
            m, v = moments[2 * k], moments[2 * k + 1]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Model(weights, follows)


def best(model: Model, features: np.ndarray) -> list[tuple[int, int, int]]:
    """The typed segments (first token, end, type) of the best cut; ``features``: [first token, length - 1, feature]."""
    size, longest, _ = features.shape
    score = _allowed(features @ model.features.T)
    top, back = np.full((size + 1, len(model.follows)), _NEVER), {}
    top[0, 0] = 0
    for i in range(size):
        before = top[i][:, None] + model.follows
        into, source = before.max(0), before.argmax(0)
        for d in range(1, min(longest, size - i) + 1):
            new = into + score[i, d - 1]
            for kind in np.flatnonzero(new > top[i + d]):
                top[i + d, kind] = new[kind]
                back[i + d, int(kind)] = (i, int(source[kind]))
    at, kind, out = size, int(top[size].argmax()), []
    while at:
        start, before = back[at, kind]
        if kind:
            out.append((start, at, kind))
        at, kind = start, before
    return out[::-1]
