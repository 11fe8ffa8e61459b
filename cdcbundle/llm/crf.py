"""A linear-chain conditional random field with three tags, in numpy.

Items of a sequence are tagged outside, begin or inside.  Each item has a set of
named features; the field learns a weight per feature and tag and one per pair
of neighbouring tags.  Training maximises the penalised likelihood by the
forward-backward recursion, and tagging is Viterbi decoding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
# Nothing can be inside a span that has not begun.
FORBIDDEN = np.zeros((3, 3), bool)
FORBIDDEN[OUTSIDE, INSIDE] = True


@dataclass
class TagField:
    """Weights by feature name, one for each tag, and of a tag (second index) after another (first)."""

    weights: dict[str, tuple[float, float, float]]
    change: list[list[float]]

    def tags(self, items: Sequence[Sequence[str]]) -> list[int]:
        """The likeliest tags of a sequence of items, each given by its features; unknown features do not count."""
        best: list[float] = []
        back: list[list[int]] = []
        for features in items:
            known = [self.weights[f] for f in features if f in self.weights]
            scores = [sum(w[tag] for w in known) for tag in range(3)]
            if best:
                choices = [max((best[s] + self.change[s][t], -s) for s in range(3)) for t in range(3)]
                back.append([-c[1] for c in choices])
                best = [c[0] + s for c, s in zip(choices, scores)]
            else:
                best = [scores[OUTSIDE], scores[BEGIN], -np.inf]
        path = [best.index(max(best))] if best else []
        for step in reversed(back):
            path.append(step[path[-1]])
        return path[::-1]


def train_field(
    sequences: Sequence[tuple[Sequence[Sequence[str]], Sequence[int]]], steps: int = 150, rate: float = 0.3, penalty: float = 1e-3, least: int = 3
) -> TagField:
    """Fit a field on ``sequences`` of items' features and tags.

    Features that occur fewer than ``least`` times are left out.  All sequences
    run through the recursion side by side, shorter ones padded.
    """
    seen = Counter(f for items, _ in sequences for features in items for f in features)
    names = {f: n for n, f in enumerate(sorted(f for f, n in seen.items() if n >= least))}
    count, longest = len(sequences), max(len(items) for items, _ in sequences)
    truth, real = np.zeros((count, longest), np.int64), np.zeros((count, longest), bool)
    cells, found = [], []
    for row, (items, tags) in enumerate(sequences):
        truth[row, : len(tags)], real[row, : len(tags)] = tags, True
        for at, features in enumerate(items):
            ids = [names[f] for f in features if f in names]
            found += ids
            cells += [row * longest + at] * len(ids)
    cells_, found_ = np.array(cells, np.int64), np.array(found, np.int64)
    weights, change = np.zeros((len(names), 3)), np.zeros((3, 3))
    sums = [np.full_like(weights, 1e-8), np.full_like(change, 1e-8)]
    onehot = np.eye(3)[truth] * real[..., None]
    joined = real[:, 1:, None, None]
    pairs = (joined * onehot[:, :-1, :, None] * onehot[:, 1:, None, :]).sum((0, 1))
    for _ in range(steps):
        scores = np.stack([np.bincount(cells_, weights[found_, tag], count * longest) for tag in range(3)], 1).reshape(count, longest, 3)
        move = np.where(FORBIDDEN, 0, np.exp(change))
        emit = np.exp(scores - scores.max(2, keepdims=True))
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        ahead[:, 0] = emit[:, 0] * (1, 1, 0)
        for t in range(1, longest):
            step = (ahead[:, t - 1] @ move) * emit[:, t]
            ahead[:, t] = step / step.sum(1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            step = np.where(real[:, t + 1, None], (behind[:, t + 1] * emit[:, t + 1]) @ move.T, 1)
            behind[:, t] = step / step.sum(1, keepdims=True)
        chance = ahead * behind
        chance /= chance.sum(2, keepdims=True)
        both = ahead[:, :-1, :, None] * move * (emit * behind)[:, 1:, None, :]
        both /= np.maximum(both.sum((2, 3), keepdims=True), 1e-300)
        error = (onehot - chance * real[..., None]).reshape(-1, 3)
        slopes = [np.stack([np.bincount(found_, error[cells_, tag], len(names)) for tag in range(3)], 1), pairs - (both * joined).sum((0, 1))]
        for part, slope, total in zip((weights, change), slopes, sums):
            slope = slope / count - penalty * part
            total += slope**2
            part += rate * slope / np.sqrt(total)
    return TagField({f: tuple(weights[n].tolist()) for f, n in names.items()}, np.where(FORBIDDEN, -np.inf, change).tolist())
