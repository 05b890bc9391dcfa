"""A semi-Markov conditional random field over the spans of a text.

A text is a sequence of segments: entities of one of several types, and single characters
outside them.  The features of an entity describe its whole span, which features of single
words could not (how many digits it has in all, whether its check digit is right).
Characters outside score 0, so only candidate spans need scores, and dynamic programming
over them chooses boundaries and types together.  Candidates are bounded in length by
whoever lists them, so the work grows in line with the text.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from dataclasses import dataclass
from zlib import crc32

import numpy as np

BUCKETS = 1 << 13


def feature_ids(features: list[str]) -> np.ndarray:
    return np.array([crc32(f.encode()) % BUCKETS for f in features])


@dataclass
class Candidate:
    start: int
    end: int
    features: np.ndarray


@dataclass
class Example:
    """The candidates of a text and its entities: {(start, end): type}."""
    candidates: list[Candidate]
    entities: dict[tuple[int, int], int]


class SegmentCRF:
    def __init__(self, types: tuple[str, ...]):
        self.types = types
        self.weights = np.zeros((len(types), BUCKETS))

    def scores(self, candidates: list[Candidate]) -> np.ndarray:
        """By candidate and type."""
        return np.array([self.weights[:, c.features].sum(axis=1) for c in candidates])

    def best_segments(self, candidates: list[Candidate]) -> list[tuple[str, int, int]]:
        """The most probable entities (type, start, end), which do not overlap."""
        if not candidates:
            return []
        candidates = sorted(candidates, key=lambda c: (c.end, c.start))
        scores = self.scores(candidates)
        ends, total, chosen = [c.end for c in candidates], [0.0], []
        for i, (c, types) in enumerate(zip(candidates, scores)):
            kind = int(types.argmax())
            before = bisect_right(ends, c.start, hi=i)
            score = total[before] + types[kind]
            take = score > total[-1]
            chosen.append((before, kind) if take else None)
            total.append(score if take else total[-1])
        found, i = [], len(candidates)
        while i:
            if chosen[i - 1] is None:
                i -= 1
                continue
            c, (before, kind) = candidates[i - 1], chosen[i - 1]
            found.append((self.types[kind], c.start, c.end))
            i = before
        return found[::-1]

    def probabilities(self, candidates: list[Candidate]) -> np.ndarray:
        """The probability of each candidate and type, over all ways to cut the text."""
        scores = self.scores(candidates)
        points = sorted({p for c in candidates for p in (c.start, c.end)})
        at = {p: i for i, p in enumerate(points)}
        spans = [(at[c.start], at[c.end]) for c in candidates]
        whole = np.logaddexp.reduce(scores, axis=1).tolist()
        ending, starting = [[] for _ in points], [[] for _ in points]
        for i, (s, e) in enumerate(spans):
            ending[e].append(i)
            starting[s].append(i)

        def add(values):
            top = max(values)
            return top + math.log(sum(math.exp(v - top) for v in values))

        forward, backward = [0.0] * len(points), [0.0] * len(points)
        for p in range(1, len(points)):
            forward[p] = add([forward[p - 1]] + [forward[spans[i][0]] + whole[i] for i in ending[p]])
        for p in range(len(points) - 2, -1, -1):
            backward[p] = add([backward[p + 1]] + [backward[spans[i][1]] + whole[i] for i in starting[p]])
        around = np.array([forward[s] + backward[e] for s, e in spans]) - forward[-1]
        return np.exp(scores + around[:, None])

    def fit(self, examples: list[Example], epochs: int = 4, rate: float = 0.3, decay: float = 1e-4) -> SegmentCRF:
        """Raise the probability of the examples' entities (AdaGrad, in the order given)."""
        squares = np.full_like(self.weights, 1e-6)
        examples = [e for e in examples if e.candidates]
        for _ in range(epochs):
            for example in examples:
                wrong = -self.probabilities(example.candidates)
                for i, c in enumerate(example.candidates):
                    kind = example.entities.get((c.start, c.end))
                    if kind is not None:
                        wrong[i, kind] += 1
                lengths = [len(c.features) for c in example.candidates]
                ids = np.concatenate([c.features for c in example.candidates])
                each = np.repeat(wrong, lengths, axis=0)
                used, place = np.unique(ids, return_inverse=True)
                for kind in range(len(self.types)):
                    step = np.bincount(place, each[:, kind], len(used)) - decay * self.weights[kind, used]
                    squares[kind, used] += step ** 2
                    self.weights[kind, used] += rate * step / np.sqrt(squares[kind, used])
        return self
