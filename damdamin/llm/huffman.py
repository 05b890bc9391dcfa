"""Canonical Huffman codes of limited length, for arrays of token ids.

Ids are coded one after the other into a bit stream.  Every ``LANE`` ids the
stream's position is noted, so that a block is decoded from all these
checkpoints at once, one table look-up per id.
"""

from __future__ import annotations

import numpy as np

LANE = 128
LEAST_MAX_BITS = 16


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits per symbol (0 for symbols that never occur) that code ``counts`` in the
    fewest bits, none longer than 16 or two more than the symbols need
    (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    max_bits = max(LEAST_MAX_BITS, int(np.ceil(np.log2(len(used)))) + 2)
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    level, leaves_before = leaves, [np.arange(len(leaves) + 1)]
    for _ in range(max_bits - 1):
        packages = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        by_weight = np.argsort(both, kind="stable")
        level = both[by_weight]
        leaves_before.append(np.concatenate([[0], np.cumsum(by_weight < len(leaves))]))
    taken = 2 * len(leaves) - 2
    for before in reversed(leaves_before):
        own = int(before[taken])
        lengths[order[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


class Code:
    """The canonical code for given lengths: by length, then by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.max_bits = int(lengths.max(initial=1))
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        spans = np.int64(1) << (self.max_bits - self.lengths[order])
        firsts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = firsts >> (self.max_bits - self.lengths[order])
        # By the next ``max_bits`` bits of a stream: symbol and length.
        self.symbols = np.zeros(1 << self.max_bits, np.uint32)
        self.steps = np.ones(1 << self.max_bits, np.int64)
        self.symbols[:spans.sum()] = np.repeat(order, spans)
        self.steps[:spans.sum()] = np.repeat(self.lengths[order], spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream of ``ids`` and the position of every ``LANE``-th."""
        bits = self.lengths[ids]
        at = np.cumsum(bits) - bits
        if not len(ids):
            return b"", at
        codes, total = self.codes[ids], int(at[-1] + bits[-1])
        words = np.zeros(total // 64 + 2, np.uint64)
        room = 64 - (at & 63) - bits  # left in the word; below 0 the code runs over
        over = np.maximum(-room, 0).astype(np.uint64)
        word = at >> 6
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        head = (codes >> over) << np.maximum(room, 0).astype(np.uint64)
        words[word[starts]] = np.bitwise_or.reduceat(head, starts)
        run = np.flatnonzero(over)  # at most one code runs over each word's end
        words[word[run] + 1] |= codes[run] << (np.uint64(64) - over[run])
        return words.astype(">u8").tobytes()[:total // 8 + 1], at[::LANE]

    def decode(self, stream: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a bit stream."""
        raw = np.frombuffer(stream + bytes(8), np.uint8).astype(np.uint32)
        window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        at = checkpoints.astype(np.int64)
        ids = np.zeros((LANE, len(at)), np.uint32)
        shift, mask = 32 - self.max_bits, (1 << self.max_bits) - 1
        for step in range(LANE):
            if step and n - step <= (len(at) - 1) * LANE:  # the last lane has ended
                at = at[:n // LANE]
            bits = (window[at >> 3] >> (shift - (at & 7)).astype(np.uint32)) & np.uint32(mask)
            ids[step, :len(at)] = self.symbols[bits]
            at = at + self.steps[bits]
        return ids.T.ravel()[:n]
