"""Canonical length-limited Huffman codes over integer symbols, in numpy.

A code book is the array of code lengths (0: the symbol has no code); the codes
follow from the lengths.  Bits are packed from the highest bit down.  The
encoder notes the bit offset of every ``LANE``-th symbol, so that the decoder
can advance many places of a block at once, one table lookup each.
"""

from __future__ import annotations

import numpy as np

LANE = 256


def code_lengths(counts: np.ndarray, limit: int = 16) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    n = len(used)
    if n < 2:
        lengths[used] = 1
        return lengths
    limit = max(limit, int(n - 1).bit_length())
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    packages, levels = np.empty(0), []
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < n)
        merged = merged[order][: len(merged) // 2 * 2]
        packages = merged[::2] + merged[1::2]
    take, bits = 2 * n - 2, np.zeros(n, np.int64)
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:take].sum())
        bits[:symbols] += 1
        take = 2 * (take - symbols)
    lengths[used] = bits
    return lengths


class Codec:
    """Encoder and table-driven decoder for one array of code lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.int64)
        self.width = int(self.lengths.max(initial=1))
        used = np.flatnonzero(self.lengths)
        used = used[np.argsort(self.lengths[used], kind="stable")]
        spans = 1 << (self.width - self.lengths[used])  # table cells of each code, in order of the codes
        firsts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(self.lengths), np.int64)
        self.codes[used] = firsts >> (self.width - self.lengths[used])
        self.symbols = np.zeros(1 << self.width, np.int64)
        self.symbols[: spans.sum()] = np.repeat(used, spans)
        self.steps = self.lengths[self.symbols]

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed bits, and the bit offset of every LANE-th symbol."""
        lengths = self.lengths[symbols]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        total = int(ends[-1]) if len(ends) else 0
        at = starts >> 3
        placed = self.codes[symbols] << (32 - (starts & 7) - lengths)
        out = np.zeros(total // 8 + 5)
        for k in range(4):  # the bits of two codes never overlap, so sums are unions
            out += np.bincount(at + k, (placed >> (24 - 8 * k)) & 255, len(out))
        return out[: -(-total // 8)].astype(np.uint8).tobytes(), starts[::LANE]

    def decode(self, packed: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` symbols of a block; ``offsets`` as encode() returned them."""
        raw = np.concatenate([np.frombuffer(packed, np.uint8), np.zeros(8, np.uint8)]).astype(np.int64)
        windows = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        at, out, most = np.asarray(offsets, np.int64).copy(), np.zeros((LANE, len(offsets)), np.int64), len(windows) - 1
        for k in range(min(LANE, n)):
            cell = (windows[np.minimum(at >> 3, most)] >> (32 - self.width - (at & 7))) & ((1 << self.width) - 1)
            out[k] = self.symbols[cell]
            at += self.steps[cell]
        return out.T.reshape(-1)[:n]
