"""Word digests of many texts at once.

A word is a run of bytes other than the space and the control characters tab to carriage return;
A to Z count as a to z.  Words are compared by a 64-bit digest of their bytes.
"""

from __future__ import annotations

import numpy as np

from ledgerline.llm.byte_windows import _BYTE, span_digests

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_VALUE = _BYTE[_LOWER]


def word_digests(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all words of the texts ``data[offsets[i]:offsets[i + 1]]``, in order, and the texts' word offsets.

    ``space`` tells for each of the 256 bytes whether it stands between words.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~space[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.empty(n, bool)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(n, bool)
    after[-1] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return span_digests(data, starts, ends, _VALUE), np.searchsorted(starts, offsets)
