"""Rolling digests of byte strings, vectorised with numpy.

The digest of a byte window is built by doubling: the digest of 2n bytes mixes the digests of its
two halves.  All digests are 64-bit and depend on nothing but the bytes, so equal windows have equal
digests in every task.
"""

from __future__ import annotations

import numpy as np

_STEP = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
     0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3],
    dtype=np.uint64,
)
_BYTE = np.random.Generator(np.random.PCG64(20)).integers(1, 2**64, size=256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def doubled(data: np.ndarray, levels: int) -> list[np.ndarray]:
    """Digests of all windows of 1, 2, 4, ... ``2**levels`` bytes; ``[j][i]`` covers ``data[i : i + 2**j]``."""
    out = [_BYTE[data]]
    for j in range(levels):
        h, n = out[-1], 1 << j
        nxt = h[:-n] * _STEP[j]
        nxt ^= nxt >> np.uint64(31)
        nxt += h[n:]
        out.append(nxt)
    return out


def sliding_min(v: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        v = np.minimum(v[:-done], v[done:])
        done *= 2
    rest = width - done
    return np.minimum(v[:-rest], v[rest:]) if rest else v


_MULTIPLIER = 0x9E3779B97F4A7C15
_powers = {m: np.ones(1, np.uint64) for m in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64))}


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def span_digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE) -> np.ndarray:
    """Digests of the byte spans ``data[starts[i]:ends[i]]``; ``values`` gives each byte its number."""
    up, down = (_power_table(m, len(data) + 1) for m in _powers)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
