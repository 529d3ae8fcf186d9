"""Content-chosen anchors: a lossless way to look for long repeats with few rows.

To find every string of ``window`` symbols that occurs twice, it is enough to compare
one shorter string inside each window, as long as equal windows choose the same one.
Each window chooses the ``key``-symbol string with the smallest hash among those it
holds (the leftmost of equals). Neighbouring windows mostly agree, so a text of n
symbols yields about ``2 n / (window - key)`` anchors instead of n windows, and two
equal windows always meet at equal anchors. Nothing is sampled away.

The functions work on numpy arrays with a 64-bit code for each symbol of one text.
"""

from __future__ import annotations

import numpy as np

_PRIME = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_PRIME, -1, 1 << 64)


def byte_codes() -> np.ndarray:
    """A fixed random 64-bit code for each byte value."""
    return np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 64, 256, dtype=np.uint64)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from a table that grows with the longest text."""
    if len(_POWERS.get(base, ())) < n:
        out = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        out[0] = 1
        _POWERS[base] = np.multiply.accumulate(out, out=out)
    return _POWERS[base][:n]


class RollingHash:
    """Hashes of any slice of a symbol array in constant time.

    ``codes`` holds a 64-bit code for each symbol. Slices with equal codes hash alike
    wherever they stand; the arithmetic is modulo 2**64 and a final mix spreads the
    weak low bits.
    """

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes * _powers(_PRIME, n), out=self.sums[1:])
        self.back = _powers(_INVERSE, n + 1)

    def fixed(self, length: int) -> np.ndarray:
        """The hash of the slice of ``length`` symbols at each position that has one."""
        if len(self.sums) <= length:
            return np.zeros(0, dtype=np.uint64)
        last = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:last]) * self.back[:last])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def window_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the position of the smallest (the leftmost of equals).

    The array is cut into blocks of ``width``; a run is the end of one block and the
    beginning of the next, so two running minima answer every run.
    """
    n = len(hashes)
    if n < width:
        return np.zeros(0, dtype=np.int64)
    bits = max(1, int(width - 1).bit_length())
    blocks = -(-n // width) + 1
    packed = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    packed[:n] = hashes >> np.uint64(bits) << np.uint64(bits)
    packed = packed.reshape(blocks, width)
    packed |= np.arange(width, dtype=np.uint64)
    ahead = np.minimum.accumulate(packed, axis=1).ravel()
    behind = np.minimum.accumulate(packed[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(n - width + 1)
    left, right = behind[: n - width + 1], ahead[width - 1 : n]
    low = np.uint64((1 << bits) - 1)
    first = (left >> np.uint64(bits)) <= (right >> np.uint64(bits))
    block = starts // width
    return np.where(
        first,
        block * width + (left & low).astype(np.int64),
        (starts + width - 1) // width * width + (right & low).astype(np.int64),
    )
