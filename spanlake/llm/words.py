"""Word hashes of many texts at once, with numpy, for code that runs inside Spark tasks.

A word is a run of word bytes.  Its 64-bit hash depends on its bytes alone (capital A-Z
count as a-z), so equal words get equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa

CHUNK = 1 << 19          # bytes hashed at a time; only a longer word needs more memory
LONG = 512               # bytes from which a word is hashed by itself, as sums of powers are equal for some long patterns
SPACE = b" \t\n\v\f\r"

_base = np.random.Generator(np.random.PCG64(20240229))
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_EXACT = _base.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _EXACT[_FOLD]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACE)] = False
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one to one."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power(name: str, step: np.uint64, n: int) -> np.ndarray:
    if len(_powers.get(name, ())) < n:
        factors = np.full(max(n, CHUNK + 1), step, dtype=np.uint64)
        factors[0] = 1
        if n > 4 * CHUNK:
            return np.cumprod(factors, dtype=np.uint64)
        _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers[name][:n]


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by a line feed, and where each text starts (one more at the end)."""
    values = [v or b"" for v in texts.cast(pa.binary()).to_pylist()]
    starts = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum([len(v) + 1 for v in values], out=starts[1:])
    return np.frombuffer(b"\n".join(values) + b"\n" if values else b"", dtype=np.uint8), starts


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; the last byte must not belong to a word."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[1:] = _IS_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of every word of ``data``, in order."""
    first, last = word_spans(data)
    return span_hashes(data, first, last), first, last


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, fold: bool = True) -> np.ndarray:
    """A hash of each span ``data[first:last]``; spans are in order and apart.  Without ``fold``, capitals differ from small letters."""
    values = _FOLDED if fold else _EXACT
    out = np.empty(len(first), dtype=np.uint64)
    k = 0
    while k < len(first):
        at = first[k]
        stop = max(k + 1, int(np.searchsorted(last, at + CHUNK, "right")))
        n = int(last[stop - 1] - at)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values[data[at:at + n]] * _power("up", _STEP, n), out=sums[1:])
        a, b = first[k:stop] - at, last[k:stop] - at
        out[k:stop] = mix((sums[b] - sums[a]) * _power("down", _BACK, n)[a] + (b - a).astype(np.uint64))
        k = stop
    for i in np.flatnonzero(last - first >= LONG).tolist():
        word = data[first[i]:last[i]]
        out[i] = int.from_bytes(blake2b((_FOLD[word] if fold else word).tobytes(), digest_size=8).digest(), "little")
    return out


def per_text(positions: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where each text's entries begin in the ascending ``positions`` (one more at the end)."""
    return np.searchsorted(positions, starts)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` neighbouring word hashes."""
    if len(hashes) < n:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for i in range(n):
        out = (out + hashes[i:len(hashes) - n + 1 + i]) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return mix(out + np.uint64(n))


def sequence_hash(hashes: Sequence[int] | np.ndarray) -> int:
    """One hash of a whole sequence of word hashes."""
    total = np.uint64(len(hashes))
    values = np.asarray(hashes, dtype=np.uint64)
    order = mix(np.arange(1, len(values) + 1, dtype=np.uint64))
    return int(mix(np.array([total + np.sum(mix(values ^ order), dtype=np.uint64)], dtype=np.uint64))[0])
