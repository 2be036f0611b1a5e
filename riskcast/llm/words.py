"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A text's UTF-8 bytes are classed by a 256-entry table, so a word is a maximal
run of word bytes; A-Z are lower-cased and no other letter is changed. Hashes
are polynomials over the bytes, read off running sums, with a final mix: no
Python object is made per word. Different words share a hash with a chance of
about 2**-64 per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240229)
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SHINGLE_FACTORS = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_EXACT_BYTE_VALUE = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64)

# Word bytes: anything but ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Word bytes: ASCII digits and letters, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_first:_last + 1] = True

_AT_ONCE = 1 << 20
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64; kept and grown as needed."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any bits of them can be used."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text starts (one more
    entry for the end); a missing text has no bytes."""
    texts = pa.array(texts, type=pa.large_string()) if not isinstance(texts, pa.Array) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    if not len(bounds):
        return raw[:0], np.zeros(1, np.int64)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(raw: np.ndarray, bounds: np.ndarray, word_byte: np.ndarray):
    """Byte starts and ends of all words, and the number of the first word of each
    text (one more entry for the end)."""
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = word_byte[raw]
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]  # no word runs from one text into the next
    starts_here[first] = inside[1:-1][first]
    ends_here[first[1:] - 1] = inside[1:-1][first[1:] - 1]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def _hashes_between(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, byte_value: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(byte_value[raw] * _power_table(_BASE, len(raw)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(raw))[starts])


def _span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, byte_value: np.ndarray) -> np.ndarray:
    found, done = np.zeros(len(starts), np.uint64), 0
    while done < len(starts):  # a megabyte at a time, or one longer word
        stop = max(done + 1, int(np.searchsorted(ends, starts[done] + _AT_ONCE)))
        first, last = starts[done], ends[stop - 1]
        found[done:stop] = _hashes_between(raw[first:last], starts[done:stop] - first, ends[done:stop] - first, byte_value)
        done = stop
    return found


def word_hashes(texts: pa.Array, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts, and the number of each text's first word."""
    raw, bounds = text_bytes(texts)
    starts, ends, first_word = word_spans(raw, bounds, word_byte)
    return _span_hashes(raw, starts, ends, _BYTE_VALUE), first_word


def exact_hashes(texts: pa.Array) -> np.ndarray:
    """One hash per text, by all of its bytes as they are."""
    raw, bounds = text_bytes(texts)
    return _span_hashes(raw, bounds[:-1], bounds[1:], _EXACT_BYTE_VALUE)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words (an array shorter by size - 1)."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size if n else 0):
        out += words[k:k + n] * _SHINGLE_FACTORS[k]
    return mix(out)
