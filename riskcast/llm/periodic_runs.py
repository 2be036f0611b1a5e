"""Passages that repeat themselves in a row, such as a looping generator or a stuck template
leaves behind.

A run is a stretch of consecutive words in which words q apart are equal, q being the smallest such
distance; it spans at least four periods and cannot be extended. Periods are searched at dyadic
scales. At scale B, for periods from B to 2B - 1, the words are cut into blocks of B. A run of such
a period holds two neighbouring blocks that recur one period later, so each block is compared with
all places of the window behind it at once: the sum of squared differences of word numbers is a
convolution, computed exactly in integers modulo a prime by a number-theoretic transform, and is
zero where all words agree. Those distances are the seeds from which runs are extended word by
word, which also confirms them. Blocks with a word that does not recur within reach cannot have
such a place and are left out.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskcast.llm.batches import slices

LEAST_PERIODS = 4
LEAST_WORDS = 6
PRIME, GENERATOR = 3 * 2**30 + 1, 5  # products of two residues fit 64 bits; transforms of up to 2**30 words
COUNTED_DIRECTLY = 8  # shorter blocks are compared place by place
VALUES_AT_ONCE = 1 << 19
TEXT_BYTES = 4 << 20

RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_P = np.uint64(PRIME)


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % _P])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """The transform of every row, in bit-reversed order."""
    shape, span = rows.shape, rows.shape[1]
    while span > 1:
        left, right = np.moveaxis(rows.reshape(shape[0], -1, 2, span // 2), 2, 0)
        rows = np.stack([(left + right) % _P, (left + _P - right) % _P * _roots(span, False) % _P], axis=2)
        span //= 2
    return rows.reshape(shape)


def _inverse(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms, in bit-reversed order, are ``rows``."""
    shape, span = rows.shape, 2
    while span <= shape[1]:
        left, right = np.moveaxis(rows.reshape(shape[0], -1, 2, span // 2), 2, 0)
        right = right * _roots(span, True) % _P
        rows = np.stack([(left + right) % _P, (left + _P - right) % _P], axis=2)
        span *= 2
    return rows.reshape(shape) * np.uint64(pow(shape[1], -1, PRIME)) % _P


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Per row: the sum of squared differences between a block of B values and every stretch of B
    values in its window of 2B - 1, modulo the prime."""
    size = blocks.shape[1]
    padded = np.zeros((2, len(blocks), 2 * size), np.uint64)
    padded[0, :, 0], padded[0, :, size + 1:] = blocks[:, 0], blocks[:, :0:-1]  # mirrored: products then correlate
    padded[1, :, :-1] = windows
    products = _inverse(_transform(padded[0]) * _transform(padded[1]) % _P)[:, :size]
    sums = np.zeros((len(blocks), 2 * size), np.uint64)
    np.cumsum(windows * windows % _P, axis=1, out=sums[:, 1:])
    own = (blocks * blocks % _P).sum(axis=1, keepdims=True)
    return (own + sums[:, size:] - sums[:, :size] + np.uint64(2) * (_P - products)) % _P


def _recurrences(words: np.ndarray, values: np.ndarray, blocks: np.ndarray, size: int):
    """(block, distance) of all places from ``size`` to 2 * size - 1 words on at which a block recurs."""
    found = [np.zeros((2, 0), np.int64)]
    step = max(1, VALUES_AT_ONCE // (2 * size))
    for part in (blocks[k:k + step] for k in range(0, len(blocks), step)):
        at = part[:, None] * size + np.arange(size)
        behind = part[:, None] * size + size + np.arange(2 * size - 1)
        if size < COUNTED_DIRECTLY:
            own, window = words[at], words[behind]
            apart = np.stack([(own != window[:, d:d + size]).sum(axis=1) for d in range(size)], axis=1)
        else:
            apart = squared_differences(values[at], values[behind])
        row, distance = np.nonzero(apart == 0)
        found.append(np.stack([part[row], distance + size]))
    return np.concatenate(found, axis=1)


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many values at the start of two arrays are equal."""
    n, at, step = min(len(left), len(right)), 0, 64
    while at < n:
        stop = min(n, at + step)
        other = np.flatnonzero(left[at:stop] != right[at:stop])
        if len(other):
            return at + int(other[0])
        at, step = stop, 2 * step
    return n


def _has_smaller_period(stretch: np.ndarray, period: int) -> bool:
    """Whether a stretch of at least two periods also repeats at a divisor of ``period``."""
    left, factor = period, 2
    while left > 1:
        factor = factor if factor * factor <= left else left
        if left % factor == 0:
            step = period // factor
            if np.array_equal(stretch[:period], stretch[step:step + period]):
                return True
            while left % factor == 0:
                left //= factor
        factor += 1
    return False


def word_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs among ``words`` (small non-negative numbers) as rows (start, length, period), by start,
    then period. No run is longer than ``longest``."""
    n, size, runs = len(words), 1, []
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    gap = np.full(n, n + 1)  # words until the same one comes again
    gap[order[:-1][again]] = (order[1:] - order[:-1])[again]
    values = np.random.default_rng(7).integers(1, PRIME, int(words.max(initial=0)) + 1, dtype=np.uint64)[words]
    reach = np.zeros(n + 1, np.int64)  # how far the runs of smaller periods that start here or before extend
    while size * LEAST_PERIODS <= longest:
        near = (gap[:n // size * size] < 2 * size).reshape(-1, size).all(axis=1)
        inside = reach[np.arange(len(near)) * size] >= (np.arange(len(near)) + 3) * size
        paired = near[:-1] & near[1:] & ~(inside[:-1] & inside[1:])
        wanted = np.flatnonzero(np.append(paired, False) | np.append(False, paired)[:len(near)])
        pad = np.zeros(3 * size, words.dtype) - 1
        block, period = _recurrences(np.append(words, pad), np.append(values, np.zeros(3 * size, np.uint64)),
                                     wanted, size)
        key = block * 2 * size + period
        # A multiple of a smaller period recurs in its run too, and is no period of its own.
        kept = np.isin(key + 2 * size, key) & (reach[block * size] < (block + 1) * size + period)
        by_period = np.lexsort((block[kept], period[kept]))
        start, period = block[kept][by_period] * size, period[kept][by_period]
        k, n_before = 0, len(runs)
        while k < len(start):
            s, q = int(start[k]), int(period[k])
            first = s - _agreeing(words[:s][::-1], words[:s + q][::-1])
            stop = s + q + _agreeing(words[s:], words[s + q:])
            if stop - first >= max(LEAST_WORDS, LEAST_PERIODS * q) and not _has_smaller_period(words[first:stop], q):
                runs.append((first, stop - first, q))
            same = k + int(np.searchsorted(period[k:], q, "right"))
            k += max(1, int(np.searchsorted(start[k:same], stop - q)))
        for first, length, _ in runs[n_before:]:
            reach[first] = max(reach[first], first + length)
        if len(runs) > n_before:
            reach = np.maximum.accumulate(reach)
        size *= 2
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def _describe(texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of every text."""
    texts = texts.cast(pa.string()).fill_null("")
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    text = pc.list_parent_indices(split).to_numpy()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    words, text = words.filter(pa.array(real)), text[real]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    coded = words.dictionary_encode()
    # One sequence holds all texts; a number of its own after each text keeps runs apart.
    place = np.arange(len(words)) + text
    sequence = np.zeros(len(words) + len(texts), np.int64)
    sequence[first[1:] + np.arange(len(texts))] = len(coded.dictionary) + np.arange(len(texts))
    sequence[place] = coded.indices.to_numpy()
    runs = word_runs(sequence, int(np.diff(first).max(initial=0)))

    owner = np.searchsorted(first[1:] + np.arange(len(texts)), runs[:, 0])
    edge = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edge)[:-1][place] == 0
    bounds = np.searchsorted(text[kept], np.arange(len(texts) + 1))
    collapsed = pc.binary_join(pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), words.filter(pa.array(kept))), " ")
    fields = [pa.array(x) for x in (runs[:, 0] - first[owner] - owner, runs[:, 1], runs[:, 2])]
    listed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()),
        pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return np.diff(first), listed, collapsed


def find_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text of ``docs`` (doc_id, text): doc_id, n_words, runs (start as a word number
    from 0, length and period in words; by start, then period) and collapsed, the text's words joined
    by one space, without those that a run repeats after its first period.

    Words are runs without ASCII white space; upper and lower case differ. A missing or empty text has
    no words, no runs and an empty collapsed text. Repeated rows are judged each by itself. Other
    columns are left out.
    """
    def find(batches):
        for batch in slices(batches, "text", TEXT_BYTES):
            n_words, runs, collapsed = _describe(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), runs, collapsed],
                names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(find, RUNS)
