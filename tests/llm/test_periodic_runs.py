"""Periodic runs against a brute-force search over all periods, on made-up words."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from riskcast.llm import periodic_runs


def _brute_force(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            stop = start
            while stop + q < len(words) and words[stop] == words[stop + q]:
                stop += 1
            stretch = words[start:stop + q]
            if len(stretch) >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((start, len(stretch), q))
            start = stop + 1
    return sorted(found)


def _collapsed(words, runs):
    dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def _periodic(draw, period, length):
    part = draw.choices("abcdefghijklmnopqrstuvwxyz", k=period)
    return (part * (length // period + 1))[:length]


def _made_up_texts():
    draw = random.Random(3)
    texts = [draw.choices("ab" if k % 2 else "aab", k=draw.randint(0, 60)) for k in range(300)]
    for period in (1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 33, 64, 100):
        for times in (3.9, 4, 5.5, 9):
            before, after = draw.choices("abcxyz", k=draw.randint(0, 40)), draw.choices("abc", k=draw.randint(0, 40))
            texts.append(before + _periodic(draw, period, int(times * period)) + after)
    nested = (["a"] * 8 + ["b"] + ["a", "c"] * 5) * 6
    return texts + [nested, ["x"] * 200, ["x"] * 90 + ["y"] + ["x"] * 90, ["A", "a"] * 9]


def test_convolution_equals_sums_of_squares():
    draw = np.random.default_rng(1)
    for size in (8, 32):
        blocks = draw.integers(0, periodic_runs.PRIME, (5, size), dtype=np.uint64)
        windows = draw.integers(0, periodic_runs.PRIME, (5, 2 * size - 1), dtype=np.uint64)
        want = [[sum((int(a) - int(b)) ** 2 for a, b in zip(x, y[d:d + size])) % periodic_runs.PRIME
                 for d in range(size)] for x, y in zip(blocks, windows)]
        assert periodic_runs.squared_differences(blocks, windows).tolist() == want


def test_runs_equal_brute_force(spark):
    draw, texts = random.Random(4), _made_up_texts()
    spaced = ["".join(w + draw.choice([" ", "\n", "\t  ", "\x0b"]) for w in words) for words in texts]
    odd = [None, "", " \n ", "  one", "\x1c \x1c \x1c \x1c \x1c \x1c", "é é é é é é é"]
    rows = [(k, t, "x", 1) for k, t in enumerate(spaced + odd)] + [(0, spaced[-1], "x", 1), (None, "b " * 6, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, runs int").repartition(3)
    found = sorted(periodic_runs.find_runs(docs).collect(), key=str)
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _brute_force(words)
        want.append((doc_id, len(words), runs, _collapsed(words, runs)))
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=str) \
        == sorted(want, key=str)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_words(spark, rows):
    found = periodic_runs.find_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.n_words, r.runs, r.collapsed) for r in found] == [(0, [], "")] * len(rows)
