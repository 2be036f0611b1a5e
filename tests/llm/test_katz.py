"""The backoff model against a plain Python version, on made-up texts of few words."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskcast.llm import katz

SCHEMA = "doc_id long, text string, learned boolean, block string, n int"  # the last two names clash


def _tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


class _Katz:
    def __init__(self, texts):
        tokens = [_tokens(t) for t in texts]
        self.n = Counter(w for t in tokens for w in t)
        self.pairs = Counter(p for t in tokens for p in zip([None, *t], t))
        self.total = sum(self.n.values())
        self.kept_word, self.kept_pair = (
            katz.kept_shares([sum(c == r for c in n.values()) for r in range(1, 7)]) for n in (self.n, self.pairs))
        self.unknown = 1 - sum(self._share(w) for w in self.n)

    def _share(self, word):
        return self.n[word] * self.kept_word[min(self.n[word], 6) - 1] / self.total if self.n[word] else self.unknown

    def probability(self, before, word):
        after = {w: c * self.kept_pair[min(c, 6) - 1] / self.n[before] for (b, w), c in self.pairs.items() if b == before}
        if word in after:
            return after[word]
        return self._share(word) * (1 - sum(after.values())) / (1 - sum(map(self._share, after)))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(words[min(59, int(draw.expovariate(0.1)))] for _ in range(draw.randint(0, 80))) for _ in range(120)]
    texts += [None, "", "  \n", "never seen Words", "W1 w2\tw1", texts[0], texts[0], "w1 " * 3000]
    return [(k, t, k % 5 != 0, "x", 1) for k, t in enumerate(texts)] + [
        (None, "w1 w2", None, "x", 1), (3, "w3", False, "x", 1), (3, "w3", False, "x", 1)]


@pytest.mark.parametrize("bucket", [katz.BUCKET_TOKENS, 300])
def test_scores_equal_plain_python(spark, rows, bucket, monkeypatch):
    monkeypatch.setattr(katz, "BUCKET_TOKENS", bucket)  # small buckets spread frequent words
    model = _Katz([r[1] for r in rows if r[2]])
    for before in (None, "w1", "w40", "unheard"):
        assert math.isclose(sum(model.probability(before, w) for w in [*model.n, "unheard"]), 1)
    found = katz.score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    want = []
    for doc_id, text, learned, *_ in rows:
        own = _tokens(text)
        want.append((doc_id, bool(learned), len(own), sum(model.n[w] > 0 for w in own), model.total,
                     sum(math.log10((model.n[w] + 0.1) / (model.total + 0.1 * (len(model.n) + 1))) for w in own),
                     sum(math.log10(model.probability(b, w)) for b, w in zip([None, *own], own))))
    order = lambda r: (r[0] is None, r[0] or 0, r[2:4])
    found, want = sorted(map(tuple, found), key=order), sorted(want, key=order)
    assert [r[:5] for r in found] == [r[:5] for r in want]
    np.testing.assert_allclose([r[5:] for r in found], [r[5:] for r in want], rtol=1e-9)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, learned boolean")
    assert [(r.n_known, r.train_tokens, r.score) for r in katz.score_texts(docs).collect()] == [(0, 0, 0.0)]
    assert katz.score_texts(docs.limit(0)).count() == 0


def test_counting_takes_room_for_the_words_and_not_for_all_tokens():
    draw = np.random.default_rng(3)
    batches = [pa.RecordBatch.from_pydict({"text": [" ".join(map(str, draw.integers(0, 5000, 600_000)))], "learned": [True]})
               for _ in range(6)]
    list(katz._count_words(iter(batches[:1])))
    tracemalloc.start()
    try:
        found = pa.Table.from_batches(katz._count_words(iter(batches)))
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()
    assert found.num_rows == 5001 and sum(found.column("n_all").to_pylist()) == 6 * 600_001
