"""Near duplicates in large groups of copies of one text."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrameWriter

from riskcast.llm import similar_texts


@pytest.fixture(scope="module")
def copies():
    """Made up: a text and 300 copies, in each of which words were left out or replaced at random."""
    draw = random.Random(3)
    base = [f"w{k}" for k in range(150)]
    texts = [" ".join(base)]
    for _ in range(300):
        words = list(base)
        for k in draw.sample(range(150), draw.randint(4, 8)):
            words[k] = draw.choice(["", "", f"new{draw.random()}"])
        texts.append(" ".join(words))
    draw.shuffle(texts)
    return texts


def _smallest_linked(texts):
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_many_copies_of_one_text_are_grouped_as_by_brute_force(spark, copies):
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.component_id for r in similar_texts.near_duplicates(docs).collect()}
    want = _smallest_linked(copies)
    assert [found[k] for k in range(len(copies))] == want
    assert 50 < len(set(want)) < 250


def test_no_step_is_planned_with_many_joins(spark, copies, monkeypatch):
    """The driver keeps the plan of a running step and plans it again after each of its stages, so what a step
    reads twice has to be stored first."""
    joins = []

    def planned(df):
        joins.append(str(df._jdf.queryExecution().optimizedPlan()).count("Join "))

    docs = spark.createDataFrame(list(enumerate(copies + copies[:9])), "doc_id long, text string").coalesce(1)
    checkpoint, parquet = type(docs).checkpoint, DataFrameWriter.parquet
    monkeypatch.setattr(type(docs), "checkpoint", lambda df, *a, **k: planned(df) or checkpoint(df, *a, **k))
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda to, *a, **k: planned(to._df) or parquet(to, *a, **k))
    kept = similar_texts.keep_one_of_each(docs)
    planned(kept)
    assert {r.doc_id for r in kept.collect()} == set(_smallest_linked(copies))
    assert max(joins) <= 6, joins
