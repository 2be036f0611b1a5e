"""Fingerprints against a plain version of the same rule, on made-up texts."""

from __future__ import annotations

import random
import struct

import pytest
import xxhash

from riskcast.llm import fingerprints

SEED = 42  # of Spark's xxhash64


def _signed(value: int) -> int:
    return struct.unpack("<q", struct.pack("<Q", value))[0]


def _anchors(text: str) -> list[tuple[int, int]]:
    inner = [_signed(xxhash.xxh64(text[i:i + 6].encode(), seed=SEED).intdigest()) for i in range(len(text) - 5)]
    found = []
    for i in range(len(text) - 7):
        if min(inner[i:i + 3]) in (inner[i], inner[i + 2]):
            first = xxhash.xxh64(struct.pack("<q", inner[i]), seed=SEED).intdigest()
            found.append((i, _signed(xxhash.xxh64(struct.pack("<q", inner[i + 2]), seed=first).intdigest())))
    return found


def test_anchors_equal_a_plain_version(spark):
    draw = random.Random(1)
    texts = [None, "", "a", "1234567", "12345678", "\U0001f600é漢字" * 700, "a" * 3000, *[
        "".join(draw.choices("ab 漢\n", k=n)) for n in (8, 9, 63, 64, 65, 70, 71, 72, 128, 135, 136, 2500)]]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    for row in fingerprints.with_anchors(rows, "text", "anchors").collect():
        assert [tuple(x) for x in row.anchors] == _anchors(row.text or "")


def test_a_shared_passage_of_nine_characters_has_an_anchor():
    draw = random.Random(2)
    for _ in range(500):
        assert _anchors("".join(draw.choices("abcdefgh ", k=9)))


@pytest.mark.parametrize("text, other", [
    ("the ferry to the island leaves at noon", "we bought fresh bread and some olives"),
    ("明日は朝から雨が降るので傘を持って出かけてください", "この町の市場では新鮮な魚と野菜が毎日売られています"),
    ("พรุ่งนี้ฝนจะตกหนักในช่วงเช้า", "ตลาดแห่งนี้ขายปลาสดทุกวัน"),
])
def test_short_texts_in_any_script_are_told_apart(spark, text, other):
    rows = spark.createDataFrame([(2, text), (1, other)], "doc_id long, text string")
    for row in fingerprints.compare_with_edits(rows).collect():
        assert row.near_edited > 0.2 and row.near_next == 0
