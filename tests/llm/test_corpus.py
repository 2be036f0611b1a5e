"""Corpus operators against brute force, exact round trips and held-out labels, on small
made-up texts with missing, empty, repeated and very long rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from riskcast.llm import (fingerprints, language, main_text, packing, phrase_index, sequence_files,
                          shards, similar_texts, token_counts, url_filter)
from riskcast.llm.tokens import encoder, vocabulary_path
from riskcast.session import ensure_checkpoint_dir

SCHEMA = "doc_id long, text string, file string, n long"  # the last two names clash with internal ones


def _texts():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 150))) for _ in range(40)]
    near = [t.replace(t.split()[0], "changed", 1) for t in texts[:8]]
    return [*texts, *near, texts[3], texts[3], None, "", "   ", "one", "ONE", "two  spaces\n\n here  .",
            " ".join(draw.choices(words, k=6000)), "<|endoftext|> it's, 3.0\n"]


@pytest.fixture(scope="module")
def rows():
    return [(k, t, "x", 1) for k, t in enumerate(_texts())] + [(7, "a repeated id", "x", 1), (None, "no id", "x", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _ids(text, end):
    own = encoder(vocabulary_path()).tokenizer.encode(text or "", add_special_tokens=False).ids
    return [*own, end]


def test_batches_are_encoded_like_whole_texts():
    draw, parts = random.Random(1), [" ", "  ", "\n", "a", "Bé", ".", "'s", "12", "\t", "　", ",", "\r\n"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(4000)]
    ids, bounds = encoder(vocabulary_path()).encode(pa.array(texts))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == _ids(text, 0)[:-1]


def test_sequence_files_round_trip(spark, docs, rows, none, tmp_dir):
    sequence_files.write_sequences(docs, tmp_dir + "/s", vocabulary_path(), length=64)
    back = sequence_files.read_documents(spark, tmp_dir + "/s").orderBy("start").collect()
    want = Counter((k, tuple(_ids(t, 0))) for k, t, *_ in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in back) == want
    assert [r.start for r in back] == [0, *np.cumsum([r.n_tokens for r in back])[:-1].tolist()]
    assert [r.doc_id for r in back[1:]] == sorted(r.doc_id for r in back[1:]) and back[0].doc_id is None
    file = sequence_files.open_sequences(f"{tmp_dir}/s/files/{back[-1].file}")
    assert file.schema.field("ids").type.list_size == file.schema.field("mask").type.list_size == 64
    masks = np.concatenate([file.get_batch(k).column("mask").flatten() for k in range(file.num_record_batches)])
    assert masks.sum() == sum(r.n_tokens for r in back if r.file == back[-1].file) and not len(masks) % 64
    sequence_files.write_sequences(none, tmp_dir + "/e", vocabulary_path())
    assert sequence_files.read_documents(spark, tmp_dir + "/e").count() == 0


def test_packing_uses_every_id_once_in_full_windows(docs, rows, none):
    pieces = packing.pack_documents(docs.where("doc_id IS NOT NULL AND text <> 'a repeated id' OR text IS NULL"),
                                    vocabulary_path(), length=256).collect()
    own, windows = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(own.setdefault(p.doc_id, []))
        own[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert own == {k: _ids(t, 1) for k, t, *_ in rows if k is not None and t != "a repeated id"}
    for parts in windows.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
        assert ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_documents(none, vocabulary_path()).count() == 0


def test_neighbours_are_packed_together_wherever_they_are_stored(spark):
    draw, texts = random.Random(6), []
    for _ in range(30):
        own = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)]
        texts.append([" ".join(draw.choices(own, k=40)) for _ in range(2)])
    rows = [(100 * half + k, pair[half]) for half in (0, 1) for k, pair in enumerate(texts)]
    apart = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(2, "doc_id")
    windows = {}
    for p in packing.pack_documents(apart, vocabulary_path(), length=64).collect():
        windows.setdefault(p.doc_id, set()).add(p.sequence_id)
    assert sum(bool(windows[k] & windows[100 + k]) for k in range(30)) > 26


def test_shards_hold_like_documents_and_copies_fill_several():
    draw = np.random.default_rng(7)
    topic = np.arange(600) % 3
    points = np.eye(3, packing.SKETCH, dtype=np.float32)[topic] + 0.01 * draw.standard_normal((600, packing.SKETCH), np.float32)
    shard = packing.Grouping(points, np.full(600, 0.9 / 200)).shards(points, np.arange(600))
    assert len(set(zip(topic, shard))) == len(set(shard)) == 3
    copies = np.ones((600, packing.SKETCH), np.float32)
    shard = packing.Grouping(copies, np.full(600, 4 / 601)).shards(copies, np.arange(600))
    assert sorted(Counter(shard).values()) == [150] * 4


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _peak_bytes(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_grouping_a_large_sample_takes_little_more_room_than_the_sample():
    points = np.random.default_rng(0).normal(size=(20_000, packing.SKETCH)).astype(np.float32)
    assert _peak_bytes(lambda: packing.Grouping(points, np.full(20_000, 400 / 20_000))) < 3 * points.nbytes


def test_an_encoder_that_forgot_its_pieces_encodes_as_before():
    kept, texts = encoder(vocabulary_path()), ["some words", "", "of two texts"]
    before = kept.encode(pa.array(texts))[0].tolist()
    kept.forget()
    assert not kept._place
    assert kept.encode(pa.array(texts))[0].tolist() == before == kept.whole(texts)[0].tolist()


def test_words_of_any_script_are_encoded_like_whole_texts():
    draw = random.Random(9)
    letters = [chr(c) for c in [*range(0x20, 0x7F), *range(0xA1, 0x250), *range(0x380, 0x530)]]
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 5))) + " " + "".join(draw.choices(letters, k=5)) for _ in range(4000)]
    texts += [f"{x} {x}{y} {y}" for x, y in zip(letters, letters[1:])]
    ids, bounds = encoder(vocabulary_path()).encode(pa.array(texts))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == _ids(text, 0)[:-1]


def test_known_pieces_take_little_room():
    kept = encoder(vocabulary_path())
    text = pa.array([" ".join(np.base_repr(k * 7919 + 10**6, 26) for k in range(60_000))])
    kept.encode(text)
    kept.forget()
    tracemalloc.start()
    try:
        kept.encode(text)
        assert tracemalloc.get_traced_memory()[0] < 80 * 60_000
    finally:
        tracemalloc.stop()
        kept.forget()


def test_passages_are_found_where_brute_force_finds_them(spark, docs, rows, none):
    texts = [t for _, t, *_ in rows]
    items = [("a", " ".join(_words(texts[1])[5:30])), ("b", "ONE"), ("c", None), ("d", "..."), ("a", "not there at all"),
             ("e", " ".join(_words(texts[56])[-11:])), (None, "two spaces")]
    found = phrase_index.contamination(docs, spark.createDataFrame(items, "item_id string, text string"))
    want = []
    for k, text, *_ in rows:
        own, hit, names = _words(text), set(), set()
        for name, item in items:
            w = _words(item)
            for i in range(max(1, len(w) - 9) if w else 0):
                part = w[i:i + 10]
                for at in range(len(own) - len(part) + 1):
                    if own[at:at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        names |= {name} - {None}
        want.append((k, len(own), len(hit), tuple(sorted(names))))
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found.collect()) == Counter(want)
    assert phrase_index.contamination(none, spark.createDataFrame(items, "item_id string, text string")).count() == 0


def test_work_folders_of_a_filter_go_when_it_has_judged(spark):
    work = lambda: {x for x in os.listdir(ensure_checkpoint_dir(spark).removeprefix("file:"))
                    if x.startswith(("near-duplicates", "shingle", "shared", "phrase-index"))}
    text, before = " ".join(f"w{k}" for k in range(50)), work()
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "leaked line")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "leaked line")], "item_id string, text string")
    left = phrase_index.remove_contaminated(similar_texts.keep_one_of_each(docs), items)
    assert work() == before
    assert [r.doc_id for r in left.collect()] == [1]


def test_only_rows_that_hold_a_passage_are_removed(spark):
    rows = [(None, "clean"), (None, "a leaked line here"), (None, None), (1, "leaked line"), (1, "clean too"), (2, "leaked")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = phrase_index.remove_contaminated(docs, spark.createDataFrame([("a", "leaked line")], "item_id string, text string"))
    assert Counter(map(tuple, left.collect())) == Counter([rows[0], rows[2], rows[4], rows[5]])


def test_proximity_matches_hold_all_words_in_any_order(spark, tmp_dir):
    docs = spark.createDataFrame([(1, "x c b a y"), (2, "a x x b x c"), (3, "a b"), (4, "a c")], "doc_id long, text string")
    index = phrase_index.build_index(docs.coalesce(1), tmp_dir + "/index")
    found = phrase_index.search(index, spark.createDataFrame([("q", "a b c")], "item_id string, text string"), within=4)
    assert [(r.doc_id, [tuple(s) for s in r.spans]) for r in found.where("item_id = 'q'").collect()] == [(1, [(1, 3)])]


def test_near_duplicates_match_brute_force(docs, rows, none):
    sets = {}
    for k, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.setdefault(k, []).append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    flat = [(k, s) for k, all_ in sets.items() for s in all_]
    label = list(range(len(flat)))
    for _ in flat:
        for i, (_, a) in enumerate(flat):
            for j, (_, b) in enumerate(flat[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    lowest = {}
    for i, (k, _) in enumerate(flat):
        lowest[label[i]] = min((x for x in (k, lowest.get(label[i])) if x is not None), default=None)
    want = Counter((k, len(s), lowest[label[i]]) for i, (k, s) in enumerate(flat))
    assert Counter(map(tuple, similar_texts.near_duplicates(docs).collect())) == want
    assert similar_texts.near_duplicates(none).count() == 0


def test_one_of_each_group_stays_whatever_its_ids(spark):
    # made up: two groups of near copies, with missing, shared and repeated ids
    first, second, alone = (" ".join(f"{x}{k}" for k in range(60)) for x in "abc")
    rows = [(4, first), (2, first + " more"), (None, first), (2, alone), (None, second), (None, second + " more"),
            (7, alone + " and much that only this text says, over and over, until it is another one " * 3),
            (9, "twice"), (9, "twice"), (5, None), (5, None), (6, " ")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, _row int, copies string")
    kept = similar_texts.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    got = Counter((r.doc_id, r.text) for r in kept.collect())
    of_second = [(None, t) for t in (second, second + " more") if (None, t) in got]
    assert len(of_second) == 1
    assert got == Counter([rows[1], rows[3], *of_second, rows[6], rows[7], rows[9], rows[10], rows[11]])


def test_language_is_told_for_held_out_texts(spark, none):
    draw, parts = random.Random(2), {"aa": ["th", "er", "ing", "on"], "bb": ["sch", "ei", "ung", "über"], "cc": ["que", "ez", "ión", "la"]}
    rows = [(k, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(draw.randint(5, 60))), lang)
            for k, lang in enumerate(draw.choices(list(parts), k=240))]
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 ...", "bb"), (902, "thering on", None)],
                                  "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id % 5 <> 0"))
    found = {r.doc_id: r for r in language.identify(table, model).collect()}
    assert len(found) == 243 and all(0 <= r.score <= 1 for r in found.values())
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred == "aa"
    assert np.mean([found[k].lang_pred == lang for k, _, lang in rows if k % 5 == 0]) > 0.97
    nothing = language.train(none.withColumn("lang", F.lit("aa")))
    assert language.identify(none, nothing).count() == 0


def test_only_garbled_texts_are_in_no_language(spark):
    draw = random.Random(6)
    polish = ("Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni "
              "rozumem i sumieniem i powinni postępować wobec innych w duchu braterstwa. Każdy człowiek posiada "
              "wszystkie prawa i wolności zawarte w niniejszej deklaracji bez względu na różnice rasy, koloru, płci, "
              "języka, wyznania, poglądów politycznych i innych, narodowości, pochodzenia społecznego, majątku, "
              "urodzenia lub jakiegokolwiek innego stanu. Nie wolno ponadto czynić żadnej różnicy w zależności od "
              "sytuacji politycznej, prawnej lub międzynarodowej kraju lub obszaru, do którego dana osoba przynależy.")
    garbled = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789     ", k=n)) for n in (600, 5000)]
    english = "all of the people are born free and the same in what they are and what they may do " * 4
    texts = [(0, polish, None), (1, garbled[0], None), (2, garbled[1], None), (3, "Re.", "en"), (4, "12 !", "en"), (5, None, "en")]
    docs = spark.createDataFrame(texts + [(k, english, "en") for k in range(10, 60)], "doc_id long, text string, lang string")
    model = language.train(docs)  # all labelled texts but one are copies
    assert {r.doc_id for r in language.drop_garbled(docs, model).collect()} == {0, 3, *range(10, 60)}


def test_urls_follow_the_longest_rule_or_the_filter(spark):
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "bad.com", "/x/")]
    urls = ["https://A.com/x/1", "http://www.BAD.com/x/1?q#f", "http://notbad.com/x/", "http://bad.com/y", "http://bad.com",
            "no address", None, "ftp://www.bad.org/x/"]
    judged = url_filter.judge(spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string"), rules)
    found = {r.page_id: (r.host, r.path, r.rule) for r in judged.collect()}
    assert found == {0: ("a.com", "/x/1", "com/"), 1: ("www.bad.com", "/x/1", "bad.com/x/"), 2: ("notbad.com", "/x/", "com/"),
                     3: ("bad.com", "/y", "com/"), 4: ("bad.com", "", None), 5: ("", "", None), 6: ("", "", None),
                     7: ("www.bad.org", "/x/", None)}
    assert {r.verdict for r in judged.collect()} == {"allow", "block"}


def test_main_text_follows_the_hosts_other_pages(spark):
    page = "<body><nav>menu</nav><div class='post-{0}'><h1>T &amp; {0}</h1><p>{1}</p></div><div class='box'><p>{2}</p></div>"
    long, rows = "many words of running text " * 8, []
    for k in range(5):  # on the last page the box holds more text than the post
        rows.append((k, "http://h.org/" + str(k), page.format(k, long if k < 4 else "short", "x" if k < 4 else long)))
    rows += [(5, None, None), (6, "http://h.org/6", ""), (7, "x", "<div class=ad>buy</div><p>a\n b<script>x</script><p>c")]
    found = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "T & 0\n" + long.strip() and found[4] == "T & 4\nshort"
    assert (found[5], found[6], found[7]) == ("", "", "a b\nc")


@pytest.mark.parametrize("page, want", [
    ("<article><h1>T</h1><div class=body><p>{0}</div></article>", "T|{0}"),
    ("<main><div class=intro><p>{1}</div><section class=a><p>{0}</section><section class=b><p>{1}</section></main>", "{1}|{0}|{1}"),
    ("<div class=post><h1>T</h1><div class=lead><p>{1}</div><div class=body><p>{0}</div></div><div class=box><p>{1}</div>", "T|{1}|{0}"),
    ("<div class=page><div class=body><p>{0}</div><ul><li><a href=x>another page</a><li><a href=y>one more</a></ul></div>", "{0}"),
])
def test_main_text_holds_all_parts_of_an_article(page, want):
    long, short = ("many words of running text " * 40).strip(), ("a few words of an introduction " * 4).strip()
    page = f"<body><nav>menu</nav>{page.format(long, short)}<footer>end</footer></body>"
    assert main_text.text_at(page, None) == want.format(long, short).replace("|", "\n")


@pytest.mark.parametrize("page, want", [
    ("<div class='nav-open'><div class=nav><a href=x>Home</a></div><div class=post><h1>T</h1>{0}</div>{1}</div>", "T|{0}"),
    ("<form id=page><div class=post><h1>T</h1>{0}</div><div class=ads>Buy</div>{1}</form>", "T|{0}"),
    ("<article><h1>T</h1><p><a title=it's href=x>more</a>{0}</article>{1}", "T|more|{0}"),
    ("<form class=login><label>Name</label><input><button>Go</button></form>", ""),
    ("{1}{1}{1}", ""),
])
def test_wrappers_of_whole_pages_stay(page, want):
    text = ("many words of running text " * 40).strip()
    comments = f"<div class=comments><p>{'a long comment of a reader ' * 9}</div>"
    found = main_text.text_at(f"<body>{page.format('<p>' + text, comments)}</body>", None)
    assert found == want.format(text).replace("|", "\n")


def test_fingerprints_tell_edits_from_other_texts(docs, rows, none):
    unique = docs.where("doc_id IS NOT NULL AND (text IS NULL OR text <> 'a repeated id')")
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(unique).collect()}
    texts = {k: t or "" for k, t, *_ in rows if k is not None and t != "a repeated id"}
    for k, text in texts.items():
        cut, following = len(text) // 3, texts[k - 1 if k else max(texts)]
        assert found[k].edited == text[:len(text) - cut] + following[:cut] and found[k].n_chars == len(text)
    assert found[48].fingerprint == found[3].fingerprint == found[49].fingerprint and found[49].near_next == 1.0
    assert found[56].near_edited > 0.3 > found[56].near_next
    assert fingerprints.compare_with_edits(none).count() == 0


def test_only_oversized_shards_are_split(docs, none, tmp_dir):
    limit = 8000
    found = shards.write_shards(docs, tmp_dir + "/shards", limit).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r.doc_id, r.text) for r in docs.collect())
    sizes = Counter()
    for r in found:
        sizes[r.shard] += len((r.text or "").encode())
    assert all(sizes[r.shard] == r.shard_bytes for r in found)
    assert all(n <= limit or sum(r.shard == s and bool(r.text) for r in found) == 1 for s, n in sizes.items())
    for shard in sizes:  # no shard's name starts another's, and no shard was split without need
        assert not any(s != shard and s.startswith(shard) for s in sizes)
        assert sum(n for s, n in sizes.items() if s.startswith(shard[:-1])) > limit
    assert shards.assign_shards(none).count() == 0


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_counts_add_up_to_the_document(docs, rows, rule):
    found = token_counts.count_by_section(docs, vocabulary_path(), rule).collect()
    totals, chars = Counter(), Counter()
    for r in found:
        totals[r.doc_id] += r.n_tokens
        chars[r.doc_id] += r.n_chars
    want = Counter()
    for k, text, *_ in rows:
        want[k] += len(_ids(text, 0)) - 1
    assert all(abs(totals[k] - n) < 1e-6 for k, n in want.items())
    assert chars[56] == len(rows[56][1])


def test_a_token_over_a_border_follows_the_rule():
    ends, borders = np.array([4, 10]), np.array([0, 6, 10])  # the second token lies on both sides
    assert [token_counts.count_between(borders, ends, r).round(3).tolist() for r in token_counts.RULES] == [
        [2, 0], [1, 1], [1.333, 0.667]]
