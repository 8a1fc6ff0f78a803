"""Operators that compare documents with each other or with corpus statistics,
against plain Python over small rows made up for the tests."""

import gzip
import hashlib
import io
import math
import os
import random
import re
from base64 import b32encode

import numpy as np
import pytest

from fencepost.llm import decontamination, near_duplicates, shingles, warc

WORD = re.compile(r"[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, kept string, node int"


def words(chance, count):
    return [chance.choice("abcdefghij") + str(chance.randint(0, 400)) for _ in range(count)]


def edited(chance, text, changes):
    text = list(text)
    for _ in range(changes):
        text[chance.randrange(len(text))] = "edit" + str(chance.randint(0, 10 ** 6))
    return text


@pytest.fixture(scope="module")
def corpus():
    """Unrelated texts, chains of edited copies, exact copies, texts that share a passage, and odd ones."""
    chance = random.Random(8)
    texts = [words(chance, chance.randint(5, 150)) for _ in range(40)]
    for length in (30, 120, 300):
        text = words(chance, length)
        for _ in range(12):
            texts.append(text)
            text = edited(chance, text, chance.randint(0, length // 30))
    passage = words(chance, 60)
    texts += [words(chance, 30) + passage + words(chance, 30) for _ in range(25)]
    texts += [texts[0], texts[1], ["one"], ["ONE"], ["two", "words"]]
    return [(i, " ".join(t), "k", 1) for i, t in enumerate(texts)] + [(900, None, "k", 1), (901, "", "k", 1), (902, " \n ", None, None)]


def shingle_set(text):
    found = WORD.findall((text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_large_groups_need_few_comparisons(spark, monkeypatch):
    """Copies edited up to and beyond the limit, and texts that share a passage, made up for the test."""
    chance = random.Random(21)
    base, passage = words(chance, 150), words(chance, 90)
    texts = [edited(chance, base, chance.randint(0, 6)) for _ in range(700)]
    texts += [words(chance, 25) + passage + words(chance, 25) for _ in range(700)]
    sets = [shingle_set(" ".join(t)) for t in texts]
    numbers = {s: i for i, s in enumerate(set().union(*sets))}
    table = np.zeros((len(sets), len(numbers)), np.float32)
    for i, found in enumerate(sets):
        table[i, [numbers[s] for s in found]] = 1
    both, sizes = table @ table.T, table.sum(1)
    linked = 100 * both >= 75 * (sizes[:, None] + sizes - both)
    group = np.arange(len(sets))
    for i in range(len(sets)):
        group[np.isin(group, group[linked[i]])] = group[linked[i]].min()
    compared = []

    def counted(pairs, *tables):
        compared.append(pairs.count())
        return confirmed(pairs, *tables)

    confirmed = near_duplicates.confirmed
    monkeypatch.setattr(near_duplicates, "confirmed", counted)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {row.document.doc_id: row.component_id for row in near_duplicates.group_near_duplicates(docs).collect()}
    assert found == {i: int(g) for i, g in enumerate(group)}
    assert 1 < np.unique(group[:700]).size < 600 and np.unique(group[700:]).size == 700
    assert sum(compared) < 60 * len(texts)


def test_near_duplicates_equal_brute_force(spark, corpus):
    sets = {i: shingle_set(t) for i, t, *_ in corpus}
    group = {i: i for i in sets}

    def find(i):
        return i if group[i] == i else find(group[i])

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    docs = spark.createDataFrame(corpus, SCHEMA)
    found = near_duplicates.group_near_duplicates(docs).select("document.doc_id", "n_shingles", "component_id", "kept").collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), find(i)) for i in ids}
    assert len({find(i) for i in ids}) == sum(r["kept"] for r in found)
    twice = near_duplicates.drop_near_duplicates(docs.where("doc_id = 5").union(docs.where("doc_id = 5")))
    assert twice.columns == docs.columns and twice.count() == 1
    assert near_duplicates.drop_near_duplicates(docs.where("false")).count() == 0


def test_shingles_of_pieces_equal_those_of_the_whole(monkeypatch):
    text = " ".join(words(random.Random(1), 500)).encode()
    whole = shingles.shingle_set(text)
    monkeypatch.setattr(shingles, "PIECE", 64)
    assert np.array_equal(whole, shingles.shingle_set(text)) and len(shingles.shingle_set(b" \n")) == 0
    assert np.array_equal(shingles.shingle_set(b"A b\tC"), shingles.shingle_set(b"a  B c "))


def test_contained_items_equal_brute_force(spark):
    chance = random.Random(3)
    items = [(i, " ".join(words(chance, n))) for i, n in enumerate([3, 8, 20, 25, 60, 300])] + [(50, None), (51, "")]
    items.append((60, items[2][1].upper()))  # the same words as item 2
    rows = [(i, " ".join(words(chance, 80)), "k", 1) for i in range(20)]
    for number, (i, text) in enumerate(items[:6]):
        rows.append((100 + number, " ".join([*words(chance, 200), text, *words(chance, 200)]), "k", 1))
        rows.append((200 + number, " ".join([*words(chance, 90), *edited(chance, text.split(), 1), "end"]), "k", 1))
    rows += [(300, items[0][1], "k", 1), (301, None, "k", 1), (302, "", "k", 1), rows[21]]
    docs = spark.createDataFrame(rows, SCHEMA)
    listed = spark.createDataFrame(items, "item_id long, text string")
    want = set()
    for d, text, *_ in rows:
        for i, item in items[:6]:
            own = shingle_set(item)
            if len(own & shingle_set(text)) >= 0.75 * len(own):
                want.add((d, i))
    found = decontamination.find_contained(docs, listed).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and len(found) == len(want) > 5
    left = decontamination.drop_contaminated(docs, listed)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {r[0] for r in rows} - {d for d, _ in want}
    assert decontamination.find_contained(docs, listed.where("false")).count() == 0


def test_archived_pages_come_back(spark, tmp_path):
    pages = [(1, "http://a.example/x y", "<p>one\r\n\r\nWARC/1.1\r\n</p>"), (2, None, "same é"), (3, "http://b.example/", "same é"),
             (4, "http://c.example/", None), (5, "http://d.example/", ""), (6, "http://e.example/", "x" * 200_000)]
    folder = f"{tmp_path}/warc"
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(warc.mark_revisits(table), folder)
    found = warc.assemble_captures(warc.read_records(spark, folder)).collect()
    assert len(found) == len(pages)
    payloads = {}
    for row in found:
        answer = row["response"]
        told = row["metadata"]["payload"].decode()
        page = int(re.search(r'"page_id":(\d+)', told)[1])
        refers = re.search(r'"refers_to":(\d+)', told)
        html = (pages[page - 1][2] or "").encode()
        assert answer["payload_digest"] == b32encode(hashlib.sha1(html).digest()).decode() and answer["payload_bytes"] == len(html)
        assert (answer["record_type"] == "revisit") == (page in (2, 4)) == bool(refers)
        assert row["request"]["payload"].startswith(b"GET ")
        payloads[page] = answer["payload"]
    assert bytes(payloads[6]) == b"x" * 200_000 and payloads[2] is None
    assert warc.mark_revisits(table, 10).where("original IS NOT NULL").count() == 0


def test_reading_rejects_what_is_not_an_archive():
    with pytest.raises(ValueError, match="not a WARC record"):
        list(warc.split_records(gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(b"something else\n")))))
