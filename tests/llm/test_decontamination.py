import random
import re

import numpy as np
import pytest

from censolake.llm import decontamination
from censolake.llm.decontamination import find_benchmark_passages, remove_benchmark_passages
from censolake.llm.fm_index import FmIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size):
    out = {}
    for i, text in docs:
        doc, hit, found = words(text), set(), set()
        for name, item in items:
            item = words(item)
            for at in range(max(len(item) - size, 0) + 1 if item else 0):
                window = item[at:at + size]
                for p in range(len(doc) - len(window) + 1):
                    if doc[p:p + len(window)] == window:
                        hit |= set(range(p, p + len(window)))
                        found.add(str(name))
        out[i] = (len(doc), hit, sorted(found))
    return out


def sample():
    """Invented items and texts that hold whole items, parts of them, and their words in other orders."""
    rng = random.Random(4)
    vocabulary = ["Ä", "b2", "c", "the"] + [f"w{i}" for i in range(12)]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([2, 5, 12, 30])))) for i in range(12)]
    items += [(90, None), (91, "!!"), (12, items[3][1]), (3, items[4][1])]
    docs = []
    for i in range(50):
        parts = [rng.choice(["zz", "q,", *vocabulary]) for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 2)):
            item = (rng.choice(items)[1] or "").upper().split()
            parts[3:3] = item[rng.randint(0, 2):]
        docs.append((i, rng.choice([" ", ", ", "-\n"]).join(parts)))
    return docs + [(100, None), (101, ""), (102, "...")], items


@pytest.mark.parametrize("max_sent, index_words", [(10**6, 10**6), (100, 7)])
def test_equals_brute_force(spark, monkeypatch, max_sent, index_words):
    monkeypatch.setattr(decontamination, "INDEX_WORDS", index_words)
    docs, items = sample()
    expected = brute_force(docs, items, 10)
    found = find_benchmark_passages(spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, spans int"),
                                    spark.createDataFrame(items, "item_id long, text string"), max_sent=max_sent)
    rows = found.collect()
    assert len(rows) == len(docs) and sum(bool(r["items"]) for r in rows) > 10
    for r in rows:
        covered = {p for s in r.spans for p in range(s.first, s.after)}
        assert (r.n_words, covered, r["items"]) == expected[r.doc_id]


def test_removal_keeps_the_other_words(spark):
    docs = spark.createDataFrame([(1, "Keep this. one TWO, three four!  And that"), (2, "one two three"), (3, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("a", "One two three four")], "item_id string, text string")
    out = {r.doc_id: (r.text, r.n_hit) for r in remove_benchmark_passages(docs, items).collect()}
    assert out == {1: ("Keep this. And that", 4), 2: ("one two three", 0), 3: (None, 0)}


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), "item_id long, text string"
    assert find_benchmark_passages(docs, spark.createDataFrame([], none)).first()["items"] == []
    assert find_benchmark_passages(docs.limit(0), spark.createDataFrame([(1, "a")], none)).count() == 0


def test_index_locates_every_occurrence():
    rng = np.random.default_rng(3)
    for size in (1, 2, 9, 200):
        text = rng.integers(1, 4, size)
        index = FmIndex(text)
        pattern = np.array([[1, 2, 0], [3, 3, 3], [9, 0, 0], [2, 0, 0]])
        lengths = np.array([2, 3, 1, 1])
        for row, n, low, high in zip(pattern, lengths, *index.search(pattern, lengths)):
            expected = [i for i in range(size - n + 1) if (text[i:i + n] == row[:n]).all()]
            assert sorted(index.locate(np.arange(low, max(low, high)))) == expected
