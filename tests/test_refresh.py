"""Previewing a refresh.  Records and lines are made up for the tests."""

import random
from collections import defaultdict

from censolake.operators.refresh import preview_refresh
from tests.test_indicators import CATALOG, RECORDS, source

# Texts in one row are equal payloads; the last row holds no object, so such lines are dropped.
SPELLINGS = [['{"a": 1}', '{"a":1.0}', ' {"a": 1} '], ['{"a": "1"}'], ['{"a": 1, "b": 2}'], ['{"b": 2, "a": 1}', '{"b":2e0,"a":1}'], ["broken", "broken"]]
LINES = "folder string, file_name string, line_no long, line string"


def test_leftovers_equal_one_to_one_pairing(spark):
    rng = random.Random(5)
    text = lambda: rng.choice(rng.choice(SPELLINGS))
    kind = lambda payload: next(i for i, same in enumerate(SPELLINGS) if payload in same)
    sources = [source(1, 2020, "t"), source(2, 2020, "t"), source(3, 2020, "only_stored"), source(4, 2020, "emptied"), source(5, 2020, "u")]
    names = {s[0]: s[4] for s in sources}
    records = [(i, rng.randint(1, 6), text(), None, None, None) for i in rng.sample(range(10**6), 150)]
    lines = [(f, f"{t}.jsonl", i, text()) for f in ("p", "q") for t in ("t", "u", "unknown") for i in range(1, 31)] + [("p", "emptied.jsonl", 1, "")]
    have, new = defaultdict(list), defaultdict(list)
    for i, s, payload, *_ in sorted(records):
        if s in names and names[s] != "only_stored":
            have[names[s], kind(payload)].append((names[s], "removed", i, None, None, payload))
    for folder, file, number, line in sorted(lines):
        if file in ("t.jsonl", "u.jsonl") and kind(line) < 4:
            new[file[:-6], kind(line)].append((file[:-6], "added", None, folder, number, line))
    want = [row for k in {*have, *new} for row in have[k][len(new[k]):] + new[k][len(have[k]):]]
    got = preview_refresh(spark.createDataFrame(sources, CATALOG), spark.createDataFrame(records, RECORDS), spark.createDataFrame(lines, LINES))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert {"added", "removed"} == {row[1] for row in want} and any(row[0] == "emptied" for row in want)


def test_nothing_staged(spark):
    assert preview_refresh(spark.createDataFrame([source(1, 2020, "t")], CATALOG), spark.createDataFrame([(1, 1, "{}", None, None, None)], RECORDS),
                           spark.createDataFrame([], LINES)).count() == 0
