"""The suffix automaton against plain substring search, and notices whole, edited and mixed."""

import random

from pyspark.sql import functions as F

from strandline.llm import license_scan as L
from strandline.llm.license_texts import NOTICES, PHRASES


def found(text, **settings):
    defaults = {"phrases": PHRASES, "notices": NOTICES, "min_match": 4, "max_gap": 8, "min_share": 0.7}
    out = L.LicenseFinder(**(defaults | settings)).find(L.words_of(text.encode()))
    return [(s["license"], s["is_phrase"], s["first_word"], s["last_word"]) for s in out["spans"]], out


def test_automaton_gives_the_longest_known_stretch_at_every_word():
    rng = random.Random(3)
    for _ in range(60):
        known = [[rng.choice("abc") for _ in range(rng.randint(1, 9))] for _ in range(3)]
        text = [rng.choice("abcd") for _ in range(30)]
        automaton = L.SuffixAutomaton(known)
        got = {at: (size, sorted(set(automaton.ends[state]))) for at, state, size in automaton.matches(text, 1)}
        for at in range(len(text)):
            sizes = [n for n in range(1, at + 2) if any(k[i:i + n] == text[at + 1 - n:at + 1] for k in known for i in range(len(k)))]
            if not sizes:
                assert at not in got
                continue
            n = max(sizes)
            ends = [(j, i + n - 1) for j, k in enumerate(known) for i in range(len(k) - n + 1) if k[i:i + n] == text[at + 1 - n:at + 1]]
            assert got[at] == (n, ends)


def test_notices_are_found_whole_edited_and_side_by_side():
    for label, notice in NOTICES:
        spans, out = found(f"Some words first. {notice} And after.")
        size = len(L.words_of(notice.encode()))
        assert (label, False, 3, 2 + size) in spans, label
        assert out["share"] == 1.0
    mit = dict(NOTICES)["mit"]
    edited = mit.replace("free of charge", "without any payment").replace("merge, publish,", "")
    assert found(edited)[0] == [("mit", False, 0, len(L.words_of(edited.encode())) - 1)]
    twice = found(f"{mit}\n{mit}")[0]
    assert [s[0] for s in twice] == ["mit", "mit"] and twice[0][3] < twice[1][2]
    half = " ".join(mit.split()[:60])
    assert found(half)[0] == [] and 0.3 < found(half)[1]["share"] < 0.4
    assert found("Permission is hereby asked to enter the software shop")[0] == []


def test_phrases_count_wherever_they_stand_in_full():
    spans, out = found("The MIT License (MIT-License), mit licenses; GNU General  Public\nLicense, Version 2")
    assert spans == [("mit", True, 1, 2), ("mit", True, 3, 4), ("gpl", True, 8, 10)] and out["n_words"] == 13


def test_column_handles_null_empty_and_repeated_texts(spark):
    long = "word " * 200_000 + "Released under the Apache License"
    texts = [None, "", "...", "MIT license", "MIT license", long]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id long, text string, spans string")
    rows = docs.select("id", "spans", L.license_spans(F.col("text")).alias("found")).orderBy("id").collect()
    assert [(r.found.n_words, r.found.share, len(r.found.spans)) for r in rows] == [
        (0, 0.0, 0), (0, 0.0, 0), (0, 0.0, 0), (2, 1.0, 1), (2, 1.0, 1), (200_005, 1.0, 1)]
    assert rows[5].found.spans[0].first_word == 200_003
