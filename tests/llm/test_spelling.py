"""Spelling variants, compared with a search through all one-letter deletions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from airspark.llm import spelling


def variants(texts, shortest, least, times):
    """What the operator returns, in plain Python."""
    counts = Counter()
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(c.lower() if c.isascii() else c for c in word)] += 1
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    without, near = defaultdict(set), defaultdict(set)
    for w in words:
        for i in range(len(w)):
            without[i, w[:i] + w[i + 1 :]].add(w)
            if (x := w[:i] + w[i + 1 :]) in words:
                near[w].add(x)
                near[x].add(w)
    for alike in without.values():
        for w in alike:
            near[w] |= alike - {w}
    form = {w: best for w in words if near[w] and words[best := min(near[w], key=lambda x: (-words[x], x))] >= times * words[w]}
    rows = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return sorted(rows, key=lambda r: r[0])


def test_words_of_two_letters_and_chains_of_forms(spark):
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abé÷", k=rng.randrange(1, 7))) for _ in range(300)) for _ in range(30)]
    # Four spellings, made up for the test, each ten times as frequent as the one before.
    texts += ["lanternes lanternes", "lanterned\n" * 20, "Lantern-lanterne/" * 200, "LANTERNS," * 2000]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for shortest, least, times in ((1, 1, 2), (2, 2, 10), (7, 2, 10)):
        found = sorted(map(tuple, spelling.spelling_variants(table, "text", shortest, least, times).collect()))
        assert found == variants(texts, shortest, least, times)
    assert ("lanterned", "lanterne", "lanterns") in [r[:3] for r in found]


def test_large_blocks_are_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CHUNK_LETTERS", 64)
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcd", k=8)) for _ in range(1500)]
    found = spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"), least_count=1, times=2)
    assert sorted(map(tuple, found.collect())) == variants(texts, 7, 1, 2)


def test_odd_texts_have_results(spark):
    long = "m" * 100_000
    rows = [(None, 1), ("", 1), ("123 \n", 1), (f"{long} {long} {long}m {long}m", 1), ("Straßen straßen STRASSEN ÉCOLES", 1)]
    table = spark.createDataFrame(rows, "text string, word int")
    found = {r.word: r for r in spelling.spelling_variants(table).collect()}
    assert set(found) == {long, long + "m", "straßen"} and found[long].n_near == 1 and found["straßen"].n == 2
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_one_edit_apart():
    code = lambda word: np.frombuffer(word.encode("latin-1"), np.uint8)[None]
    cases = {("abc", "abd"): 1, ("abc", "abc"): 0, ("abc", "acb"): 0, ("abc", "abbc"): 1, ("abc", "xabc"): 1, ("abc", "abcx"): 1, ("abc", "acbx"): 0, ("a", "bc"): 0}
    for (a, b), near in cases.items():
        assert spelling.one_edit_apart(code(a), code(b))[0] == near, (a, b)
