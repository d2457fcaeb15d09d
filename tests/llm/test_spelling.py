"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from duelstat.llm import spelling


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(counts):
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_random_words(spark, monkeypatch):
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(5, 11))) for _ in range(500)}
    words |= {"x" * 3000, "x" * 2999, "y" + "x" * 2999, "naïveté", "naïvete"}
    counts = {w: draw.choice([4, 5, 6, 30, 200]) for w in words} | {"abcdefgh": 5, "abcdefghi": 30, "abcdefghij": 200}
    rows = [(w, None) for w, n in counts.items() for _ in range(n)] + [(None, None)] * 9
    frame = spark.createDataFrame(rows, "word string, n string")
    for frequent in (2, 100):
        monkeypatch.setattr(spelling, "FREQUENT", frequent)
        got = [tuple(r) for r in spelling.spelling_variants(frame).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(counts)
    assert spelling.spelling_variants(frame.where("false")).count() == 0


def test_words_of_whole_texts(spark, documents):
    texts = [None, "", "It's naïve, NAÏVE ÉTÉ-été x2y ", "Straße ÿ ł " * 3000]
    got = Counter((r.doc_id, r.word) for r in spelling.words_in(documents(texts)).collect())
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert got == Counter((i, w.translate(lower)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
