"""Near-duplicate components against comparing all pairs, on small and on deliberately long lists."""

from __future__ import annotations

import random

import pytest

from duelstat.llm import near_duplicates


def shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def components(texts, k):
    sets = {doc: shingles(text, k) for doc, text in texts.items()}
    label = {doc: doc for doc in texts}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    ids = sorted(texts)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= 80 * large and root(a) != root(b):
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (small + large - both):
                    first, second = sorted((root(a), root(b)))
                    label[second] = first
    return {doc: (len(sets[doc]), root(doc)) for doc in ids}


def check(frame, k=4):
    texts = {r.doc_id: r.text for r in frame.collect()}
    rows = near_duplicates.near_duplicates(frame, k).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == components(texts, k)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def family(seed, copies, changes):
    """Copies of one made-up text, each with its own changed words."""
    draw = random.Random(seed)
    base = [f"w{draw.randrange(5000)}" for _ in range(150)]
    for i in range(copies):
        words = list(base)
        for _ in range(draw.randrange(changes)):
            words[draw.randrange(150)] = f"x{draw.randrange(10 ** 6)}"
        yield " ".join(words)


ODD = [None, "", " \t", "one", "One", "a b c", "A b C", "a b c d", "a b c d e f g h", "a b c d e f g h i", "É x y z", "é x y z", "q " * 400, "q " * 500]


def test_odd_texts_and_corpus(spark, documents, corpus_dir):
    check(documents(ODD * 2))
    check(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    assert near_duplicates.near_duplicates(documents(["x"]).where("false")).count() == 0


@pytest.mark.parametrize("block", [400_000, 3_000])
def test_large_families_lose_no_link(documents, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", 5)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    shared = " ".join(f"notice{i}" for i in range(60))
    rest = [f"{shared} " + " ".join(f"d{i}_{j}" for j in range(80)) for i in range(20)]
    check(documents([*family(1, 40, 12), *family(2, 25, 6), *rest]))


def test_kept_rows_are_unchanged(documents):
    frame = documents(["a b c d e f", "x y", "A B c d e f", None])
    assert [tuple(r) for r in near_duplicates.keep_representatives(frame).orderBy("doc_id").collect()] == [
        tuple(r) for r in frame.where("doc_id <> 2").orderBy("doc_id").collect()]


def test_rows_without_or_with_repeated_ids(spark):
    big = 2 ** 60 + 1
    texts = [(None, "only one of its kind"), (None, "a b c d e f"), (7, "a b c d e f"), (7, "A b c d e f"), (7, "g h i j k l"),
             (3, "g h i j k l"), (7, "quite another text here"), (None, "m n o p q r"), (None, "m n o p q r"), (big, "s t u v w x")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    kept = [(r.doc_id, r.text.lower()) for r in near_duplicates.keep_representatives(frame).collect()]
    assert sorted(kept, key=str) == sorted([(None, "only one of its kind"), (7, "a b c d e f"), (3, "g h i j k l"),
                                            (7, "quite another text here"), (None, "m n o p q r"), (big, "s t u v w x")], key=str)
    rows = near_duplicates.near_duplicates(frame).collect()
    assert len(rows) == len(texts) and sum(r.kept for r in rows) == len(kept)
