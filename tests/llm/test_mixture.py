"""Source targets against stepwise redistribution, and words taken against the targets."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from duelstat.llm import mixture


def water_fill(sizes, weights=(5, 2, 1), share=1.5, epochs=2):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, target, free = share * sum(sizes.values()), {}, set(order)
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > epochs * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        for s in over:
            target[s] = epochs * sizes[s]
        left -= sum(target[s] for s in over)
        free -= over
    return target


def check(frame):
    texts = {r.doc_id: (r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in frame.collect()}
    sizes = defaultdict(int)
    for source, size in texts.values():
        sizes[source] += size
    targets, taken = water_fill(sizes), defaultdict(int)
    rows = mixture.mixture_report(frame).collect()
    assert len(rows) == len(texts)
    for row in rows:
        source, size = texts[row.doc_id]
        assert (row["size"], row.source_size) == (size, sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 2 * size
        taken[source] += row.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1
    return {row.doc_id: row.taken for row in rows}


def test_targets_and_words_taken(spark, documents, corpus_dir):
    made = documents([None, "", "one", "two  words", "a b c " * 50, "x " * 500, "tie tie", "tie tie", "\t\n"] * 5,
                     sources=("b", None, "a", "é", "b"))
    assert check(made) == check(made)
    check(documents([None, ""]))
    check(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    assert mixture.mixture_report(made.where("false")).count() == 0


def test_mixed_documents_hold_the_words_taken(documents):
    frame = documents([f"d{i} " + "w " * i for i in range(40)], sources=("a", "b", "c"))
    taken = {r.doc_id: r.taken for r in mixture.mixture_report(frame).collect()}
    words = defaultdict(int)
    mixed = mixture.mix_documents(frame)
    assert mixed.columns == frame.columns
    for row in mixed.collect():
        words[row.doc_id] += len(row.text.split())
        assert row.text.startswith(f"d{row.doc_id} ") or row.text == f"d{row.doc_id}"
    assert {k: v for k, v in taken.items() if v} == dict(words)
