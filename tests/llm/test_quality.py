"""Quality measurements against plain Python, and the policies over the ledger."""

from __future__ import annotations

import re
from collections import Counter

from duelstat.llm import quality

ODD = [None, "", "\n\n", "one two", "a b c " * 40, "x " * 300, "é😀 | % # < > word\n" * 30, "a b c d a b c", "k k k", "k k k k",
       " lead\ttab\x0bvt\x0cff\rcr end ", "A\nA\n\nB\nA \n", "ONE TWO THREE " * 20]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_measurements_match_brute_force(spark, documents, corpus_dir):
    for frame in (documents(ODD), spark.read.parquet(f"{corpus_dir}/documents.parquet")):
        texts = {r.doc_id: r.text for r in frame.select("doc_id", "text").collect()}
        rows = quality.quality_report(frame).collect()
        assert len(rows) == len(texts)
        for r in rows:
            got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            assert got == expected(texts[r.doc_id]), texts[r.doc_id]
            assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
            assert not (r.kept and r.base_failed)


def test_rules_agree_with_the_labels(spark, corpus_dir):
    rated = (quality.quality_report(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
             .join(spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id").where("not base_failed").collect())
    assert all(r.kept for r in rated if r.quality == 1)
    assert not any(r.kept for r in rated if r.quality == 0)


def test_kept_rows_are_unchanged_and_ablation_counts(documents):
    good = " ".join(f"word{i}" for i in range(60))
    frame = documents([good, "short", good + " %" * 30, None])
    assert [tuple(r) for r in quality.keep_good(frame).collect()] == [tuple(frame.first())]
    effect = {r.rule: (r.failed, r.rejected_alone) for r in quality.ablation(quality.rule_ledger(frame)).collect()}
    assert effect["few_words"] == (2, 2) and effect["symbols"][0] == 1
    assert quality.quality_report(frame.where("false")).count() == 0
