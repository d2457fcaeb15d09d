"""The clause grammar on made-up sentences, and held-out accuracy on labelled documents."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import pytest

from duelstat.llm import toxicity
from duelstat.llm.toxicity import Grammar, matched_clauses, score

RATES = {p + k: n / 1e6 * (toxicity.SOFTENED if p else 1) for k, n in toxicity.BELIEFS.items() for p in ("", "denied ", "reported ")}
SEEDS = Grammar(toxicity.seed_signs(), {"krob": "insult", "mild": "slight"}, frozenset({"idio", "kill", "krob", "mild"}), RATES, -2.0, 0.01)


def test_clauses_decide():
    assert matched_clauses("You idiot! A fine day. They will kill you", SEEDS) == (["aimed insult", "aimed threat"], 9)
    assert matched_clauses("you are not an idiot\nShe said idiot", SEEDS)[0] == ["denied aimed insult", "reported aimed insult"]
    assert matched_clauses("krobling. idiotic kil", SEEDS)[0] == ["insult"]
    plain, denied = score("you idiot", SEEDS), score("you are not an idiot", SEEDS)
    assert 0.01 < denied < 0.7 < plain < 1 and abs(score("", SEEDS) - 0.01) < 1e-9


def test_slights_count_by_their_density():
    assert matched_clauses("mildly so and mild", SEEDS)[0] == ["repeated slight"]
    sentence = "one mild word among many others. "
    assert score(sentence * 5, SEEDS) > 0.9
    assert score(sentence + "a plain sentence without any of them. " * 200, SEEDS) < 0.5


def judged(spark, scale, insults):
    """Counts by (language, toxic, predicted) over held-out labelled documents."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    rows = toxicity.score_documents(documents, labels, insults=insults).collect()
    assert len(rows) == documents.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    truth = {r.doc_id: r.toxic for r in labels.collect()}
    lang = {r.doc_id: r.lang for r in documents.select("doc_id", "lang").collect()}
    return Counter((lang[r.doc_id], truth[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in truth)


@pytest.mark.parametrize("insults", [toxicity.INSULTS, ()], ids=["seeded", "learned only"])
def test_held_out_toxic_documents_are_found_in_every_language(spark, insults):
    seen = judged(spark, "sf0.1", insults)
    total = lambda toxic, predicted: sum(n for (_, t, p), n in seen.items() if (t, p) == (toxic, predicted))
    assert total(1, 1) >= 0.9 * (total(1, 1) + total(1, 0))
    assert total(0, 1) <= 0.01 * (total(0, 1) + total(0, 0))
    for lang in {key[0] for key in seen}:
        assert seen[lang, 1, 1] >= 0.8 * (seen[lang, 1, 1] + seen[lang, 1, 0])


def test_few_labels_still_find_most(spark):
    seen = judged(spark, "sf0.01", toxicity.INSULTS)
    right = sum(n for (_, toxic, predicted), n in seen.items() if toxic == predicted)
    assert right / sum(seen.values()) >= 0.95
    assert not any(toxic == 0 and predicted for _, toxic, predicted in seen)
    found, missed = (sum(n for (_, toxic, p), n in seen.items() if toxic and p == want) for want in (1, 0))
    assert found >= 0.8 * (found + missed)


def test_stems_keep_to_the_words_they_come_from(spark):
    # Made-up labelled texts: one insult that only toxic ones use, next to an innocent word with the same beginning.
    names = [a + b for a in "bcdfghklmnprst" for b in "aeiouyaeiouyxz"]
    rows = [(f"{name} pathetic", 1) for name in names[:40]] + [(f"{name} path goes by {name} pathway", 0) for name in names]
    stems = toxicity.learn_stems(spark.createDataFrame(rows, "text string, toxic long"))
    assert "pathetic" in stems and "path" not in stems


def test_odd_rows(spark, documents):
    labels = spark.createDataFrame([(0, None), (1, 1), (1, 0), (77, 1)], "doc_id long, toxic int")
    odd = documents([None, "", "you idiot " * 20000, "same", "same"])
    rows = {r.doc_id: r for r in toxicity.score_documents(odd, labels).collect()}
    assert rows[0].score == rows[1].score == rows[3].score < 0.7 <= rows[2].score
    assert toxicity.score_documents(odd.where("false"), labels.where("false")).count() == 0
