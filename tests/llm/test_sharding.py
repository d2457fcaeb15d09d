"""Shards stay put when one more joins, fill by weight, and number their rows without gaps."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from duelstat.llm import sharding


def test_assignment(spark, documents, corpus_dir):
    odd = documents([None, "", "é😀", "same", "same"] * 40)
    for frame in (odd, odd.union(odd), spark.read.parquet(f"{corpus_dir}/documents.parquet")):
        texts = {r.doc_id: r.text for r in frame.collect()}
        rows = sharding.assign_shards(frame).collect()
        assert len(rows) == frame.count()
        slots = defaultdict(list)
        for r in rows:
            data = (texts[r.doc_id] or "").encode()
            assert (r["size"], r.text_crc32, r.law) == (len(data) + 8, zlib.crc32(data), "key")
            assert r.grown_shard in (r.shard, 24)
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(odd.where("false")).count() == 0


def test_weights_and_small_groups(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_GROUP", 50)
    frame = spark.range(6000).selectExpr("id as doc_id", "'t' as text")
    rows = sharding.assign_shards(frame, weights=(1, 2, 3)).collect()
    counts = Counter(r.shard for r in rows)
    assert abs(counts[0] - 1000) < 150 and abs(counts[2] - 3000) < 200
    assert abs(Counter(r.grown_shard for r in rows)[3] - 6000 / 7) < 150
    assert sorted(r.slot for r in rows if r.shard == 2) == list(range(counts[2]))
