"""Packed pieces against each document encoded whole, and the neighbours a window receives."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from duelstat.llm import packing

ODD = [None, "", " ", "one", "Tie tie", "Tie tie", "tab\tvt\x0bnbsp sep end\x1c!", "É é ß 😀 i̇ Σς", "it's we'll 123 <|endoftext|>", "A<|ENDOFTEXT|>b <|EndOfText|>, É, c. d., e... f, 'g', 7. it's.", "w " * 5000, "x" * 3000]


def check(frame):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in frame.collect()}
    rows = packing.pack_documents(frame).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], dtype="<u4")
        assert r.ids_crc32 == zlib.crc32(part.tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, size in [(p, len(ids[doc])) for doc, p in pieces.items()] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end == size if size else end <= packing.WINDOW
    assert set(pieces) == set(ids)
    total = sum(map(len, ids.values()))
    assert len(sequences) <= total / packing.WINDOW + 1


def test_every_id_lies_in_one_piece(spark, documents, corpus_dir):
    check(documents(ODD))
    check(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    assert packing.pack_documents(documents(["x"]).where("false")).count() == 0


def test_windows_hold_neighbours():
    draw = np.random.default_rng(0)
    topics = [draw.integers(t * 100, t * 100 + 60, 50) for t in range(4) for _ in range(4)]
    order = draw.permutation(16)
    windows = defaultdict(set)
    for document, _, _, sequence, _ in packing.fill_windows([topics[i] for i in order], 400, window=200):
        windows[sequence].add(int(order[document]) // 4)
    assert [len(topic) for topic in windows.values()] == [1, 1, 1, 1]


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    texts = ["a b c d", "e f a", "g h", "a b"]
    assert [len(ids) for ids in encoder.encode(texts, 1)] == [5, 4, 3, 3]
