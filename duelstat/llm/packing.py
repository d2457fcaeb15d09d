"""Pack documents into training sequences beside texts that share their rare words.

Documents are dealt into shards by hash, each with its own BM25 inverted index. Inside a shard
a seed document opens a window, the index returns the unused documents nearest to it, and they
fill the window greedily. The document that crosses the window's end is cut there, and its rest
opens the next window, so only the last window of a shard can hold padding.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WINDOW = 2048
#: Upper aims for one shard, which bound a task's memory; they set how many shards there are.
SHARD_DOCUMENTS = 1_500
SHARD_BYTES = 12_000_000
QUERY_TERMS = 24
#: Words whose ids a Python worker remembers, in two generations.
REMEMBERED = 600_000

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


#: Stands between words that are encoded together; a word that holds it is encoded alone.
BETWEEN = "\x01"
#: How the tokenizer's special tokens begin.
SPECIAL = "<|"
#: Which bytes are a-z, and which a comma or stop.
LETTER, MARK = (np.isin(np.arange(256), list(of)) for of in (b"abcdefghijklmnopqrstuvwxyz", b",."))


class WordEncoder:
    """Token ids of whole texts; no token of these tokenizers spans a space, so words are encoded once.

    Two dictionaries take turns: when the recent one is full it becomes the old one, so frequent
    words stay and rare ones are forgotten. New words are encoded many at a time. ASCII words, which
    only need lower case, skip the tokenizer's Unicode normalisation, and words of Western letters
    alone also its search for places to cut.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.plain = Tokenizer.from_str(json.dumps(json.loads(tokenizer_json) | {"normalizer": None}))
        steps = [{"type": "WhitespaceSplit"}, json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][-1]]
        self.letters = Tokenizer.from_str(json.dumps(json.loads(tokenizer_json) | {
            "normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": steps}}))
        self.between = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids
        self.recent: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def encode_words(self, words: list[str], tokenizer: Tokenizer) -> None:
        joined = [f" {BETWEEN} ".join(words[at:at + 1000]) for at in range(0, len(words), 1000)]
        encoded = iter(words)
        for group in tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(group.ids, dtype="<u4")
            ends = [*np.flatnonzero(ids == self.between[0]).tolist(), len(ids)]
            data, start = ids.tobytes(), 0
            for end in ends:
                self.recent[next(encoded)] = data[4 * start:4 * end]
                start = end + 1

    def learn(self, words: set[str]) -> None:
        if len(self.recent) > REMEMBERED:
            self.old, self.recent = self.recent, {}
        missing = words.difference(self.recent)
        known = missing & self.old.keys()
        self.recent.update((word, self.old[word]) for word in known)
        letters, ascii_words, others = [], [], []
        for word in missing - known:
            if BETWEEN in word or SPECIAL in word or not word:
                self.recent[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
            elif word.isalpha() and max(word) <= "ÿ" and word == word.lower():
                letters.append(word)
            else:
                (ascii_words if word.isascii() else others).append(word)
        self.encode_words(letters, self.letters)
        self.encode_words(ascii_words, self.plain)
        self.encode_words(others, self.tokenizer)

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        end = np.array([end_id], dtype="<u4").tobytes()
        found = []
        for at in range(0, len(texts), 100):
            split = [*map(words_of_text, texts[at:at + 100])]
            self.learn(set().union(*split))
            found += [np.frombuffer(b"".join([*map(self.recent.__getitem__, words), end]), dtype="<u4") for words in split]
        return found


def lower_ascii_text(text: str) -> str:
    """Lower-case A-Z only, as the tokenizer would do later, so that fewer words differ."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def words_of_text(text: str) -> list[str]:
    """``text`` cut at spaces, and between a letter and a comma or stop before a space, so that fewer words differ.

    The tokenizer cuts there, too. What might be a special token keeps its case, which tells it from one.
    """
    if SPECIAL in text:
        return [word if SPECIAL in word else lower_ascii_text(word) for word in text.replace("\n", " ").split(" ")]
    raw = text.encode("utf-8", "surrogatepass").lower().replace(b"\n", b" ")
    data = np.frombuffer(raw, dtype=np.uint8)
    ends = np.flatnonzero(MARK[data[1:-1]] & (data[2:] == 32) & LETTER[data[:-2]]) + 1
    return np.insert(data, ends, 32).tobytes().decode("utf-8", "surrogatepass").split(" ")


class Neighbours:
    """A BM25 inverted index over the documents of one shard."""

    def __init__(self, documents: list[np.ndarray], vocabulary: int, k1: float = 1.2, b: float = 0.75):
        n = len(documents)
        lengths = np.array([len(ids) for ids in documents], dtype=np.float64)
        owner = np.repeat(np.arange(n), lengths.astype(np.int64))
        pairs, times = np.unique(np.concatenate(documents).astype(np.int64) * n + owner, return_counts=True)
        terms, self.documents = pairs // n, pairs % n
        self.starts = np.searchsorted(terms, np.arange(vocabulary + 1))
        often = np.diff(self.starts)
        self.rarity = np.log1p((n - often + 0.5) / (often + 0.5))
        length = lengths[self.documents] / lengths.mean()
        self.scores = self.rarity[terms] * times * (k1 + 1) / (times + k1 * (1 - b + b * length))
        self.total = np.zeros(n)

    def nearest(self, ids: np.ndarray, unused: np.ndarray) -> np.ndarray:
        """Unused documents by falling score for the rarest terms of ``ids``; ties by place."""
        terms = np.unique(ids)
        terms = terms[np.argsort(-self.rarity[terms], kind="stable")]
        terms = terms[self.starts[terms + 1] - self.starts[terms] > 1][:QUERY_TERMS]
        self.total[:] = 0
        for term in terms:
            at = slice(self.starts[term], self.starts[term + 1])
            self.total[self.documents[at]] += self.scores[at]
        left = np.flatnonzero(unused)
        return left[np.argsort(-self.total[left], kind="stable")]


def fill_windows(documents: list[np.ndarray], vocabulary: int, window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) for pieces that cover every id once."""
    if not documents:
        return
    index = Neighbours(documents, vocabulary)
    unused = np.ones(len(documents), dtype=bool)
    sequence = offset = 0
    queue: Iterator[int] = iter(())
    for _ in range(len(documents)):
        # A window keeps its neighbours until it is full; then the last document opens the next one.
        current = next((int(d) for d in queue if unused[d]), None)
        if current is None:
            current = int(np.argmax(unused))
        unused[current] = False
        start, size, opened = 0, len(documents[current]), offset == 0
        while start < size:
            length = min(size - start, window - offset)
            yield current, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset, opened = sequence + 1, 0, True
        if opened and offset:
            queue = iter(index.nearest(documents[current], unused))
        elif not offset:
            queue = iter(())


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """One row per piece: where it starts in its document, and where it lies in its sequence.

    A document's ids are those of its text (none for NULL) and ``end_id``. Repeated documents are
    packed each for itself. The vocabulary travels with the tasks, so executors need no file.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary_json = documents.sparkSession.sparkContext.broadcast(Path(path).read_text("utf-8"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    shards = max(1, math.ceil(size[0] / SHARD_DOCUMENTS), math.ceil((size[1] or 0) / SHARD_BYTES))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "text"], kind="stable")
        encoder = encoder_for(vocabulary_json.value)
        ids = encoder.encode(shard["text"].tolist(), end_id)
        doc_ids, base = shard["doc_id"].tolist(), int(shard["shard"].iloc[0]) << 32
        rows = [(doc_ids[d], start, length, zlib.crc32(ids[d][start:start + length].tobytes()), len(ids[d]),
                 base + sequence, offset)
                for d, start, length, sequence, offset in fill_windows(ids, encoder.tokenizer.get_vocab_size())]
        return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    dealt = texts.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(pack, PIECES)


_encoders: dict[int, WordEncoder] = {}


def encoder_for(tokenizer_json: str, make: Callable[[str], WordEncoder] = WordEncoder) -> WordEncoder:
    """The worker's encoder for this vocabulary, kept between tasks with the words it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = make(tokenizer_json)
    return _encoders[key]
