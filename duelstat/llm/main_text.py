"""Extract the main text of web pages with a recurrent labeller over their blocks.

A bidirectional LSTM in numpy reads a page's text blocks in order. Each block is a vector of its
hashed tag path, its hashed words and its length; both directions together see the whole page
before any block is judged. The model learns from made-up pages, on the driver, in a few seconds,
and its weights of some hundred kilobytes travel with the tasks.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from random import Random
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelstat.llm.hashing import word_hashes
from duelstat.llm.page_blocks import Block, blocks_of, invented_page

PATH_WIDTH, WORD_WIDTH = 160, 32
WIDTH = PATH_WIDTH + WORD_WIDTH + 2
HIDDEN = 16
PAGES_AT_ONCE = 128
LEARNING_PAGES = 900
ROUNDS = 5


class Direction(NamedTuple):
    """Weights of one LSTM: for the input, for the state before, and the offsets of its four gates."""

    inputs: np.ndarray
    state: np.ndarray
    offset: np.ndarray


class Labeller(NamedTuple):
    forward: Direction
    backward: Direction
    output: np.ndarray  # one weight per state of both directions, and an offset


@lru_cache(maxsize=10_000)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_WIDTH, dtype=np.float32)
    for names in path:
        for name in re.findall(r"[a-z0-9]+", names.lower()):
            vector[zlib.crc32(name.encode()) % PATH_WIDTH] += 1
    return np.minimum(vector, 2)


def block_vectors(blocks: Sequence[Block]) -> np.ndarray:
    """One row per block. A block's text has single spaces, so its words are counted by them."""
    if not blocks:
        return np.zeros((0, WIDTH), dtype=np.float32)
    counts = np.array([block.text.count(" ") + 1 for block in blocks])
    hashed = (word_hashes("\n".join(block.text for block in blocks)) % np.uint64(WORD_WIDTH)).astype(np.int64)
    owner = np.repeat(np.arange(len(blocks)), counts)
    words = np.bincount(owner * WORD_WIDTH + hashed, minlength=len(blocks) * WORD_WIDTH).reshape(-1, WORD_WIDTH)
    more = np.array([[np.log1p(len(block.text)) / 5, float(block.linked)] for block in blocks])
    return np.hstack([np.array([path_vector(block.path) for block in blocks]),
                      words / np.sqrt(counts)[:, None] / 4, more]).astype(np.float32)


def padded(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side (place, page, feature), and where they have blocks."""
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), pages[0].shape[1]), dtype=np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i] = page
    return x, (np.arange(longest)[:, None] < [len(page) for page in pages])[..., None].astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def read(x: np.ndarray, real: np.ndarray, way: Direction) -> tuple[np.ndarray, list]:
    """The state after every block, and what learning needs again. Padding leaves the state alone."""
    ahead = x @ way.inputs + way.offset
    h = c = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
    states, memory = np.zeros((*x.shape[:2], HIDDEN), dtype=np.float32), []
    for t in range(len(x)):
        z = ahead[t] + h @ way.state
        i, f, o = (sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN:])
        new = f * c + i * g
        bent = np.tanh(new)
        memory.append((h, c, i, f, o, g, bent))
        h, c = h + real[t] * (o * bent - h), c + real[t] * (new - c)
        states[t] = h
    return states, memory


def unread(x: np.ndarray, real: np.ndarray, way: Direction, memory: list, error: np.ndarray) -> Direction:
    """Gradients of one direction from the error of its states."""
    slope = np.zeros((*x.shape[:2], 4 * HIDDEN), dtype=np.float32)
    dh = dc = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
    state = np.zeros_like(way.state)
    for t in reversed(range(len(x))):
        h, c, i, f, o, g, bent = memory[t]
        dh = dh + error[t]
        out, keep = dh * real[t], dc * real[t]
        keep = keep + out * o * (1 - bent ** 2)
        slope[t] = np.hstack([keep * g * i * (1 - i), keep * c * f * (1 - f), out * bent * o * (1 - o), keep * i * (1 - g ** 2)])
        state += h.T @ slope[t]
        dh = dh * (1 - real[t]) + slope[t] @ way.state.T
        dc = dc * (1 - real[t]) + keep * f
    flat = slope.reshape(-1, 4 * HIDDEN)
    return Direction(x.reshape(-1, x.shape[2]).T @ flat, state, flat.sum(axis=0))


def chances(pages: Sequence[np.ndarray], model: Labeller) -> tuple[np.ndarray, tuple]:
    x, real = padded(pages)
    ahead, first = read(x, real, model.forward)
    behind, second = read(x[::-1], real[::-1], model.backward)
    both = np.concatenate([ahead, behind[::-1]], axis=2)
    return sigmoid(both @ model.output[:-1] + model.output[-1]), (x, real, both, first, second)


def gradients(pages: Sequence[np.ndarray], labels: Sequence[Sequence[int]], model: Labeller) -> Labeller:
    chance, (x, real, both, first, second) = chances(pages, model)
    truth, _ = padded([np.array(page, dtype=np.float32)[:, None] for page in labels])
    error = ((chance - truth[..., 0]) * real[..., 0] / real.sum()).astype(np.float32)
    back = error[..., None] * model.output[:-1]
    return Labeller(unread(x, real, model.forward, first, back[..., :HIDDEN]),
                    unread(x[::-1], real[::-1], model.backward, second, back[::-1, :, HIDDEN:]),
                    np.append(np.einsum("tp,tph->h", error, both), error.sum()))


def weights_of(model: Labeller) -> list[np.ndarray]:
    return [*model.forward, *model.backward, model.output]


def learn_labeller(seed: int = 7, pages: int = LEARNING_PAGES) -> Labeller:
    """Train on made-up pages with Adam; equal seeds give equal weights."""
    draw, numbers = Random(seed), np.random.default_rng(seed)

    def start() -> Direction:
        offset = np.zeros(4 * HIDDEN, dtype=np.float32)
        offset[HIDDEN:2 * HIDDEN] = 1  # remember at first
        return Direction(numbers.normal(0, 0.1, (WIDTH, 4 * HIDDEN)).astype(np.float32),
                         numbers.normal(0, 0.1, (HIDDEN, 4 * HIDDEN)).astype(np.float32), offset)

    model = Labeller(start(), start(), numbers.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32))
    examples = [(block_vectors(blocks), labels) for blocks, labels in (invented_page(draw) for _ in range(pages))]
    means, squares = ([np.zeros_like(w) for w in weights_of(model)] for _ in range(2))
    step = 0
    for _ in range(ROUNDS):
        examples.sort(key=lambda example: len(example[1]) + 4 * draw.random())  # pages of a batch are about as long
        batches = [examples[at:at + 30] for at in range(0, len(examples), 30)]
        draw.shuffle(batches)
        for batch in batches:
            step += 1
            slopes = weights_of(gradients(*zip(*batch), model))
            for weight, slope, mean, square in zip(weights_of(model), slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                weight -= 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def main_texts(pages: Sequence[str], model: Labeller) -> list[str]:
    """The article's blocks of each page, joined by empty lines."""
    blocks = [blocks_of(html) for html in pages]
    vectors = block_vectors([block for page in blocks for block in page])
    ends = np.cumsum([len(page) for page in blocks])
    texts = [""] * len(pages)
    order = sorted((i for i, page in enumerate(blocks) if page), key=lambda i: len(blocks[i]))
    for at in range(0, len(order), PAGES_AT_ONCE):
        some = order[at:at + PAGES_AT_ONCE]
        chance, _ = chances([vectors[ends[i] - len(blocks[i]):ends[i]] for i in some], model)
        for column, i in enumerate(some):
            texts[i] = "\n\n".join(block.text for place, block in enumerate(blocks[i]) if chance[place, column] >= 0.5)
    return texts


def extract_main_text(pages: DataFrame, model: Labeller | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) for every page; NULL or empty html gives an empty text."""
    labeller = model or learn_labeller()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2 * PAGES_AT_ONCE):
                some = batch.iloc[at:at + 2 * PAGES_AT_ONCE]
                texts = main_texts(some["html"].tolist(), labeller)
                yield pd.DataFrame({"page_id": some["page_id"].tolist(), "url": some["url"].tolist(), "text": texts,
                                    "n_chars": [len(text) for text in texts]})

    kept = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return kept.mapInPandas(rows, "page_id long, url string, text string, n_chars long")
