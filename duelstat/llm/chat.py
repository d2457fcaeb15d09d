"""Rebuild conversations from their event logs and render them for training.

A chat service logs how messages come about, not the messages: replies arrive in pieces, users
edit what they wrote, and a reply can be generated again. Logs are partitioned by conversation
and sorted by sequence number. What a later event takes back is dropped, and the rest is folded
message by message into final texts. A task holds one message at a time, however long its
conversation is.

Each message is rendered as ``### role: text</turn>`` and a line break. Control strings inside a
role or text are escaped with backslashes, so the rendered text can be read back exactly. The
loss span marks the text of assistant messages, which is what a model learns to write.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Kinds of events: more text for a message, a new text for it, and a fresh start from it on.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"

OPEN, CLOSE = "### ", "</turn>\n"
LEARNED_ROLE = "assistant"
CONTROL = re.compile(r"\\|#(?=##)|<(?=/turn>)")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
MESSAGE = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)

RENDERED = "conv_id long, position long, role string, rendered string, loss_start long, loss_end long"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def surviving(log: DataFrame) -> DataFrame:
    """The events of ``log`` that no later event takes back.

    An edit replaces its message's text. A regeneration removes its message and all later ones,
    which the events after it write anew.
    """
    after = Window.partitionBy("conv_id").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    same_message = Window.partitionBy("conv_id", "message").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    restarted = F.min(F.when(F.col("kind") == REGENERATE, F.col("message"))).over(after)
    edited = F.max(F.col("kind") == EDIT).over(same_message)
    marked = log.select("*", restarted.alias("restarted"), edited.alias("edited"))
    return (marked.where((F.col("restarted").isNull() | (F.col("message") < F.col("restarted")))
                         & ~F.coalesce("edited", F.lit(False)) & (F.col("kind") != REGENERATE))
            .drop("restarted", "edited"))


def in_order(frame: DataFrame, *order: str) -> DataFrame:
    """Each conversation whole in one partition, its rows in order."""
    return frame.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def rows_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from batch.itertuples(index=False, name=None)


def in_batches(rows: Iterator[tuple], schema: str, size: int = 2000) -> Iterator[pd.DataFrame]:
    """Data frames of up to ``size`` rows, or a few million characters."""
    names = [column.split()[0] for column in schema.split(", ")]
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == size or chars > 4_000_000:
            yield pd.DataFrame(held, columns=names)
            held, chars = [], 0
    if held:
        yield pd.DataFrame(held, columns=names)


def render_conversations(log: DataFrame) -> DataFrame:
    """(conv_id, position, role, rendered, loss_start, loss_end): one row per final message, in order from 0.

    ``log`` has conv_id, seq (unique in its conversation), message (the number that orders
    messages), kind, role and text. The loss span is empty unless the assistant speaks; it counts
    characters of ``rendered`` from 0. A message takes the role of its first surviving event. NULL
    roles and texts count as empty, rows with a NULL conv_id, seq, message or kind are ignored,
    and so are other columns. Joined by position, the rendered messages are the training text.
    """
    used = log.select("conv_id", "seq", "message", "kind", F.coalesce("role", F.lit("")).alias("role"),
                      F.coalesce("text", F.lit("")).alias("text")).dropna(subset=["conv_id", "seq", "message", "kind"])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def messages() -> Iterator[tuple]:
            for conv_id, events in groupby(rows_of(batches), key=lambda event: event[0]):
                for position, (_, pieces) in enumerate(groupby(events, key=lambda event: event[1])):
                    _, _, role, text = next(pieces)
                    text = "".join([text, *(piece[3] for piece in pieces)])
                    head, body = f"{OPEN}{escape(role).replace(':', chr(92) + ':')}: ", escape(text)
                    end = len(head) + len(body) * (role == LEARNED_ROLE)
                    yield conv_id, position, role, f"{head}{body}{CLOSE}", len(head), end
        return in_batches(messages(), RENDERED)

    ordered = in_order(surviving(used), "message", "seq").select("conv_id", "message", "role", "text")
    return ordered.mapInPandas(fold, RENDERED)


def read_message(rendered: str) -> tuple[str, str]:
    """(role, text) of one rendered message."""
    found = MESSAGE.fullmatch(rendered)
    if not found:
        raise ValueError("not a rendered message")
    return unescape(found[1]), unescape(found[2])


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """What each conversation's rendered text holds when it is read back.

    ``turns_sha256`` covers role, line break, text and line break of each message, and
    ``loss_sha256`` the unescaped text inside the loss spans.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def conversations() -> Iterator[tuple]:
            for conv_id, messages in groupby(rows_of(batches), key=lambda message: message[0]):
                turns, learned = hashlib.sha256(), hashlib.sha256()
                n = chars = loss = 0
                for _, text, start, end in messages:
                    role, said = read_message(text)
                    turns.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                    masked = unescape(text[start:end])
                    learned.update(masked.encode("utf-8", "surrogatepass"))
                    n, chars, loss = n + 1, chars + len(text), loss + len(masked)
                yield conv_id, n, turns.hexdigest(), loss, learned.hexdigest(), chars
        return in_batches(conversations(), DIGESTS)

    ordered = in_order(rendered, "position").select("conv_id", "rendered", "loss_start", "loss_end")
    return ordered.mapInPandas(digest, DIGESTS)
