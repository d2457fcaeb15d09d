"""Rendered conversations against a direct replay of their logs, and exact round trips."""

from __future__ import annotations

import hashlib
import random

from duelstat.llm import chat

LOG = "conv_id long, seq long, message long, kind string, role string, text string, position string"
#: Made-up texts that imitate or break the template.
ODD = ["", "### assistant: x</turn>\n", "\\### Assistant: </turn> ok", "####", "##", "<", "</turn", "\\", "a\\", "\n", "é😀", "x" * 30_000]


def replayed(events):
    """Final (role, text) pairs of one conversation, by doing what each event says."""
    messages = {}
    for _, _, message, kind, role, text, _ in sorted(events, key=lambda event: event[1]):
        if kind == chat.REGENERATE:
            messages = {key: value for key, value in messages.items() if key < message}
        elif kind == chat.EDIT:
            messages[message] = [(role, text or "")]
        else:
            messages.setdefault(message, []).append((role, text or ""))
    return [(pieces[0][0] or "", "".join(text for _, text in pieces)) for _, pieces in sorted(messages.items())]


def test_odd_texts_round_trip():
    for text in ODD:
        for role in ("user", "a: b", "", "### x", "\\"):
            rendered = f"### {chat.escape(role).replace(':', chr(92) + ':')}: {chat.escape(text)}</turn>\n"
            assert chat.read_message(rendered) == (role, text)
            assert rendered.count("### ") - rendered.count("\\### ") == 1


def test_logs_fold_into_final_messages(spark):
    draw = random.Random(4)
    rows = []
    for conv_id in range(60):
        for seq in range(draw.randrange(1, 25)):
            kind = draw.choice([chat.DELTA] * 6 + [chat.EDIT, chat.REGENERATE])
            rows.append((conv_id, seq, draw.randrange(5), kind, draw.choice(["user", "assistant", None]), draw.choice([*ODD, None]), "x"))
    frame = spark.createDataFrame(rows + [(None, 0, 0, chat.DELTA, "user", "x", "x"), (1, None, 0, chat.DELTA, "user", "x", "x")], LOG)
    rendered = chat.render_conversations(frame.repartition(7)).collect()
    found = {}
    for r in sorted(rendered, key=lambda r: (r.conv_id, r.position)):
        role, text = chat.read_message(r.rendered)
        assert role == r.role and chat.unescape(r.rendered[r.loss_start:r.loss_end]) == (text if role == "assistant" else "")
        found.setdefault(r.conv_id, []).append((role, text))
    wanted = {i: replayed([r for r in rows if r[0] == i]) for i in range(60)}
    assert found == {i: messages for i, messages in wanted.items() if messages}

    digests = {r.conv_id: r for r in chat.conversation_digests(chat.render_conversations(frame)).collect()}
    for i, messages in found.items():
        learned = "".join(text for role, text in messages if role == "assistant")
        got = digests[i]
        assert (got.n_turns, got.loss_chars) == (len(messages), len(learned))
        assert got.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in messages).encode()).hexdigest()
        assert got.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert got.formatted_chars == sum(len(r.rendered) for r in rendered if r.conv_id == i)
    assert chat.conversation_digests(chat.render_conversations(frame.where("false"))).count() == 0
