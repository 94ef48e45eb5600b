"""Chat training examples: one for every assistant turn, with all turns before it as context.

A turn is written as `<|start|>role`, a line feed, its text and `<|end|>`.  Control
strings inside a text, of this template or of others in wide use, get a backslash
after their first character, one more for each that is there already, so that
they can be told from real marks and restored exactly.  Only the reply that ends
an example is trainable.  Turns that no reply follows end up in one last example
with nothing to train on, so that every turn is in the output.

An example is as long as its conversation up to that turn, and a task holds one
at a time.

Edge cases: rows are ordered by turn, then role and text, nulls first; null roles
and texts count as empty; repeated rows are turns of their own; a null conv_id is
one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "<|start|>", "<|end|>"
#: What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_CONTROL = re.compile(r"([<\[])(\\*)" + _REST)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _REST)
_TURN = re.compile(re.escape(START) + "(.*?)\n(.*?)" + re.escape(END), re.DOTALL)

#: Characters of examples sent on at a time.
_SEND = 1 << 23


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _plain_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def _examples(turns: Iterator[tuple]) -> Iterator[tuple]:
    """(conv_id, number, text, first trainable character, end) from turns in order."""
    conv, context, number, open_turns, begun = None, "", 0, False, False
    for conv_id, role, text in turns:
        if not begun or conv_id != conv:
            if open_turns:
                yield conv, number, context, None, None
            conv, context, number, begun = conv_id, "", 0, True
        head = f"{START}{_role(role or '')}\n"
        body = escape(text or "")
        first = len(context) + len(head)
        context = f"{context}{head}{body}{END}"
        open_turns = role != "assistant"
        if not open_turns:
            yield conv, number, context, first, first + len(body)
            number += 1
    if open_turns:
        yield conv, number, context, None, None


def _rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(n).to_pylist() for n in names))


def format_chats(conversations: DataFrame) -> DataFrame:
    """`conv_id, example, text, loss_start, loss_end`: each conversation's examples in order.

    The last two are code points and null in an example without a reply.
    Rows of a conversation stay together and in order.
    """
    def run(batches):
        held, size = [], 0
        for row in _examples(_rows(batches, "conv_id", "role", "text")):
            held.append(row)
            size += len(row[2])
            if size > _SEND:
                yield _batch(held, schema)
                held, size = [], 0
        if held:
            yield _batch(held, schema)

    schema = [("conv_id", pa.int64()), ("example", pa.int64()), ("text", pa.string()),
              ("loss_start", pa.int64()), ("loss_end", pa.int64())]
    ordered = (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(run, "conv_id long, example long, text string, loss_start long, loss_end long")


def _batch(rows: list[tuple], schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), schema)],
                                      names=[name for name, _ in schema])


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in an example."""
    return [(_plain_role(role), unescape(body)) for role, body in _TURN.findall(text)]


def digest_chats(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say: turns, trainable text and their SHA-256, and all characters.

    Takes `format_chats`' rows as they come; the last example of a conversation holds all its turns.
    """
    def close(conv, last, loss, chars, total):
        turns = read_turns(last)
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        return conv, len(turns), digest.hexdigest(), chars, loss.hexdigest(), total

    def run(batches):
        done, conv, last, loss, chars, total = [], None, None, None, 0, 0
        for conv_id, text, start, end in _rows(batches, "conv_id", "text", "loss_start", "loss_end"):
            if last is None or conv_id != conv:
                if last is not None:
                    done.append(close(conv, last, loss, chars, total))
                conv, loss, chars, total = conv_id, hashlib.sha256(), 0, 0
            last, total = text, total + len(text)
            if start is not None:
                reply = unescape(text[start:end])
                loss.update(reply.encode())
                chars += len(reply)
            if len(done) >= 4096:
                yield _batch(done, schema)
                done = []
        if last is not None:
            done.append(close(conv, last, loss, chars, total))
            yield _batch(done, schema)

    schema = [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
              ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    return examples.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")
