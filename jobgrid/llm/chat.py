"""Chat formatting that is checked by reading it back.

A turn is written as `<|im_start|>role`, a new line, the text and `<|im_end|>`. Right after
writing it, a deterministic parser reads the turn again; when role and text do not come back as
they were, or a control string stands inside them, the content is escaped and written anew until
they do. Escaping puts a backslash between `<` and `|` and one more where such backslashes are
already there, so it can always be undone.

Turns are formatted where they lie, without a shuffle. A conversation is the concatenation of its
turns in order; it is only ever streamed, so one very long conversation needs no memory of its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One turn: no field may hold a raw control string; a line break in a role is written <|nl|>.
_TURN = re.compile(r"<\|im_start\|>((?:[^<\n]|<(?!\|)|<\|nl\|>)*+)\n((?:[^<]|<(?!\|))*+)<\|im_end\|>\n")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def parse(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """(role, text, start, end) of each turn; start and end delimit the text as formatted."""
    at = 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if turn is None:
            raise ValueError(f"not a formatted turn at character {at}")
        yield unescape(turn[1].replace("<|nl|>", "\n")), unescape(turn[2]), *turn.span(2)
        at = turn.end()


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where its text starts and ends in it."""
    name, body = role, text
    while True:
        formatted = f"<|im_start|>{name}\n{body}<|im_end|>\n"
        try:
            (back,) = parse(formatted)
            if back[:2] == (role, text):
                return formatted, back[2], back[3]
        except ValueError:  # a conflict: more turns than one, or none
            pass
        name, body = escape(role).replace("\n", "<|nl|>"), escape(text)


@F.arrow_udf(T.StructType().add("formatted", "string").add("start", "long").add("end", "long"))
def _format(roles: pa.Array, texts: pa.Array) -> pa.Array:
    rows = [format_turn(r or "", t or "") for r, t in zip(roles.to_pylist(), texts.to_pylist())]
    return pa.array([dict(zip(("formatted", "start", "end"), x)) for x in rows],
                    pa.struct([("formatted", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def format_turns(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_end) for each row of conv_id, turn, role, text.

    The loss mask covers characters loss_start to loss_end, the text of the learned role's turns;
    both are null elsewhere. A null role or text counts as empty.
    """
    made = turns.select("conv_id", "turn", "role", _format("role", "text").alias("f"))
    learned = F.col("role") == learned_role
    return made.select("conv_id", "turn", "f.formatted", F.when(learned, F.col("f.start")).alias("loss_start"),
                       F.when(learned, F.col("f.end")).alias("loss_end"))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    state = None

    def row():
        return (state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5])

    for batch in batches:
        done = []
        for conv, formatted, start, end in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "formatted", "loss_start", "loss_end"))):
            if state is None or state[0] != conv:
                done += [row()] if state else []
                state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text, *_ in parse(formatted):
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
            if start is not None:
                learned = unescape(formatted[start:end])
                state[3] += len(learned)
                state[4].update(learned.encode())
            state[5] += len(formatted)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*done) if done else [[]] * len(names), types)], names=names)
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row(), types)], names=names)


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation, from the formatted turns alone.

    Columns: conv_id, n_turns, turns_sha256 (role, line break, text, line break of each turn),
    loss_chars and loss_sha256 (all text under the loss mask) and formatted_chars. Turns go by
    `turn`, nulls first and equal ones by their formatted text. Rows without a conv_id form one
    conversation.
    """
    # A running digest needs a conversation's turns one after another; they stream through a task.
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(_read_back, "conv_id bigint, n_turns bigint, turns_sha256 string, "
                              "loss_chars bigint, loss_sha256 string, formatted_chars bigint")
