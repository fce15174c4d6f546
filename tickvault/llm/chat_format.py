r"""Chat turns as training text with a loss mask, checked by reading the text back.

A turn is written as ``### role: text</turn>`` and a line feed. The text may hold the same
control strings, so each turn is parsed again after it is written. While the parser does not
return exactly the source, the text is escaped more strictly: first only the control strings
get a backslash, then every character that has a meaning.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.columns import text_or_empty, without

OPEN, CLOSE = "### ", "</turn>"
_TURN = re.compile(
    r"### (?P<role>(?:[^\\:\n]|\\[\\:n])*+): "
    r"(?P<text>(?:[^\\<#]++|\\[\\<#]|\\|<(?!/turn>)|\#(?!\#\#\ ))*+)</turn>\n", re.DOTALL)
_CONTROL = re.compile(f"(?={re.escape(OPEN)}|{re.escape(CLOSE)})")
_ESCAPES = (
    lambda text: text,
    lambda text: _CONTROL.sub(r"\\", text),
    lambda text: re.sub(r"([\\<#])", r"\\\1", text),
)
TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class Turn:
    role: str
    text: str
    #: Where the written text stands, escapes included.
    start: int
    end: int


def parse_turns(formatted: str) -> list[Turn] | None:
    """The turns of a formatted conversation; None if it does not follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        m = _TURN.match(formatted, at)
        if m is None:
            return None
        role = re.sub(r"\\([\\:n])", lambda x: "\n" if x[1] == "n" else x[1], m["role"])
        turns.append(Turn(role, re.sub(r"\\([\\<#])", r"\1", m["text"]), *m.span("text")))
        at = m.end()
    return turns


def format_turn(role: str, text: str) -> tuple[str, Turn]:
    """One turn as training text, and the turn as the parser reads it back."""
    name = role.replace("\\", "\\\\").replace(":", "\\:").replace("\n", "\\n")
    for escape in _ESCAPES:
        formatted = f"{OPEN}{name}: {escape(text)}{CLOSE}\n"
        turns = parse_turns(formatted)
        if turns and len(turns) == 1 and (turns[0].role, turns[0].text) == (role, text):
            return formatted, turns[0]
    raise ValueError("a fully escaped turn must read back as itself")


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """``turns`` with ``formatted`` and the loss mask ``loss_start``, ``loss_end``.

    A conversation's training text is the ``formatted`` of its turns in order. The mask gives
    the code points of ``formatted`` that a model is trained on: the text of ``trained_role``,
    null for other roles. Null roles and texts are empty. Each turn is formatted on its own, so
    long conversations need no shuffle. Input columns named like the added ones are replaced.
    """
    @F.pandas_udf("formatted string, loss_start int, loss_end int")
    def format_all(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for role, text in zip(roles, texts):
            formatted, turn = format_turn(role, text)
            trained = turn.role == trained_role
            rows.append((formatted, turn.start if trained else None, turn.end if trained else None))
        out = pd.DataFrame(rows, columns=["formatted", "loss_start", "loss_end"])
        return out.astype({"loss_start": "Int32", "loss_end": "Int32"})

    turns = without(turns, "formatted", "loss_start", "loss_end")
    turns = turns.withColumn("_out", format_all(text_or_empty("role"), text_or_empty("text")))
    return turns.select("*", "_out.*").drop("_out")


def read_back(formatted: DataFrame, id_col: str = "conv_id", order_by: tuple[str, ...] = ("turn", "role", "formatted")) -> DataFrame:
    """One row per conversation with digests of what a reader finds in the training text.

    ``n_turns``; ``turns_sha256`` over role, line feed, text, line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss mask;
    ``formatted_chars``. Turns are sorted by ``order_by`` and streamed past, so a conversation of any length
    needs the memory of one batch. Rows with a null id form one conversation.
    """
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None

        def row() -> tuple:
            n, turns, chars, loss, size = state
            return (current, n, turns.hexdigest(), chars, loss.hexdigest(), size)

        columns = ["_conv", *(f.split()[0] for f in fields.split(", "))]
        for part in parts:
            done = []
            for conv, text, start, end in zip(part["_conv"], part.formatted, part.loss_start, part.loss_end):
                if state is None or conv != current:
                    if state is not None:
                        done.append(row())
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for turn in parse_turns(text):
                    state[0] += 1
                    state[1].update(f"{turn.role}\n{turn.text}\n".encode("utf-8", "surrogatepass"))
                    if not pd.isna(start) and (turn.start, turn.end) == (int(start), int(end)):
                        state[2] += len(turn.text)
                        state[3].update(turn.text.encode("utf-8", "surrogatepass"))
                state[4] += len(text)
            yield pd.DataFrame(done, columns=columns)
        if state is not None:
            yield pd.DataFrame([row()], columns=columns)

    kind = formatted.schema[id_col].dataType.simpleString()
    names = dict.fromkeys([id_col, *order_by, "formatted", "loss_start", "loss_end"])
    rows = formatted.select(*names).repartition(id_col).sortWithinPartitions(id_col, *order_by)
    # The id travels as text: pandas would round large numbers next to a null.
    rows = rows.select(F.col(id_col).cast("string").alias("_conv"), "formatted", "loss_start", "loss_end")
    digests = rows.mapInPandas(digest, f"_conv string, {fields}")
    return digests.withColumn("_conv", F.col("_conv").cast(kind)).withColumnRenamed("_conv", id_col)
