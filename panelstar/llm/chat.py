"""Chat conversations as training text, with a loss flag for every segment.

A template states how turns are marked, which role may follow which and whose texts are
trained on. A small state machine walks each conversation's turns in order, checks the roles and
emits segments. Control strings inside texts are escaped, so the turns can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """A turn is `opening`, its role, `middle`, its text and `ending`."""

    opening: str = "### "
    middle: str = ": "
    ending: str = "</turn>\n"
    escape: str = "\\"
    trained: frozenset[str] = frozenset({"assistant"})
    #: Roles that may follow a role; "" stands for the start of a conversation.
    follows: tuple[tuple[str, frozenset[str]], ...] = (
        ("", frozenset({"system", "user"})),
        ("system", frozenset({"user"})),
        ("user", frozenset({"assistant"})),
        ("assistant", frozenset({"user"})),
    )

    def escaped(self, text: str) -> str:
        """The text with the escape sign before itself and before every control string."""
        controls = (self.escape, self.opening.strip(), self.middle.strip(), self.ending.strip())
        return re.sub("|".join(map(re.escape, controls)), lambda x: self.escape + x[0], text)

    def unescaped(self, text: str) -> str:
        return re.sub(re.escape(self.escape) + "(.)", r"\1", text, flags=re.DOTALL)

    def turn(self) -> re.Pattern[str]:
        """Matches one formatted turn: role, text."""
        sign = re.escape(self.escape)

        def until(stop: str) -> str:
            return f"((?:{sign}.|(?!{re.escape(stop)})[^{sign}])*){re.escape(stop)}"

        return re.compile(
            re.escape(self.opening) + until(self.middle) + until(self.ending), re.DOTALL
        )


CHAT = Template()
SEGMENTS = "conv string, turn bigint, part int, text string, loss boolean, in_order boolean"
READ_BACK = (
    "conv string, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, in_order boolean"
)


def format_conversations(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """Segments (``conv_id``, ``turn``, ``part``, ``text``, ``loss``, ``in_order``).

    ``turn`` counts a conversation's rows by its turn numbers from 0; repeated turn numbers are
    all kept, ordered by role and text. ``in_order`` tells whether the role may follow the one
    before. Null roles and texts count as empty. Turns stream through a task one by one, so a
    very long conversation needs no more memory than a short one.
    """

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        follows, conv, role, number = dict(template.follows), object(), "", -1
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if row.conv != conv:
                    conv, role, number = row.conv, "", -1
                fits, role, number = row.role in follows.get(role, ()), row.role, number + 1
                head = template.opening + template.escaped(role) + template.middle
                loss = role in template.trained
                for part, (text, trained) in enumerate(
                    ((head, False), (template.escaped(row.text), loss), (template.ending, False))
                ):
                    rows.append((conv, number, part, text, trained, fits))
            yield pd.DataFrame(rows, columns=["conv", "turn", "part", "text", "loss", "in_order"])

    turns = conversations.select(
        F.col("conv_id").cast("string").alias("conv"),
        "turn",
        *[F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")],
    )
    ordered = turns.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    return _with_id(ordered.mapInPandas(emit, SEGMENTS), conversations)


def read_back(segments: DataFrame, template: Template = CHAT) -> DataFrame:
    """What the formatted conversations say: one row with digests of the turns and of the loss.

    The turns are parsed from the joined segments, each as soon as it is complete.
    """
    pattern = template.turn()

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state, names = object(), None, [x.split()[0] for x in READ_BACK.split(", ")]
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if row.conv != conv:
                    done += [state.row()] if state else []
                    conv, state = row.conv, _Read(row.conv)
                state.add(row, template, pattern)
            yield pd.DataFrame(done, columns=names)
        yield pd.DataFrame([state.row()] if state else [], columns=names)

    rows = segments.select(
        F.col("conv_id").cast("string").alias("conv"), "turn", "part", "text", "loss", "in_order"
    )
    ordered = rows.repartition("conv").sortWithinPartitions("conv", "turn", "part")
    return _with_id(ordered.mapInPandas(parse, READ_BACK), segments)


class _Read:
    """Running digests of one conversation."""

    def __init__(self, conv: str | None) -> None:
        self.conv, self.pending, self.in_order = conv, "", True
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, row, template: Template, pattern: re.Pattern[str]) -> None:
        self.chars += len(row.text)
        self.in_order &= bool(row.in_order)
        self.pending += row.text
        if row.loss:
            text = template.unescaped(row.text)
            self.loss_chars += len(text)
            self.loss.update(text.encode("utf-8", "surrogatepass"))
        if row.text == template.ending:
            while match := pattern.match(self.pending):
                role, text = map(template.unescaped, match.groups())
                self.all.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                self.turns += 1
                self.pending = self.pending[match.end() :]

    def row(self) -> tuple:
        if self.pending:
            raise ValueError(f"conversation {self.conv}: text between turns")
        digests = (self.all.hexdigest(), self.loss_chars, self.loss.hexdigest())
        return (self.conv, self.turns, *digests, self.chars, self.in_order)


def _with_id(rows: DataFrame, source: DataFrame) -> DataFrame:
    """`rows` with their ``conv`` text as ``conv_id`` of the source's type."""
    conv_id = F.col("conv").cast(source.schema["conv_id"].dataType).alias("conv_id")
    return rows.select(conv_id, *rows.columns[1:])
