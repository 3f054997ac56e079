"""Secrets in documents: all rules are scanned in one pass over the bytes.

A combined automaton reads every line once and tells whether any rule may match in it. Few lines
are left; there, each rule's own expression checks the length and gives the exact spans. A private
key goes on over the lines after the one that was found.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstar.llm.automaton import compile_rules, linked_rows


class Rule(NamedTuple):
    """A secret is `head`, then at least `least` characters of the class `body`.

    What `rest` matches right after them belongs to it too, also on further lines.
    """

    kind: str
    head: str
    body: str
    least: int
    rest: str = ""


#: What may stand between the lines of a key: white space, quoting, comment marks, escaped line ends.
_BETWEEN = r"""(?:[\s>#*/|"'`+,;]|\\[nrt]|\\)*+"""
#: A private key after its first line: all up to its end line or, if that is missing, its header
#: fields and base64 lines, of which the last may be short.
KEY_REST = (
    r"(?s:(?:(?!-----BEGIN ).)*?-----END [A-Z ]*PRIVATE KEY-*)"
    rf"|(?:{_BETWEEN}(?:(?:Proc-Type|DEK-Info):[^\n\\]*|[A-Za-z0-9+/=]{{16,}}))+"
    rf"(?:{_BETWEEN}[A-Za-z0-9+/]+=*(?=[\s\"'`,;\\]*(?:\n|\\n|\Z)))?"
    r"|"
)
RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        r"[A-Za-z0-9+/_.=-]",
        6,
    ),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
    Rule("forge", "gh[oprsu]_", "[A-Za-z0-9]", 36),
    Rule("chat", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("signed", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 16),
    Rule("private", "-----BEGIN [A-Z ]*PRIVATE KEY", "-", 5, KEY_REST),
)
#: The automaton asks for so many body characters at most; counting to 36 for several rules at
#: once would multiply its states. The rest of a run is counted where it stops.
COUNTED = 6
SPANS = "array<struct<kind:string,start:int,end:int>>"


class Scanner:
    """Finds the spans of all rules in a text."""

    def __init__(self, rules: tuple[Rule, ...], table: np.ndarray) -> None:
        self.start, self.hit = linked_rows(table)
        self.rules = [
            # (?a) keeps "either case" to ASCII letters.
            (x.kind, x.least, re.compile(f"(?a){x.head}({x.body}+)"), re.compile(x.rest))
            for x in rules
        ]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, by start and then by the rules' order."""
        found, offset = [], 0
        for line in text.split("\n"):
            state = self.start
            for byte in line.encode("utf-8", "surrogatepass"):
                state = state[byte]
            if state is self.hit:
                for order, (kind, least, expression, rest) in enumerate(self.rules):
                    for match in expression.finditer(line):
                        if match.end(1) - match.start(1) >= least:
                            end = rest.match(text, offset + match.end()).end()
                            found.append((offset + match.start(), order, kind, end))
            offset += len(line) + 1
        return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(text: Column, rules: tuple[Rule, ...], returns: str, make) -> Column:
    """`make(text, spans)` of each text; a null text counts as empty."""
    table = compile_rules(f"{x.head}{x.body}{{{min(x.least, COUNTED)},}}" for x in rules)
    if (table[:, ord("\n")] > 1).any():
        raise ValueError("only the rest of a rule may match across lines")

    @F.pandas_udf(returns)
    def scan(texts: pd.Series) -> pd.Series:
        scanner = Scanner(rules, table)
        return pd.Series([make(x or "", scanner.spans(x or "")) for x in texts], dtype=object)

    return scan(text)


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of the secrets in a text: kind, start and end in code points (end exclusive)."""
    names = ("kind", "start", "end")
    return _scan(text, rules, SPANS, lambda _, spans: [dict(zip(names, x, strict=True)) for x in spans])


def redacted(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with each secret (overlapping ones together) replaced by ``[secret]``."""

    def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
        parts, done = [], 0
        for _, start, end in spans:
            if start >= done:
                parts += [text[done:start], "[secret]"]
            done = max(done, end)
        return "".join(parts) + text[done:]

    return F.when(text.isNotNull(), _scan(text, rules, "string", redact))


def secret_digests(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document: counts of the three base kinds, a digest of their spans, and all spans."""
    base = [x.kind for x in rules[:3]]
    found = docs.select("doc_id", secret_spans(F.col("text"), rules).alias("found"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda x: x.kind.isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(x)).cast("bigint").alias(f"n_{x}") for x in base],
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets of every document."""
    return secret_digests(spark.read.parquet(f"{source_dir}/documents.parquet"))
