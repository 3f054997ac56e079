"""Token counts of the sections of documents, from one encoding of each whole document.

A section encoded alone has other tokens at its edges than the same text inside its document.
So each document is encoded once, every token keeps its span, and the spans are joined to the
sections' intervals. A token that crosses a boundary counts for one section, by a stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstar.llm.tokens import byte_tokens, vocabulary_path

COUNTS = "doc_id bigint, section int, start bigint, n_chars bigint, n_tokens bigint, n_crossing bigint"


def attribute_tokens(spans: np.ndarray, bounds: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them reach into another one.

    ``spans`` holds where each token ends (they are gapless from 0), ``bounds`` where each
    section ends. ``rule`` names the section that owns a crossing token: the one where the
    token "starts" or the one where it "ends".
    """
    first = np.searchsorted(bounds, np.r_[0, spans[:-1]], "right")
    last = np.searchsorted(bounds, spans, "left")
    owner = first if rule == "starts" else last
    return (
        np.bincount(owner, minlength=len(bounds)),
        np.bincount(owner[first != last], minlength=len(bounds)),
    )


def section_token_counts(
    docs: DataFrame, vocabulary: str | None = None, rule: str = "starts"
) -> DataFrame:
    """One row per section (line with its line feed) of each document.

    ``start`` and ``n_chars`` are in code points. The token counts of a document's sections
    add up to those of the whole document. A null or empty text is one section without tokens.
    """
    if rule not in ("starts", "ends"):
        raise ValueError(f"no such rule: {rule}")
    path = vocabulary or vocabulary_path()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_tokens(path)
        for batch in batches:
            found = []
            for text in batch.text:
                lines = _lines(text or "")
                chars = np.array([len(x) for x in lines], np.int64)
                size = chars if (text or "").isascii() else np.array([len(x.encode()) for x in lines])
                ids = np.frombuffer(encoder.encode(text) if text else b"", "<u4")
                counts = (np.zeros(1, np.int64),) * 2
                if len(ids):
                    counts = attribute_tokens(encoder.byte_lengths[ids].cumsum(), size.cumsum(), rule)
                found.append((np.arange(len(lines)), chars.cumsum() - chars, chars, *counts))
            if found:
                columns = [np.concatenate(x) for x in zip(*found, strict=True)]
                ids = batch.doc_id.astype("Int64").repeat([len(x[0]) for x in found])
                names = ("section", "start", "n_chars", "n_tokens", "n_crossing")
                yield pd.DataFrame(
                    {"doc_id": ids.array, **dict(zip(names, columns, strict=True))}
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(count, COUNTS)


def _lines(text: str) -> list[str]:
    """The lines of a text, each with its line feed; one empty line for an empty text."""
    *whole, last = text.split("\n")
    return [x + "\n" for x in whole] + ([last] if last or not whole else [])


def document_section_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every section of every document."""
    return section_token_counts(spark.read.parquet(f"{source_dir}/documents.parquet"))
