"""License texts in documents, by an exact set-similarity join of text blocks with templates.

A block matches a template when it holds at least a given share of the template's distinct
words. Words are ordered by their frequency over all documents, rarest first. A block that
meets the threshold must hold one of the template's first few words in this order (its prefix),
so only places of those words are looked at. Length and positional filters drop most of the
rest before the sets are compared. The filters never drop a match.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Short names, which count where their words stand one after the other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices, which may be reworded a little.
NOTICES = {
    "this work is licensed under the gnu general public license version 3": "gpl",
    "licensed under the apache license version 2 0": "apache",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy of this software"
    " and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
}
#: A-Z become a-z; all ASCII characters but digits and letters become spaces.
_FOLD = bytes(
    x if x > 127 or chr(x).isdigit() or chr(x).islower() else x + 32 if chr(x).isupper() else 32
    for x in range(256)
)
FOUND = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint,"
    " base_labels string, labels string, score double"
)


def words_of(text: str | None) -> list[bytes]:
    """The lower-case words of a text; other than ASCII characters belong to words."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Template(NamedTuple):
    label: str
    words: tuple[bytes, ...]
    is_phrase: bool
    ordered: tuple[bytes, ...]  # distinct words, rarest first
    least: int  # how many of them a block must hold

    @property
    def prefix(self) -> tuple[bytes, ...]:
        return self.ordered[: len(self.ordered) - self.least + 1]


def order_templates(frequency: dict[bytes, int], threshold: float) -> list[Template]:
    """All phrases and notices with their words in global order of frequency."""
    found = []
    for texts, is_phrase in ((PHRASES, True), (NOTICES, False)):
        for text, label in texts.items():
            words = tuple(words_of(text))
            ordered = tuple(sorted(set(words), key=lambda x: (frequency.get(x, 0), x)))
            # A phrase needs all its words.
            least = len(ordered) if is_phrase else math.ceil(threshold * len(ordered) - 1e-9)
            found.append(Template(label, words, is_phrase, ordered, least))
    return found


def word_frequency(docs: DataFrame) -> dict[bytes, int]:
    """How often each template word occurs in all documents: at most one row per such word."""
    wanted = {x for text in (*PHRASES, *NOTICES) for x in words_of(text)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.text:
                total.update(filter(wanted.__contains__, words_of(text)))
        yield pd.DataFrame({"word": list(total), "n": list(total.values())})

    counts = docs.select("text").mapInPandas(count, "word binary, n bigint")
    return {bytes(r["word"]): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def match_blocks(words: list[bytes], places: dict[bytes, list[int]], template: Template) -> tuple[float, set[int]]:
    """The best share of `template` in any block, 0 below the threshold, and a phrase's places.

    Blocks are windows of twice the template's length that overlap by half, so any stretch as
    long as the template lies inside one. ``places`` lists where each template word occurs.
    """
    half, best, starts = len(template.words), 0, set()
    looked: set[int] = set()
    for rank, word in enumerate(template.prefix):
        for place in places.get(word, ()):
            for block in {max(0, place // half - 1), place // half} - looked:
                looked.add(block)
                window = words[block * half : (block + 2) * half]
                if len(window) < template.least or len(template.ordered) - rank < template.least:
                    continue
                # Words before `rank` are not in this block: it would have been looked at.
                held = len(set(window).intersection(template.ordered[rank:]))
                if held < template.least:
                    continue
                best = max(best, held)
                if template.is_phrase:
                    starts |= {
                        block * half + i
                        for i in range(len(window) - half + 1)
                        if tuple(window[i : i + half]) == template.words
                    }
    return best / len(template.ordered), starts


def license_matches(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per document: its words, the places of license phrases, labels and the best match.

    ``base_labels`` come from phrases, ``labels`` also from notices that hold at least
    ``threshold`` of a template's words. ``score`` is the best share among the labels found, 0
    without one. A null text counts as empty.
    """
    templates = order_templates(word_frequency(docs), threshold)
    rare = {x for t in templates for x in t.prefix}

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text, strict=True):
                words = words_of(text)
                starts: list[int] = []
                base, labels, score = set(), set(), 0.0
                if not rare.isdisjoint(words):
                    places: dict[bytes, list[int]] = {}
                    for i, word in enumerate(words):
                        if word in rare:
                            places.setdefault(word, []).append(i)
                    for template in templates:
                        share, found = match_blocks(words, places, template)
                        if found or share and not template.is_phrase:
                            labels.add(template.label)
                            score = max(score, share)
                        if found:
                            base.add(template.label)
                            starts += found
                first, last = (min(starts), max(starts)) if starts else (None, None)
                rows.append(
                    (doc_id, len(words), len(starts), first, last)
                    + (",".join(sorted(base)), ",".join(sorted(labels)), score)
                )
            names = [x.split()[0] for x in FOUND.split(", ")]
            whole = {"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"}
            yield pd.DataFrame(rows, columns=names).astype(whole)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(match, FOUND)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_matches(spark.read.parquet(f"{source_dir}/documents.parquet"))
