"""Token ids of whole texts, by a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from collections.abc import Iterable

import numpy as np
import tiktoken

#: How the vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space followed by more white space: such a run is split by what follows it.
_RUN = re.compile(r" \s")
#: Words whose ids one worker remembers: the first ones it meets, among them all frequent ones.
REMEMBERED = 500_000


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary's rank file in `folder`, by default the one that TOKENIZER_DIR names.

    The JSON file of the same name beside it lists the added tokens.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class ByteTokens(dict):
    """Encodes texts to little-endian unsigned 32-bit ids; as a dict, those of " word" by word.

    Byte-level BPE never merges across the start of a space that stands between two other
    characters, so a text's ids are those of its pieces " word", one after the other. Words
    repeat, so each is encoded once and then looked up. Texts with runs of spaces are encoded
    whole. Either way the ids equal those of the whole text.

    Added tokens such as an end-of-text mark have one id wherever they stand in a text, and the
    text before and after them is encoded by itself.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(x): int(rank) for x, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={}
        )
        with open(path.removesuffix(".tiktoken") + ".json", encoding="utf-8") as file:
            added = json.load(file)["added_tokens"]
        if any(x[rule] for x in added for rule in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        self.added = {x["content"]: np.array([x["id"]], "<u4").tobytes() for x in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.at_added = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        found = self.whole(" " + word)
        if len(self) < REMEMBERED:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        # Every second part is an added token.
        parts = self.at_added.split(text)
        return b"".join(self.added[x] if i % 2 else self.between_added(x) for i, x in enumerate(parts))

    def between_added(self, text: str) -> bytes:
        if _RUN.search(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))

    @functools.cached_property
    def byte_lengths(self) -> np.ndarray:
        """Bytes of text that each id stands for."""
        tokens = self.ranks | {x.encode(): int.from_bytes(i, "little") for x, i in self.added.items()}
        lengths = np.zeros(max(tokens.values()) + 1, np.int64)
        lengths[list(tokens.values())] = [len(x) for x in tokens]
        return lengths


@functools.lru_cache(maxsize=2)
def byte_tokens(path: str) -> ByteTokens:
    """One encoder per worker process and vocabulary."""
    return ByteTokens(path)


def encode_all(texts: Iterable[str | None], path: str) -> list[bytes]:
    """Ids of each text; a null text has none."""
    encoder = byte_tokens(path)
    return [encoder.encode(x) if x else b"" for x in texts]
