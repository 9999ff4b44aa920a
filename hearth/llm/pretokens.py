"""Splitting text into the pre-tokens of a byte-level BPE vocabulary file.

A pre-token is the unit inside which merges apply. Text is first cut at the vocabulary's
special strings, which are tokens of their own, then by the byte-level split pattern.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import regex
from tokenizers import Tokenizer

# Contractions, letters, digits, other signs (each with one leading space), white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Text is split in slices of this many code points, so that memory doesn't follow the text.
SLICE = 1 << 18


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's content, read once where the job starts and sent with tasks.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def has_unassigned(text: str) -> bool:
    """Whether ``text`` has code points without a class in this Python's Unicode tables.

    Libraries of other Unicode releases may class them as letters or as signs.
    """
    return not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text))


class Splitter:
    """Pre-tokens of texts, as the tokenizer library cuts them."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        splitter = spec["pre_tokenizer"] or {}
        if (splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space")
                or spec["normalizer"] or spec["model"]["type"] != "BPE"):
            raise ValueError("a byte-level BPE vocabulary without a normalizer is needed")
        added = spec["added_tokens"]
        if any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens that take in their surroundings aren't supported")
        self.special = {t["content"]: t["id"] for t in added}
        self._special = re.compile("(" + "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if added else None
        self._split = regex.compile(SPLIT)

    def slices(self, text: str) -> Iterator[list[str]]:
        """The pre-tokens of ``text`` in order, a bounded number at a time."""
        if self._special is None or not any(s in text for s in self.special):
            yield from self._plain(text)
            return
        for k, part in enumerate(self._special.split(text)):
            if k % 2:
                yield [part]
            elif part:
                yield from self._plain(part)

    def _plain(self, text: str) -> Iterator[list[str]]:
        if has_unassigned(text):
            yield [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
            return
        start, size = 0, SLICE
        while start + size < len(text):
            found = self._split.findall(text[start:start + size])
            # What follows a slice can lengthen its last pre-token, or join the last two
            # into a contraction; both are read again with the next slice.
            held = sum(map(len, found[-2:]))
            if len(found) <= 2:
                size *= 2
                continue
            yield found[:-2]
            start, size = start + size - held, SLICE
        yield self._split.findall(text[start:])


@functools.lru_cache(maxsize=2)
def splitter(vocabulary: str) -> Splitter:
    """One splitter for each worker process and vocabulary."""
    return Splitter(vocabulary)
