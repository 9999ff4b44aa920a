"""Byte-level BPE as a streaming transducer: text to token ids and back.

Merges never cross pre-tokens, so a text streams through in pre-tokens, each distinct one
encoded once for each batch of texts. Inside a pre-token the encoder looks ahead a bounded
number of bytes, which follows from the merge list (see ``sufficient_lookahead``): a token
that ends further than that from the end of what has been read can no longer change and is
emitted. A run of any length is thus encoded in constant memory. Decoding maps ids to bytes
and feeds them to a state machine that holds at most an unfinished character.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.pretokens import SLICE, splitter, vocabulary_text
from hearth.sources.tables import read_table

#: The encodings of distinct pre-tokens that a worker remembers.
REMEMBERED = 600_000
#: Ids that are turned into bytes at once.
STEP = 1 << 16
#: Short texts are encoded together until they hold this many code points.
GROUP_CHARS = 2 << 20
_NONE = np.iinfo(np.int64).max


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(rest)}


def sufficient_lookahead(merges: list[tuple[int, int, int]], sizes: np.ndarray) -> int:
    """Bytes after a token that can still change it; merges: (left, right, merged) by rank.

    Two texts that agree up to some point are encoded alike except near that point. The
    difference spreads to the left only when a merge takes in the last token that both have
    in common, ``left``, with a ``right`` from behind it. The next such merge comes later in
    the list, and its right part starts with the token taken before. So the difference
    spreads at most as far as the longest chain of such merges is wide.
    """
    first: dict[int, int] = {}
    reach = np.zeros(len(sizes), np.int64)
    widest = 0
    for left, right, merged in merges:
        token, behind = right, 0
        while token is not None:
            behind = max(behind, reach[token])
            token = first.get(token)
        reach[left] = max(reach[left], sizes[left] + behind)
        widest = max(widest, reach[left])
        first[merged] = left
    return int(widest)


class Codec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        if model.get("ignore_merges") or model.get("dropout"):
            raise ValueError("only plain merges are supported")
        self.split = splitter(vocabulary)
        alphabet, vocab = byte_alphabet(), model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.bytes = [b""] * (1 + max([*vocab.values(), *self.split.special.values()]))
        for token, i in vocab.items():
            if token not in self.split.special:
                self.bytes[i] = bytes(alphabet[c] for c in token)
        for token, i in self.split.special.items():
            self.bytes[i] = token.encode()
        self.sizes = np.array([len(b) for b in self.bytes])
        self.single = np.zeros(256, np.int64)
        for c, b in alphabet.items():
            self.single[b] = vocab[c]
        table = np.array(merges, np.int64).reshape(-1, 3)
        keys = table[:, 0] << 32 | table[:, 1]
        order = np.argsort(keys)
        self._keys, self._ranks, self._merged = keys[order], order, table[:, 2]
        self.lookahead = sufficient_lookahead(merges, self.sizes)
        self._known: dict[str, int] = {}
        self._written: list[str] = []
        self._ids: list[list[int]] = []

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], _NONE)

    def merge(self, parts: list[bytes]) -> list[list[int]]:
        """Ids of each part when all merges are applied in the order of their ranks.

        All parts take a step together: each merges every place where its lowest rank
        occurs, from the left, and leaves when no merge applies.
        """
        out: list[list[int]] = [[] for _ in parts]
        sizes = np.array([len(p) for p in parts], np.int64)
        ids = self.single[np.frombuffer(b"".join(parts), np.uint8)]
        part = np.repeat(np.arange(len(parts)), sizes)
        if not len(ids):
            return out
        rank = np.full(len(ids), _NONE)
        rank[:-1] = np.where(part[:-1] == part[1:], self._rank(ids[:-1], ids[1:]), _NONE)
        while len(ids):
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            lengths = np.diff(np.r_[starts, len(ids)])
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == _NONE
            if done.any():
                for a, n, p in zip(starts[done].tolist(), lengths[done].tolist(),
                                   part[starts[done]].tolist()):
                    out[p] = ids[a:a + n].tolist()
                stay = np.repeat(~done, lengths)
                ids, part, rank = ids[stay], part[stay], rank[stay]
                lowest, lengths = lowest[~done], lengths[~done]
                if not len(ids):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, lengths))
            # In a run of one repeated token every other place merges, from the left.
            run = np.r_[True, np.diff(at) != 1]
            at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            ids[at] = self._merged[rank[at]]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            at = np.cumsum(stay)[at] - 1
            ids, part, rank = ids[stay], part[stay], rank[stay]
            near = np.zeros(len(ids), bool)
            near[at] = near[np.maximum(at - 1, 0)] = True
            at = np.flatnonzero(near)
            after = np.minimum(at + 1, len(ids) - 1)
            same = (part[at] == part[after]) & (after > at)
            rank[at] = np.where(same, self._rank(ids[at], ids[after]), _NONE)
        return out

    def stream(self, part: bytes, window: int | None = None) -> Iterator[list[int]]:
        """Ids of one pre-token of any length, emitted once they are stable."""
        window = window or max(1024, 4 * self.lookahead)
        start = 0
        while start + window < len(part):
            ids = self.merge([part[start:start + window]])[0]
            ends = np.cumsum(self.sizes[ids])
            stable = int(np.searchsorted(ends, window - self.lookahead, "right"))
            if not stable:
                window *= 2
                continue
            yield ids[:stable]
            start += int(ends[stable - 1])
        yield self.merge([part[start:]])[0]

    def _learn(self, pretokens: set[str]) -> None:
        names = [t for t in pretokens if t not in self._known]
        if len(self._known) + len(names) > REMEMBERED:
            self._known, self._written, self._ids = {}, [], []
            names = list(pretokens)
        parts, long = [], max(1024, 4 * self.lookahead)
        for t in names:
            parts.append(b"" if t in self.split.special else t.encode())
        found = self.merge([p if len(p) <= long else b"" for p in parts])
        for t, p, ids in zip(names, parts, found):
            if t in self.split.special:
                ids = [self.split.special[t]]
            elif len(p) > long:
                ids = [i for some in self.stream(p) for i in some]
            self._known[t] = len(self._ids)
            self._ids.append(ids)
            self._written.append(",".join(map(str, ids)))

    def encode(self, text: str) -> Iterator[tuple[list[int], str]]:
        """Token ids of ``text`` a slice at a time, with the same ids written as decimals."""
        for pretokens in self.split.slices(text):
            yield self._look_up(pretokens)

    def encode_all(self, texts: Iterable[str]) -> Iterator[Iterator[tuple[list[int], str]]]:
        """``encode`` of each text; what short texts bring that is new is encoded together."""
        group: list[list[list[str]]] = []
        chars = 0
        for text in texts:
            if len(text) <= SLICE:
                group.append(list(self.split.slices(text)))
                chars += len(text)
            if len(text) > SLICE or chars > GROUP_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
            if len(text) > SLICE:
                yield self.encode(text)
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[list[str]]]):
        self._learn({t for slices in group for pretokens in slices for t in pretokens})
        for slices in group:
            yield map(self._look_up, slices)

    def _look_up(self, pretokens: list[str]) -> tuple[list[int], str]:
        try:
            places = list(map(self._known.__getitem__, pretokens))
        except KeyError:
            self._learn(set(pretokens))
            places = list(map(self._known.__getitem__, pretokens))
        return (list(chain.from_iterable(map(self._ids.__getitem__, places))),
                ",".join(map(self._written.__getitem__, places)))

    def decode(self, ids: Iterable[list[int]]) -> Iterator[str]:
        """Text of a stream of ids; bytes that form no character become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for some in ids:
            for k in range(0, len(some), STEP):
                yield state.decode(b"".join(map(self.bytes.__getitem__, some[k:k + STEP])))
        yield state.decode(b"", True)


@functools.lru_cache(maxsize=1)
def codec(vocabulary: str) -> Codec:
    """One codec for each worker process."""
    return Codec(vocabulary)


def _round_trip(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    bpe = codec(vocabulary)
    for batch in batches:
        rows = []
        for encoded in bpe.encode_all(text.as_py() or "" for text in batch["text"]):
            written, decoded, count = hashlib.sha256(), hashlib.sha256(), [0]

            def ids(encoded=encoded, written=written, count=count):
                for some, decimals in encoded:
                    if some:
                        written.update((b"," if count[0] else b"") + decimals.encode())
                        count[0] += len(some)
                        yield some

            for piece in bpe.decode(ids()):
                decoded.update(piece.encode())
            rows.append((count[0], written.hexdigest(), decoded.hexdigest()))
        n, ids_hash, text_hash = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n, pa.int64()), pa.array(ids_hash, pa.string()),
             pa.array(text_hash, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    bpe = codec(vocabulary)
    for batch in batches:
        texts = (text.as_py() or "" for text in batch["text"])
        for doc_id, encoded in zip(batch["doc_id"], bpe.encode_all(texts)):
            ids = [i for some, _ in encoded for i in some]
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id.as_py()], pa.int64()), pa.array([ids], pa.list_(pa.int32()))],
                ["doc_id", "ids"])


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of each row's text: (doc_id, ids). NULL and empty texts have no ids."""
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _encoded(batches, vocabulary), "doc_id bigint, ids array<int>")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode each row's text, decode the ids again, and return counts and digests.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every row is handled by
    itself: repeated and NULL ids keep their rows, a NULL text counts as an empty one, and an
    empty table gives an empty result. Columns: doc_id, n_tokens, ids_sha256 (of the decimal
    ids joined by commas) and decoded_sha256 (of the decoded text).
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _round_trip(batches, vocabulary),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document; see ``token_digests`` for the columns."""
    return token_digests(read_table(spark, base_dir, "documents"), vocabulary_text())
