"""Text quality by attention-based multiple-instance learning.

Labels belong to documents, but what makes a text poor may stand in one part of it. Every
document is a bag of passages. Each passage is encoded, gated attention weighs the codes, and
their weighted mean gives the score. Encoder and attention are learned together from document
labels on a bounded sample; then Spark scores every passage of every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.words import U64, by_bytes, mix, words
from hearth.sources.tables import read_table

#: Words in a passage; a document's last one may be shorter.
PASSAGE_WORDS = 50
#: Labelled documents that a model learns from, chosen by a hash of their ids.
TRAINING_DOCS = 3000
#: Scores from here on are of label 1.
THRESHOLD = 0.7
#: Bytes of text encoded at once.
STEP = 4 << 20

# Kinds of bytes: what else there is, then the ones named here; the last means no next byte.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r",
          b"\t\x0b\x0c", b".", b",;:", b"!", b"?", b"'\"-()", b"$%&#*@^~=+", b"|<>{}[]\\/_`",
          bytes(range(0x80, 0x100))]
_N = len(_KINDS) + 2
_KIND = np.zeros(256, np.int64)
for _k, _members in enumerate(_KINDS, 1):
    _KIND[list(_members)] = _k
#: Pairs of kinds of neighbouring bytes, and four figures on the words.
FEATURES = _N * _N + 4


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and the number of the first passage of each text.

    A text without words is one passage.
    """
    w = words(texts)
    n_words = np.diff(w.bounds)
    sizes = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    firsts = np.r_[0, np.cumsum(sizes)]
    total = int(firsts[-1])
    if not total:
        return np.zeros((0, FEATURES), np.float32), firsts
    text = np.repeat(np.arange(len(texts)), n_words)
    place = np.arange(len(w.hashes)) - w.bounds[text]
    passage = firsts[text] + place // PASSAGE_WORDS
    begins = w.offsets[np.repeat(np.arange(len(texts)), sizes)]
    new = (place % PASSAGE_WORDS == 0) & (place > 0)
    begins[passage[new]] = w.starts[new]
    of_byte = np.repeat(np.arange(total), np.diff(np.r_[begins, len(w.data)]))
    kind = _KIND[w.data]
    after = np.r_[kind[1:], _N - 1][:len(kind)]
    after[np.flatnonzero(np.diff(of_byte))] = _N - 1
    pairs = np.bincount((of_byte * _N + kind) * _N + after, minlength=total * _N * _N)
    pairs = pairs.reshape(total, _N * _N).astype(np.float32)
    n_bytes = np.maximum(1, pairs.sum(1))
    count = np.maximum(1, np.bincount(passage, minlength=total))
    again = (w.hashes[1:] == w.hashes[:-1]) & (passage[1:] == passage[:-1])
    seen = np.sort(passage.astype(U64) << U64(36) | mix(w.hashes) >> U64(28))
    distinct = np.r_[True, seen[1:] != seen[:-1]] if len(seen) else np.zeros(0, bool)
    figures = np.stack([
        np.bincount(passage[1:][again], minlength=total) / count,
        np.bincount((seen[distinct] >> U64(36)).astype(np.int64), minlength=total) / count,
        n_bytes / count / 10, count / PASSAGE_WORDS], 1)
    return np.hstack([np.sqrt(pairs / n_bytes[:, None]), figures]).astype(np.float32), firsts


@dataclass
class Model:
    """Encoder, gated attention and output weights; ``shift`` and ``scale`` centre features."""

    shift: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
        p = self.weights
        h = np.tanh((x - self.shift) * self.scale @ p["encode"] + p["encode_0"])
        t, g = np.tanh(h @ p["attend"]), 1 / (1 + np.exp(-h @ p["gate"]))
        raw = (t * g) @ p["weigh"]
        bag = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        e = np.exp(raw - np.maximum.reduceat(raw, firsts[:-1])[bag])
        a = e / np.add.reduceat(e, firsts[:-1])[bag]
        z = np.add.reduceat(h * a[:, None], firsts[:-1], 0)
        score = 1 / (1 + np.exp(-(z @ p["out"] + p["out_0"])))
        return {"h": h, "t": t, "g": g, "a": a, "bag": bag, "z": z, "score": score}

    def score(self, x: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The score of each bag of passages."""
        return self.forward(x, firsts)["score"] if len(firsts) > 1 else np.zeros(0)


def fit(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 24, gates: int = 12,
        epochs: int = 40, batch: int = 64, rate: float = 0.004, decay: float = 1e-4,
        seed: int = 7) -> Model:
    """Learn a model from bags of passages and their labels (0 or 1)."""
    rng = np.random.default_rng(seed)
    every = np.concatenate(bags)
    shift, scale = every.mean(0), 1 / (every.std(0) + 0.02)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    p = {"encode": draw(every.shape[1], hidden), "encode_0": np.zeros(hidden, np.float32),
         "attend": draw(hidden, gates), "gate": draw(hidden, gates), "weigh": draw(gates),
         "out": draw(hidden), "out_0": np.zeros(1, np.float32)}
    model = Model(shift, scale, p)
    first, second, step = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2)), None, 0
    first, second = first
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for low in range(0, len(order), batch):
            chosen = order[low:low + batch]
            x = np.concatenate([bags[k] for k in chosen])
            firsts = np.r_[0, np.cumsum([len(bags[k]) for k in chosen])]
            f = model.forward(x, firsts)
            h, t, g, a, bag, z = (f[k] for k in ("h", "t", "g", "a", "bag", "z"))
            error = (f["score"] - labels[chosen]) / len(chosen)
            d_z = error[:, None] * p["out"]
            d_a = (h * d_z[bag]).sum(1)
            d_raw = a * (d_a - np.add.reduceat(a * d_a, firsts[:-1])[bag])
            d_t = d_raw[:, None] * p["weigh"] * g * (1 - t * t)
            d_g = d_raw[:, None] * p["weigh"] * t * g * (1 - g)
            d_h = (a[:, None] * d_z[bag] + d_t @ p["attend"].T + d_g @ p["gate"].T) * (1 - h * h)
            slopes = {"encode": ((x - shift) * scale).T @ d_h, "encode_0": d_h.sum(0),
                      "attend": h.T @ d_t, "gate": h.T @ d_g, "weigh": (t * g).T @ d_raw,
                      "out": z.T @ error, "out_0": error.sum(keepdims=True)}
            step += 1
            for k, slope in slopes.items():
                slope = slope + decay * p[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope * slope
                p[k] -= (rate * first[k] / (1 - 0.9 ** step)
                         / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text", STEP):
        x, firsts = passages(batch["text"])
        rows = [x[a:b].tobytes() for a, b in zip(firsts, firsts[1:])]
        yield pa.RecordBatch.from_arrays([batch["quality"], pa.array(rows, pa.binary())],
                                         ["quality", "bag"])


def learn(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> Model:
    """Fit a model to ``labels`` (doc_id, quality) of at most ``training_docs`` documents.

    Ids whose labels contradict each other, and labels other than 0 and 1, are left out. Where
    no label has a text, every document scores 1.
    """
    clear = (labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), "quality")
             .where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
             .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
             .where(F.col("quality") == F.col("other")).drop("other"))
    chosen = clear.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
    found = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
             .join(F.broadcast(chosen), "doc_id")
             .groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
             .select("quality", "text").mapInArrow(_bags, "quality int, bag binary").collect())
    if not found:
        zero = {"encode": (FEATURES, 1), "encode_0": 1, "attend": (1, 1), "gate": (1, 1), "weigh": 1,
                "out": 1}
        return Model(np.zeros(FEATURES), np.ones(FEATURES),
                     {k: np.zeros(n) for k, n in zero.items()} | {"out_0": np.array([50.0])})
    found.sort(key=lambda r: (r.bag, r.quality))
    return fit([np.frombuffer(r.bag, np.float32).reshape(-1, FEATURES) for r in found],
               np.array([r.quality for r in found], np.float32))


def _scores(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text", STEP):
        scores = model.score(*passages(batch["text"])).astype(np.float64)
        yield batch.drop_columns(["text"]).append_column("score", pa.array(scores))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """(row, score) for each row of ``docs``: all its columns as they were, and 0 to 1.

    Only the text counts; higher is better. NULL, empty and blank texts are scored as a
    passage without words. An empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    return rows.mapInArrow(lambda batches: _scores(batches, model),
                           rows.drop("text").withColumn("score", F.lit(0.0)).schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from learning, to measure with."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")), F.lit(0)) % 4 == 2


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, base_dir, "labels").where(~held_out()))
    scored = score_quality(docs, model).select("row.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
