"""Small corpora that tests make up; all words are invented."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that operators use inside; documents may have them as well.
CLASHING = "row string, body string, `group` string, keep string, size string, block string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 9)))
                    for _ in range(n))


def documents(spark, rows, clashing: bool = False):
    """A documents table from (doc_id, text) pairs."""
    full = [(i, t, "en", "made-up", len(t or "")) for i, t in rows]
    if not clashing:
        return spark.createDataFrame(full, SCHEMA)
    return spark.createDataFrame([(*r, *["x"] * 6) for r in full], f"{SCHEMA}, {CLASHING}")


def odd_documents(spark):
    """NULLs, repeats, ties, blank and long texts, and columns with clashing names."""
    rng = random.Random(5)
    long = sentence(rng, 20_000)
    shared = sentence(rng, 80)
    rows = [(1, shared), (1, shared), (None, shared), (None, None), (2, None), (3, ""), (4, " \t\n "),
            (5, long), (6, "a"), (6, "b c"), (7, "\n\n"), (8, shared.upper()), (9, "é" * 40_000)]
    return documents(spark, rows, clashing=True), rows
