import math
import random
import re
from collections import Counter

import numpy as np
import xxhash
from hearth.llm import slices
from hearth.llm.ranked_search import mask_groups, search
from hearth.llm.simhash import fingerprint, simhash_groups, similar_fingerprints
from hearth.llm.simhash import document_simhash_groups
from tests.llm.rows import documents, odd_documents, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(TERM.findall((text or "").translate(UPPER)))


def ranked_by_brute_force(rows, items, most=10):
    docs = [(i, terms(t)) for i, t in rows]
    N = sum(bool(d) for _, d in docs)
    L = sum(sum(d.values()) for _, d in docs)
    df = Counter(t for _, d in docs for t in d)
    out = []
    for item, text in set(items):
        found = []
        for i, d in docs:
            score = 0
            for t, n in terms(text).items():
                if d[t]:
                    m = 100 - 75 + (75 * sum(d.values()) * N) // L
                    w = math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1)))
                    score += n * w * (1_000_000_000 * d[t] // (1000 * d[t] + 8 * m))
            if score > 0:
                found.append((-score, i is None, i or 0))
        out += [(item, k + 1, None if none else i, -s) for k, (s, none, i) in enumerate(sorted(found)[:most])]
    return sorted(out, key=str)


def items_table(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_search_equals_brute_force(spark):
    rng = random.Random(8)
    pool = sentence(rng, 300).split() + ["Über-alles", "x_y", "naïve", "A1", "\x7f"]
    some = lambda n: " ".join(rng.choice(pool[:rng.choice([20, 305])]) for _ in range(n))
    rows = [(i, some(rng.choice([1, 5, 40, 200]))) for i in range(400)]
    rows += [(1000 + i, rows[3][1]) for i in range(15)]
    items = [(k, some(rng.choice([1, 4, 30, 150]))) for k in range(25)] + [(90, ""), (91, "unheardof"), (92, None)]
    found = search(documents(spark, rows).repartition(3), items_table(spark, items + items[:2]))
    assert sorted(map(tuple, found.collect()), key=str) == ranked_by_brute_force(rows, items)


def test_search_of_odd_and_empty_tables(spark):
    docs, rows = odd_documents(spark)
    items = [(1, rows[0][1]), (1, "a b"), (None, "a c é"), (2, rows[7][1])]
    found = search(docs, items_table(spark, items))
    assert sorted(map(tuple, found.collect()), key=str) == ranked_by_brute_force(rows, items)
    assert search(docs.limit(0), items_table(spark, items)).count() == 0
    assert search(docs, items_table(spark, [])).count() == 0


def test_masks_group_equal_columns():
    rng = np.random.default_rng(1)
    for height in (1, 9, 64, 130):
        held = rng.random((height, 5))[:, rng.integers(0, 5, 40)] > 0.5
        group, one = mask_groups(held)
        assert (held[:, one][:, group] == held).all()
        assert len(one) == len({c.tobytes() for c in np.ascontiguousarray(held.T)})


def bits_by_brute_force(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    runs = [w[k:k + 3] for k in range(len(w) - 2)] or ([w] if w else [])
    h = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups_by_brute_force(rows):
    prints = [(i, bits_by_brute_force(t)) for i, t in rows]
    distinct = sorted({p for _, p in prints})
    near = {p: [q for q in distinct if (p ^ q).bit_count() <= 2] for p in distinct}
    least = {}
    for p in distinct:
        if p in least:
            continue
        group, todo = {p}, [p]
        while todo:
            new = [q for q in near[todo.pop()] if q not in group]
            group.update(new)
            todo += new
        ids = [i for i, q in prints if q in group and i is not None]
        least.update(dict.fromkeys(group, min(ids, default=None)))
    return sorted(((i, f"{p:016x}", least[p]) for i, p in prints), key=str)


def hexed(groups):
    return sorted(((r.doc_id, f"{r.fingerprint & (1 << 64) - 1:016x}", r.component_id) for r in groups.collect()), key=str)


def test_fingerprint_groups_equal_brute_force(spark):
    rng = random.Random(9)
    rows = []
    for size in (2, 3, 40, 300):
        for _ in range(6):
            words = sentence(rng, size).split()
            for _ in range(12):
                copy = words[:]
                copy[rng.randrange(size)] = rng.choice(words).upper()
                rows.append((rng.randrange(10**6), " ".join(copy)))
    expected = groups_by_brute_force(rows)
    assert hexed(simhash_groups(documents(spark, rows))) == expected
    assert len({r[2] for r in expected}) < len({r[1] for r in expected})


def test_pairs_of_fingerprints_equal_brute_force(spark):
    rng = random.Random(10)
    near = [rng.getrandbits(64) for _ in range(3)]
    values = {p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for p in near for _ in range(150)}
    values |= {0, 1, 3, 7, (1 << 64) - 1}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    for bits in (1, 2, 3):
        found = {tuple(r) for r in similar_fingerprints(table, bits).collect()}
        assert found == {(a, b) for a in signed for b in signed
                         if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}


def test_lists_of_fingerprints_are_never_broadcast(spark):
    pairs = similar_fingerprints(spark.range(100).selectExpr("xxhash64(id) AS fingerprint"))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_long_texts_are_read_in_slices(monkeypatch):
    text = sentence(random.Random(11), 500)
    whole = fingerprint(text)
    monkeypatch.setattr(slices, "SLICE", 40)
    assert fingerprint(text) == whole == bits_by_brute_force(text)


def test_fingerprint_groups_of_odd_and_empty_tables(spark, small_dir):
    docs, rows = odd_documents(spark)
    assert hexed(simhash_groups(docs)) == groups_by_brute_force(rows)
    assert simhash_groups(docs.limit(0)).count() == 0
    texts = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_simhash_groups(spark, small_dir).collect()), key=str) == groups_by_brute_force(texts)
