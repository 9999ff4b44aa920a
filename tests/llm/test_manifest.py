import hashlib
import random

from hearth.llm.manifest import manifest, path_digest
from pyspark.sql import functions as F
from tests.llm.rows import documents, odd_documents, sentence


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The node left at the top, and each leaf's siblings as (left, right) by level."""
    paths, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                sides = ("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1]))
                for own in below[k]:
                    paths[own].append(sides)
        nodes, below = [H(*(nodes[k] for k in run)) for run in runs], [sum((below[k] for k in run), []) for run in runs]
    return nodes[0], paths


def expected(rows):
    sources = {}
    for r in rows:
        sources.setdefault(r.source, []).append(r)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        own = sorted(sources[name], key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
        trees.append((own, *tree([leaf(r, r.text) for r in own])))
    root, upper = tree([top for _, top, _ in trees])
    out = []
    for (own, top, paths), above in zip(trees, upper):
        for r, path in zip(own, paths):
            node = leaf(r, r.copy)
            for left, right in path + above:
                node = H(left, node, right)
            out.append((r.doc_id, leaf(r, r.text), top, root, H(*(a + b for a, b in path + above)), node, node == root))
    return sorted(out, key=str)


def found(docs):
    return sorted(map(tuple, manifest(docs, "copy").select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")), "folded_root", "verified").collect()), key=str)


def test_manifest_equals_a_tree_built_in_one_process(spark):
    rng = random.Random(3)
    rows = [(k, sentence(rng, 3)) for k in rng.sample(range(10_000), 1100)]
    # Sources of one to many blocks, one without a name, and one that sorts between others only by bytes.
    source = F.expr("case when doc_id % 2 = 0 then 'big' when doc_id % 97 = 1 then null "
                    "when doc_id < 20 then 'é' when doc_id < 60 then 'Z' else concat('s', doc_id % 7) end")
    docs = documents(spark, rows).withColumn("source", source).withColumn(
        "copy", F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit(" "))).otherwise(F.col("text"))).cache()
    got = found(docs.repartition(5))
    assert got == expected(docs.collect())
    assert {r[0] % 3 == 0: r[-1] for r in got} == {True: False, False: True}


def test_sizes_around_full_runs_and_blocks(spark):
    sizes = [1, 2, 3, 4, 9, 10, 242, 243, 244, 730]
    rows = [(1000 * n + k, "x") for n in sizes for k in range(n)]
    docs = documents(spark, rows).withColumn("source", F.expr("cast(doc_id div 1000 as string)")).withColumn(
        "copy", F.col("text")).cache()
    assert found(docs) == expected(docs.collect())


def test_manifest_of_odd_and_empty_tables(spark):
    docs, rows = odd_documents(spark)
    docs = docs.withColumn("copy", F.col("text")).cache()
    assert found(docs) == expected(docs.collect())
    assert manifest(docs.limit(0)).count() == 0
    one = manifest(docs.limit(1)).first()
    assert one.leaf == one.subroot == one.root and one.path == [] and one.verified
