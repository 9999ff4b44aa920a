import random
import zlib
from collections import defaultdict

from hearth.llm.line_dedup import NO_ID, drop_repeated_lines, pack, unpack
from hearth.llm.sharding import assign_shards, cluster, with_shard
from tests.llm.rows import documents, odd_documents, sentence


def expected_lines(rows):
    """What each (id, text) keeps, worked out in one process."""
    holders = defaultdict(set)
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    number = lambda i: NO_ID if i is None else i
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(number(i))
    return [(i, "\n".join(x for x in (t or "").split("\n")
                          if len(key(x)) < 10 or min(holders[key(x)]) == number(i))) for i, t in rows]


def test_lines_are_kept_by_their_first_document(spark):
    rng = random.Random(4)
    pool = [sentence(rng, rng.randint(1, 6)) for _ in range(12)]
    rows = [(i, "\n".join(rng.choice([str.upper, " {}\t".format, str])(rng.choice(pool))
                          for _ in range(rng.randint(0, 9)))) for i in rng.sample(range(500), 200)]
    # One line in nearly all documents reaches over many of the sorted ranges.
    rows = [(i, t + "\na line that all of them hold") for i, t in rows]
    docs = documents(spark, rows).repartition(4)
    found = drop_repeated_lines(docs).select("row.doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted((r.doc_id, r.text) for r in found) == sorted(expected_lines(rows))
    lines = {i: len(t.split("\n")) for i, t in rows}
    assert all(r.n_lines == lines[r.doc_id] and
               r.n_dropped == r.n_lines - (len(r.text.split("\n")) if r.text or r.n_dropped < r.n_lines else 0)
               for r in found)


def test_lines_of_odd_and_empty_tables(spark):
    docs, rows = odd_documents(spark)
    found = drop_repeated_lines(docs)
    assert sorted(((r.row.doc_id, r.text) for r in found.collect()), key=str) == sorted(
        expected_lines(rows), key=str)
    assert found.select("row.*").columns == docs.columns
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_bitmap_round_trip():
    for n, dropped in ((1, []), (9, [0, 8]), (1000, list(range(3, 1000)))):
        assert unpack(pack(n, dropped), n).tolist() == [k for k in range(n) if k not in set(dropped)]


def test_shards_are_even_gapless_and_grow_only_into_the_new_one(spark):
    root = cluster(regions=3, racks=2, shards=4)
    docs = documents(spark, [(i, "x" * (i % 7)) for i in range(6000)])
    found = assign_shards(docs, root, with_shard(root, 24)).collect()
    by = defaultdict(list)
    for r in found:
        by[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24)
        assert (r.size, r.text_crc32) == (8 + r.doc_id % 7, zlib.crc32(b"x" * (r.doc_id % 7)))
    assert sorted(by) == list(range(24)) and all(sorted(s) == list(range(len(s))) for s in by.values())
    assert all(180 < len(s) < 330 for s in by.values())
    assert 160 < sum(r.grown_shard == 24 for r in found) < 330


def test_heavier_shards_take_more_and_others_keep_theirs(spark):
    light = with_shard(cluster(1, 2, 2), 4, weight=1.0)
    heavy = with_shard(cluster(1, 2, 2), 4, weight=4.0)
    found = assign_shards(documents(spark, [(i, "") for i in range(4000)]), light, heavy).collect()
    assert all(r.grown_shard in (r.shard, 4) for r in found)
    assert 1850 < sum(r.grown_shard == 4 for r in found) < 2150


def test_shards_of_odd_and_empty_tables(spark):
    docs, rows = odd_documents(spark)
    found = assign_shards(docs, cluster(1, 2, 2)).collect()
    assert len(found) == len(rows) and len({r.shard for r in found if r.doc_id is None}) == 1
    assert assign_shards(docs.limit(0), cluster(1, 2, 2)).count() == 0
