import hashlib
import random

import numpy as np
from hearth.llm.components import components
from hearth.llm.decontamination import drop_holders, find_items
from hearth.llm.fingerprints import compare_edited, fingerprints, likeness
from hearth.llm.near_duplicates import keep_representatives, near_duplicate_groups
from hearth.llm.repeated_passages import repeated_passages, shared_stretches
from pyspark.sql import functions as F
from tests.llm.rows import documents, odd_documents, sentence


def edited(rng, text, share):
    return " ".join(sentence(rng, 1) if rng.random() < share else w for w in text.split())


def groups_by_brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    least = {i: i for i in sets}
    ids, changed = sorted(sets), True
    links = [(a, b) for n, a in enumerate(ids) for b in ids[n + 1:]
             if (s := len(sets[a] & sets[b])) and 100 * s >= percent * (len(sets[a]) + len(sets[b]) - s)]
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return {i: (len(sets[i]), least[i]) for i in ids}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(6)
    bases = [sentence(rng, rng.choice([2, 8, 60, 150])) for _ in range(40)]
    common = sentence(rng, 40)
    texts = [edited(rng, b, rng.choice([0, 0.01, 0.03, 0.08])) for b in bases for _ in range(5)]
    texts += [f"{common} {sentence(rng, 60)}" for _ in range(230)]
    rows = list(enumerate(rng.sample(texts, len(texts)))) + [(9000, "One two"), (9001, "one  TWO"), (9002, "")]
    for size, percent in ((3, 85), (5, 80)):
        found = near_duplicate_groups(documents(spark, rows), size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_brute_force(
            rows, size, percent)


def test_a_large_group_of_similar_texts_equals_brute_force(spark):
    rng = random.Random(7)
    base = sentence(rng, 120)
    rows = [(k, edited(rng, base, rng.choice([0.01, 0.03, 0.05]))) for k in range(320)]
    rows += [(1000 + k, sentence(rng, 50)) for k in range(20)]
    found = near_duplicate_groups(documents(spark, rows), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_brute_force(rows, 3, 85)


def test_one_of_each_group_stays(spark):
    docs, _ = odd_documents(spark)
    kept = keep_representatives(docs)
    assert kept.columns == docs.columns
    rows = sorted(((r.doc_id, (r.text or "")[:3]) for r in kept.collect()), key=str)
    assert [i for i, _ in rows].count(1) == 1 and 8 not in [i for i, _ in rows] and len(rows) == 10
    assert keep_representatives(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (3, 4)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}


def test_shared_passages_are_found_and_others_are_not(spark):
    rng = random.Random(8)
    passage, short = sentence(rng, 60), sentence(rng, 30)
    around = lambda middle: f"{sentence(rng, rng.randint(0, 90))} {middle} {sentence(rng, rng.randint(0, 90))}"
    rows = [(k, around(passage)) for k in range(12)]
    rows += [(20 + k, around(edited(rng, passage, 0.02))) for k in range(6)]
    rows += [(50 + k, around(short)) for k in range(12)] + [(80, sentence(rng, 300)), (81, None)]
    text = dict(rows)
    found = repeated_passages(documents(spark, rows)).collect()
    named = {r.doc_id for r in found} | {r.other_id for r in found}
    assert set(range(12)) <= named and not named & set(range(50, 90))
    for r in found:
        if r.doc_id < 12 and r.other_id < 12:
            cut = lambda i, a, b: " ".join(text[i].split()[a:b])
            assert passage in cut(r.doc_id, r.first_word, r.end_word) + " "
            assert passage in cut(r.other_id, r.other_first_word, r.other_end_word) + " "


def test_passages_apart_swapped_or_with_a_repeated_phrase_are_found():
    rng = np.random.default_rng(3)
    new = lambda n: rng.integers(1, 1 << 62, n).astype(np.uint64)
    one, two = new(56), new(56)
    both = np.r_[one, two]
    ranges = lambda own, other: [s[:2] for s in shared_stretches(own, other, 46)]
    assert ranges(np.r_[one, new(200), two], both) == [(0, 56), (256, 312)]
    assert ranges(both, np.r_[one, new(200), two]) == [(0, 56), (56, 112)]
    assert ranges(np.r_[two, one], both) == [(0, 56), (56, 112)]
    assert shared_stretches(one, np.r_[one[20:22], new(300), one], 46) == [(0, 56, 302, 358)]
    # A text that repeats one word has very many equal runs.
    assert ranges(np.ones(3000, np.uint64), np.ones(3001, np.uint64)) == [(0, 3000)]
    assert ranges(new(300), new(300)) == []


def test_equal_passages_are_found_among_texts_with_the_same_phrases(spark):
    rng = random.Random(11)
    passages = [sentence(rng, 52).split() for _ in range(6)]
    rows = [(2 * k + j, " ".join([sentence(rng, 40), *p, sentence(rng, 40)]))
            for k, p in enumerate(passages) for j in range(2)]
    # Many other texts hold each phrase of the passages, but none of the passages.
    rows += [(100 + 10 * k + j, " ".join(f"{sentence(rng, 50)} {' '.join(p[a:a + 12])}" for a in range(j, 52, 8)))
             for k, p in enumerate(passages) for j in range(8)]
    found = {frozenset((r.doc_id, r.other_id)) for r in repeated_passages(documents(spark, rows)).collect()}
    assert found == {frozenset((2 * k, 2 * k + 1)) for k in range(6)}


def test_nearly_equal_passages_are_found_among_texts_with_long_parts_of_them(spark):
    rng = random.Random(13)
    passages = [sentence(rng, 80).split() for _ in range(60)]

    def changed(words):
        place = rng.randrange(len(words))
        return [*words[:place], sentence(rng, 1), *words[place + 1:]]

    rows = [(2 * k + j, " ".join([sentence(rng, 40), *w, sentence(rng, 40)]))
            for k, p in enumerate(passages) for j, w in enumerate((p, changed(p)))]
    # Each part is too short to be a passage, and new words stand between parts.
    for k, p in enumerate(passages):
        for j in range(20):
            cut = rng.randint(30, 45)
            rows.append((1000 * (k + 1) + j, " ".join([*p[:cut], sentence(rng, 12), *p[cut:cut + 40], sentence(rng, 30)])))
    found = {frozenset((r.doc_id, r.other_id)) for r in repeated_passages(documents(spark, rows)).collect()}
    assert sum(frozenset((2 * k, 2 * k + 1)) in found for k in range(60)) >= 57


def test_passages_of_odd_and_empty_tables(spark):
    docs, _ = odd_documents(spark)
    found = {(r.doc_id, r.other_id) for r in repeated_passages(docs).collect()}
    assert (None, 1) in found and {tuple(sorted(p)) for p in found if None not in p} == {(1, 8)}
    assert repeated_passages(docs.limit(0)).count() == 0


def test_benchmark_items_are_found_despite_edits(spark):
    rng = random.Random(9)
    items = [(k, sentence(rng, rng.randint(14, 60))) for k in range(40)] + [(70, "too short"), (71, None)]
    hidden = [(k, f"{sentence(rng, 50)} {edited(rng, t, 0.1)}\n{sentence(rng, 30)}") for k, t in items[:40]]
    clean = [(100 + k, sentence(rng, 200)) for k in range(40)] + [(200, None), (201, "too short")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(spark, hidden + clean)
    found = {(r.doc_id, r.item_id) for r in find_items(docs, bench, 25).collect()}
    assert (201, 70) in found
    assert found <= {(k, k) for k in range(40)} | {(201, 70)} and len(found) >= 39
    assert {r.doc_id for r in drop_holders(docs, bench, 25).collect()} == {
        i for i, _ in hidden + clean} - {i for i, _ in found}
    odd, _ = odd_documents(spark)
    assert drop_holders(odd, bench).columns == odd.columns
    assert find_items(odd, bench.limit(0)).count() == 0 and find_items(odd.limit(0), bench).count() == 0


def test_short_benchmark_items_are_always_found(spark):
    rng = random.Random(12)
    items = [(100 * n + k, sentence(rng, n).split()) for n in range(1, 24) for k in range(10)]

    def change(w):
        places = rng.sample(range(len(w)), len(w) // 5)
        return [sentence(rng, 1) if i in places else x for i, x in enumerate(w)]

    hold = lambda w: f"{sentence(rng, 31)} {' '.join(w)} {sentence(rng, 20)}"
    docs = [(i, hold(w)) for i, w in items] + [(10_000 + i, hold(change(w))) for i, w in items]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in find_items(documents(spark, docs), bench).collect()}
    assert {(i + d, i) for i, _ in items for d in (0, 10_000)} <= found


def test_likeness_estimates_generalised_jaccard_similarity(spark):
    rng = random.Random(10)
    words = sentence(rng, 60).split()
    a = " ".join(words[:40] + words[:10] * 3)
    b = " ".join(words[10:] + words[10:20])
    count = lambda t: {w: t.split().count(w) for w in words}
    x, y = count(a), count(b)
    exact = sum(min(x[w], y[w]) for w in x) / sum(max(x[w], y[w]) for w in x)
    rows = spark.createDataFrame([(1, a, b)], "id int, a string, b string")
    # Many samples, to tell a wrong law from chance.
    near = likeness(F.col("a"), F.col("b"), 400)
    assert abs(fingerprints(rows, ["id"], ["a", "b"], 400).select(near).first()[0] - exact) < 0.08


def test_edited_texts_take_the_next_document(spark):
    rows = [(1, "abcdef"), (2, "uvwxyz123"), (3, ""), (None, "hij"), (5, "xy")]
    found = {r.doc_id: r for r in compare_edited(documents(spark, rows)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert {i: r.edited_sha256 for i, r in found.items()} == {
        5: sha("xy"), 3: sha(""), 2: sha("uvwxyzabc"), 1: sha("abcdhi"), None: sha("hix")}
    odd, rows = odd_documents(spark)
    assert compare_edited(odd).count() == len(rows) and compare_edited(odd.limit(0)).count() == 0
