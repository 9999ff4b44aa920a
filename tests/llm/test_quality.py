import random

import numpy as np
import pyarrow as pa

from hearth.llm.quality import learn, passages, score_quality
from tests.llm.rows import documents, odd_documents, sentence


def test_one_bad_passage_is_enough_to_tell(spark):
    rng = random.Random(11)
    rows = []
    for k in range(600):
        parts = [sentence(rng, 50) for _ in range(rng.randint(1, 5))]
        if k % 3 == 0:
            # Made-up noise of the kind that labels reject.
            parts[rng.randrange(len(parts))] = " ".join(f"{w}$$$ %%%" for w in sentence(rng, 25).split())
        rows.append((k, " ".join(parts)))
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(400)], "doc_id bigint, quality int")
    scores = {r.row.doc_id: r.score for r in score_quality(docs, learn(docs, labels)).collect()}
    assert np.mean([(scores[k] >= 0.5) == (k % 3 != 0) for k in range(400, 600)]) > 0.95


def test_features_do_not_depend_on_neighbours():
    texts = ["One two. THREE!", "", None, "x " * 120, "é$$ 12\n"]
    together, firsts = passages(pa.array(texts))
    assert np.diff(firsts).tolist() == [1, 1, 1, 3, 1]
    for k, text in enumerate(texts):
        alone, _ = passages(pa.array([text], pa.string()))
        assert np.allclose(alone, together[firsts[k]:firsts[k + 1]])


def test_odd_and_empty_tables(spark):
    docs, rows = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1), (2, 0), (5, 1), (5, 0), (None, 1), (6, None), (99, 3)],
                                   "doc_id bigint, quality int")
    for known in (labels, labels.limit(0)):
        found = score_quality(docs, learn(docs, known)).collect()
        assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert score_quality(docs.limit(0), learn(docs, labels)).count() == 0
