import corpus_pipeline
from hearth.sources.tables import read_table


def test_each_stage_hands_on_documents(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, mid_dir).cache()
        assert docs.columns == columns, name
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[1] < left[0] and left[3] < left[2] and left[4] < left[3]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, mid_dir)
    assert last.count() == left[-1] and left[-1] > 0.5 * left[0]
