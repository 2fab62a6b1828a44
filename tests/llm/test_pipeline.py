"""The corpus pipeline over a small set of tables."""

import corpus_pipeline
from tidepool.llm.common import read


def test_stages_keep_columns_and_take_effect(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = read(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    packed = corpus_pipeline.run(spark, data_dir)
    assert packed.select("doc_id").distinct().count() < docs.count()
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 4096").isEmpty()
