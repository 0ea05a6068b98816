"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.helpers import ODD, documents


def test_stages_take_effect(spark, tmp_path):
    english = [f"the {w} is on the hill and the people of the town think that it is a good {w}" for w in
               ("house", "river", "tower", "garden")]
    item = "seven grey boats were tied to the wooden pier when the storm came in from the west"
    rows = [(10, english[0]), (11, english[0] + " "), (12, english[1]), (13, f"{english[2]} {item}"), (14, "123 456"),
            (15, english[3]), *ODD]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        docs = after
        kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["language"] == {4, 5, 6, 7, 10, 11, 12, 13, 15, None}
    assert kept["exact_dedup"] == {5, 6, 7, 11, 12, 13, 15, None}
    assert kept["decontamination"] == kept["near_dedup"] - {13}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == kept["decontamination"]
