"""The credential in this test is made up."""

from corpus_pipeline import STAGES, run
from tests.llm.texts import SCHEMA, prose


def test_stages_take_effect_in_turn(spark, tmp_path):
    item = " ".join(prose(77, 20))
    rows = [(i, " ".join(prose(i, 100)), "en", "ab"[i % 2], 0) for i in range(40)]
    rows += [(50, rows[3][1] + " more", "en", "a", 0), (51, "1 2 3", "en", "a", 0), (52, None, None, None, None), (53, f"{rows[4][1][:99]} {item}", "en", "a", 0)]
    rows += [(54, " ".join(prose(54, 100)) + " token = abcdef123456", "en", "b", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in run(spark, str(tmp_path)).collect()}
    assert len(STAGES) == 5 and set(got) <= {*range(40), 54} and len(got) > 20
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(40), 54} and kept[54].endswith(" [SECRET]")
