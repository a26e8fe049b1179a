"""A model refreshed by batches against one fitted on all rows.  The sales are made up."""

import pytest

from shelfcast.operators.features import fit_vocabulary, slot_layout
from shelfcast.operators.linear import fit_family, layout_of
from shelfcast.plans.history import training_table
from shelfcast.spec import RETAIL_SPEC
from shelfcast.streaming import refresh
from shelfcast.streaming.refresh import latest_model, refresh_stream
from tests.test_monitor import SCHEMA, sales


def test_refreshed_model_equals_a_fit_on_all_rows(spark, scratch, monkeypatch):
    rows = [(*r[:4], r[0] % 7 / 10, *r[5:]) for r in sales()]

    def run(part, files=1):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        refresh_stream(spark, f"{scratch}/landing", spark.createDataFrame([], SCHEMA).schema, f"{scratch}/out", f"{scratch}/ckpt", files)

    def check(part):
        train = training_table(spark.createDataFrame(part, SCHEMA)).cache()
        vocab = fit_vocabulary(train, RETAIL_SPEC.categorical)
        whole = fit_family(train, {"line": (0.0, 0.0)}, layout=layout_of(slot_layout(vocab, RETAIL_SPEC)))["line"]
        unit = latest_model(spark, f"{scratch}/out")
        assert [sorted(s.labels) for s in unit.stages[:-1]] == [sorted(x) for x in vocab.labels]
        for r in unit.transform(train).withColumn("whole", whole.column_expr()).collect():
            assert r.prediction == pytest.approx(r.whole, rel=1e-7, abs=1e-6)
        return {x for s in unit.stages[:-1] for x in s.labels}

    run([(*r[:9], None, r[10]) for r in rows[:5]])
    assert latest_model(spark, f"{scratch}/out") is None
    run(rows[:200])
    assert "Seasonal" in check(rows[:200])

    def die(*args):
        raise RuntimeError("lost the job")

    with monkeypatch.context() as m:
        m.setattr(refresh, "build_once", die)
        with pytest.raises(Exception, match="lost the job"):
            run(rows[200:])
    run(rows[::3])
    check(rows)
    later = rows[-1][10].replace(year=2025)
    gone = [(1000 + i, *r[1:9], None, later) for i, r in enumerate(rows) if r[5] == "Seasonal"]
    run(gone)
    assert "Seasonal" not in check(rows + gone)
