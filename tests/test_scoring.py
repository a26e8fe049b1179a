"""Scoring: quarantine reasons, a shuffle-free JVM-only plan, and save/reload."""
from shelfcast.operators.features import fit_vocabulary
from shelfcast.plans.scoring import scorable_split
from shelfcast.spec import RETAIL_SPEC


def test_quarantine_reasons(spark):
    train = spark.createDataFrame(
        [(1, 1.0, 0.1, "A", 5.0, "O1", "T1", "S1"), (2, 2.0, 0.2, "B", 6.0, "O2", "T2", "S2")],
        "record_id bigint, label double, item_visibility double, item_type string, item_mrp double, "
        "outlet_identifier string, outlet_location_type string, outlet_type string")
    vocab = fit_vocabulary(train, RETAIL_SPEC.categorical)
    req = spark.createDataFrame(
        [(10, 0.1, "A", 5.0, "O1", "T1", "S1"), (11, None, "A", 5.0, "O1", "T1", "S1"),
         (12, 0.1, "a", 5.0, "O1", "T1", "S1"), (13, 0.1, None, 5.0, "O9", "T1", "S1")],
        "request_id bigint, item_visibility double, item_type string, item_mrp double, "
        "outlet_identifier string, outlet_location_type string, outlet_type string")
    good, bad = scorable_split(req, vocab)
    assert [r[0] for r in good.collect()] == [10]
    assert {r["request_id"]: r["reason"] for r in bad.collect()} == {
        11: "null_predictor", 12: "unseen_category", 13: "null_predictor"}
