"""Jobs without a SQL statement, checked against brute-force versions in Python."""

import unicodedata
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from shelfcast.jobs import audits, encoding, models
from shelfcast.jobs.tables import LABELLED_ROWS_SQL
from tests.compare import duck
from tests.conftest import data_dir

BASE = data_dir("sf0.001")
ODD = data_dir("odd")


def spelling_brute_force(base):
    def normal(v):
        t = unicodedata.normalize("NFKC", v)
        t = "".join(ch for ch in t if unicodedata.category(ch) != "Cf")
        return " ".join(t.split()).casefold()

    counts = defaultdict(lambda: [0, 0])
    for i, table in enumerate(("sales_history", "scoring_requests")):
        for (v,) in duckdb.sql(f"SELECT item_type FROM '{base}/{table}.parquet' WHERE item_type IS NOT NULL").fetchall():
            counts[v][i] += 1
    spellings = Counter(normal(v) for v in counts)
    return {(normal(v), v, h, r) for v, (h, r) in counts.items() if spellings[normal(v)] >= 2}


@pytest.mark.parametrize("base", [BASE, ODD])
def test_spelling_variants(spark, base):
    got = {tuple(r) for r in audits.category_spelling_variants(spark, base).collect()}
    assert got == spelling_brute_force(base)


def test_featurized_requests_match_vectors_built_by_hand(spark):
    vocab = defaultdict(dict)
    for r in encoding.category_vocabulary(spark, BASE).collect():
        vocab[r["column_name"]][r["value"]] = r["category_index"]

    def block(column, value):
        k = len(vocab[column])
        out = [0.0] * (k - 1)
        if vocab[column][value] < k - 1:
            out[vocab[column][value]] = 1.0
        return out

    _, reqs = duck(BASE, "SELECT request_id, item_visibility, item_type, item_mrp, outlet_identifier, "
                         "outlet_location_type, outlet_type FROM scoring_requests")
    expected = {}
    for rid, vis, itype, mrp, outlet, loc, otype in reqs:
        values = {"item_type": itype, "outlet_identifier": outlet, "outlet_location_type": loc, "outlet_type": otype}
        if vis is None or mrp is None or any(v is None or v not in vocab[c] for c, v in values.items()):
            continue
        expected[rid] = ([vis] + block("item_type", itype) + [mrp] + block("outlet_identifier", outlet)
                         + block("outlet_location_type", loc) + block("outlet_type", otype))
    got = {r["request_id"]: list(r["features"]) for r in encoding.table_featurization(spark, BASE).collect()}
    assert got == expected


def r2_np(y, p):
    y, p = np.asarray(y), np.asarray(p)
    sst = ((y - y.mean()) ** 2).sum()
    return None if len(y) == 0 or sst == 0 else 1 - ((y - p) ** 2).sum() / sst


def test_least_squares_summaries_agree_with_its_predictions(spark):
    hold = models.least_squares_fit(spark, BASE).collect()
    assert models.holdout_r2(spark, BASE).first()["r2"] == pytest.approx(
        r2_np([r["label"] for r in hold], [r["prediction"] for r in hold]), abs=1e-9)
    every = {r["record_id"]: r for r in models.batch_prediction(spark, BASE).collect()}
    assert sum(1 for r in every.values() if not r["in_training"]) == len(hold)
    for r in hold:
        assert every[r["record_id"]]["prediction"] == pytest.approx(r["prediction"], rel=1e-12, abs=1e-9)
    _, outlets = duck(BASE, f"SELECT record_id, outlet_identifier FROM ({LABELLED_ROWS_SQL})")
    outlet_of = dict(outlets)
    groups = defaultdict(list)
    for r in hold:
        groups[outlet_of[r["record_id"]]].append(r["label"] - r["prediction"])
    got = {r["outlet_identifier"]: r for r in models.residual_summary_by_outlet(spark, BASE).collect()}
    assert set(got) == set(groups)
    for outlet, res in groups.items():
        assert got[outlet]["holdout_rows"] == len(res)
        assert got[outlet]["mean_residual"] == pytest.approx(np.mean(res), abs=1e-6)
        assert got[outlet]["rmse"] == pytest.approx(np.sqrt(np.mean(np.square(res))), rel=1e-9)


def test_lasso_selection_matches_lasso_fit(spark):
    sel = models.lasso_selected_features(spark, BASE).collect()
    layout = {r["slot"]: (r["source_column"], r["category"]) for r in encoding.feature_slot_layout(spark, BASE).collect()}
    assert sel and all(r["weight"] != 0.0 for r in sel)
    for r in sel:
        assert layout[r["slot"]] == (r["source_column"], r["category"])
