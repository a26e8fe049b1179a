"""Running totals of forecasts and sales against a computation over all rows.  The sales are made up."""

import datetime as dt
import random

import pytest

from shelfcast.operators.features import fit_vocabulary
from shelfcast.plans.scoring import fit_unit
from shelfcast.spec import RETAIL_SPEC
from shelfcast.streaming import monitor
from shelfcast.streaming.monitor import monitor_stream, monitored_totals

SCHEMA = ("record_id bigint, item_identifier string, outlet_identifier string, period_start date, item_visibility double, item_type string, "
          "item_mrp double, outlet_location_type string, outlet_type string, item_outlet_sales double, loaded_at timestamp")
START = dt.date(2024, 7, 1)


def sales():
    """Figures in load order, with repeats, corrections, nulls and unknown types."""
    pick, rows = random.Random(2), []
    for i in range(400):
        item, outlet, week = pick.randrange(12), pick.randrange(3), START + dt.timedelta(days=7 * pick.randrange(-1, 4))
        kind = pick.choice(["Dairy", "Meat", "Fish"] + ["Seasonal"] * (item == 3) + [None] * (item == 4))
        figure = None if pick.random() < 0.1 else float(pick.randrange(1000))
        rows.append((i, f"I{item}", f"O{outlet}", week, 0.1, kind, float(item), f"Tier {outlet}", ("Shop", "Market", "Shop")[outlet], figure,
                     dt.datetime(2024, 8, 1) + dt.timedelta(hours=i // 2)))
        if i % 9 == 0:
            rows.append(rows[pick.randrange(len(rows))])
    return rows


@pytest.fixture(scope="module")
def model(spark):
    known = [r for r in sales() if None not in r and r[5] != "Seasonal"]
    rows = spark.createDataFrame(known, SCHEMA).withColumnRenamed("item_outlet_sales", "label")
    vocab = fit_vocabulary(rows, RETAIL_SPEC.categorical)
    return fit_unit(rows, RETAIL_SPEC, vocab=vocab), vocab


def by_hand(spark, unit, rows):
    latest = {}
    for r in sorted(rows, key=lambda r: (r[10], r[0])):
        latest[r[1:4]] = r
    complete = [r for r in latest.values() if None not in r and r[3] >= START]
    seen = spark.createDataFrame([r for r in complete if r[5] != "Seasonal"], SCHEMA)
    guesses = {r.record_id: r.prediction for r in unit.transform(seen).collect()}
    out = {}
    for r in complete:
        total = out.setdefault((r[2], r[3]), [0, 0, None, None, None])
        total[0] += 1
        if r[0] not in guesses:
            total[1] += 1
        else:
            guess = guesses[r[0]]
            total[2:] = [(a or 0) + b for a, b in zip(total[2:], (r[9], guess, abs(r[9] - guess)))]
    return out


def test_totals_with_corrections_and_restarts(spark, scratch, model, monkeypatch):
    unit, vocab = model
    rows = sales()

    def land(part):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")

    def run():
        monitor_stream(spark, f"{scratch}/landing", spark.createDataFrame([], SCHEMA).schema, unit, vocab, START, f"{scratch}/out", f"{scratch}/ckpt")

    def check(part):
        got = {tuple(r)[:2]: list(r)[2:] for r in monitored_totals(spark, f"{scratch}/out").collect()}
        want = by_hand(spark, unit, part)
        assert set(got) == set(want)
        for k, values in want.items():
            assert got[k] == [v if v is None else pytest.approx(v, abs=1e-6) for v in values], k

    land([r for r in rows if r[3] < START])
    run()
    assert monitored_totals(spark, f"{scratch}/out").count() == 0
    for first, past in ((0, 150), (150, 260)):
        land(rows[first:past])
    run()
    check(rows[:260])
    land(rows[260:])
    write = monitor.write_batch

    def dying(df, path, batch_id):
        if path.endswith("changes"):
            write(df.limit(2), path, batch_id)
            raise RuntimeError("lost the job")
        write(df, path, batch_id)

    with monkeypatch.context() as m:
        m.setattr(monitor, "write_batch", dying)
        with pytest.raises(Exception, match="lost the job"):
            run()
    run()
    check(rows)
    land(rows[::3])
    run()
    check(rows)
