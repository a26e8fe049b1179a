"""Streaming ingest of real CSV files landing in a folder, with a restart."""

import os

from shelfcast.sources.deliveries import parse_deliveries
from shelfcast.streaming.deliveries import delivery_stream, ingested_rows, quarantined_lines

HEADER = ("Item_Identifier,Item_Visibility,Item_Type,Item_MRP,Outlet_Identifier,"
          "Outlet_Location_Type,Outlet_Type,Item_Outlet_Sales")

# Made-up deliveries: one clean file, one with a byte-order mark, carriage
# returns, a quoted comma and a malformed line.
FILES = {
    "incoming/train/2024-01-01/a.csv": [HEADER, "A1,0.1,Dairy,10,OUT1,Tier 1,Supermarket,5.5",
                                        "A2,0.2,Meat,20,OUT2,Tier 2,Corner Shop,7"],
    "incoming/train/2024-01-08/b.csv": ["﻿" + HEADER + "\r", 'B1,0.3,"Health, Beauty",30,OUT1,Tier 1,Supermarket,9\r',
                                        "B2,n/a,Meat,20,OUT2,Tier 2,Corner Shop,7\r", ""],
}


def land(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def test_text_file_stream_equals_batch_parse(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    names = sorted(FILES)
    land(landing, names[0], FILES[names[0]])
    delivery_stream(spark, landing, out, ckpt, text_files=True)
    land(landing, names[1], FILES[names[1]])
    delivery_stream(spark, landing, out, ckpt, text_files=True)
    delivery_stream(spark, landing, out, ckpt, text_files=True)

    rows = [(n, i + 1, s) for n in names for i, s in enumerate(FILES[n])]
    lines = spark.createDataFrame(rows, "file_name string, line_number bigint, line string")
    good, bad = parse_deliveries(lines)
    got = ingested_rows(spark, out)
    assert sorted(got.collect()) == sorted(good.collect())
    assert sorted(quarantined_lines(spark, out).collect()) == sorted(bad.collect())
    assert got.count() == 3
