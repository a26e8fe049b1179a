"""Delivered CSV lines: cleaning, quoting, quarantine reasons and type inference."""

from shelfcast.sources.deliveries import infer_file_types, parse_deliveries, type_drift
from shelfcast.sources.tables import read_csv

TRAIN_HEADER = ("Item_Identifier,Item_Visibility,Item_Type,Item_MRP,Outlet_Identifier,"
                "Outlet_Location_Type,Outlet_Type,Item_Outlet_Sales")
SCORE_HEADER = ("Item_Identifier,Item_Visibility,Item_Type,Item_MRP,Outlet_Identifier,"
                "Outlet_Location_Type,Outlet_Type")

# Made-up delivery: a byte-order mark, carriage returns, a quoted comma, a
# doubled quote, spaces around a number, a blank line, a repeated header and
# one line for each quarantine reason.
TRAIN_LINES = [
    "﻿" + TRAIN_HEADER + "\r",
    'AA01,0.1,"Health, Beauty",100,OUT1,Tier 1,Supermarket,250.5\r',
    "AA02, 0.2 ,Dairy,99.5,OUT2,Tier 2,Corner Shop,\r",
    "",
    TRAIN_HEADER,
    'AA03,0.3,"Say ""cheese""",5,OUT1,Tier 1,Supermarket,12',
    'AA04,0.1,"Dairy,100,OUT1,Tier 1,Supermarket,1',
    "AA05,0.1,Dairy,100,OUT1,Tier 1",
    "AA06,n/a,Dairy,100,OUT1,Tier 1,Supermarket,3",
    "AA07,0.1, Dairy,1e2,OUT1,Tier 1,Supermarket,-4",
]
SCORE_LINES = [SCORE_HEADER, "BB01,0.5,Meat,7,OUT3,Tier 3,Hypermarket", "BB02,0.5,Meat,7,OUT3,Tier 3,Hypermarket,9"]


def deliveries(spark):
    rows = [("in/train/a.csv", i + 1, s) for i, s in enumerate(TRAIN_LINES)]
    rows += [("in/score/b.csv", i + 1, s) for i, s in enumerate(SCORE_LINES)]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


def test_good_lines_are_typed(spark):
    good, _ = parse_deliveries(deliveries(spark))
    got = {(r["file_name"], r["line_number"]): r for r in good.collect()}
    assert sorted(k[1] for k in got if k[0] == "in/train/a.csv") == [2, 3, 6, 10]
    r = got[("in/train/a.csv", 2)]
    assert (r["kind"], r["item_type"], r["item_mrp"], r["item_outlet_sales"]) == ("train", "Health, Beauty", 100.0, 250.5)
    r = got[("in/train/a.csv", 3)]
    assert r["item_visibility"] == 0.2 and r["item_outlet_sales"] is None and r["outlet_type"] == "Corner Shop"
    assert got[("in/train/a.csv", 6)]["item_type"] == 'Say "cheese"'
    r = got[("in/train/a.csv", 10)]
    assert r["item_type"] == " Dairy" and r["item_mrp"] == 100.0 and r["item_outlet_sales"] == -4.0
    s = got[("in/score/b.csv", 2)]
    assert s["kind"] == "score" and s["item_outlet_sales"] is None


def test_quarantine_reasons(spark):
    _, bad = parse_deliveries(deliveries(spark))
    got = {(r["file_name"], r["line_number"]): r["reason"] for r in bad.collect()}
    assert got == {
        ("in/train/a.csv", 7): "open_quote",
        ("in/train/a.csv", 8): "field_count",
        ("in/train/a.csv", 9): "bad_number",
        ("in/score/b.csv", 3): "field_count",
    }


def test_inferred_types_and_drift(spark):
    types = {(r["file_name"], r["column_name"]): (r["inferred_type"], r["non_null_count"])
             for r in infer_file_types(deliveries(spark)).collect()}
    assert types[("in/train/a.csv", "Item_MRP")] == ("double", 4)
    assert types[("in/score/b.csv", "Item_MRP")] == ("int", 1)
    assert types[("in/train/a.csv", "Item_Outlet_Sales")] == ("double", 3)
    assert types[("in/train/a.csv", "Item_Type")] == ("string", 4)
    drift = {r["column_name"]: (r["files"], r["inferred_types"], r["drifted"])
             for r in type_drift(infer_file_types(deliveries(spark))).collect()}
    assert drift["Item_MRP"] == (2, ["double", "int"], True)
    assert drift["Item_Outlet_Sales"] == (1, ["double"], False)


def test_read_csv_infers_types_keeps_quoted_commas_and_nulls(spark, scratch):
    from shelfcast.sources.tables import read_csv

    # Made-up sample file in the delivered layout.
    path = f"{scratch}/sample.csv"
    with open(path, "w") as fh:
        fh.write("Item_Visibility,Item_Type,Item_MRP,Outlet_Identifier,Outlet_Location_Type,Outlet_Type,"
                 "Item_Outlet_Sales\n")
        fh.write("0.02,Dairy,100,OUT1,Tier 1,Market,1500.5\n")
        fh.write('0.0,"Fruit, Fresh",50,OUT2,Tier 2,Grocery,200.0\n')
        fh.write("0.1,,75,OUT1,Tier 1,Market,900.25\n")
    df = read_csv(spark, path)
    types = dict(df.dtypes)
    assert types["Item_MRP"] == "int" and types["Item_Visibility"] == "double"
    rows = df.orderBy("Item_MRP").collect()
    assert [r["Item_Type"] for r in rows] == ["Fruit, Fresh", None, "Dairy"]


def test_quoting_that_real_files_hold(spark):
    """The lines are made up: long and odd quoting, a quoted header."""
    header = '"Item_Identifier",Item_Visibility,Item_Type,Item_MRP,Outlet_Identifier,Outlet_Location_Type,"Outlet_Type"'
    long = "x" * 100_000
    types = ['"Say ""cheese"", please"', f'"{long}"', '"a\rb c"', '"Dairy" fresh']
    rows = [("f.csv", 1, header)] + [("f.csv", i + 2, f"A1,0.1,{t},5,O1,T,S") for i, t in enumerate(types)]
    good, bad = parse_deliveries(spark.createDataFrame(rows, "file_name string, line_number bigint, line string"))
    assert {r.line_number: r.item_type for r in good.collect()} == {2: 'Say "cheese", please', 3: long, 4: "a\rb c"}
    assert [r.line_number for r in bad.collect()] == [5]


def test_csv_files_keep_doubled_quotes(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as out:
        out.write('a,b\n"Say ""cheese"", please",1\n')
    assert [tuple(r) for r in read_csv(spark, f"{scratch}/a.csv").collect()] == [('Say "cheese", please', 1)]
