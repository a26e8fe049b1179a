"""CSV files with a header, and delivered lines with empty first fields.  All rows are made up."""

import datetime as dt
import os

import pytest

from shelfcast.jobs.deliveries import forecast_from_files
from shelfcast.sources.deliveries import parse_deliveries
from shelfcast.sources.tables import read_csv_columns

HEADER = "Item_Identifier,Item_Visibility,Item_Type,Item_MRP,Outlet_Identifier,Outlet_Location_Type,Outlet_Type"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as out:
        out.write(text)


def test_text_reads_as_written(spark, scratch):
    text = 'n,other,code,at,day\n1,x,010,2024-01-02 03:04:05.123456,2024-02-29\n 2 ,x," a, ""b""\nc ",,\nn/a,x,"",x,\n,,1e3,,\n'
    write(scratch, "a.csv", text)
    rows = read_csv_columns(spark, scratch, {"code": "string", "n": "bigint", "at": "timestamp", "day": "date"}).collect()
    assert [tuple(r) for r in rows] == [
        ("010", 1, dt.datetime(2024, 1, 2, 3, 4, 5, 123456), dt.date(2024, 2, 29)), (' a, "b"\nc ', 2, None, None), (None, None, None, None), ("1e3", None, None, None)]
    with pytest.raises(Exception, match="missing"):
        read_csv_columns(spark, scratch, {"missing": "string"}).collect()
    write(scratch, "b.csv", "other,n,code,at,day\nx,1,a,,\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_columns(spark, scratch, {"code": "string", "n": "bigint"}).collect()


def test_forecast_from_two_paths(spark, scratch):
    sales = ["outlet_type,record_id,item_outlet_sales,item_identifier,period_start,loaded_at,item_visibility,item_type,item_mrp,outlet_identifier,outlet_location_type"]
    for i in range(60):
        outlet = ("010", "10")[i % 2]
        sales.append(f'Shop,{i},{100 + 300 * (i % 2)},I{i},2024-01-01,2024-01-09 00:00:00,0.1,"Health, ""Beauty""\n{i % 3}",{i},{outlet},Tier {i % 2}')
    sales.append(sales[1].replace("Shop,0,100", "Shop,99,").replace("2024-01-09", "2024-02-01"))
    asked = ["request_id,outlet_type,item_visibility,item_type,item_mrp,outlet_identifier,outlet_location_type"]
    asked += ['7,Shop,0.1,"Health, ""Beauty""\n1",3,010,Tier 0', '8,Shop,0.1,"Health, ""Beauty""\n1",3,10,Tier 1', "9,Shop,0.1,Health,3,10,Tier 1", "10,Shop,,,3,10,Tier 1"]
    sales, asked = (lines + [lines[-1].replace("Shop", "Stand")] for lines in (sales, asked))
    sales[-1] = '"Stand",200,250,J,2024-01-01,2024-01-09 00:00:00,0.1,"Health, ""Beauty""\n1",5,10,Tier 1'
    write(f"{scratch}/sales", "a.csv", "\n".join(sales))
    write(f"{scratch}/asked", "a.csv", "\n".join(asked[:-1]))
    rows = {r.request_id: r for r in forecast_from_files(spark, f"{scratch}/sales", f"{scratch}/asked", f"{scratch}/out").collect()}
    assert set(rows) == {7, 8} and rows[7].outlet_identifier == "010" and rows[8].item_type == 'Health, "Beauty"\n1'
    assert rows[7].prediction < 250 < rows[8].prediction
    assert {r.request_id: r.reason for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()} == {9: "unseen_category", 10: "null_predictor"}
    with pytest.raises(FileExistsError):
        forecast_from_files(spark, f"{scratch}/sales", f"{scratch}/asked", f"{scratch}/out")


def test_delivered_lines_with_empty_first_field(spark):
    lines = {"a": [HEADER + ",Item_Outlet_Sales", ",0.1,Dairy,10,O1,T1,S1,5", '"",0.1,"a ""b""",10,O1,T1,S1,', ",,,,,,,", ',0.1,"x" y,10,O1,T1,S1,5'],
             "b": ["Item_Outlet_Sales," + HEADER, ",I1,0.1,Dairy,10,O1,T1,S1"]}
    rows = [(name, i, line) for name, held in lines.items() for i, line in enumerate(held, 1)]
    good, bad = parse_deliveries(spark.createDataFrame(rows, "file_name string, line_number bigint, line string"))
    got = {(r.file_name, r.line_number): (r.kind, r.item_identifier, r.item_type, r.item_outlet_sales) for r in good.collect()}
    assert got == {("a", 2): ("train", None, "Dairy", 5), ("a", 3): ("train", None, 'a "b"', None), ("a", 4): ("train", None, None, None),
                   ("b", 2): ("score", "I1", "Dairy", None)}
    assert [(r.line_number, r.reason) for r in bad.collect()] == [(5, "open_quote")]
