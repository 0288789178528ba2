"""Delivered CSV files read from a folder, the region collation option and the silver reset."""

from __future__ import annotations

import datetime as dt

from shelfwise.operators.readings import usable_readings
from shelfwise.plans import warehouse
from shelfwise.schemas import CSV_HEADER
from shelfwise.sources import tables

F_DATE = dt.date(2024, 3, 1)

# File contents made up for the test: one file with a byte-order mark and CRLF
# line ends, one plain file with quoted fields, blank lines and bad records.
FILE_A = [
    "\ufeff" + CSV_HEADER,
    '2024-03-01,S001,P0001,"Toys, ""Games""",North,5,1,0,1.5,10.00,0.00,Sunny,1,9.50,Spring',
    "2024-03-02,S001,P0002,Food,North,,,,,,,,,,Spring",
]
FILE_B = [
    CSV_HEADER,
    "2024-03-02,S002,P0001,Toys,South,5,1,0,1.5,10.00,0.00,Sunny,0,9.50,Spring",
    "",
    "2024-03-02,S002,P0001,Toys,South,5,1,0,1.5,10.00,0.00,Sunny,0,9.50",
    "2024-03-02,S002,P0001,Toys,South,5,1,0,1.5,10.00,0.00,Sunny,0,9.50,Spring,x",
    "2024-02-30,S002,P0001,Toys,South,5,1,0,1.5,10.00,0.00,Sunny,0,9.50,Spring",
    "2024-03-03,S002,P0001,Toys,South,n/a,1,0,1.5,10.00,0.00,Sunny,0,9.50,Spring",
    "2024-03-03,S002,P0001,Toys,South,5,1,0,1.5,10.00,1000.00,Sunny,0,9.50,Spring",
]


def test_region_collation_merges_case_and_trailing_space_variants(spark):
    rows = [
        (None, "S1", "P1", "North"),
        (None, "S1", "P1", "north "),
        (None, "S1", "P1", "South"),
    ]
    feed = spark.createDataFrame(
        [(F_DATE,) + r[1:] for r in rows], "date date, store_id string, product_id string, region string"
    )
    exact = usable_readings(feed).groupBy("region").count().count()
    folded = usable_readings(feed, region_collation="UTF8_LCASE_RTRIM").groupBy("region").count().count()
    assert (exact, folded) == (3, 2)


def test_silver_reset_empties_all_tables(spark, data_root, tmp_path):
    silver = str(tmp_path / "silver")
    warehouse.silver_load(spark, tables.stock_feed(spark, f"{data_root}/sf0.001"), silver)
    counts = dict((r.table_name, r.n_rows) for r in warehouse.silver_reset(spark, silver).collect())
    assert counts == {name: 0 for name in warehouse.SILVER_TABLE_ORDER}
    assert warehouse.read_silver(spark, silver, "inventory").count() == 0


