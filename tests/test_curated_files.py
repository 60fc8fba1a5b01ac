"""Curated CSV exports: header alignment, counts and comparison."""

import datetime as dt

from fleetspark.sources import curated as cur

H34 = ("Lat,Long,Heading,DateTime,Operator,Route,Depot,Division,UTSDepot,Bus_ID,Speed,Acceleration,G_Force,"
       "G_Force_g,Haversine,Vincenty,GPS Speed,GPS_Acceleration,GPS_G_Force,GPS_G_Force_g,Harsh Acceleration,"
       "Harsh Acceleration Unique,Harsh Braking,Harsh Braking Unique,division_north_shore,division_harbor,"
       "division_midtown,division_east_valley,division_west_valley,division_island,datetime_hour,"
       "Hour of the Day,map_grouping,map_grouping_unique")
ROW34 = ("41.3,-72.9,310.0,2024-04-17 18:24:48,100000,C1,CENTRAL TERMINAL,Midtown,CT,1000,3.5,0.0,0.0,0.0,"
         "3.4,3.4,3.4,0.0,0.0,0.0,False,False,True,True,False,False,True,False,False,False,2024-04-17 18:00:00,"
         "18,Harsh Braking,None")
H11 = "Lat,Long,Heading,Speed,DateTime,Operator,Acceleration,Depot,Division,UTSDepot,Bus_ID"
ROW11 = '41.3,-72.9,0.0,12.5,2024-04-18 06:00:01,100002,1.5,"DOCK, SIDE",Harbor,DK,1001'


def files(spark):
    rows = [("curated/run_a/2024-04-17_CT/a-1-vlogdata.csv", H34 + "\n" + ROW34 + "\n\n"),
            ("curated/run_a/2024-04-18_DK/b-2-vlogdata.csv", H11 + ",DateTime Backup\r\n" + ROW11 + ",x\r\n"),
            ("curated/run_b/2024-04-17_CT/a-1-vlogdata.csv", H34 + "\n" + ROW34 + "\n" + ROW34 + "\n")]
    return spark.createDataFrame([(p, dt.datetime(2024, 4, 20), c) for p, c in rows],
                                 "path string, modified_at timestamp_ntz, content string")


def test_scan_aligns_by_header(spark):
    rows = {r.source_path: r for r in cur.curated_scan(files(spark), "curated/run_a/").collect()}
    a = rows["curated/run_a/2024-04-17_CT/a-1-vlogdata.csv"]
    assert a.operator == 100000 and a.harsh_braking is True and a.map_grouping_unique == "None"
    assert a.datetime == dt.datetime(2024, 4, 17, 18, 24, 48) and a.hour_of_the_day == 18
    b = rows["curated/run_a/2024-04-18_DK/b-2-vlogdata.csv"]
    assert b.speed == 12.5 and b.depot == "DOCK, SIDE" and b.route is None and b.bus_id == 1001


def test_counts_compare_and_drop(spark):
    counts = {r.path: (r.row_count, r.column_count) for r in cur.row_counts(files(spark)).collect()}
    assert counts[None] == (4, None) and counts["curated/run_a/2024-04-18_DK/b-2-vlogdata.csv"] == (1, 12)
    cmp = {r.name: r.status for r in cur.compare_datasets(files(spark), extra_cols=0).collect()}
    assert cmp == {"2024-04-17_CT/a-1-vlogdata.csv": "rows_differ", "2024-04-18_DK/b-2-vlogdata.csv": "only_in_a"}
    dropped = {r.path: r for r in cur.without_column(files(spark)).collect()}
    b = dropped["curated/run_a/2024-04-18_DK/b-2-vlogdata.csv"]
    assert b.header == H11 and b.content == H11 + "\n" + ROW11 + "\n"
    combined = cur.combine_curated(files(spark)).collect()
    assert len(combined) == 2 and sorted(str(r.datetime_backup) for r in combined) == ["None", "x"]
