"""Archive catalog, fleet lists, zip extraction and member deduplication."""

import datetime as dt
import io
import os
import zipfile

from fleetspark.sources import archives as arch
from fleetspark.sources.logs import LOG_FILE_SCHEMA
from fleetspark.sources.sinks import run_write, write_named_files


def zipped(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def archives(spark, rows):
    return spark.createDataFrame([(p, p.split("/")[-1], dt.datetime(2024, 4, 25), bytearray(c)) for p, c in rows],
                                 LOG_FILE_SCHEMA)


def test_catalog_rules(spark):
    df = archives(spark, [("server/x/VLogDevice0888092240424.txt.zip", b"x" * 1025),
                          ("server/x/VLogDevice0001000241399.txt.zip", b""), ("server/x/upload_0.tmp", b"a")])
    got = {r.file_name: (r.bus_id, r.log_date, r.size_kib) for r in arch.archive_catalog(df).collect()}
    assert got["VLogDevice0888092240424.txt.zip"] == (888092, dt.date(2024, 4, 24), 2)
    assert got["VLogDevice0001000241399.txt.zip"] == (None, None, 0)
    assert got["upload_0.tmp"] == (None, None, 1)


def test_fleet_scan_and_semi_join(spark):
    lists = spark.createDataFrame([("fleet_A.csv", 1, " 0323 ", None), ("fleet_B.csv", 1, "323", "m"),
                                   ("fleet_B.csv", 2, "n/a", None), ("fleet_B.csv", 3, None, None)],
                                  "list_file string, row_no long, bus_number string, bus_model string")
    buses = {r.bus_id: r.depot_count for r in arch.fleet_scan(lists).collect()}
    assert buses == {323: 2}
    df = archives(spark, [("s/VLogDevice0000323240424.txt.zip", b""), ("s/VLogDevice0003230240424.txt.zip", b"")])
    kept = arch.fleet_semi_join(arch.archive_catalog(df), arch.fleet_scan(lists)).collect()
    assert [r.bus_id for r in kept] == [323]


def test_extraction_and_dedup(spark):
    # made-up members: same name with first lines A, A, B; a corrupt and an empty archive
    a1 = zipped([("m.txt", b"A\r\nrest1")])
    a2 = zipped([("m.txt", b"A\r\nrest2")])
    b = zipped([("m.txt", b"B\r\nrest")])
    df = archives(spark, [("s/1.zip", a1), ("s/2.zip", a2), ("s/3.zip", b), ("s/4.zip", a1[:20]),
                          ("s/5.zip", zipped([])), ("s/6.tmp", a1)])
    opened = arch.open_archives(df).cache()
    members = arch.zip_members(opened)
    assert members.count() == 3
    kept = {r.archive_path: r.output_name for r in arch.member_dedup(members).collect()}
    assert set(kept) == {"s/1.zip", "s/3.zip"} and kept["s/1.zip"] == "m.txt"
    assert kept["s/3.zip"] != "m.txt" and kept["s/3.zip"].endswith(".txt")
    rejects = sorted(r.source for r in arch.archive_rejects(opened).collect())
    assert rejects == ["s/4.zip", "s/5.zip"]


def test_damaged_stream_spares_other_archives(spark):
    good = zipped([("m.txt", b"fine")])
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("d.txt", bytes(range(256)) * 40)
    damaged = bytearray(buf.getvalue())
    damaged[40:60] = b"\xff" * 20  # deliberately corrupted compressed bytes
    opened = arch.open_archives(archives(spark, [("s/1.zip", damaged), ("s/2.zip", good)]))
    assert [r.archive_path for r in arch.zip_members(opened).collect()] == ["s/2.zip"]
    assert [r.source for r in arch.archive_rejects(opened).collect()] == ["s/1.zip"]


def test_same_name_twice_in_one_archive(spark):
    twice = spark.createDataFrame([("s/1.zip", "m.txt", bytearray(b"A")), ("s/1.zip", "m.txt", bytearray(b"B"))],
                                  "archive_path string, member_name string, content binary")
    names = [r.output_name for r in arch.member_dedup(twice).collect()]
    assert len(set(names)) == 2 and "m.txt" in names


def test_member_names_stay_below_the_folder(spark, scratch):
    names = ["../../x", "/etc/y", "a/./b", "%../../x", "plain.txt"]
    df = spark.createDataFrame([(n, n) for n in names], "name string, content string")
    folder = os.path.join(scratch, "deep", "er")
    run_write(write_named_files(df, folder, "name", "content"))
    found = [os.path.join(base, f) for base, _, files in os.walk(scratch) for f in files]
    assert len(found) == len(names) and all(f.startswith(folder + "/") for f in found)
