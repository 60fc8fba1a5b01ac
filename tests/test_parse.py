"""Decoding, line numbering, field parsing and file-name rules."""

import datetime as dt

from pyspark.sql import functions as F

from fleetspark.functions.numeric import parse_decimal
from fleetspark.operators import parse
from fleetspark.plans.curation import CurationRun
from fleetspark.sources.logs import LOG_FILE_SCHEMA, line_count, log_lines


def files(spark, *contents):
    rows = [(f"landing/2024-04-24/VLogDevice000{i}417240424.txt", f"VLogDevice000{i}417240424.txt",
             dt.datetime(2024, 4, 25), bytearray(c)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, LOG_FILE_SCHEMA)


REC = b"2024-04-24|14:12:02.966|Info|App|Framework|40.7000|-73.9000|0|22|0|0|0|0|0|0|ok"


def test_lines_keep_terminators_and_number_from_one(spark):
    df = log_lines(files(spark, b"a\r\nb\rc\n\xffz"))
    got = [(r.line_no, r.line) for r in df.orderBy("line_no").collect()]
    assert got == [(1, "a\r\n"), (2, "b\rc\n"), (3, "�z")]


def test_utf16_with_bom(spark):
    text = "x|y\r\nz\r\n".encode("utf-16-le")
    df = log_lines(files(spark, b"\xff\xfe" + text))
    assert [r.line for r in df.orderBy("line_no").collect()] == ["x|y\r\n", "z\r\n"]


def test_parse_fields_rejects_and_padding(spark):
    # made-up records for the test: one fused line (31 fields), one truncated, one prompt line
    fused = REC + b"|" + REC[:REC.rindex(b"|ok")]
    content = b"\r\n".join([REC, b">", fused, b"2024-04-24|14:12:03.100|Info", b"", REC.replace(b"|22|", b"|NaN|")]) + b"\r\n"
    lines = parse.drop_prompt_lines(log_lines(files(spark, content)))
    recs = {r.line_no: r for r in parse.log_parse(lines).collect()}
    assert sorted(recs) == [1, 4, 6]
    assert recs[1].speed == 22.0 and recs[1].status == "ok" and recs[1].lat == 40.7
    assert recs[4].event == "Info" and recs[4].module is None and recs[4].speed is None
    assert recs[6].speed is None
    rejects = parse.parse_rejects(lines).collect()
    assert [(r.line_no, r.stage) for r in rejects] == [(3, "parse")]


def test_event_time_validity(spark):
    df = spark.createDataFrame([("2024-04-24", "14:12:02.966"), ("2024-04-2", "14:12:02"),
                                ("2024-13-01", "00:00:00"), ("2024-05-01", "1:00:00"), (None, "00:00:00")],
                               "date string, time string")
    got = [r.ts for r in df.select(parse.event_ts(F.col("date"), F.col("time")).alias("ts")).collect()]
    assert got == [dt.datetime(2024, 4, 24, 14, 12, 2, 966000), None, None, None, None]


def test_bus_rules(spark):
    names = ["VLogDevice0009742240107.txt.zip", "VLogDevice0888092240107.txt.zip",
             "VLogDevice0882006240107_165108.txt.zip", "upload_0.tmp"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = [(r.s, r.r) for r in df.select(parse.bus_slice(F.col("file_name")).alias("s"),
                                         parse.bus_regex(F.col("file_name")).alias("r")).collect()]
    assert got == [(9742, 9742), (8092, 888092), (2006, 882006), (None, None)]


def test_lines_with_fields_give_the_same_records(spark):
    # made-up line ends for the test: CR before LF once and twice, blank lines, and a last line that ends in CR only
    content = b"\r\n".join([REC, b"", REC + b"\r", b">x", b"\r"]) + b"\n\n" + REC + b"\n" + REC + b"\r"
    raw = files(spark, content, b"", b"\r", b"\xff\xfe" + (REC + b"\r\n").decode().encode("utf-16-le"))
    plain, split = (parse.log_parse(parse.drop_prompt_lines(log_lines(raw, fields))).orderBy("source_file", "line_no").collect()
                    for fields in (False, True))
    assert plain == split and len(plain) >= 6


def test_decimal_numbers(spark):
    texts = ["1", "-1.5", "+.5e3", "2.", "1e-2", ".", "", "e5", "1e", "1.2.3", "--1", "1d", "1f", " 1", "0x1p3", "NaN", "Infinity",
             "1e999", "1\n", "\u0661", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(parse_decimal(F.col("t")).alias("n")).collect()]
    assert got == [1.0, -1.5, 500.0, 2.0, 0.01] + [None] * 16


def test_lines_are_counted_as_they_are_split(spark):
    raw = files(spark, b"a\r\nb\rc\n\xffz", b"", b"\n\n", b"x", b"\xff\xfe" + "x\ny\n".encode("utf-16-le"))
    counted = raw.select(F.col("path").alias("source_file"), line_count(F.col("content")).alias("n")).where("n > 0").collect()
    assert {r.source_file: r.n for r in counted} == {
        r.source_file: r["count"] for r in log_lines(raw).groupBy("source_file").count().collect()}


def test_the_ledger_splits_each_line_once(spark):
    # made-up records for the test: one fused line, a date that does not exist, and a line without a time
    content = b"\n".join([REC, REC + b"|" + REC, REC.replace(b"04-24", b"13-24"), b"2024-04-24", b">2024", b""])
    ledger = CurationRun(files(spark, content), None, cluster=False).rejects
    assert [tuple(r) for r in ledger.select("line_no", "stage", "reason").orderBy("line_no").collect()] == [
        (2, "parse", "expected 16 fields, saw 32"),
        (3, "time", "no valid timestamp in date '2024-13-24' and time '14:12:02.966'"),
        (4, "time", "no valid timestamp in date '2024-04-24' and time ''")]
    assert ledger._jdf.queryExecution().optimizedPlan().toString().count("posexplode") == 1
