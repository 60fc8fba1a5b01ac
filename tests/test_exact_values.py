"""Values that must come through reading and writing unchanged."""

from pyspark.sql import functions as F

from fleetspark.functions.numeric import parse_decimal
from fleetspark.functions.text import decode_log_bytes
from fleetspark.operators.parse import event_ts
from fleetspark.operators.roster import hm_minutes
from fleetspark.sources.curated import csv_fields, row_counts, without_column
from fleetspark.sources.sinks import REPORT_CSV


def test_csv_fields_of_any_number(spark):
    lines = [",2.5,7", 'a,"b,""c""",', ",".join(map(str, range(71))), '""', ""]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = [r[0] for r in df.orderBy("i").select(csv_fields(F.col("line"))).collect()]
    assert got == [[None, "2.5", "7"], ["a", 'b,"c"', None], [str(i) for i in range(71)], [""], [None]]


def test_wide_file_is_counted_and_rewritten_whole(spark):
    head, row = [f"c{i}" for i in range(71)], [""] + [str(i) for i in range(1, 71)]
    files = spark.createDataFrame([("run/a.csv", ",".join(head) + "\n" + ",".join(row) + "\n")], "path string, content string")
    assert row_counts(files).where("path is not null").first().column_count == 71
    text = without_column(files, "c3").first().content
    assert text == ",".join(head[:3] + head[4:]) + "\n" + ",".join(row[:3] + row[4:]) + "\n"


def test_trailing_line_breaks_are_no_values(spark):
    df = spark.createDataFrame([("22\r", "14:12:02.966\r", "22:30\n"), ("22", "14:12:02.966", "22:30")],
                               "speed string, time string, out string")
    got = df.select(parse_decimal(F.col("speed")), event_ts(F.lit("2024-04-24"), F.col("time")).isNotNull(),
                    hm_minutes(F.col("out"))).collect()
    assert [tuple(r) for r in got] == [(None, False, None), (22.0, True, 1350)]


def test_cut_off_utf16_is_read_to_its_last_whole_character(spark):
    whole = b"\xff\xfe" + "añ😀".encode("utf-16-le")
    df = spark.createDataFrame([(n, bytearray(whole[:n])) for n in (2, 3, 6, 8, 9, 10)], "n int, content binary")
    got = [r[0] for r in df.orderBy("n").select(decode_log_bytes(F.col("content"))).collect()]
    assert got == ["", "", "añ", "añ", "añ", "añ😀"]


def test_report_files_read_back_exactly(spark, scratch):
    values = ["  spaces  ", 'a "quoted\\" back\\slash', "x,y"]
    spark.createDataFrame([(v,) for v in values], "line string").coalesce(1).write.options(**REPORT_CSV).csv(f"{scratch}/r")
    assert sorted(r.line for r in spark.read.options(**REPORT_CSV).csv(f"{scratch}/r").collect()) == sorted(values)


def test_half_characters_inside_utf16_files_are_left_out(spark):
    def half(code):
        return code.to_bytes(2, "little")

    text = "aØ|\U0001f68c\U0001f68d ا\n" * 50_000
    whole = text.encode("utf-16-le")
    damaged = half(0xDC00) + whole + half(0xD83D) + "b".encode("utf-16-le") + half(0xDE8C) * 2 + whole + half(0xD83D)
    rows = spark.createDataFrame([(b"\xff\xfe" + whole, text), (b"\xff\xfe" + damaged + b"x", text + "b" + text),
                                  (b"\xff\xfe", "")], "content binary, expected string")
    assert rows.where(decode_log_bytes(F.col("content")) == F.col("expected")).count() == 3
