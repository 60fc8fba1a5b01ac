"""Raw-log audits, the escaped report and the character census."""

from collections import Counter

from fleetspark.functions.text import ESCAPES
from fleetspark.operators import audit


def lines(spark, texts):
    return spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)],
                                 "source_file string, line_no long, line string")


def test_escape_example(spark):
    df = lines(spark, ["a\x00\r\n"])
    assert audit.audit_report_rows(df).first().line_content == "a\\x00\\r\\n"
    assert len(ESCAPES) == 67 and ESCAPES["\t"] == "\\t" and ESCAPES["\xad"] == "\\xad"


def test_three_audits(spark):
    ok = "2024-04-24|" + "|".join(["x"] * 15) + "\r\n"
    df = lines(spark, [ok, ">\r\n", "2024-05-01|" + "|".join(["x"] * 15) + "\r\n", "\r\n", ok.replace("|x", "", 1)])
    assert [r.line_no for r in audit.audit_field_count(df).orderBy("line_no").collect()] == [2, 4, 5]
    assert [r.line_no for r in audit.audit_date_prefix(df).orderBy("line_no").collect()] == [2, 3, 4]
    assert [r.line_no for r in audit.audit_prompt_lines(df).collect()] == [2]
    both = audit.audit_all(df)
    assert both.count() == 7


def test_census_matches_brute_force(spark):
    # made-up text with control characters and non-ASCII letters for the test
    texts = ["ab\x00c\r\n", "ñé€😀\n", "", "zz"]
    expect = Counter("".join(texts))
    got = {r.character: r.occurrences for r in audit.character_census(lines(spark, texts)).collect()}
    assert got == dict(expect)


def test_distinct_errors_ranks(spark):
    msgs = spark.createDataFrame([("failed_files_a", 1, "b"), ("failed_files_a", 2, "a"),
                                  ("failed_files_b", 1, "b"), ("failed_files_b", 2, ""),
                                  ("warnings_a", 1, "c")], "log_name string, line_no long, line string")
    got = sorted((r.rank, r.line) for r in audit.distinct_errors(msgs).collect())
    assert got == [(1, ""), (2, "a"), (3, "b")]
