"""Strict integer parsing and line classification."""

import pytest
from pyspark.sql import functions as F

from trisketch.functions.parsing import strict_long
from trisketch.sources.edge_text import parse_edge_lines, read_edge_text
from trisketch.sources.item_lines import parse_item_lines

# made-up field texts for the test, including deliberately malformed ones
CASES = [
    ("12", 12),
    (" \t+0007\r\n", 7),
    ("-9223372036854775808", -(2**63)),
    ("9223372036854775807", 2**63 - 1),
    ("9223372036854775808", None),
    ("0000000000000000000000000042", 42),
    ("3.0", None),
    ("1e3", None),
    ("0x10", None),
    ("1 2", None),
    ("+", None),
    ("", None),
    ("\x0b12", None),
    ("9" * 300, None),
]


def test_strict_long(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "s STRING")
    got = [r["v"] for r in df.select(strict_long(F.col("s")).alias("v")).collect()]
    assert got == [want for _, want in CASES]


def test_edge_line_reasons(spark):
    # made-up edge-list lines for the test, most of them deliberately bad
    rows = [("f", 1, "1,2"), ("f", 2, " 3 , 4 ,junk"), ("f", 3, "   "), ("f", 4, "# comment"), ("f", 5, "src,dst"), ("f", 6, "5;6"), ("f", 7, "3.0,7"), ("f", 8, "1,")]
    df = parse_edge_lines(spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING"))
    got = {r["line_no"]: (r["src"], r["dst"], r["reason"]) for r in df.collect()}
    assert got == {
        1: (1, 2, None),
        2: (3, 4, None),
        3: (None, None, "blank"),
        4: (None, None, "fields"),
        5: (None, None, "number"),
        6: (None, None, "fields"),
        7: (None, None, "number"),
        8: (None, None, "number"),
    }


def test_item_line_reasons(spark):
    # made-up received lines for the test, most of them deliberately bad
    rows = [(0, "42"), (0, None), (1, " \r"), (1, "12.0"), (2, "-0"), (2, "99999999999999999999")]
    df = parse_item_lines(spark.createDataFrame(rows, "batch_id BIGINT, line STRING"))
    got = [(r["item"], r["reason"]) for r in df.orderBy("batch_id", "line").collect()]
    assert sorted(got, key=str) == sorted([(42, None), (None, "null"), (None, "blank"), (None, "not_integer"), (0, None), (None, "not_integer")], key=str)


def test_text_loader_fails_or_drops(spark, tmp_path):
    # a made-up edge list with a bad field, a line with one field and a blank line
    path = tmp_path / "malformed.txt"
    path.write_text("1,2\nx,3\n4\n\n")
    dropped = read_edge_text(spark, str(path), on_bad="drop").collect()
    assert [(r["src"], r["dst"]) for r in dropped] == [(1, 2)]
    with pytest.raises(Exception):
        read_edge_text(spark, str(path), on_bad="fail").collect()
    with pytest.raises(ValueError):
        read_edge_text(spark, str(path), on_bad="skip")
