"""Texts of numbers at the ends of their range, and quoted text that is no number."""

import pytest
from pyspark.sql import functions as F

from eventide.functions.numbers import plain_double_text
from eventide.sources.logs import decode
from eventide.sources.prices import parse_lines


@pytest.mark.parametrize("value, text", [
    (1e21, "1" + "0" * 21 + ".0"), (-1e-20, "-0." + "0" * 19 + "1"), (12345678.9, "12345678.9"), (1e7, "10000000.0"),
    (0.00012, "0.00012"), (3800.079, "3800.079"), (1.5e300, "15" + "0" * 299 + ".0"), (123456789.0, "123456789.0"), (None, None)])
def test_plain_text_reads_back_to_the_same_double(spark, value, text):
    got = spark.createDataFrame([(value,)], "x double").select(plain_double_text(F.col("x")).alias("t")).first().t
    assert got == text and (value is None or float(got) == value)


def test_quoted_nan_is_no_number(spark):
    df = spark.createDataFrame([(bytearray(b'{"score": "NaN"}'),), (bytearray(b'{"score": 2.5}'),)], "value binary")
    assert sorted((r.v.score for r in decode(df, "score DOUBLE").collect()), key=str) == [2.5, None]


def test_only_one_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([("f", 1, "2024-01-02,5.0\r"), ("f", 2, "2024-01-03,5.0\r\r")], "file string, line_no bigint, line string")
    assert [r.kept for r in parse_lines(lines).orderBy("line_no").collect()] == [True, False]
