"""Price files: ``date,price`` CSV lines of one instrument per file.

Files land as raw lines (``price_lines``: file, line_no, line) or as CSV
files in a folder. Parsing is declared, never inferred: a line drops one
trailing carriage return, splits on commas, and keeps the first two fields
when the date is ``yyyy-MM-dd`` and the price a decimal number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import DECIMAL_PATTERN

PRICE_SCHEMA = "date STRING, price STRING"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``price_date``, ``price`` and ``kept`` (false for skipped lines)."""
    body = F.regexp_replace("line", r"\r\z", "")
    fields = F.split(body, ",", -1)
    f1, f2 = F.trim(F.get(fields, 0)), F.trim(F.get(fields, 1))
    blank = F.trim(body) == ""
    date = F.when(f1.rlike(DATE_PATTERN), F.try_to_date(f1, "yyyy-MM-dd"))
    price = F.when(f2.rlike(DECIMAL_PATTERN), f2.try_cast("double"))
    kept = (~blank) & (F.size(fields) >= 2) & (f1 != "date") & date.isNotNull() & price.isNotNull()
    return lines.select("file", "line_no", date.alias("price_date"), price.alias("price"),
                        F.coalesce(kept, F.lit(False)).alias("kept"))


def price_rows(lines: DataFrame) -> DataFrame:
    """Typed (file, line_no, price_date, price) rows of well-formed lines."""
    return parse_lines(lines).filter("kept").drop("kept")


def skipped_per_file(lines: DataFrame) -> DataFrame:
    """Number of skipped lines per file."""
    return parse_lines(lines).groupBy("file").agg(F.count_if(~F.col("kept")).alias("skipped"))


def read_price_files(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Price CSV files as typed rows, with a declared schema and malformed lines dropped."""
    raw = (spark.read.schema(PRICE_SCHEMA).option("header", str(header).lower()).option("mode", "PERMISSIVE")
           .csv(path).withColumn("file", F.input_file_name()))
    return _typed(raw)


def stream_price_files(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The same typed rows as a stream: new files are read as they land."""
    raw = (spark.readStream.schema(PRICE_SCHEMA).option("header", str(header).lower()).csv(path)
           .withColumn("file", F.input_file_name()))
    return _typed(raw)


def _typed(raw: DataFrame) -> DataFrame:
    d, p = F.trim("date"), F.trim("price")
    date = F.when(d.rlike(DATE_PATTERN), F.try_to_date(d, "yyyy-MM-dd"))
    price = F.when(p.rlike(DECIMAL_PATTERN), p.try_cast("double"))
    return raw.select("file", date.alias("price_date"), price.alias("price")).dropna(subset=["price_date", "price"])
