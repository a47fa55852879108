"""Price-file jobs: ingest, monthly means, runs of months, raw tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import scans
from eventide.operators.sequences import aggregate_runs
from eventide.operators.transforms import split_tokens
from eventide.sources.prices import price_rows, skipped_per_file
from eventide.sources.tables import read_table


def price_csv_ingest(lines: DataFrame) -> DataFrame:
    return price_rows(lines)


def monthly_average_price(lines: DataFrame) -> DataFrame:
    """Mean price per file and calendar month, independent of line order."""
    r = price_rows(lines)
    return (r.groupBy("file", F.trunc("price_date", "month").alias("month"))
             .agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("days")))


def monthly_average(rows: DataFrame) -> DataFrame:
    """Monthly means of typed price rows from any source, batch or stream."""
    return (rows.groupBy("file", F.trunc("price_date", "month").alias("month"))
                .agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("days")))


def price_month_runs(lines: DataFrame, block_rows: int = 1 << 20) -> DataFrame:
    """Mean price per run of consecutive lines in the same month within each file.

    Skipped lines do not break a run; a month that recurs later in the file
    starts a new run.
    """
    r = price_rows(lines).withColumn("month", F.trunc("price_date", "month"))
    runs = aggregate_runs(r, ["file"], ["line_no"], scans.offset_block("line_no", block_rows), F.col("month"),
                          [F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"),
                           F.count(F.lit(1)).alias("rows"), F.avg("price").alias("avg_price")])
    return runs.select("file", "run", F.col("run_key").alias("month"), "first_line", "last_line", "rows",
                       "avg_price")


def price_line_fields(lines: DataFrame) -> DataFrame:
    """One trimmed row per comma-separated token, trailing empty tokens dropped."""
    return split_tokens(lines.select("file", "line_no", "line"), "line").select("file", "line_no", "position",
                                                                               "token")


def _p(spark, d):
    return read_table(spark, d, "price_lines")


def price_csv_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_csv_ingest(_p(spark, tables_dir))


def price_skip_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skipped_per_file(_p(spark, tables_dir))


def monthly_average_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_average_price(_p(spark, tables_dir))


def price_month_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_month_runs(_p(spark, tables_dir))


def price_line_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_line_fields(_p(spark, tables_dir))


_PRICE_SQL = """
l AS (SELECT file, line_no, regexp_replace(line, '\\r$', '') AS body FROM price_lines),
f AS (SELECT *, string_split(body, ',') AS fs FROM l),
k AS (SELECT file, line_no, trim(fs[1]) AS f1, trim(fs[2]) AS f2, len(fs) AS n, trim(body) = '' AS blank FROM f),
r AS (SELECT file, line_no, TRY_CAST(f1 AS DATE) AS price_date, TRY_CAST(f2 AS DOUBLE) AS price FROM k
      WHERE NOT blank AND n >= 2 AND f1 <> 'date' AND regexp_full_match(f1, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND regexp_full_match(f2, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
"""

PRICE_CSV_INGEST_SQL = "WITH " + _PRICE_SQL + "SELECT * FROM r WHERE price_date IS NOT NULL"

MONTHLY_AVERAGE_PRICE_SQL = "WITH " + _PRICE_SQL + """
SELECT file, CAST(date_trunc('month', price_date) AS DATE) AS month, avg(price) AS avg_price, count(*) AS days
FROM r WHERE price_date IS NOT NULL GROUP BY 1, 2
"""

PRICE_MONTH_RUNS_SQL = "WITH " + _PRICE_SQL + """,
m AS (SELECT *, CAST(date_trunc('month', price_date) AS DATE) AS month FROM r WHERE price_date IS NOT NULL),
b AS (SELECT *, CASE WHEN lag(month) OVER (PARTITION BY file ORDER BY line_no) IS NOT DISTINCT FROM month
                     THEN 0 ELSE 1 END AS brk FROM m),
g AS (SELECT *, sum(brk) OVER (PARTITION BY file ORDER BY line_no) AS run FROM b)
SELECT file, CAST(run AS INTEGER) AS run, min(month) AS month, min(line_no) AS first_line, max(line_no) AS last_line,
       count(*) AS rows, avg(price) AS avg_price
FROM g GROUP BY file, run
"""

PRICE_SKIP_REPORT_SQL = "WITH " + _PRICE_SQL + """
SELECT l.file, count(*) FILTER (WHERE r.line_no IS NULL OR r.price_date IS NULL) AS skipped
FROM l LEFT JOIN r USING (file, line_no) GROUP BY 1
"""

PRICE_LINE_FIELDS_SQL = """
WITH s AS (SELECT file, line_no, string_split(line, ',') AS parts FROM price_lines),
k AS (SELECT *, coalesce(list_max(list_transform(generate_series(1, len(parts)),
                   lambda i: CASE WHEN parts[i] <> '' THEN i ELSE 0 END)), 0) AS keep FROM s),
t AS (SELECT file, line_no, CASE WHEN len(parts) = 1 AND parts[1] = '' THEN [''] ELSE parts[1:keep] END AS toks
      FROM k)
SELECT file, line_no, CAST(u.pos AS INTEGER) AS position,
       regexp_replace(u.tok, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS token
FROM t, LATERAL (SELECT unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos) AS u
"""
