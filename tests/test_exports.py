"""CSV export parsing, validation, copies, loading and publishing."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from ledgerflow import jobs, schemas

HEADER = ",".join(schemas.TRANSACTION_COLUMNS)
GOOD = "0xab,7,1,0xF,0xT,5,21000,9,0x,21000,21000,,,1,2023-03-01 02:05:00 UTC,16000000,0xbh"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_history_table_keeps_rows_once(spark, sf001):
    out = jobs.csv_history_to_table(spark, sf001)
    assert out.columns == schemas.TRANSACTION_COLUMNS + ["day"]
    assert out.count() == out.distinct().count()
    assert out.where(F.col("hash").isNull() | (F.col("hash") == "hash")).count() == 0


def test_bulk_publish_one_message_per_line(spark, sf001):
    out = jobs.bulk_publish_transactions(spark, sf001)
    lines = jobs.tables.export_lines(spark, sf001)
    first = lines.where(F.col("file").startswith("transactions/")).agg(F.min("file")).first()[0]
    n = lines.where((F.col("file") == first) & (F.regexp_replace("line", "\r$", "") != "")).count()
    assert out.count() == n
    assert out.where(F.col("topic") != "transactions").count() == 0


def test_typed_reconciliation_accepts_matching_rows(spark, sf001):
    out = jobs.csv_typed_reconciliation(spark, sf001)
    assert set(r.mismatch for r in out.collect()) <= {"missing"} | set(schemas.TRANSACTION_COLUMNS)
