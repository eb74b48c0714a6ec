"""CSV files held as text in a table: binding by header, quoting and line numbers. All lines are made up."""

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from ledgerloom.jobs import loads
from ledgerloom.operators.staging import stage_extracts
from ledgerloom.schema import CSV_HEADERS, NULL_TOKENS
from ledgerloom.sources.csv import rows_of_csv_texts

AT = dt.datetime(2020, 1, 1)


def _files(spark, *contents):
    rows = [(f"f{i}.csv", AT, c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "src_file string, received_at timestamp_ntz, content string")


def test_columns_bind_by_header_whatever_their_order(spark):
    first = 'Last Name,Fiscal Year,Batch Code,Title Description\nDOE,2019,7,"CHIEF, ""ACTING"""\n\n ROE ,2018\n'
    second = '"Fiscal Year","Title Description","Last Name"\r\n"2019","CHIEF, ""ACTING""","DOE"\r\n\r\n"2018",,\r\n"","",""'
    got = rows_of_csv_texts(_files(spark, first, second)).select(
        "src_file", "src_line", "last_name", "fiscal_year", "title_description", "mid_init").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("f0.csv", 2, "DOE", "2019", 'CHIEF, "ACTING"', None),
        ("f0.csv", 4, " ROE ", "2018", None, None),
        ("f1.csv", 2, "DOE", "2019", 'CHIEF, "ACTING"', None),
        ("f1.csv", 4, "", "2018", "", None),
        ("f1.csv", 5, "", "", "", None),
    ], key=str)


def test_empty_and_header_only_files_give_no_rows(spark):
    assert rows_of_csv_texts(_files(spark, "", "Fiscal Year\n", "Fiscal Year")).count() == 0


def test_landed_files_match_a_plain_csv_reader(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    expected = []
    for f in spark.read.parquet(f"{folder}/extract_files.parquet").collect():
        lines = f.content.replace("\r\n", "\n").split("\n")
        header = next(csv.reader(io.StringIO(lines[0])))
        for number, line in enumerate(lines[1:], 2):
            if line:
                cells = dict(zip(header, next(csv.reader(io.StringIO(line)))))
                values = [cells.get(h) for h in CSV_HEADERS]
                expected.append((f.src_file, number, f.received_at, *[None if v in NULL_TOKENS else v for v in values]))
    got = loads.stage_extract_csv(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_reports_from_csv_files_agree_with_each_other(spark, data_dir):
    rows = loads.csv_to_payroll_reports(spark, f"{data_dir}/sf0.001").cache()
    sums = {r[0]: r[1] for r in rows.groupBy("report").agg(F.sum("value")).collect()}
    assert len(sums) == 7
    assert abs(sums["payroll_by_borough"] - sums["borough_year_totals"]) < 1e-3
    assert rows.count() == rows.select("report", "fiscal_year", "group_value").distinct().count()


def test_null_tokens_become_null_when_quoted_too(spark):
    row = stage_extracts(rows_of_csv_texts(_files(spark, 'Last Name,First Name\n"N/A",NULL\n'))).first()
    assert (row.last_name, row.first_name) == (None, None)
