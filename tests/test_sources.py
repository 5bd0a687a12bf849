"""Test reading raw tables from Parquet directories, the catalog and CSV exports."""

import csv
from itertools import product

import pytest

from funnelworks import Store
from funnelworks.plans.views import period_funnel
from funnelworks.sources.csv_exports import load_export, write_export
from funnelworks.sources.extracts import SchemaMismatchError, read_raw
from funnelworks.sources.schemas import RAW_SCHEMAS
from funnelworks.streaming.feeds import stream_stg_leads
from tests.builders import deal, write_source
from tests.comparison import assert_same_rows

# Synthetic values that CSV readers tend to alter.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    "  padded\t",
    "a,b",
    '"',
    '""',
    'say "hi"',
    ' "quoted" ',
    "\\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo",
    "one\rtwo",
    "\n",
    '",\n"',
    "#comment",
    "\ufeffmark",
    "\0",
    "点心 🙂",
    "0024-03-05",
    "long " * 40_000,
    *map("".join, product('a",\0\n\r \\', repeat=3)),
]


def test_schema_error_reports_missing_and_mistyped_columns(spark, tmp_path):
    expenses_df = spark.range(1).selectExpr(
        "'Jan-24' AS month", "5 AS outbound_sales_team"
    )
    expenses_df.write.parquet(str(tmp_path / "expenses_salary_and_commissions.parquet"))
    expected_error = (
        "outbound_sales_team is int, not string; column inbound_sales_team is missing"
    )
    with pytest.raises(SchemaMismatchError, match=expected_error):
        read_raw(spark, str(tmp_path), "expenses_salary_and_commissions")


def test_stream_accepts_empty_directory_but_rejects_schema_mismatch(spark, tmp_path):
    leads_dir = tmp_path / "leads.parquet"
    leads_dir.mkdir()
    assert stream_stg_leads(spark, str(tmp_path)).isEmpty()
    spark.range(1).write.mode("append").parquet(str(leads_dir))
    with pytest.raises(SchemaMismatchError, match="column lead_id is missing"):
        stream_stg_leads(spark, str(tmp_path))


def test_read_raw_ignores_column_order_case_and_extra_columns(spark, tmp_path):
    expenses_df = spark.range(1).selectExpr(
        "id", "'5' AS ADVERTISING", "'Jan-24' AS Month"
    )
    expenses_df.write.parquet(str(tmp_path / "expenses_advertising.parquet"))
    raw_df = read_raw(spark, str(tmp_path), "expenses_advertising")
    assert raw_df.first().asDict() == {"month": "Jan-24", "advertising": "5"}


def test_reads_catalog_tables_as_source(spark, small_firm):
    spark.sql("CREATE DATABASE crm")
    for table in ("leads", "opportunities"):
        read_raw(spark, small_firm, table).write.saveAsTable(f"crm.{table}")
    assert period_funnel(spark, "catalog:crm").collect() == [(2, 7, 5, 3, 3, 4, 1.0)]
    assert stream_stg_leads(spark, "catalog:crm").count() == 6


@pytest.fixture
def tricky(spark, tmp_path):
    rows = [
        deal(text, closed_lost_notes_c=text, demo_held=flag, account_id=text)
        for text in EDGE_CASE_TEXTS
        for flag in (True, False, None, None)
    ]
    return read_raw(spark, write_source(tmp_path, opportunities=rows), "opportunities")


def test_csv_round_trip_is_lossless_and_reload_is_idempotent(
    spark, tricky, tmp_path, target
):
    export_path = str(tmp_path / "export")
    write_export(tricky, export_path)
    for _ in range(2):
        loaded_df = load_export(spark, export_path, "opportunities", target)
    assert loaded_df.schema == RAW_SCHEMAS["opportunities"]
    assert_same_rows(loaded_df.collect(), tricky.collect())
    assert_same_rows(
        read_raw(spark, target, "opportunities").collect(), tricky.collect()
    )


def test_external_csv_with_crlf_line_endings_loads_losslessly(spark, tricky, tmp_path):
    export_path = tmp_path / "export.csv"
    with export_path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=csv.QUOTE_STRINGS).writerows(
            [tricky.columns, *tricky.collect()]
        )
    loaded_df = load_export(spark, str(export_path), "opportunities", line_end="\r\n")
    assert_same_rows(loaded_df.collect(), tricky.collect())


def test_malformed_records_are_quarantined(spark, tmp_path, target):
    malformed_records = [
        "short,2024-01-01",
        "undated,soon,2024-06-30",
        "long,2024-01-01,2024-06-30,x",
    ]
    export_path = tmp_path / "periods.csv"
    export_path.write_text(
        "\n".join(
            ["period_name,start_date,end_date", "H1,2024-01-01,", *malformed_records]
        )
    )
    loaded_df = load_export(spark, str(export_path), "report_periods", target)
    assert [row.period_name for row in loaded_df.collect()] == ["H1"]
    rejected_rows = Store(spark, target).read("report_periods_rejected").collect()
    assert [row.rejected_record for row in rejected_rows] == malformed_records
    assert all(row.source_file.endswith("periods.csv") for row in rejected_rows)


@pytest.mark.parametrize(
    "header", ["advertising,month", "month", "month,advertising,notes"]
)
def test_header_mismatch_in_any_file_fails_load(spark, tmp_path, target, header):
    export_path = tmp_path / "export"
    export_path.mkdir()
    (export_path / "good.csv").write_text("month,advertising\nJan-24,5\n")
    (export_path / "wrong.csv").write_text(f"{header}\n5,Feb-24\n")
    with pytest.raises(SchemaMismatchError, match="wrong.csv"):
        load_export(spark, str(export_path), "expenses_advertising", target)
    assert not Store(spark, target).exists("expenses_advertising")
