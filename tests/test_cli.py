"""Test the CLI in-process using the shared Spark test session."""

from pathlib import Path

import pytest

from funnelworks.cli import main
from funnelworks.jobs import all_jobs

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert [name for name in all_jobs() if name not in help_text] == []


def test_documentation_lists_all_jobs():
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert [name for name in all_jobs() if f"| `{name}` |" not in docs_text] == []


def test_passes_options_to_job_and_exports_result(spark, small_firm, target):
    period_args = ["--period", "2023-12-01..2023-12-31"]
    assert (
        main(
            ["period_funnel", "--source", small_firm, *period_args, "--export", target]
        )
        == 0
    )
    assert spark.read.parquet(target).collect() == [(2, 1, 1, 1, 1, 0, 1.0)]


def test_report_reads_from_warehouse_instead_of_source(small_firm, empty, target):
    main(["fact_opportunity", "--source", small_firm, "--target", target])
    qa_args = ["qa_offending_opportunities", "--source", empty, "--fail-if-any"]
    assert main(qa_args) == 0
    assert main([*qa_args, "--warehouse", target]) == 1


def test_sql_command_resolves_relations_by_name(small_firm, capsys):
    main(
        [
            "sql",
            "SELECT max(avg_ltv_12m) FROM cac_ltv",
            "--source",
            small_firm,
            "--fee",
            "1000",
        ]
    )
    assert "14400.0" in capsys.readouterr().out


def test_loaded_csv_can_be_staged(tmp_path, target, capsys):
    csv_path = tmp_path / "advertising.csv"
    csv_path.write_bytes(b'month,advertising\r\nJan-24,"US$12,50"\r\n')
    main(
        [
            "load_csv",
            "expenses_advertising",
            str(csv_path),
            "--target",
            target,
            "--crlf",
        ]
    )
    main(["stg_advertising", "--source", target, "--strict"])
    assert "|2024-01-01|12.50" in capsys.readouterr().out
