from datetime import UTC, date, datetime
from decimal import Decimal

from fieldledger import cli
from fieldledger.plans.intake.exploring import top_level_keys
from tests.building import make_job_page, collect_sorted_rows


def parse_cli_args(*args: str) -> dict:
    return vars(cli.build_parser().parse_args([*args, "--input-dir", "in"]))


def test_cli_options_are_derived_from_job_parameters():
    options = parse_cli_args(
        "create_placeholder_invoices",
        "--statuses",
        "--amount",
        "1.10",
        "--run-time",
        "2025-01-02",
    )
    assert (options["statuses"], options["amount"]) == ([], Decimal("1.10"))
    assert (options["run_time"], options["days_until_due"]) == (
        datetime(2025, 1, 2, tzinfo=UTC),
        30,
    )
    assert (
        parse_cli_args("stream_job_upsert", "--every-seconds", "900")["every_seconds"]
        == 900
    )
    function_path = "fieldledger.plans.intake.exploring:top_level_keys"
    assert (
        parse_cli_args("isolated_row_transform", "--function", function_path)[
            "function"
        ]
        is top_level_keys
    )


def test_runs_job_and_queries_output_table(spark, make_input, output, tmp_path):
    input_dir = make_input(
        api_responses=[make_job_page({"internal_id": "NW-1"}, {"internal_id": "NW-2"})]
    )
    dir_args = ["--input-dir", input_dir, "--output-dir", output]
    assert (
        cli.main(
            [
                "full_sync_run",
                *dir_args,
                "--only",
                "active-jobs",
                "--run-time",
                "2025-01-02",
            ],
            spark,
        )
        == 0
    )

    result_path = str(tmp_path / "saved")
    select_args = [
        "--table",
        "target_jobs",
        "--where",
        "job_number = 'NW-2'",
        "--save-result",
        result_path,
    ]
    cli.main(["select_records", *dir_args, *select_args], spark)
    assert collect_sorted_rows(
        spark.read.parquet(result_path), "job_number", "created_date"
    ) == [("NW-2", date(2025, 1, 2))]


def test_failed_step_returns_nonzero_exit_code(spark, output, tmp_path):
    assert (
        cli.main(
            [
                "full_sync_run",
                "--input-dir",
                str(tmp_path / "missing"),
                "--output-dir",
                output,
            ],
            spark,
        )
        == 1
    )
