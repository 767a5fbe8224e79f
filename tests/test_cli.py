from datetime import date

import pytest

from parcelake import catalog
from parcelake.analytics.delivery import overdue_orders
from parcelake.cli import main
from parcelake.session import DEFAULTS
from tests.support import assert_same_rows, settings, write_csv_exports


@pytest.fixture(autouse=True)
def restore_time_zone(spark, lake_root):
    time_zone_key = "spark.sql.session.timeZone"
    with settings(spark, {time_zone_key: DEFAULTS[time_zone_key]}):
        yield


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.jobs().keys()


def test_reconcile_reports_missing_rows_for_empty_warehouse(small_dir, capsys):
    main(["reconcile", small_dir])
    assert capsys.readouterr().out.count("missing") == 20


def test_intake_reports_malformed_lines(spark, tmp_path):
    input_dir = write_csv_exports(tmp_path / "input")
    # Synthetic file with a malformed price.
    (input_dir / "extra.csv").write_text("price\n1.5\nfree\n")
    with settings(spark, {"spark.parcelake.input": str(input_dir)}):
        main(["intake", "--output", str(tmp_path / "result")])
    rejected_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(rejected_df, [("extra.csv", 3, "bad_number", "price", "free")])


def test_run_parses_typed_job_options(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    option_args = ["--with", "reporting_date=2024-06-01"]
    main(["run", "overdue_orders", small_dir, *option_args, "--output", output_path])
    assert_same_rows(
        spark.read.parquet(output_path),
        overdue_orders(spark, small_dir, date(2024, 6, 1)),
    )


@pytest.mark.parametrize(
    "option", ["day=2024-06-01", "reporting_date=soon", "reporting_date"]
)
def test_run_rejects_invalid_job_options(small_dir, option):
    with pytest.raises(SystemExit):
        main(["run", "overdue_orders", small_dir, "--with", option])
