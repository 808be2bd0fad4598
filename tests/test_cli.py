from pathlib import Path

import pytest

from rowgate.cli import main
from rowgate.commands import STREAMS
from rowgate.plans.layers import TRUSTED, read_both_layers
from rowgate.plans.reports_sql import REVENUE_BY_PAYMENT
from rowgate.queries import get_builtin_queries
from rowgate.schemas import CUSTOMER_COLUMNS
from tests.support import (
    HEADER,
    assert_same_rows,
    make_customer_csv_line,
    read_rows,
    run_sql,
    sale_line,
    write_csv,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_refresh_fails_above_critical_rejection_rate(tmp_path, capsys):
    sales_path = write_csv(
        tmp_path / "sales.csv", HEADER, sale_line(1), sale_line(2, "")
    )
    customers_path = write_csv(
        tmp_path / "people.csv", ",".join(CUSTOMER_COLUMNS), make_customer_csv_line(1)
    )
    output_args = [
        f"--{name}-path={tmp_path / name}" for name in ("trusted", "quarantine", "logs")
    ]
    command = [
        "refresh",
        f"--sales-path={sales_path}",
        f"--customers-path={customers_path}",
        *output_args,
    ]
    assert main(command) == 1
    assert main([*command, "--critical-rate=50"]) == 0
    assert f"trusted: {tmp_path}/trusted/run-0000000002-" in capsys.readouterr().out
    assert main(["sql", output_args[-1], "SELECT customer_city FROM trusted"]) == 0
    assert "Norvale" in capsys.readouterr().out

    assert main(["history", output_args[-1]]) == 0
    history = capsys.readouterr().out
    assert history.index("WARNING") < history.index("CRITICAL")
    assert main(["unused", output_args[-1], "--keep-runs=1"]) == 0
    layers = [
        Path(folder).parent.name for folder in capsys.readouterr().out.splitlines()
    ]
    assert layers == ["quarantine", "trusted"]


def test_inspect_does_not_require_output_paths(tmp_path, capsys):
    # The malformed line is synthetic test data.
    sales_path = write_csv(tmp_path / "sales.csv", HEADER, sale_line(1), "cut,short")
    customers_path = write_csv(
        tmp_path / "people.csv", ",".join(CUSTOMER_COLUMNS), make_customer_csv_line(1)
    )
    assert (
        main(
            [
                "inspect",
                f"--sales-path={sales_path}",
                f"--customers-path={customers_path}",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("malformed_row", "cut,short", "sale_id_unique")
    )


def test_lake_load_and_maintenance_commands(spark, lake, small_dir):
    path_args = [f"--data-dir={small_dir}", f"--lake={lake.root}"]
    assert main(["publish", *path_args]) == 1
    assert main(["load", *path_args, "--until=2025-07-01"]) == 0
    assert main(["load", *path_args]) == 0
    month_args = ["--first-month=2025-01", "--last-month=2025-08"]
    assert main(["backfill", *path_args, *month_args, "--configured-rules"]) == 0
    assert main(["reenrich", *path_args]) == 0
    assert read_both_layers(lake).count() == len(read_rows(small_dir, "raw_sales"))
    assert main(["correct", *path_args, "--quarantine-only"]) == 0
    assert main(["customers", *path_args]) == 0
    assert main(["compact", path_args[1]]) == 0
    assert main(["register", path_args[1], "--database=kept_up"]) == 0
    assert spark.table("kept_up.trusted").count() == lake.read(TRUSTED).count()


def test_load_after_full_refresh_adds_no_duplicates(lake, small_dir):
    path_args = [f"--data-dir={small_dir}", f"--lake={lake.root}"]
    assert main(["publish", *path_args, "--quarantine-repeats"]) == 0
    assert main(["load", *path_args]) == 0
    assert read_both_layers(lake).count() == len(read_rows(small_dir, "raw_sales"))


def test_builtin_query_writes_parquet_output(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "report")
    assert (
        main(
            [
                "query",
                "revenue_by_payment",
                "--data-dir",
                small_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path), run_sql(small_dir, REVENUE_BY_PAYMENT)
    )


def test_report_on_stored_layer_matches_report_on_source(
    spark, lake, small_dir, tmp_path
):
    lake_arg = f"--lake={lake.root}"
    output_path = str(tmp_path / "report")
    assert main(["load", f"--data-dir={small_dir}", lake_arg]) == 0
    assert main(["report", "payment_method", lake_arg, f"--output={output_path}"]) == 0
    expected = run_sql(small_dir, REVENUE_BY_PAYMENT)
    assert_same_rows(
        spark.read.parquet(output_path).select(expected.column_names), expected
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_processes_backlog_and_rerun_is_noop(lake, small_dir, name):
    for _ in range(2):
        assert (
            main(["stream", name, f"--data-dir={small_dir}", f"--lake={lake.root}"])
            == 0
        )
        assert lake.last_log()["run_no"] == 1


def test_batch_bytes_limits_micro_batch_size(lake, odd_dir):
    path_args = [f"--data-dir={odd_dir}", f"--lake={lake.root}"]
    assert main(["stream", "customers", *path_args, "--batch-bytes=1"]) == 0
    assert lake.last_log()["run_no"] == 3


def test_all_builtin_queries_are_documented(capsys):
    assert all(query.__doc__ for query in get_builtin_queries().values())
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_builtin_queries())
    assert main(["queries", "slow_runs"]) == 0
    assert "20 seconds" in capsys.readouterr().out
