"""End-to-end tests for the CLI."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from fraudmart.cli import main
from fraudmart.plans.registry import JOBS
from fraudmart.warehouse.catalog import Warehouse
from tests import worked_example
from tests.support import HEADER, collect_multiset


def test_init_run_status_and_sql(spark, tmp_path, capsys):
    input_args = ["--input", worked_example.write_as_tables(tmp_path / "in")]
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse"]
    main(["init", *input_args, *warehouse_args, "--mode", "parity"])
    main(
        [
            "run",
            *input_args,
            *warehouse_args,
            "--cutoff",
            "2021-03-03",
            "--day",
            "2021-03-01",
        ]
    )
    main(["run", *input_args, *warehouse_args, "--cutoff", "2021-03-03"])
    assert capsys.readouterr().out.endswith(
        "completed: 2021-03-01\ncompleted: 2021-03-02, 2021-03-03\n"
    )

    main(["status", *warehouse_args, "--save", f"{tmp_path}/status"])
    assert set(
        collect_multiset(spark.read.parquet(f"{tmp_path}/status"), "report_rows")
    ) == {(3,), (10,), (12,)}
    main(["sql", *warehouse_args, "SELECT concat(count(*), ' hits') FROM fraud_report"])
    assert "25 hits" in capsys.readouterr().out


def test_watch_loads_each_file_once(spark, tmp_path):
    options = [
        "--input",
        worked_example.write_as_raw_files(tmp_path / "in"),
        "--warehouse",
        f"{tmp_path}/warehouse",
    ]
    main(["init", *options, "--from-files"])
    main(["watch", *options])
    (tmp_path / "in" / "transactions_01032021.txt").write_text(f"{HEADER}\nlate")
    main(["watch", *options])
    rows_per_file = collect_multiset(
        Warehouse(spark, options[-1])
        .transactions.read()
        .where("batch_date = '2021-03-01'"),
        "file_path",
    )
    assert rows_per_file == {
        ("head office/transactions_01032021.txt",): 10,
        ("transactions_01032021.txt",): 1,
    }


def test_job_accepts_typed_parameters(spark, tmp_path):
    job_args = [
        "job",
        "expired_accounts",
        "--input",
        worked_example.write_as_tables(tmp_path / "in"),
    ]
    main([*job_args, "--set", "cutoff=2021-03-02", "--save", f"{tmp_path}/out"])
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/out"), "account") == {
        ("A7",): 1
    }
    with pytest.raises(SystemExit, match="it takes: cutoff"):
        main([*job_args, "--set", "day=2021-03-02"])


def test_job_report_date_defaults_to_today(spark, tmp_path):
    start_date = date.today()
    main(
        [
            "job",
            "fraud_report",
            "--input",
            worked_example.write_as_tables(tmp_path / "in"),
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert set(
        collect_multiset(spark.read.parquet(f"{tmp_path}/out"), "report_dt")
    ) in ({(start_date,)}, {(date.today(),)})


def test_every_job_is_listed_with_a_description(capsys):
    main(["jobs"])
    listing = capsys.readouterr().out
    assert all(f"{name}(" in listing and job.__doc__ for name, job in JOBS.items())
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert not [name for name in JOBS if f"`{name}`" not in readme]
