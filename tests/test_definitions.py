"""Test that every job with an SQL definition returns the same results as that definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from fraudmart.operators.skew import HOT_KEY_ROWS_CONF
from fraudmart.plans.definitions import has_definition
from fraudmart.plans.registry import JOBS
from fraudmart.rules import corrected
from tests.support import assert_matches_sql_definition

# The edge-case dataset runs with hot-card splitting, in a time zone with a DST gap on one of its days.
SETTINGS = {
    "small_dir": {},
    "odd_dir": {
        HOT_KEY_ROWS_CONF: "40",
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_dir": {},
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def check(spark, name: str, folder: str, settings: dict[str, str]) -> None:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = JOBS[name](session, folder)
    assert_matches_sql_definition(result_df, folder, name)
    assert_scalable(result_df)


@pytest.fixture(scope="module")
def checked_writes():
    """Check the physical plan before every Parquet write, since a materialised result's plan is only a scan."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def outcomes(request, spark, checked_writes):
    """Run the selected test cases concurrently, since each job leaves most cores idle at this data size."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["bank"]): pool.submit(
            check,
            spark,
            case["name"],
            request.getfixturevalue(case["bank"]),
            SETTINGS[case["bank"]],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("bank", SETTINGS)
@pytest.mark.parametrize("name", [name for name in JOBS if has_definition(name)])
def test_job_matches_sql_definition(outcomes, name, bank):
    outcomes[name, bank].result()


def test_detects_cross_join_upstream_of_materialised_result(
    spark, small_dir, checked_writes, monkeypatch
):
    original_as_report = corrected.as_report
    monkeypatch.setattr(
        corrected,
        "as_report",
        lambda hits, day: original_as_report(hits.crossJoin(spark.range(1)), day),
    )
    with pytest.raises(AssertionError, match="NestedLoop|Cartesian"):
        check(spark, "fraud_report", small_dir, {})
