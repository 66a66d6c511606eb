"""Compare sketches and samples with exact results, on inputs large enough to force approximation."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from fraudmart.analytics import estimates, rule_metrics
from fraudmart.functions.money import amount_value
from fraudmart.operators import bloom
from fraudmart.plans import activity, customers, investigations
from fraudmart.plans.definitions import build_sql_definition
from fraudmart.plans.inputs import Inputs
from fraudmart.sources.tables import Table
from tests.support import collect_multiset, read_table, run_sql, write_bank_tables


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    """Write 200,000 rejected transactions with a long-tailed card distribution and amounts beyond double precision."""
    folder = write_bank_tables(
        tmp_path_factory.mktemp("large"), skip=["card_transactions"]
    )
    long_tail_expr = "string(bigint(exp(pmod(hash(id, 2), 1000000) / 4e4)))"
    transactions = spark.range(200_000).selectExpr(
        "string(id) AS transaction_id",
        "TIMESTAMP_NTZ '2021-03-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS transaction_date",
        "concat('99999999999', 10000 + pmod(hash(id), 90000), ',', pmod(hash(id, 1), 100)) AS amount",
        f"CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE {long_tail_expr} END AS card_num",
        "if(id % 50 = 0, NULL, 'PAYMENT') AS oper_type",
        "'REJECT' AS oper_result",
        "string(bigint(1000 / (1 + pmod(hash(id, 3), 1000)))) AS terminal",
        "DATE '2021-03-03' + int(id % 2) AS batch_date",
    )
    pq.write_table(
        transactions.toArrow(),
        f"{folder}/card_transactions.parquet",
        row_group_size=25_000,
    )
    return folder


@pytest.fixture(params=["odd_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_cards_per_terminal(spark, folder):
    daily_cards = {}
    for row in read_table(folder, "card_transactions"):
        if None not in (row["terminal"], row["transaction_date"], row["card_num"]):
            daily_cards.setdefault(
                (row["terminal"], row["transaction_date"].date()), []
            ).append(row["card_num"])
    actual = activity.approx_terminal_cards(spark, folder).collect()
    assert Counter(
        (row.terminal, row.event_dt, row.n_rows) for row in actual
    ) == Counter((*key, len(cards)) for key, cards in daily_cards.items())
    for row in actual:
        cards_to_date = (
            cards
            for (terminal, day), cards in daily_cards.items()
            if terminal == row.terminal and day <= row.event_dt
        )
        assert row.cards_day == pytest.approx(
            len(set(daily_cards[row.terminal, row.event_dt])), rel=0.05, abs=2
        )
        assert row.cards_to_date == pytest.approx(
            len(set().union(*cards_to_date)), rel=0.05, abs=2
        )


def test_sketch_estimates_are_independent_of_duplicates_and_batching(
    spark, large_dir, tmp_path
):
    transactions = Inputs(spark, large_dir).transactions
    sketches = estimates.TerminalCardSketches(spark, str(tmp_path))
    for day in ("2021-03-04", "2021-03-03", "2021-03-04"):
        batch = transactions.where(col("batch_date") == day)
        sketches.add(batch.union(batch).repartition(3))
    full_load_df = activity.approx_terminal_cards(spark, large_dir)
    assert collect_multiset(sketches.estimates().drop("n_rows")) == collect_multiset(
        full_load_df.drop("n_rows")
    )


def test_amount_quantiles(spark, folder):
    amounts = {}
    transactions = Inputs(spark, folder).transactions
    for day, oper_type, amount in transactions.select(
        "batch_date", "oper_type", amount_value()
    ).collect():
        if amount is not None:
            amounts.setdefault((day, oper_type), []).append(amount)
    actual = activity.approx_amount_quantiles(spark, folder).collect()
    assert len(actual) == len(amounts)
    for row in actual:
        group = sorted(amounts[row.batch_date, row.oper_type])
        assert row.n_amounts == len(group) and row.p50 <= row.p90 <= row.p99
        tolerance = 0.001 * len(group) + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(group, row[name]) + 1
            max_rank = bisect_right(group, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(group)
                <= max_rank + tolerance
            )


def test_heavy_hitters(spark, folder):
    rejections = [
        row
        for row in read_table(folder, "card_transactions")
        if row["oper_result"] == "REJECT"
    ]
    keys = (
        key
        for row in rejections
        for key in (("card", row["card_num"]), ("terminal", row["terminal"]))
    )
    exact = Counter(key for key in keys if None not in key)
    actual = {
        (kind, key): estimate
        for kind, key, estimate in activity.approx_heavy_hitters(
            spark, folder
        ).collect()
    }
    assert actual.keys() >= {
        key for key, count in exact.items() if count * 1000 >= len(rejections)
    }
    for key, estimate in actual.items():
        assert exact[key] * 2000 >= len(rejections) >= abs(estimate - exact[key]) * 2000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, tmp_path):
    passports = spark.range(120_000).selectExpr(
        "id", "format_string('%04d %06d', id % 7, id) AS passport"
    )
    bloom.write_bloom_filter(passports.where("id < 20000"), "passport", str(tmp_path))
    match_counts = Counter(
        row.id < 20_000
        for row in bloom.filter_by_stored_bloom(
            passports, "passport", str(tmp_path)
        ).collect()
    )
    assert match_counts[True] == 20_000 and match_counts[False] < 0.005 * 100_000
    words = Table.open(spark, str(tmp_path)).read()
    assert (
        words.dtypes == [("word_no", "bigint"), ("bits", "bigint")]
        and words.count() < 7000
    )


def test_blacklist_screen(spark, odd_dir):
    blacklisted_sql = "bank_clients SEMI JOIN passport_blacklist USING (passport_num) WHERE client_id IS NOT NULL"
    _, expected = run_sql(
        odd_dir, f"SELECT DISTINCT client_id, passport_num FROM {blacklisted_sql}"
    )
    actual = collect_multiset(customers.approx_blacklist_screen(spark, odd_dir))
    assert (
        expected and actual >= Counter(expected) and actual.total() <= len(expected) + 1
    )


def test_review_sample_draws_expected_number_of_flagged_ids(spark, odd_dir):
    _, report = run_sql(odd_dir, build_sql_definition("fraud_report"))
    flagged = {(row[3], row[7], row[0]) for row in report if row[0] is not None}
    group_sizes = Counter(hit[:2] for hit in flagged)
    sample = collect_multiset(investigations.review_sample(spark, odd_dir))
    assert {row[:3] for row in sample} <= flagged and set(sample.values()) == {1}
    expected = {(*group, size): min(size, 20) for group, size in group_sizes.items()}
    assert Counter((*row[:2], row[3]) for row in sample) == expected


def test_review_sample_is_deterministic_per_seed_and_ignores_duplicates(spark):
    report = spark.range(20_000).selectExpr(
        "id DIV 100 AS event_dt", "'a' AS event_type", "id % 100 AS transaction_id"
    )
    duplicated_df = report.union(report.where("transaction_id < 50")).repartition(5)
    sample = collect_multiset(rule_metrics.sample_for_review(duplicated_df, 20, seed=1))
    assert sample == collect_multiset(
        rule_metrics.sample_for_review(report, 20, seed=1)
    )
    assert sample != collect_multiset(
        rule_metrics.sample_for_review(report, 20, seed=2)
    )
    assert sum(row[2] < 50 for row in sample) == pytest.approx(2000, abs=120)
