"""Compare sliced windows and medians with plain Python results, and check that slicing reduces partition skew."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import groupby
from statistics import median_low

import pytest
from pyspark.sql.functions import array, col, explode, lit, spark_partition_id

from fraudmart.operators.medians import lower_median
from fraudmart.operators.sequences import SequenceSpec
from fraudmart.schemas import COUNT, TEXT, build_schema
from tests.support import collect_multiset, make_df

ROW_SCHEMA = build_schema(key=TEXT, at=COUNT, value=COUNT)
HOT_KEY_DISTRIBUTIONS = {
    "even": lambda rng: rng.randrange(100_000),
    "wild outliers": lambda rng: (
        rng.randrange(1000) if rng.random() < 0.95 else rng.randrange(-(10**9), 10**9)
    ),
    "one instant": lambda rng: 7,
    "one burst": lambda rng: 500 if rng.random() < 0.5 else rng.randrange(100_000),
}


def generate_skewed_rows(shape: str, values=(None, 1, 2, 5)) -> list[tuple]:
    rng = random.Random(shape)
    hot_key_rows = [
        ("hot", HOT_KEY_DISTRIBUTIONS[shape](rng), rng.choice(values))
        for _ in range(900)
    ]
    null_key_rows = [(None, rng.randrange(300), rng.choice(values)) for _ in range(100)]
    return (
        hot_key_rows
        + null_key_rows
        + [
            (f"k{rng.randrange(300)}", rng.randrange(9), rng.choice(values))
            for _ in range(1000)
        ]
    )


def measure(df) -> SequenceSpec:
    return SequenceSpec.measure(df, ["key"], ["at", "value"], col("at"))


@pytest.mark.parametrize("shape", HOT_KEY_DISTRIBUTIONS)
def test_sliced_windows_match_python_reference(slicing_spark, shape):
    records = generate_skewed_rows(shape)
    labels = {"hot": "H", "k1": "one"}
    expected = Counter()
    for key, group in groupby(
        sorted(records, key=lambda r: (r[0] or "", r[1], r[2] or 0)), key=lambda r: r[0]
    ):
        group = list(group)
        total = sum(value or 0 for _, _, value in group) or None
        for index, record in enumerate(group):
            lag_values = group[index - 1][2] if index >= 1 else None, (
                group[index - 3][1] if index >= 3 else None
            )
            expected[(*record, *lag_values, index + 1, total, labels.get(key))] += 1

    df = make_df(slicing_spark, ROW_SCHEMA, records)
    spec = measure(df)
    assert len(spec.hot.sizes) >= 2
    result = spec.annotate(
        df,
        previous={"value_1": ("value", 1), "at_3": ("at", 3)},
        running={"place": lit(1)},
        overall={"total": col("value")},
        attach=make_df(
            slicing_spark, build_schema(key=TEXT, label=TEXT), list(labels.items())
        ),
    )
    assert (
        collect_multiset(
            result, *ROW_SCHEMA.names, "value_1", "at_3", "place", "total", "label"
        )
        == expected
    )


@pytest.mark.parametrize("shape", HOT_KEY_DISTRIBUTIONS)
def test_hot_key_is_spread_across_partitions(slicing_spark, shape):
    slicing_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_df(slicing_spark, ROW_SCHEMA, generate_skewed_rows(shape, values=[1]))
    result = (
        measure(df)
        .annotate(df, {"before": ("value", 1)})
        .withColumn("task", spark_partition_id())
    )
    rows_per_partition = Counter(
        row.task for row in result.collect() if row.key == "hot"
    )
    assert max(rows_per_partition.values()) < 0.4 * rows_per_partition.total()


@pytest.mark.parametrize("shape", HOT_KEY_DISTRIBUTIONS)
def test_slices_computed_before_explode_preserve_results_and_partition_balance(
    spark, slicing_spark, shape
):
    slicing_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def explode_and_annotate(session):
        df = make_df(session, ROW_SCHEMA, generate_skewed_rows(shape))
        exploded_df = df.withColumn("value", explode(array("value", lit(9))))
        return (
            measure(df).sliced_like(df).annotate(exploded_df, {"before": ("value", 1)})
        )

    result = explode_and_annotate(slicing_spark)
    assert collect_multiset(result) == collect_multiset(explode_and_annotate(spark))
    rows_per_partition = Counter(
        partition_id
        for key, partition_id in result.select("key", spark_partition_id()).collect()
        if key == "hot"
    )
    assert max(rows_per_partition.values()) < 0.4 * rows_per_partition.total()


@pytest.mark.parametrize("hot_key_rows", ["200", "1000000"])
def test_attaching_lookup_table_adds_only_one_shuffle(slicing_spark, hot_key_rows):
    slicing_spark.conf.set("spark.fraudmart.hotKeyRows", hot_key_rows)
    slicing_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = make_df(slicing_spark, ROW_SCHEMA, generate_skewed_rows("even"))
    lookup_df = make_df(
        slicing_spark, build_schema(key=TEXT, label=TEXT), [("hot", "H")]
    )

    def count_shuffles(attach) -> int:
        result = measure(df).annotate(df, {"before": ("value", 1)}, attach=attach)
        return len(
            re.findall(
                r"\bExchange", result._jdf.queryExecution().executedPlan().toString()
            )
        )

    assert count_shuffles(lookup_df) == count_shuffles(None) + 1


def test_lower_median(slicing_spark):
    records = [
        (key, at, value or 3)
        for key, at, value in generate_skewed_rows("wild outliers")
    ]
    expanded_values = {}
    for key, at, weight in records:
        expanded_values.setdefault(key, []).extend([at] * weight)
    expected = Counter(
        (key, median_low(values), len(values))
        for key, values in expanded_values.items()
    )
    assert (
        collect_multiset(
            lower_median(
                make_df(slicing_spark, ROW_SCHEMA, records), ["key"], "at", "value"
            )
        )
        == expected
    )
