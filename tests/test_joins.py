"""Test null handling and skew mitigation in lookup joins."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from fraudmart.operators.joins import flag_members, lookup_join, salted_lookup_join
from fraudmart.schemas import COUNT, TEXT, build_schema
from tests.support import collect_multiset, make_df


def test_null_keys_match_only_in_null_safe_join(spark):
    df = make_df(spark, build_schema(key=TEXT), [("a",), ("",), (None,)])
    lookup_df = make_df(
        spark, build_schema(name=TEXT, label=TEXT), [("", "empty"), (None, "null")]
    )
    join_keys = {"key": "name"}
    assert set(collect_multiset(lookup_join(df, lookup_df, join_keys))) == {
        ("a", None),
        ("", "empty"),
        (None, None),
    }
    assert set(
        collect_multiset(lookup_join(df, lookup_df, join_keys, nulls_match=True))
    ) == {("a", None), ("", "empty"), (None, "null")}
    flagged_df = flag_members(df, lookup_df.union(lookup_df), join_keys, "found")
    assert collect_multiset(flagged_df) == {
        ("a", False): 1,
        ("", True): 1,
        (None, False): 1,
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(slicing_spark, how):
    keys = ["hot", "hot", "unknown", None] * 100 + [
        f"k{number}" for number in range(400)
    ]
    df = make_df(
        slicing_spark,
        build_schema(key=TEXT, at=COUNT),
        [(key, index % 50) for index, key in enumerate(keys)],
    )
    lookup_df = make_df(
        slicing_spark,
        build_schema(name=TEXT, since=COUNT),
        [("hot", 5), ("hot", 30), ("k7", 0), (None, 0)],
    )
    join_kwargs = dict(on={"key": "name"}, how=how, where=expr("at >= since"))
    assert collect_multiset(
        salted_lookup_join(df, lookup_df, salt="at", **join_kwargs)
    ) == collect_multiset(lookup_join(df, lookup_df, **join_kwargs))


def test_salting_spreads_identical_rows_across_partitions_without_aqe(slicing_spark):
    slicing_spark.conf.set("spark.sql.adaptive.enabled", "false")
    slicing_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = slicing_spark.range(4000, numPartitions=40).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "0 AS at"
    )
    joined_df = salted_lookup_join(
        df, slicing_spark.range(100), {"key": "id"}, salt="at"
    )
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    rows_per_partition = Counter(
        partition_id for key, partition_id in key_partitions if key == 0
    )
    assert rows_per_partition.total() == 2000 and max(rows_per_partition.values()) < 800


def test_aqe_splits_skewed_partition_in_lookup_join_but_not_plain_join(spark):
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for key, value in settings.items():
        session.conf.set(f"spark.sql.{key}", value)
    df = session.range(40_000, numPartitions=8)
    df = df.selectExpr("if(id % 2 = 0, 0, id % 999) AS key", "md5(string(id)) AS load")
    lookup_df = session.range(5000).groupBy(expr("id % 999 AS key")).count()

    def uses_skew_join(joined_df) -> bool:
        result = joined_df.groupBy("key").agg(F.max("load"), F.max("count"))
        result.collect()
        return "skew=true" in result._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(lookup_join(df, lookup_df, "key"))
    assert not uses_skew_join(df.join(lookup_df, "key", "left"))
