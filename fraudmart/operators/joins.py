"""Joins from a large DataFrame to a smaller lookup table, where the join key may be heavily skewed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, lit, spark_partition_id, xxhash64

from fraudmart.operators.skew import HotKeys
from fraudmart.schemas import quoted

Keys = str | Sequence[str] | Mapping[str, str]


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to ``table`` so that adaptive query execution (AQE) can split skewed partitions.

    ``on`` names the shared join keys, or maps key columns of ``df`` to those of ``table``; the
    table's key columns are dropped. ``where`` is an additional join condition.

    Spark splits a skewed join only when both sides come directly from a shuffle and no later step
    reuses the join's partitioning. Aggregating the table by its key just before the join, or grouping
    by that key afterwards, silently disables the optimisation. Null-safe equality gives the join its
    own hash keys, which only a second lookup join on the same key would share, so merge such tables
    first. Spark still broadcasts the table if it is small enough.
    """
    key_map = _normalise_join_keys(on)
    aliases = {name: f"_key_{index}" for index, name in enumerate(key_map.values())}
    keys_match = expr(
        " AND ".join(
            f"{quoted(left_key)} <=> {aliases[right_key]}"
            for left_key, right_key in key_map.items()
        )
    )
    condition = keys_match if where is None else keys_match & where
    if not nulls_match:
        table = _drop_null_keys(table, key_map.values())
        df = _drop_null_keys(df, key_map) if how in ("inner", "left_semi") else df
    table = table.withColumnsRenamed(aliases)
    if how == "inner" and not nulls_match:
        # Spark may reorder an inner join or use the large side as the build side; a filtered left join avoids both.
        return (
            df.join(table, condition, "left").where(keys_match).drop(*aliases.values())
        )
    return df.join(table, condition, how).drop(*aliases.values())


def salted_lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Keys,
    salt: str,
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a :func:`lookup_join` with salting, to handle skew in the largest joins regardless of session settings.

    If the ``hot`` keys are not given, they are detected by counting ``df``, which should be cheap to read.
    A hot key's rows are distributed across salt buckets by the ``salt`` column, and its rows in ``table``
    are replicated to every bucket. The join keys must have the same types on both sides.
    """
    key_map = _normalise_join_keys(on)
    if hot is None:
        hot = HotKeys.find(df, list(key_map))
    if hot:
        # The partition id spreads even identical rows and, unlike a random salt, is stable across task retries.
        df = df.withColumn(
            "_lane", hot.lane(list(key_map), xxhash64(salt, spark_partition_id()))
        )
        table = table.withColumn("_lane", hot.every_lane(list(key_map.values())))
        key_map["_lane"] = "_lane"
    return lookup_join(df, table, key_map, how, where, nulls_match).drop("_lane")


def flag_members(
    df: DataFrame, members: DataFrame, on: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key is in ``members``, which may contain duplicates."""
    member_keys = (
        members.select(*_normalise_join_keys(on).values())
        .distinct()
        .withColumn(flag_col, lit(True))
    )
    return lookup_join(df, member_keys, on).withColumn(flag_col, isnotnull(flag_col))


def _drop_null_keys(df: DataFrame, key_cols: Iterable[str]) -> DataFrame:
    return df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key_cols))


def _normalise_join_keys(on: Keys) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}
