"""Skew-aware ordered window functions that distribute hot keys across tasks.

A standard window sorts all rows of a key in one task. Here each hot key is split along its sort
order into about ``sqrt(n)`` slices, each a separate window partition. State is carried between
slices by helper rows that sort first and are dropped afterwards: the preceding rows for lags, and
an offset row for sums. The results match the standard window, which is used when there are no hot
keys. Hot rows are materialized once, and the slices and helper rows are derived from that copy, so
the input is scanned twice: once for the hot rows and once for the rest.

By default, slices are fixed-width ranges of a numeric position, such as event time, which requires
no extra shuffle. A key concentrated in a few positions, including one made up entirely of duplicate
rows, is instead range-partitioned on all order columns.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc_nulls_last,
    expr,
    flatten,
    floor,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from fraudmart.operators.skew import HotKeys, next_power_of_two
from fraudmart.session import materialize, get_shuffle_partitions

_QUANTILES = 500
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class SequenceSpec:
    """A window specification: partition by ``key`` and sort by ``order`` ascending, nulls first.

    The first order column must be non-null, ``position`` must be numeric and non-decreasing in sort
    order, and rows that tie on all order columns must be interchangeable. Create with :meth:`measure`.
    """

    key: Sequence[str]
    order: Sequence[str]
    position: Column
    hot: HotKeys
    widths: Mapping[int, int] | None = None

    @classmethod
    def measure(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str], position: Column
    ) -> SequenceSpec:
        """Create a spec by detecting the hot keys in ``df``, scanning only the key columns.

        Hot keys only affect load balancing, so ``df`` may be cheaper to compute than the DataFrame
        to be annotated, such as the input before any joins.
        """
        return cls(key, order, position, HotKeys.find(df, key))

    def set_apart(self, df: DataFrame) -> DataFrame:
        """Return the same rows, with those of hot keys materialized and flagged in ``_hot``.

        :meth:`annotate` calls this automatically. Call it first to reuse the materialized rows across calls.
        """
        if not self.hot or "_hot" in df.columns:
            return df
        is_hot = self.hot.is_hot(self.key)
        # The flag is a literal in each union branch, so filtering on it lets Spark prune the other branch.
        hot_df = materialize(df.where(is_hot), "hot-rows").withColumn("_hot", lit(True))
        return df.where(~is_hot).withColumn("_hot", lit(False)).unionByName(hot_df)

    def sliced_like(self, df: DataFrame) -> SequenceSpec:
        """Return this spec with slice widths estimated from ``df``, ideally the output of :meth:`set_apart`.

        Otherwise :meth:`annotate` estimates them from its own input, recomputing any upstream joins.
        Widths only affect load balancing, so the pre-join rows are sufficient.
        """
        return (
            replace(self, widths=self._widths(self.set_apart(df).where("_hot")))
            if self.hot
            else self
        )

    def enrich(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a row-wise ``transform``, such as a join, preserving the split made by :meth:`set_apart`.

        Spark does not push filters below a salted join. If hot and non-hot rows were joined as one input,
        every pass over the hot rows would also scan and join the rest.
        """
        if not self.hot:
            return transform(df)
        df = self.set_apart(df)
        hot_df, non_hot_df = (
            transform(df.where(predicate).drop("_hot"))
            for predicate in ("_hot", "NOT _hot")
        )
        return non_hot_df.withColumn("_hot", lit(False)).unionByName(
            hot_df.withColumn("_hot", lit(True))
        )

    def annotate(
        self,
        df: DataFrame,
        previous: Mapping[str, tuple[str, int]] | None = None,
        running: Mapping[str, Column] | None = None,
        overall: Mapping[str, Column] | None = None,
        attach: DataFrame | None = None,
    ) -> DataFrame:
        """Add window columns for each key, using a single shuffle and sort.

        ``previous`` maps an output column to ``(column, n)``, a lag of ``n`` rows. ``running`` maps it to
        an expression summed through the current row, and ``overall`` to one summed over the whole key.
        ``attach`` must have at most one row per key and is left-joined without reshuffling ``df``.
        """
        previous, running, overall = previous or {}, running or {}, overall or {}
        df = self.set_apart(df).withColumns({**running, **overall, "_own": lit(True)})
        slice_cols, tiebreak_cols, salt = [], [], lit(0)
        if self.hot:
            hot_df = self._sliced(df.where("_hot"))
            df = hot_df.unionByName(df.where("NOT _hot"), allowMissingColumns=True)
            if previous:
                df = df.unionByName(
                    self._lead_ins(hot_df, previous), allowMissingColumns=True
                )
            if running or overall:
                df = df.unionByName(
                    self._balances(hot_df, list(running), list(overall)),
                    allowMissingColumns=True,
                )
            # Helper rows have a null _own, so they also sort before input rows that tie with them.
            slice_cols = ["_slice"]
            tiebreak_cols = ["_own"]
            salt = self.hot.lane(self.key, zeroifnull("_slice"))

        # Spread each key's slices across its salt values (_lane) and replicate its attach row to each.
        # Hashing the key and salt also speeds up the sort by avoiding comparisons of long common prefixes.
        salted_key = ["_lane", *self.key]
        df = df.withColumn("_lane", xxhash64(*self.key, salt)).repartition(*salted_key)
        window = Window.partitionBy(*salted_key, *slice_cols).orderBy(
            *self.order, *tiebreak_cols
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {
            name: lag(column, offset).over(window)
            for name, (column, offset) in previous.items()
        }
        columns |= {name: F.sum(name).over(running_window) for name in running}
        columns |= {name: F.sum(name).over(full_window) for name in overall}
        result_df = df.withColumns(columns).where("_own")
        if attach is not None:
            replicated_df = attach.withColumn("_lane", self.hot.every_lane(self.key))
            result_df = result_df.join(
                replicated_df.withColumn("_lane", xxhash64(*self.key, "_lane")),
                salted_key,
                "left",
            )
        return result_df.drop("_own", "_hot", "_slice", "_lane")

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Assign each hot row a ``_slice`` ID that is non-decreasing in its key's sort order."""
        widths = self._widths(df) if self.widths is None else self.widths
        width = self.hot.by_bucket(self.key, widths)
        sliced_df = df.withColumn("_slice", floor(self.position.cast("double") / width))
        if dense_buckets := [
            bucket_id for bucket_id in self.hot.sizes if bucket_id not in widths
        ]:
            is_dense = self.hot.bucket(self.key).isin(dense_buckets)
            # Materialize the row and partition IDs so that task retries cannot change them.
            indexed_df = materialize(
                df.where(is_dense).withColumn("_copy", monotonically_increasing_id()),
                "crowd",
            )
            n_slices = _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
            partitioned_df = indexed_df.repartitionByRange(
                n_slices, *self.key, *self.order, "_copy"
            )
            dense_df = materialize(
                partitioned_df.withColumn("_slice", spark_partition_id()).drop("_copy"),
                "crowd",
            )
            sliced_df = sliced_df.where(~is_dense).unionByName(dense_df)
        return sliced_df

    def _widths(self, hot_df: DataFrame) -> dict[int, int]:
        """Estimate the slice width per hot bucket, omitting buckets too dense for fixed-width slices."""
        probabilities = expr(
            f"array({', '.join(f'{(i + 0.5) / _QUANTILES}D' for i in range(_QUANTILES))})"
        )
        quantiles = percentile_approx(
            self.position.cast("double"), probabilities, accuracy=4 * _QUANTILES
        )
        widths = {}
        for bucket_id, size, points in (
            hot_df.groupBy(self.hot.bucket(self.key))
            .agg(count("*"), quantiles)
            .collect()
        ):
            # Use the interdecile range, which unlike min and max is robust to outliers.
            span = points[-_QUANTILES // 10] - points[_QUANTILES // 10]
            width = next_power_of_two(span / math.sqrt(size))
            # A slice that spans several quantiles contains all rows between them.
            max_intervals = (
                max(Counter(point // width for point in points).values()) - 1
            )
            if max_intervals / _QUANTILES * size < self.hot.threshold:
                widths[bucket_id] = width
        return widths

    def _lead_ins(
        self, hot_df: DataFrame, previous: Mapping[str, tuple[str, int]]
    ) -> DataFrame:
        """Return lookback rows for each slice, taken from enough preceding slices to cover the largest lag."""
        max_lag = max(offset for _, offset in previous.values())
        required_cols = dict.fromkeys(
            [*self.order, *(column for column, _ in previous.values())]
        )
        desc_window = Window.partitionBy(*self.key, "_slice").orderBy(
            *map(desc_nulls_last, self.order)
        )
        tails_df = (
            hot_df.withColumn("_from_end", row_number().over(desc_window))
            .where(col("_from_end") <= max_lag)
            .groupBy(*self.key, "_slice")
            .agg(
                collect_list(
                    struct(*(name for name in required_cols if name not in self.key))
                ).alias("_tail")
            )
        )
        preceding_window = (
            Window.partitionBy(*self.key).orderBy("_slice").rowsBetween(-max_lag, -1)
        )
        lookback_df = tails_df.withColumn(
            "_rows", flatten(collect_list("_tail").over(preceding_window))
        )
        return lookback_df.select(*self.key, "_slice", inline("_rows"))

    def _balances(
        self, hot_df: DataFrame, running: list[str], overall: list[str]
    ) -> DataFrame:
        """Return one offset row per slice, summing preceding slices (``running``) or all others (``overall``)."""
        totals_df = hot_df.groupBy(*self.key, "_slice").agg(
            *(F.sum(name).alias(name) for name in running + overall)
        )
        slice_window = Window.partitionBy(*self.key).orderBy("_slice")
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return totals_df.select(
            *self.key,
            "_slice",
            *(F.sum(name).over(preceding_window).alias(name) for name in running),
            *(
                (F.sum(name).over(full_window) - zeroifnull(name)).alias(name)
                for name in overall
            ),
        )
