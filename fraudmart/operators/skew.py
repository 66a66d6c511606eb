"""Detection and salting of hot keys, which have too many rows for a single task."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fraudmart.session import get_shuffle_partitions

# Session config: the minimum row count for a key to be split.
HOT_KEY_ROWS_CONF = "spark.fraudmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

_MIN_BUCKETS = 256
# A hot bucket has at least this multiple of the mean row count per bucket.
_HOT_FACTOR = 3

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a DataFrame. Falsy if there are none.

    Rows are counted per hash bucket, with at least one bucket per shuffle partition. This bounds the
    data shuffled and collected regardless of key cardinality. Keys that share a bucket with a hot key
    are also split. ``sizes`` holds the row count of each bucket at or above ``threshold``, and
    ``fair_share`` is the mean row count per bucket.
    """

    n_buckets: int
    fair_share: float
    threshold: float
    sizes: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, key: Sequence[str]) -> HotKeys:
        """Detect the hot keys in ``df``, scanning only the ``key`` columns."""
        return profile_skew(df, [key])[0][0]

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def bucket(self, key: Sequence[str]) -> Column:
        """Return the key's hash bucket ID."""
        return _hash_bucket(key, self.n_buckets)

    def is_hot(self, key: Sequence[str]) -> Column:
        """Return whether the key falls in a hot bucket."""
        return self.bucket(key).isin(list(self.sizes))

    def lane(self, key: Sequence[str], salt: Column) -> Column:
        """Map an integer ``salt`` to a salt value: about one per ``fair_share`` rows for hot keys, otherwise 0."""
        return pmod(salt, self._n_lanes(key)).cast("int")

    def every_lane(self, key: Sequence[str]) -> Column:
        """Explode to one row per salt value of the key. Over a full table of keys, this at most triples the rows."""
        return explode(sequence(lit(0), self._n_lanes(key) - 1))

    def by_bucket(self, key: Sequence[str], values: Mapping[int, int]) -> Column:
        """Return the value for the key's bucket, or null. Values are powers of two, so there are few branches."""
        buckets_by_value = defaultdict(list)
        for bucket_id, value in values.items():
            buckets_by_value[value].append(bucket_id)
        branches = (
            when(self.bucket(key).isin(bucket_ids), value)
            for value, bucket_ids in buckets_by_value.items()
        )
        return coalesce(*branches, lit(None))

    def _n_lanes(self, key: Sequence[str]) -> Column:
        salt_counts = {
            bucket_id: next_power_of_two(size / self.fair_share)
            for bucket_id, size in self.sizes.items()
        }
        return coalesce(self.by_bucket(key, salt_counts), lit(1))


def profile_skew(
    df: DataFrame, keys: Sequence[Sequence[str]], value: Column | None = None
) -> tuple[list[HotKeys], Any]:
    """Return the hot values of each of ``keys`` and the maximum ``value``, in one scan of only those columns."""
    spark = df.sparkSession
    n_buckets = max(_MIN_BUCKETS, get_shuffle_partitions(spark))
    slot = explode(
        array(
            *(
                _hash_bucket(key, n_buckets) + index * n_buckets
                for index, key in enumerate(keys)
            )
        )
    )
    slots_df = df.select(
        slot.alias("slot"), (lit(0) if value is None else value).alias("value")
    )
    slot_stats = slots_df.groupBy("slot").agg(F.count("*"), F.max("value")).collect()

    hot_keys = []
    for index, key in enumerate(keys):
        counts = {
            slot % n_buckets: count
            for slot, count, _ in slot_stats
            if slot // n_buckets == index
        }
        mean_size = sum(counts.values()) / n_buckets
        threshold = max(
            int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))),
            _HOT_FACTOR * mean_size,
        )
        sizes = {
            bucket_id: count
            for bucket_id, count in counts.items()
            if count >= threshold
        }
        if sizes:
            _log.info(
                "splitting hot values of %s: %d of %d rows",
                key,
                sum(sizes.values()),
                sum(counts.values()),
            )
        hot_keys.append(HotKeys(n_buckets, mean_size, threshold, sizes))
    return hot_keys, max(
        (max_value for *_, max_value in slot_stats if max_value is not None),
        default=None,
    )


def next_power_of_two(value: float) -> int:
    """Return the smallest integer power of two greater than or equal to ``value``."""
    return 2 ** math.ceil(math.log2(max(value, 1)))


def _hash_bucket(key: Sequence[str], n_buckets: int) -> Column:
    return pmod(xxhash64(*key), lit(n_buckets))
