"""Merge-on-read upserts: only changes are written, and readers combine them with the base data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from fraudmart.operators.bloom import bloom_prefilter, bloom_prefilter_complement
from fraudmart.operators.joins import lookup_join
from fraudmart.session import cached
from fraudmart.sources.tables import PartitionValue, Table

# Compact a partition once this many merges have appended to it, to limit read amplification.
MAX_WRITES = 16


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table with one row per ``key``, optimised for data in which most keys arrive only once.

    ``firsts`` is the append-only base table, and rows in ``corrections`` override it.

    ``combine`` reduces rows with the tables' schema to one per key, and leaves a key's only row unchanged.
    If it is insensitive to row order and duplicates, merges are order-independent and idempotent.
    """

    firsts: Table
    corrections: Table
    key: str
    combine: Callable[[DataFrame], DataFrame]

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``: insert new keys and write corrections for existing keys.

        Row groups entirely below the minimum key of ``df`` are skipped, which prunes nearly all history for
        increasing ids. For a new key that occurs once, only the key is shuffled. ``df`` is read several times.
        """
        key, columns = self.key, self.firsts.schema.names
        df = df.select(*columns)
        pruned_base = self.firsts.read().where(col(key) >= df.agg(F.min(key)).scalar())
        with (
            cached(bloom_prefilter(pruned_base, df, key)) as candidates,
            cached(
                df.union(candidates)
                .groupBy(key)
                .agg(count("*").alias("_n"))
                .where("_n > 1")
            ) as duplicate_keys,
            cached(
                self.combine(bloom_prefilter(df, duplicate_keys, key)).select(*columns)
            ) as incoming,
            cached(
                lookup_join(candidates, incoming.select(key), key, "left_semi")
            ) as existing,
        ):
            if not self.firsts.is_empty():
                updates = lookup_join(incoming, existing.select(key), key, "left_semi")
                self.corrections.append(
                    self.combine(existing.unionByName(updates))
                    .select(*columns)
                    .subtract(existing)
                )
            inserts = lookup_join(incoming, existing.select(key), key, "left_anti")
            self.firsts.append(
                bloom_prefilter_complement(df, duplicate_keys, key).unionByName(inserts)
            )
        self.corrections.compact(MAX_WRITES, self.combine)

    def read(self) -> DataFrame:
        """Return the current row for each key. Most rows without a correction are not shuffled."""
        key = self.key
        base = self.firsts.read()
        corrections = self.corrections.read()
        corrected = self.combine(corrections)
        false_positives = lookup_join(
            bloom_prefilter(base, corrections, key),
            corrected.select(key),
            key,
            "left_anti",
        )
        return (
            bloom_prefilter_complement(base, corrections, key)
            .unionByName(false_positives)
            .unionByName(corrected)
        )


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key."""
    value_cols = [name for name in df.columns if name not in key_cols]
    return (
        df.groupBy(*key_cols)
        .agg(max_by(struct(*value_cols), version_col).alias("_row"))
        .select(*key_cols, "_row.*")
    )


def get_affected_partitions(table: Table, df: DataFrame) -> list[PartitionValue]:
    """Collect the partition values of ``table`` found in ``df``; bounded by the table's possible partition count."""
    return [value for (value,) in df.select(table.partition_by[0]).distinct().collect()]
