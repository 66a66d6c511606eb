"""Incremental recomputation of stored hits when historical data changes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, to_date

from fraudmart.functions.times import date_literal, interval_literal
from fraudmart.operators.frames import union_with_labels
from fraudmart.operators.joins import flag_members
from fraudmart.rules.timeline import (
    period_index,
    get_neighbouring_periods,
    prefilter_by_periods,
)


@dataclass(frozen=True)
class RecomputeScope:
    """The hits to recompute for rules with a per-card lookback of at most ``horizon``.

    Days after ``settled`` are new and are evaluated in full. Earlier time is bucketed into periods of
    length ``horizon``: a ``touched`` event (late-arriving or newly suspect) can only affect its card's
    hits in the same period and the next.
    """

    touched: DataFrame
    settled: date
    horizon: timedelta

    def needed(self, events: DataFrame) -> DataFrame:
        """Return the events needed for recomputation, plus a few extras whose hits :meth:`apply` discards.

        Events partitioned by ``event_dt`` are scanned once, except for the days adjacent to the new ones.
        """
        settled = date_literal(self.settled)
        lookback_days = -(-self.horizon // timedelta(days=1))
        affects_new_days = (
            to_date(col("transaction_date") + interval_literal(self.horizon)) > settled
        )
        periods = get_neighbouring_periods(
            self.touched, self.horizon, before=1, after=1
        )
        past_events = prefilter_by_periods(
            events.where(~affects_new_days), periods, self.horizon
        )
        return (
            events.where(date_add("event_dt", lookback_days) > settled)
            .where(affects_new_days)
            .unionByName(past_events)
        )

    def apply(self, stored_hits: DataFrame, recomputed_hits: DataFrame) -> DataFrame:
        """Merge results, using ``recomputed_hits`` where the rules were fully rerun and ``stored_hits`` elsewhere."""
        combined = union_with_labels(
            {
                "stored": stored_hits,
                "fresh": recomputed_hits.select(*stored_hits.columns),
            },
            "origin",
        )
        flagged = flag_members(
            combined.withColumn("period", period_index(self.horizon, "event_ts")),
            get_neighbouring_periods(self.touched, self.horizon, before=0, after=1),
            ["card_num", "period"],
            "is_touched",
        )
        is_in_scope = col("is_touched") | (
            to_date("event_ts") > date_literal(self.settled)
        )
        return flagged.where(is_in_scope == (col("origin") == "fresh")).select(
            *stored_hits.columns
        )
