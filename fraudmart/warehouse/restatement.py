"""A fraud report that is restated when late-arriving data changes past results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fraudmart.functions.times import date_literal, is_in_dates
from fraudmart.operators.bloom import bloom_prefilter
from fraudmart.operators.frames import (
    expand_dates,
    count_by_source,
    collect_distinct_dates,
)
from fraudmart.operators.joins import lookup_join
from fraudmart.rules import corrected
from fraudmart.rules.holders import join_by_card, find_new_blacklist_entries
from fraudmart.rules.policy import DEFAULT_THRESHOLDS, RuleThresholds
from fraudmart.rules.revision import RecomputeScope
from fraudmart.rules.terminals import terminal_versioning
from fraudmart.rules.timeline import filter_card_events
from fraudmart.schemas import COUNT, DATE, REPORT, TEXT, TIME, build_schema
from fraudmart.session import cached, materialize
from fraudmart.sources.tables import Table

HIT_SCHEMA = build_schema(
    transaction_id=TEXT, card_num=TEXT, event_ts=TIME, event_type=TEXT
)
CHANGE_LOG_SCHEMA = build_schema(build_schema(batch_date=DATE), HIT_SCHEMA, delta=COUNT)


class RestatedReport:
    """The corrected report, partitioned by event date, and its per-batch change log.

    Unlike the daily report, this one is revised: a late-arriving transaction, a backdated blacklist
    entry or a new snapshot can add or retract hits on earlier days.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
    ):
        self.report = Table(spark, f"{root}/report", REPORT, ["event_dt"])
        self.changes = Table(
            spark, f"{root}/changes", CHANGE_LOG_SCHEMA, ["batch_date"]
        )
        self.limits = thresholds

    def advance_to(
        self,
        day: date,
        transactions: DataFrame,
        holders: DataFrame,
        blacklist: DataFrame,
        history: DataFrame,
    ) -> None:
        """Process all batches since the last call, through ``day``. Do nothing if ``day`` is already processed.

        The inputs are full tables, and ``transactions`` should be partitioned by ``event_dt``. Only the
        affected event dates are read, and for past dates only the affected hours are re-evaluated.
        """
        metadata = self.report.notes
        horizon = self.limits.horizon
        watermark = date.fromisoformat(metadata.get("through", date.min.isoformat()))
        if day <= watermark:
            return
        is_delivered = col("batch_date") <= date_literal(day)
        is_new = col("batch_date") > date_literal(watermark)
        events = filter_card_events(transactions).where(is_delivered)
        blacklist = blacklist.where(is_delivered)
        is_past = col("event_dt") <= date_literal(watermark)
        affected_events = materialize(
            _find_affected_events(events.where(is_past), holders, blacklist, is_new),
            "touched",
        )
        scope = RecomputeScope(affected_events, watermark, horizon)
        # New snapshots also affect the days after the watermark, regardless of which batch delivered their rows.
        affected_days = expand_dates(
            collect_distinct_dates(
                affected_events, events.where(~is_past), column="event_dt"
            ),
            after=horizon,
        )

        candidates = events.where(
            is_in_dates("event_dt", expand_dates(affected_days, before=horizon))
        )
        with cached(scope.needed(candidates.where(is_past))) as context_events:
            events_to_evaluate = candidates.where(~is_past).unionByName(context_events)
            history = terminal_versioning().known_on(history, day)
            hits = corrected.apply_all_rules(
                events_to_evaluate, holders, blacklist, history, self.limits
            )
            before = self.report.read(affected_days)
            # Write the change log before publishing the report, so a failure in between loses no changes.
            self.report.replace_partitions(
                scope.apply(
                    before,
                    corrected.as_report(hits, day).where(
                        is_in_dates("event_dt", affected_days)
                    ),
                ),
                affected_days,
                before_publish=lambda after: self.changes.replace_partitions(
                    _compute_deltas(before, after, day), [day]
                ),
                through=day.isoformat(),
            )


def _find_affected_events(
    past_events: DataFrame, holders: DataFrame, blacklist: DataFrame, is_new: Column
) -> DataFrame:
    """Return past events that arrived in a new batch or are covered by a new blacklist entry."""
    new_entries = find_new_blacklist_entries(
        blacklist.where(is_new), blacklist.where(~is_new)
    ).dropna()
    listed_cards = lookup_join(
        holders, new_entries, {"passport": "passport_num"}, "inner"
    ).select("card_num", "date_bl")
    listed_cards = materialize(listed_cards, "relisted-cards")
    candidates = bloom_prefilter(
        past_events.where(
            col("event_dt") >= listed_cards.agg(F.min("date_bl")).scalar()
        ),
        listed_cards,
        "card_num",
    )
    candidates = materialize(
        candidates.select("card_num", "transaction_date", "event_dt"), "relisted-events"
    )
    blacklisted_events = join_by_card(
        candidates, listed_cards, "left_semi", expr("event_dt >= date_bl")
    )
    return (
        past_events.where(is_new)
        .select(*blacklisted_events.columns)
        .unionByName(blacklisted_events)
    )


def _compute_deltas(before: DataFrame, after: DataFrame, day: date) -> DataFrame:
    counts = count_by_source({"before": before, "after": after}, HIT_SCHEMA.names)
    return counts.withColumns(
        {"delta": expr("after - before"), "batch_date": date_literal(day)}
    ).where("delta != 0")
