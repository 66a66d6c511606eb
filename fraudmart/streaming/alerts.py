"""Fraud alerts on the transaction stream.

Rows can arrive arbitrarily late and invalidate earlier alerts, so no watermark could safely evict
state. History is therefore kept in tables partitioned by event date rather than in the state store,
and each micro-batch reads only the partitions it affects.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fraudmart.functions.times import date_literal, is_in_dates
from fraudmart.operators.bloom import bloom_prefilter
from fraudmart.operators.frames import expand_dates, collect_distinct_dates
from fraudmart.operators.joins import lookup_join, salted_lookup_join
from fraudmart.rules import corrected
from fraudmart.rules.holders import join_by_card, find_new_blacklist_entries
from fraudmart.rules.policy import DEFAULT_THRESHOLDS, RuleThresholds
from fraudmart.rules.revision import RecomputeScope
from fraudmart.rules.timeline import filter_card_events, with_event_day
from fraudmart.schemas import BLACKLIST, DATE, TEXT, TIME, TRANSACTIONS, build_schema
from fraudmart.session import cached, run_concurrently, materialize
from fraudmart.sources.tables import Table
from fraudmart.streaming.job import StreamJob, append_once

ALERT_SCHEMA = build_schema(transaction_id=TEXT, card_num=TEXT, event_ts=TIME)


class ExpiredAccountAlerts(StreamJob):
    """Alerts on transactions from expired accounts by joining each micro-batch independently to the static ``holders``."""

    SCHEMA = build_schema(ALERT_SCHEMA, account=TEXT, valid_to=DATE, phone=TEXT)

    def __init__(self, spark: SparkSession, root: str, holders: DataFrame):
        super().__init__(spark, root)
        holders_with_expiry = holders.where("account_valid_to IS NOT NULL")
        self._holders = materialize(
            holders_with_expiry.select(
                "card_num", "account", "account_valid_to", "phone"
            ),
            "holders",
        )
        self.alerts = Table(spark, f"{root}/alerts", self.SCHEMA)

    def writer(self, transactions: DataFrame) -> DataStreamWriter:
        return self._for_each_batch(transactions, self._process)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        hits = corrected.find_invalid_account_hits(batch_df, self._holders)
        alerts = hits.withColumnsRenamed(
            {"transaction_date": "event_ts", "account_valid_to": "valid_to"}
        )
        append_once(self.alerts, alerts, batch_id)


class BlacklistAlerts(StreamJob):
    """Alerts once per transaction with a blacklisted passport, whether the transaction or the entry arrives first.

    Only entries that blacklist a cardholder for the first time, or from an earlier date, are stored, and only
    those trigger a rescan of past events.
    """

    SCHEMA = build_schema(ALERT_SCHEMA, passport=TEXT, event_dt=DATE)

    def __init__(self, spark: SparkSession, root: str, holders: DataFrame):
        super().__init__(spark, root)
        self._passports = materialize(
            holders.select("card_num", "passport").dropna(), "passports"
        )
        self.events = Table(spark, f"{root}/events", self.SCHEMA, ["event_dt"])
        self.listings = Table(spark, f"{root}/listings", BLACKLIST)
        self.alerts = Table(spark, f"{root}/alerts", self.SCHEMA, ["event_dt"])

    def writer(self, transactions: DataFrame, blacklist: DataFrame) -> DataStreamWriter:
        events = filter_card_events(transactions).select(
            "transaction_id", "card_num", "transaction_date"
        )
        return self._for_each_batch(
            events.unionByName(blacklist.dropna(), allowMissingColumns=True),
            self._process,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("event_dt")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_events = with_event_day(
            join_by_card(filter_card_events(batch_df), self._passports)
        )
        holder_passports = self._passports.select("passport").distinct()
        entries = lookup_join(
            batch_df, holder_passports, {"passport_num": "passport"}, "left_semi"
        )
        run_concurrently(
            self.spark,
            partial(
                append_once,
                self.events,
                enriched_events.withColumnRenamed("transaction_date", "event_ts"),
                batch_id,
            ),
            partial(
                append_once,
                self.listings,
                find_new_blacklist_entries(entries, self.listings.read()),
                batch_id,
            ),
        )
        new_events = self.events.read_last_write()
        new_entries = self.listings.read_last_write()
        effective_dates = collect_distinct_dates(new_entries, column="date_bl")
        past_events = self.events.read(
            day
            for day in self.events.days()
            if effective_dates and day >= effective_dates[0]
        )
        hits = (
            self._covered(new_events, self.listings.read())
            .unionByName(self._covered(past_events, new_entries))
            .distinct()
        )
        with cached(hits) as hits:
            existing_alerts = self.alerts.read(
                collect_distinct_dates(hits, column="event_dt")
            )
            append_once(
                self.alerts,
                lookup_join(
                    hits,
                    existing_alerts,
                    ALERT_SCHEMA.names,
                    "left_anti",
                    nulls_match=True,
                ),
                batch_id,
            )

    def _covered(self, events: DataFrame, blacklist: DataFrame) -> DataFrame:
        blacklist = blacklist.selectExpr("passport_num AS passport", "date_bl")
        candidates = bloom_prefilter(events, blacklist, "passport")
        return salted_lookup_join(
            candidates,
            blacklist,
            "passport",
            "event_ts",
            "left_semi",
            expr("event_dt >= date_bl"),
        )


class SequenceAlerts(StreamJob):
    """Base job for rules that look back at most ``horizon`` over a card's transactions.

    Each micro-batch recomputes the stored alerts around its own rows. Dates up to the latest previously
    seen batch date count as already processed; later dates contain very few existing rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, horizon: timedelta
    ):
        super().__init__(spark, root)
        self.horizon = horizon
        self.events = Table(
            spark,
            f"{root}/events",
            build_schema(TRANSACTIONS, event_dt=DATE),
            ["event_dt"],
        )
        self.alerts = Table(
            spark, f"{root}/alerts", build_schema(schema, event_dt=DATE), ["event_dt"]
        )

    @abstractmethod
    def detect(self, events: DataFrame) -> DataFrame:
        """Return the ``events`` that match the rule, with its rule-specific alert columns."""

    def writer(self, transactions: DataFrame) -> DataStreamWriter:
        return self._for_each_batch(
            with_event_day(filter_card_events(transactions)), self._process
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("event_dt")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Alerts are recomputed after the new rows are written but before they are committed. A restart in
        # between therefore sees the same existing and new rows, and produces the same alerts.
        append_once(self.events, batch_df, batch_id, before_publish=self._revise)

    def _revise(self, new_events: DataFrame) -> None:
        latest_batch_by_day = dict(
            new_events.groupBy("event_dt").agg(F.max("batch_date")).collect()
        )
        affected_days = expand_dates(latest_batch_by_day, after=self.horizon)
        processed_through = date.fromisoformat(
            self.alerts.notes.get("latest_batch", date.min.isoformat())
        )
        scope = RecomputeScope(
            new_events.where(col("event_dt") <= date_literal(processed_through)),
            processed_through,
            self.horizon,
        )
        with cached(
            scope.needed(
                self.events.read(expand_dates(affected_days, before=self.horizon))
            )
        ) as context_events:
            hits = self.detect(
                new_events.unionByName(context_events)
            ).withColumnRenamed("transaction_date", "event_ts")
            updated_alerts = scope.apply(
                self.alerts.read(affected_days),
                hits.where(is_in_dates("event_dt", affected_days)),
            )
            latest_batch = max([processed_through, *latest_batch_by_day.values()])
            self.alerts.replace_partitions(
                updated_alerts, affected_days, latest_batch=latest_batch.isoformat()
            )


class CityChangeAlerts(SequenceAlerts):
    """Alerts when a card is used in different cities in quick succession, based on a static ``terminal_history``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        terminal_history: DataFrame,
        thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(
            spark,
            root,
            build_schema(ALERT_SCHEMA, city=TEXT, previous_ts=TIME, previous_city=TEXT),
            thresholds.city_gap,
        )
        self._history = materialize(terminal_history, "history")
        self._limits = thresholds

    def detect(self, events: DataFrame) -> DataFrame:
        return corrected.quick_moves(events, self._history, self._limits)


class RejectBurstAlerts(SequenceAlerts):
    """Alerts on transactions that follow a burst of rejections on the same card."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(
            spark,
            root,
            build_schema(ALERT_SCHEMA, first_reject_ts=TIME),
            thresholds.burst_span,
        )
        self._limits = thresholds

    def detect(self, events: DataFrame) -> DataFrame:
        return corrected.find_transactions_after_bursts(
            events, self._limits
        ).withColumnRenamed("first_ts", "first_reject_ts")
