"""The daily job: load a day's three feeds, then build its fraud report."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from fraudmart.functions.times import date_literal, timestamp_literal, is_in_dates
from fraudmart.modes import Mode
from fraudmart.operators.frames import expand_dates
from fraudmart.rules import corrected, parity
from fraudmart.rules.policy import DEFAULT_THRESHOLDS, RuleThresholds
from fraudmart.rules.timeline import filter_by_periods, get_neighbouring_periods
from fraudmart.session import cached, run_concurrently
from fraudmart.sources.records import ACCEPTED
from fraudmart.sources.staging import Staging
from fraudmart.sources.tables import LOADED
from fraudmart.warehouse import loads
from fraudmart.warehouse.catalog import InputValidationError, Warehouse
from fraudmart.warehouse.feeds import OfficeFiles, StagedFeeds

# Number of days batched into one write per table. Does not affect the stored data.
DAYS_PER_PASS = 7

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyCycle:
    """The daily load and report job. The warehouse dimensions must already be loaded.

    A day's report depends only on the batches up to that day. In corrected mode it contains the
    rule hits for that batch's transactions. In parity mode it contains all hits to date, with expiry
    dates compared against ``cutoff``, which defaults to the report date.

    Each step overwrites its own day, and a day is marked complete last, so an interrupted job can
    be recovered by rerunning it. A strict run writes only the days before the first one that fails
    validation, then raises.
    """

    warehouse: Warehouse
    feeds: StagedFeeds | OfficeFiles
    cutoff: date | None = None
    limits: RuleThresholds = DEFAULT_THRESHOLDS

    def run_day(self, day: date, load_ts: datetime | None = None) -> None:
        """Load and report one day, even if already complete. ``load_ts`` sets its snapshot's effective timestamp."""
        if load_ts:
            loads.set_load_time(self.warehouse, day, load_ts)
        self.run_days([day])

    def run_days(self, days: Sequence[date]) -> None:
        """Like :meth:`run_day` for each of ``days`` in order, but loading all of them in one pass."""
        self._run(days, days, self.feeds.load)

    def backfill(self, days_per_pass: int = DAYS_PER_PASS) -> list[date]:
        """Update the warehouse to match a full load of all delivered input, and return the days processed.

        Loads days that are incomplete or whose input has changed, oldest first, and rebuilds the reports
        for those and all later days. Completed days before the first change are skipped.
        """
        warehouse = self.warehouse
        fingerprints = self.feeds.stamped_days()
        completed = set(warehouse.complete_days())
        possibly_changed = warehouse.unstamped(fingerprints)
        to_load = {day for day in fingerprints if day} - completed
        if to_compare := sorted(completed.intersection(possibly_changed)):
            to_load.update(self.feeds.changed_days(warehouse, to_compare))
        later_days = (day for day in completed if to_load and day > min(to_load))
        pending = sorted({*to_load, *later_days, *warehouse.stale_days()})
        if None in possibly_changed and not to_load:
            self.feeds.load_changes(warehouse, [])
        for days in batched(pending, days_per_pass):
            self._run(
                [day for day in days if day in to_load], days, self.feeds.load_changes
            )
        warehouse.record_stamps(fingerprints)
        return pending

    def load(self, days: Sequence[date]) -> None:
        """Run the load phase: write the feeds and update the terminal history."""
        self._run(days, [], self.feeds.load)

    def report(self, days: Sequence[date]) -> None:
        """Run the report phase: write each day's report and mark the days complete."""
        run_concurrently(
            self.warehouse.spark, *(partial(self._store_report, day) for day in days)
        )
        self.warehouse.mark_days(days, complete=True)
        _log.info("reported %s", ", ".join(map(str, days)) or "no day")

    def _run(
        self, to_load: Sequence[date], to_report: Sequence[date], load_fn: Callable
    ) -> None:
        warehouse = self.warehouse
        warehouse.publish_drafts()
        first_invalid_day, error_message = (
            self._first_faults(to_load)
            if warehouse.strict and to_load
            else (date.max, "")
        )
        if days := [day for day in to_load if day < first_invalid_day]:
            warehouse.mark_days(days, complete=False)
            warehouse.record_stamps(dict.fromkeys(days))
            load_fn(warehouse, days)
            _log.info("loaded %s", ", ".join(map(str, days)))
        self.report([day for day in to_report if day < first_invalid_day])
        if error_message:
            raise InputValidationError(error_message)

    def _first_faults(self, days: Sequence[date]) -> tuple[date, str]:
        """Return the earliest of ``days`` with invalid input, and its error message. Undated files sort first."""
        invalid_df = self.feeds.verdicts(self.warehouse, days).where(
            ~col("status").isin(LOADED, ACCEPTED)
        )
        by_day_and_status = invalid_df.groupBy(
            coalesce("batch_date", date_literal(date.min)), "status"
        )
        error_counts = sorted(
            by_day_and_status.agg(F.count("*"), F.min("origin")).collect()
        )
        if not error_counts:
            return date.max, ""
        first_day = error_counts[0][0]
        errors = (
            f"{status}: {count}, such as in {origin}"
            for day, status, count, origin in error_counts
            if day == first_day
        )
        return (
            first_day,
            f"refused {'undated files' if first_day == date.min else first_day} for {'; '.join(errors)}",
        )

    def _store_report(self, day: date) -> None:
        warehouse = self.warehouse
        versioning = self.warehouse.versioning
        is_on_or_before_day = col("batch_date") <= date_literal(day)
        cardholders = warehouse.cardholders.read()
        listings = warehouse.listings.read().where(is_on_or_before_day)
        if warehouse.mode is Mode.PARITY:
            transactions = warehouse.transactions.read().where(is_on_or_before_day)
            history = versioning.known_on(warehouse.history.read(), day)
            cutoff = self.cutoff or day
            hits = parity.all_rules(
                transactions,
                cardholders,
                listings,
                history,
                cutoff,
                self.limits,
                screen=True,
            )
            warehouse.report.replace_partitions(parity.as_report(hits, day), [day])
            return
        batch = warehouse.transactions.read([day])
        event_days = expand_dates(
            warehouse.transactions.days_within(day), before=self.limits.horizon
        )
        history = versioning.across_feeds(
            versioning.known_on(self._versions_from(min(event_days, default=day)), day)
        )
        with cached(self._predecessors(batch, day, event_days)) as lookback_rows:
            hits = corrected.apply_all_rules(
                batch.unionByName(lookback_rows),
                cardholders,
                listings,
                history,
                self.limits,
            )
            warehouse.report.replace_partitions(
                corrected.as_report(loads.filter_by_batch_dates(hits, [day]), day),
                [day],
            )

    def _versions_from(self, first_day: date) -> DataFrame:
        """Read the terminal versions not closed before ``first_day``, pruning all other partitions."""
        history = self.warehouse.history
        load_times = self.warehouse.load_times()
        close_dates = {
            day: load_times[day].date() if day in load_times else day
            for day in history.days()
        }
        return history.read(
            day for day, close_date in close_dates.items() if close_date >= first_day
        )

    def _predecessors(
        self, batch: DataFrame, day: date, event_days: Sequence[date]
    ) -> DataFrame:
        """Return the rows from earlier batches needed for the lookback window of ``batch``.

        Only the ``event_days`` partitions are read. For past event dates, only rows close in time to a
        late-arriving or just-after-midnight transaction on the same card are kept.
        """
        table = self.warehouse.transactions
        lookback = self.limits.horizon
        prior_rows = table.read(
            batch_date for batch_date in table.days() if batch_date < day
        ).where(is_in_dates("event_dt", event_days))
        cross_day_rows = batch.where(
            col("transaction_date")
            < timestamp_literal(datetime.combine(day, time()) + lookback)
        )
        lookback_periods = get_neighbouring_periods(
            cross_day_rows, lookback, before=1, after=0
        )
        is_past = col("event_dt") < date_literal(day)
        return prior_rows.where(~is_past).unionByName(
            filter_by_periods(prior_rows.where(is_past), lookback_periods, lookback)
        )


def initialise_warehouse(
    staging: Staging,
    root: str,
    mode: Mode = Mode.CORRECTED,
    by_office: bool = False,
    reset: bool = False,
    strict: bool = False,
) -> Warehouse:
    """Create or open the warehouse at ``root``, and load the staged dimensions into it."""
    warehouse = Warehouse.create(staging.spark, root, mode, by_office, reset, strict)
    loads.load_dimensions(warehouse, staging.clients, staging.accounts, staging.cards)
    return warehouse


def run_from_feeds(
    spark: SparkSession,
    input_dir: str,
    root: str,
    mode: Mode = Mode.CORRECTED,
    cutoff: date | None = None,
) -> Warehouse:
    """Bring the warehouse at ``root`` up to date with the dimensions and staged feeds in ``input_dir``."""
    staging = Staging(spark, input_dir)
    warehouse = initialise_warehouse(staging, root, mode)
    DailyCycle(warehouse, StagedFeeds.of(staging), cutoff).backfill()
    return warehouse


def run_from_files(
    spark: SparkSession,
    input_dir: str,
    root: str,
    mode: Mode = Mode.CORRECTED,
    cutoff: date | None = None,
    late: bool = True,
    run_ts: datetime | None = None,
) -> Warehouse:
    """Bring the warehouse at ``root`` up to date with the dimensions and office files in ``input_dir``.

    ``late`` includes the second delivery of packed files. Files are logged with ``run_ts`` (default: current time).
    """
    staging = Staging(spark, input_dir, late)
    run_ts = run_ts or datetime.now().replace(microsecond=0)
    initialise_warehouse(staging, root, mode, by_office=True)
    warehouse = Warehouse(spark, root, run_ts=run_ts)
    DailyCycle(warehouse, OfficeFiles.of(staging), cutoff).backfill()
    return warehouse
