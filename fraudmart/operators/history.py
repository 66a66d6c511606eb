"""Slowly changing dimension (SCD) Type 2 history, built from daily full snapshots.

A snapshot takes effect at midnight at the start of its ``batch_date``, unless it is given a load
time. A version is valid from ``start_dttm`` to ``end_dttm``; one with ``deleted_flg`` 1 is a tombstone,
which marks the key as absent. A key has at most one version per day, so the size of every window
partition is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    md5,
    sort_array,
    struct,
    to_date,
    to_json,
    when,
)

from fraudmart.functions.logic import any_of, first_matching_label
from fraudmart.functions.times import date_literal, timestamp_literal, interval_literal
from fraudmart.modes import Mode
from fraudmart.operators.joins import Keys, lookup_join, salted_lookup_join
from fraudmart.operators.skew import HotKeys

# Sentinel end timestamp for a version that is still current.
OPEN_END = datetime(2999, 12, 31, 23, 59, 59)


@dataclass(frozen=True)
class Versioning:
    """SCD Type 2 versioning rules for one dimension.

    ``keys`` form the business key, and a change in a ``tracked`` column opens a new version. ``feed``
    lists the columns, if any, that identify source feeds whose snapshots are independent of each other.

    In corrected mode, a version takes the snapshot's values and ends where the next one starts, an
    absent key gets one tombstone, and a key that reappears is active again. In parity mode, every version
    repeats the first-seen values and ends one second before the next. A version opens on each day that
    the key is absent or differs from the first-seen values, ignoring comparisons with null.
    """

    keys: Sequence[str]
    tracked: Sequence[str]
    feed: Sequence[str] = ()
    mode: Mode = Mode.CORRECTED

    @property
    def identity(self) -> list[str]:
        """The columns that identify a dimension member across all feeds."""
        return [*self.feed, *self.keys]

    def kept_rows(self, snapshots: DataFrame) -> DataFrame:
        """Deduplicate to one row per snapshot and non-null key, keeping the smallest tracked values (nulls first)."""
        return (
            snapshots.dropna(subset=list(self.keys))
            .groupBy(*self.identity, "batch_date")
            .agg(F.min(struct(*self.tracked)).alias("_values"))
            .select(*self.identity, "_values.*", "batch_date")
        )

    def left_out_rows(self, snapshots: DataFrame) -> DataFrame:
        """Return the rows that :meth:`kept_rows` drops, with the reason in ``status``."""
        dropped = snapshots.select(
            *self.identity, *self.tracked, "batch_date"
        ).exceptAll(self.kept_rows(snapshots))
        return dropped.withColumn(
            "status",
            first_matching_label(
                {"null key": any_of(map(isnull, self.keys))}, "repeated key"
            ),
        )

    def build(self, snapshots: DataFrame) -> DataFrame:
        """Build the full history from raw ``snapshots`` in one pass, however many days they cover."""
        return self.extend(None, self.kept_rows(snapshots), snapshots)

    def extend(
        self,
        current: DataFrame | None,
        deduplicated: DataFrame,
        snapshot_dates: DataFrame,
    ) -> DataFrame:
        """Apply later snapshots and return the ``current`` versions, closed as needed, plus the new versions.

        ``deduplicated`` holds the snapshots with unique keys. ``snapshot_dates`` has the feed and ``batch_date``
        of every snapshot, including those with no valid rows, and is used to detect absent keys.
        """
        observations = self._sightings(deduplicated)
        if current is not None:
            carried_forward = self._with_days(current).select(
                *self.identity,
                struct(*self.tracked).alias("_values"),
                col("opened_on").alias("batch_date"),
                "deleted_flg",
            )
            observations = observations.unionByName(carried_forward)

        next_start = lead("batch_date").over(self._by_day()).cast("timestamp_ntz")
        return self._openings(observations, snapshot_dates).select(
            *self.identity,
            "_values.*",
            col("batch_date").cast("timestamp_ntz").alias("start_dttm"),
            coalesce(next_start - self._gap(), timestamp_literal(OPEN_END)).alias(
                "end_dttm"
            ),
            "deleted_flg",
        )

    def changes(self, snapshots: DataFrame) -> DataFrame:
        """Return each snapshot's changes: ``change_type`` and the tracked values as structs ``old`` and ``new``.

        There is one change per version. In parity mode, a key is therefore reported as deleted on every day
        it is absent and as new only once, and its old values are the first-seen values.
        """
        version_starts = self._openings(
            self._sightings(self.kept_rows(snapshots)), snapshots
        )
        existed_before = (
            isnotnull("_flag_before")
            if self.mode is Mode.PARITY
            else expr("_flag_before <=> 0")
        )
        is_active = expr("deleted_flg = 0")
        return version_starts.select(
            "batch_date",
            *self.identity,
            first_matching_label(
                {"new": ~existed_before, "changed": is_active}, "deleted"
            ).alias("change_type"),
            when(existed_before, col("_values_before")).alias("old"),
            when(is_active, col("_listed")).alias("new"),
        )

    def stamped(
        self, versions: DataFrame, load_times: Mapping[date, datetime]
    ) -> DataFrame:
        """Prepare versions for storage: add ids and opening and closing dates, and use known load times as bounds."""

        def get_load_time(date_col: str) -> Column:
            map_entries = ", ".join(
                f"DATE '{batch_date}', TIMESTAMP_NTZ '{loaded_at}'"
                for batch_date, loaded_at in load_times.items()
            )
            return expr(
                f"try_element_at(map({map_entries}), {date_col})"
                if map_entries
                else "CAST(NULL AS timestamp_ntz)"
            )

        bounds = {
            "start_dttm": coalesce(get_load_time("opened_on"), "start_dttm"),
            "end_dttm": coalesce(get_load_time("closed_on") - self._gap(), "end_dttm"),
        }
        return (
            self._with_days(versions)
            .withColumns(bounds)
            .withColumn("version_id", self.version_id())
        )

    def loads(self, history: DataFrame) -> DataFrame:
        """Return the :meth:`changes` recorded in a stored history, each with the versions it opened and closed."""
        window = Window.partitionBy(*self.identity).orderBy("opened_on")
        prev_deleted_flag = lag("deleted_flg").over(window)
        is_new = (
            prev_deleted_flag.isNull()
            if self.mode is Mode.PARITY
            else ~prev_deleted_flag.eqNullSafe(0)
        )
        return history.select(
            col("opened_on").alias("batch_date"),
            *self.identity,
            first_matching_label(
                {"new": is_new, "changed": expr("deleted_flg = 0")}, "deleted"
            ).alias("change_type"),
            *self.tracked,
            "start_dttm",
            *(
                lag(name).over(window).alias(f"closed_{name}")
                for name in ("start_dttm", "end_dttm")
            ),
        )

    def as_of(self, history: DataFrame, timestamp: Column) -> DataFrame:
        """Return the versions valid at ``timestamp``. Tombstones are included only in parity mode."""
        if self.mode is Mode.PARITY:
            return history.where(timestamp.between(col("start_dttm"), col("end_dttm")))
        return history.where(_is_valid_at(timestamp)).where("deleted_flg = 0")

    def known_on(self, history: DataFrame, batch_date: date) -> DataFrame:
        """Return the history as it was after the ``batch_date`` snapshot, before any later one was applied."""
        known_versions = self._with_days(history).where(
            col("opened_on") <= date_literal(batch_date)
        )
        end_dttm = when(
            col("closed_on") > date_literal(batch_date), timestamp_literal(OPEN_END)
        ).otherwise(col("end_dttm"))
        return known_versions.withColumn("end_dttm", end_dttm).select(*history.columns)

    def across_feeds(self, history: DataFrame) -> DataFrame:
        """Merge the feeds of a corrected-mode history into non-overlapping versions per key.

        The latest active version takes precedence, with ties broken by the lowest feed value.
        """
        if not self.feed:
            return history
        change_points = history.select(
            *self.keys, col("start_dttm").alias("_at")
        ).distinct()
        active_versions = lookup_join(
            change_points,
            history.where("deleted_flg = 0"),
            self.keys,
            where=_is_valid_at(col("_at")),
        )
        age = (col("_at") - col("start_dttm")).alias("age")
        latest_version = F.min(struct(age, *self.feed, *self.tracked)).alias("_newest")
        next_start = lead("_at").over(Window.partitionBy(*self.keys).orderBy("_at"))
        return (
            active_versions.groupBy(*self.keys, "_at")
            .agg(latest_version)
            .select(
                *self.keys,
                *(f"_newest.{name}" for name in self.tracked),
                col("_at").alias("start_dttm"),
                coalesce(next_start, timestamp_literal(OPEN_END)).alias("end_dttm"),
                isnull("_newest.age").cast("int").alias("deleted_flg"),
            )
        )

    def version_id(self) -> Column:
        """Return a 128-bit surrogate key for a version that is stable across reruns and needs no shared counter."""
        return md5(to_json(struct(*self.identity, "start_dttm")))

    def _by_day(self) -> WindowSpec:
        return Window.partitionBy(*self.identity).orderBy("batch_date")

    def _gap(self) -> Column:
        return interval_literal(timedelta(seconds=1 if self.mode is Mode.PARITY else 0))

    def _sightings(self, deduplicated: DataFrame) -> DataFrame:
        values = struct(*self.tracked).alias("_values")
        return deduplicated.select(
            *self.identity, values, "batch_date", lit(0).alias("deleted_flg")
        )

    def _with_days(self, versions: DataFrame) -> DataFrame:
        """Add the snapshot dates ``opened_on`` and ``closed_on``. Open versions close on the ``OPEN_END`` date."""
        if "opened_on" in versions.columns:
            return versions
        closed_on = to_date(
            least(col("end_dttm") + self._gap(), timestamp_literal(OPEN_END))
        )
        return versions.withColumns(
            {"opened_on": to_date("start_dttm"), "closed_on": closed_on}
        )

    def _openings(
        self, observations: DataFrame, snapshot_dates: DataFrame
    ) -> DataFrame:
        """Return one row per version start, with its ``_values``, snapshot values (``_listed``) and previous state."""
        window = self._by_day()
        is_parity = self.mode is Mode.PARITY
        baseline_values = (first if is_parity else lag)("_values").over(window)
        prev_state_cols = {
            "_values_before": baseline_values,
            "_flag_before": lag("deleted_flg").over(window),
        }
        states = self._with_absences(observations, snapshot_dates, every_day=is_parity)
        states = states.withColumns({"_listed": col("_values"), **prev_state_cols})
        if not is_parity:
            return states.where(
                "NOT (_values <=> _values_before AND deleted_flg <=> _flag_before)"
            )
        has_changed = any_of(
            col(f"_values.{name}") != col(f"_values_before.{name}")
            for name in self.tracked
        )
        version_starts = states.where(
            expr("_flag_before IS NULL OR deleted_flg = 1") | has_changed
        )
        return version_starts.withColumn("_values", col("_values_before"))

    def _with_absences(
        self, observations: DataFrame, snapshot_dates: DataFrame, every_day: bool
    ) -> DataFrame:
        """Add a tombstone for the first snapshot of each gap in a key's presence, or for all if ``every_day``."""
        calendars = snapshot_dates.groupBy(*self.feed).agg(
            sort_array(collect_set("batch_date")).alias("_calendar")
        )
        next_seen = lead("batch_date").over(self._by_day())
        if self.feed:
            observations = lookup_join(
                observations, calendars, self.feed, nulls_match=True
            ).withColumn("_next_seen", next_seen)
        else:
            observations = observations.withColumn("_next_seen", next_seen).withColumn(
                "_calendar", calendars.scalar()
            )

        # A version carried forward from before the first snapshot date gets position 0.
        position = expr("int(array_position(_calendar, batch_date))")
        n_absent = (
            expr(
                "int(coalesce(array_position(_calendar, _next_seen) - 1, array_size(_calendar)))"
            )
            - position
        )
        absent_dates = F.slice(
            "_calendar",
            position + 1,
            n_absent if every_day else least(n_absent, lit(1)),
        )
        dates = concat(array("batch_date"), coalesce(absent_dates, array()))
        return observations.withColumn("_day", explode(dates)).select(
            *self.identity,
            "_values",
            expr("if(_day = batch_date, deleted_flg, 1) AS deleted_flg"),
            col("_day").alias("batch_date"),
        )


def join_point_in_time(
    facts: DataFrame,
    history: DataFrame,
    on: Keys,
    timestamp_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join each fact to the version that was valid at its ``timestamp_col``."""
    return salted_lookup_join(
        facts,
        history,
        on,
        salt=timestamp_col,
        where=_is_valid_at(col(timestamp_col)),
        hot=hot,
    )


def format_versions_for_export(versions: DataFrame) -> DataFrame:
    """Drop storage columns and cast validity bounds to strings, so downstream tools need not handle the year 2999."""
    bounds = {
        name: col(name).cast("string")
        for name in versions.columns
        if name.endswith("_dttm")
    }
    return versions.withColumns(bounds).drop("version_id", "opened_on", "closed_on")


def _is_valid_at(timestamp: Column) -> Column:
    return (col("start_dttm") <= timestamp) & (timestamp < col("end_dttm"))
