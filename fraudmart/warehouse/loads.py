"""Load dimensions and staged daily feeds into the warehouse.

Each daily load takes the batch ``days`` to write. It ignores rows from other days and overwrites
only those partitions, so it is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, to_date, when
from pyspark.sql.types import StructType

from fraudmart.functions.logic import first_matching_label
from fraudmart.functions.money import amount_value
from fraudmart.functions.times import date_literal, is_in_dates
from fraudmart.operators.constraints import is_too_long, find_orphan_keys
from fraudmart.operators.joins import flag_members, lookup_join
from fraudmart.rules.holders import cardholders, find_new_blacklist_entries
from fraudmart.schemas import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    OPERATION,
    TERMINAL,
    text_columns,
)
from fraudmart.session import cached, materialize
from fraudmart.sources.tables import LOADED
from fraudmart.warehouse.catalog import Warehouse


def load_dimensions(
    warehouse: Warehouse, clients: DataFrame, accounts: DataFrame, cards: DataFrame
) -> None:
    """Overwrite the three dimensions and the cardholder lookup, enforcing unique keys and referential integrity."""
    is_loaded = col("status") == LOADED
    with (
        cached(validate_dimension(clients, CLIENTS)) as clients,
        cached(
            validate_dimension(accounts, ACCOUNTS, "client", clients.where(is_loaded))
        ) as accounts,
        cached(
            validate_dimension(cards, CARDS, "account", accounts.where(is_loaded))
        ) as cards,
    ):
        for validated in (clients, accounts, cards):
            warehouse.vet(validated)
        holders = cardholders(
            clients.where(is_loaded), accounts.where(is_loaded), cards.where(is_loaded)
        )
        warehouse.replace_together(
            clients=clients, accounts=accounts, cards=cards, cardholders=holders
        )


def validate_dimension(
    df: DataFrame,
    schema: StructType,
    foreign_key: str | None = None,
    parent_df: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate a dimension, adding a ``source_rows`` count and a validation ``status`` to each row.

    The primary key is the schema's first column. Non-null ``foreign_key`` values must be keys of ``parent_df``.
    """
    key = schema.names[0]
    distinct_rows = df.groupBy(*schema.names).agg(count("*").alias("source_rows"))
    duplicate_keys = (
        distinct_rows.groupBy(key)
        .agg(count("source_rows").alias("_variants"))
        .where("_variants > 1")
    )
    flagged = lookup_join(distinct_rows, duplicate_keys, key)
    violations = {
        "null key": isnull(key),
        "repeated key": isnotnull("_variants"),
        "too long": is_too_long(text_columns(schema)),
    }
    if foreign_key:
        flagged = flag_members(
            flagged, parent_df, {foreign_key: parent_df.columns[0]}, "_has_parent"
        )
        violations["no parent"] = isnotnull(foreign_key) & ~col("_has_parent")
    return flagged.select(
        *distinct_rows.columns, first_matching_label(violations, LOADED).alias("status")
    )


def load_transactions(
    warehouse: Warehouse,
    transactions: DataFrame,
    days: Sequence[date],
    cards: DataFrame | None = None,
) -> None:
    """Load transactions, quarantining those with overlong text or a card that is not in ``cards``.

    ``cards`` defaults to the warehouse's card dimension.
    """
    validated = validate_transactions(
        filter_by_batch_dates(transactions, days),
        warehouse.cards.read() if cards is None else cards,
    )
    warehouse.transactions.replace_partitions(
        as_stored_transactions(validated), days, warehouse.vet
    )


def validate_transactions(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Add a ``status`` column: ``'too long'``, ``'unknown card'`` or ``'loaded'``."""
    # Finding unknown cards needs only the card column. Once materialized, the result has a known size and is
    # nearly always small enough for Spark to broadcast, which avoids shuffling the wide rows by card.
    unknown_cards = materialize(
        find_orphan_keys(transactions, "card_num", cards, "card_num"), "unknown-cards"
    )
    violations = {
        "too long": is_too_long(text_columns(OPERATION)),
        "unknown card": isnotnull("n_rows"),
    }
    flagged = lookup_join(transactions, unknown_cards, {"card_num": "missing_key"})
    return flagged.select(
        *transactions.columns, first_matching_label(violations, LOADED).alias("status")
    )


def as_stored_transactions(transactions: DataFrame) -> DataFrame:
    """Add the derived columns of the transaction table, and defaults for ``status`` and ``file_path``."""
    df = _with_defaults(transactions, status=lit(LOADED), file_path=lit(None))
    event_day = when(col("status") == LOADED, to_date("transaction_date"))
    return df.withColumns({"amount_value": amount_value(), "event_dt": event_day})


def load_blacklist(
    warehouse: Warehouse, entries: DataFrame, days: Sequence[date]
) -> None:
    """Load raw blacklist entries, including duplicates, and refresh the listings table."""
    if not days:
        return
    entries = filter_by_batch_dates(entries, days)
    first_day = min(days)
    warehouse.vet(find_overlong_rows(entries, BLACKLIST))
    warehouse.blacklist.replace_partitions(
        _with_defaults(entries, file_path=lit(None)), days
    )
    affected_days = [
        day
        for day in {*warehouse.listings.days(), *warehouse.blacklist.days()}
        if day >= first_day
    ]
    existing = warehouse.listings.read(
        day for day in warehouse.listings.days() if day < first_day
    )
    warehouse.listings.replace_partitions(
        find_new_blacklist_entries(warehouse.blacklist.read(affected_days), existing),
        affected_days,
    )


def load_snapshots(
    warehouse: Warehouse, snapshots: DataFrame, days: Sequence[date]
) -> None:
    """Load terminal snapshots and merge them into the history, quarantining null and duplicate ids.

    A day with no rows is not treated as a snapshot and deletes nothing. If a snapshot arrives late or
    is redelivered, the history is rebuilt from that day onward using the stored snapshots.
    """
    if not days:
        return
    versioning = warehouse.versioning
    batch = filter_by_batch_dates(snapshots, days)
    _validate_load_order({*warehouse.snapshots.days(), *days}, warehouse.load_times())
    warehouse.vet(find_invalid_snapshot_rows(warehouse, batch))
    accepted = versioning.kept_rows(batch).withColumn("status", lit(LOADED))
    validated = accepted.unionByName(versioning.left_out_rows(batch))

    # Both tables track a load number. If the history lags, an earlier merge failed, so reprocess its days too.
    metadata = warehouse.snapshots.notes
    first_day = min(days)
    if metadata.get("load_no") != warehouse.history.notes.get("load_no"):
        first_day = min(first_day, date.fromisoformat(metadata["changed_from"]))
    load_no = metadata.get("load_no", 0) + 1
    warehouse.snapshots.replace_partitions(
        validated, days, load_no=load_no, changed_from=first_day.isoformat()
    )
    _rebuild_history(warehouse, first_day, load_no)


def load_snapshot_at(
    warehouse: Warehouse,
    snapshots: DataFrame,
    day: date,
    load_ts: datetime | None = None,
) -> None:
    """Run :func:`load_snapshots` for one day, effective at ``load_ts`` (the run timestamp by default)."""
    set_load_time(warehouse, day, load_ts or warehouse.run_ts)
    load_snapshots(warehouse, snapshots, [day])


def set_load_time(warehouse: Warehouse, day: date, load_ts: datetime) -> None:
    """Record ``load_ts`` as the effective time of the snapshot for ``day``. Times must strictly increase by day."""
    _validate_load_order(
        {*warehouse.snapshots.days(), day}, warehouse.load_times() | {day: load_ts}
    )
    warehouse.record_load_times({day: load_ts})


def find_invalid_snapshot_rows(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Return the rows of ``snapshots`` that would fail a strict load, with the reason in ``status``."""
    rejected = warehouse.versioning.left_out_rows(snapshots)
    return rejected.unionByName(
        find_overlong_rows(snapshots, TERMINAL).select(*rejected.columns)
    )


def find_overlong_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Return rows with an overlong value in any text column of ``schema``, with ``status`` set to ``'too long'``."""
    return df.where(is_too_long(text_columns(schema))).withColumn(
        "status", lit("too long")
    )


def repair_history(
    warehouse: Warehouse, snapshots: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Load late-arriving snapshots and return the history with new or changed versions flagged as ``repaired``."""
    previous_history = warehouse.history.read()
    load_snapshots(warehouse, snapshots, days)
    unchanged = previous_history.withColumn("repaired", lit(False))
    return lookup_join(
        warehouse.history.read(), unchanged, previous_history.columns, nulls_match=True
    ).fillna(True, ["repaired"])


def filter_by_batch_dates(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the rows whose ``batch_date`` is in ``days``."""
    return df.where(is_in_dates("batch_date", days))


def _rebuild_history(warehouse: Warehouse, first_day: date, load_no: int) -> None:
    versioning = warehouse.versioning
    snapshot_days = [day for day in warehouse.snapshots.days() if day >= first_day]
    affected_days = [day for day in warehouse.history.days() if day >= first_day]
    base_versions = warehouse.history.read(affected_days).where(
        col("opened_on") < date_literal(first_day)
    )
    versions = versioning.extend(
        base_versions,
        warehouse.snapshots.read(snapshot_days),
        warehouse.snapshots.delivered(snapshot_days),
    )
    timestamped = versioning.stamped(versions, warehouse.load_times())
    warehouse.history.replace_partitions(timestamped, affected_days, load_no=load_no)
    warehouse.define_current_view()


def _validate_load_order(days: set[date], load_times: dict[date, datetime]) -> None:
    effective_times = [
        (day, load_times.get(day, datetime.combine(day, time())))
        for day in sorted(days)
    ]
    for (day, effective_ts), (next_day, next_effective_ts) in pairwise(effective_times):
        if next_effective_ts <= effective_ts:
            raise ValueError(
                f"the snapshot of {next_day} must take effect after that of {day}, at {effective_ts}"
            )


def _with_defaults(df: DataFrame, **defaults: Column) -> DataFrame:
    return df.select(
        "*",
        *(
            value.alias(name)
            for name, value in defaults.items()
            if name not in df.columns
        ),
    )
