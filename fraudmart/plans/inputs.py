"""Datasets derived from an input directory, and defaults shared by the jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fraudmart.modes import Mode
from fraudmart.operators.constraints import deduplicate_and_drop_conflicts
from fraudmart.rules import corrected, parity
from fraudmart.rules.holders import cardholders
from fraudmart.rules.terminals import terminal_versioning
from fraudmart.session import scratch_path
from fraudmart.sources.staging import Staging

# Default run date and expiry cutoff for jobs.
DEFAULT_DAY = date(2021, 3, 3)


class Inputs(Staging):
    """Datasets computed directly from an input directory, without loading it into a warehouse first."""

    @property
    def unique_clients(self) -> DataFrame:
        return deduplicate_and_drop_conflicts(self.clients, "client_id")

    @property
    def unique_accounts(self) -> DataFrame:
        return deduplicate_and_drop_conflicts(self.accounts, "account")

    @property
    def unique_cards(self) -> DataFrame:
        return deduplicate_and_drop_conflicts(self.cards, "card_num")

    @property
    def holders(self) -> DataFrame:
        return cardholders(self.unique_clients, self.unique_accounts, self.unique_cards)

    @property
    def history(self) -> DataFrame:
        return terminal_versioning().build(self.snapshots)

    @property
    def parity_history(self) -> DataFrame:
        return terminal_versioning(Mode.PARITY).build(self.snapshots)

    def report(self, run_date: date = DEFAULT_DAY) -> DataFrame:
        """Build the corrected report from all input data."""
        hits_df = corrected.apply_all_rules(
            self.transactions, self.holders, self.blacklist, self.history
        )
        return corrected.as_report(hits_df, run_date)

    def parity_report(
        self, cutoff: date = DEFAULT_DAY, run_date: date = DEFAULT_DAY
    ) -> DataFrame:
        """Build the parity report from all input data."""
        hits_df = parity.all_rules(
            self.transactions, self.holders, self.blacklist, self.parity_history, cutoff
        )
        return parity.as_report(hits_df, run_date)


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, or in a new scratch directory if none is given."""
    return f"{output_dir}/{name}" if output_dir else scratch_path(spark, name)
