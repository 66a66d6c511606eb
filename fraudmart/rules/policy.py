"""Event types and thresholds for the fraud rules."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from fraudmart.functions.operations import REJECT

# The event_type that each rule writes to the report.
INVALID_PASSPORT = "invalid passport"
INVALID_ACCOUNT = "invalid account"
SUSPICIOUS_LOCATION = "suspicious location"
SUSPICIOUS_SUM = "suspicious sum"
EVENT_TYPES = (INVALID_PASSPORT, INVALID_ACCOUNT, SUSPICIOUS_LOCATION, SUSPICIOUS_SUM)


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the two sequence rules. A hit requires an elapsed time strictly below the limit."""

    city_gap: timedelta = timedelta(hours=1)
    burst_length: int = 3
    burst_span: timedelta = timedelta(minutes=30)
    burst_result: str = REJECT

    def __post_init__(self):
        if self.burst_length < 1 or min(self.city_gap, self.burst_span) <= timedelta():
            raise ValueError(f"limits must be positive: {self}")

    @property
    def horizon(self) -> timedelta:
        """The maximum lookback interval of the corrected rules."""
        return max(self.city_gap, self.burst_span)


DEFAULT_THRESHOLDS = RuleThresholds()
