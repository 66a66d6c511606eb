"""Test the parity report rules that share a single pass over the transactions."""

from __future__ import annotations

from datetime import date

import pytest

from fraudmart.plans.rules import fraud_report_parity
from fraudmart.rules.policy import INVALID_ACCOUNT, SUSPICIOUS_SUM
from tests.support import march, write_bank_tables


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_null_timestamps_are_reported_once_and_do_not_start_a_burst(
    request, session, tmp_path
):
    minutes = [*range(50), 49]
    timestamps = [None] * 200 + [march(2, f"10:{minute:02}:00") for minute in minutes]
    folder = write_bank_tables(
        tmp_path,
        bank_clients=[{"client_id": "C", "passport_num": "P"}],
        bank_accounts=[("A", date(2020, 1, 1), "C")],
        bank_cards=[("K", "A")],
        card_transactions=[
            (str(index), ts, "1", "K", "PAYMENT", "REJECT", "T", march(2))
            for index, ts in enumerate(timestamps)
        ],
    )
    report = fraud_report_parity(request.getfixturevalue(session), folder)
    # The account rule reports 50 distinct timestamps plus null.
    # A burst precedes all but the first 3 of the 51 rows with a timestamp.
    assert dict(report.groupBy("event_type").count().collect()) == {
        INVALID_ACCOUNT: 51,
        SUSPICIOUS_SUM: 48,
    }
