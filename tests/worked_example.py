"""Synthetic bank data for three days in March, with one case for each boundary condition of each rule."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from fraudmart.schemas import TERMINAL
from tests.support import HEADER, march, build_workbook, write_bank_tables

FAR_FUTURE_DATE = date(2030, 1, 1)

PASSPORT_EXPIRIES = {
    1: march(2),
    2: march(3),
    3: None,
    4: FAR_FUTURE_DATE,
    5: FAR_FUTURE_DATE,
}
ACCOUNTS = [(f"A{i}", FAR_FUTURE_DATE, f"C{i}") for i in range(1, 6)] + [
    ("A6", march(2), "C5"),
    ("A7", march(1), None),
]
CARDS = [(f"K{i}", f"A{i}") for i in range(1, 8)] + [("K8", "A5"), ("K9", "A1")]
PASSPORT_OF_CARD = dict(
    K1="P1", K2="P2", K3="P3", K4="P4", K5="P5", K6="P5", K7=None, K8="P5", K9="P1"
)
BLACKLISTED_ON_DAY_2 = ["P3", "P4", "P4"]

# Each terminal's city on days 1 to 3; None if the terminal is missing from that day's snapshot.
CITIES_BY_TERMINAL = {
    "T1": ("North", "North", "North"),
    "T2": ("South", "South", "South"),
    "T3": ("North", "East", "East"),
    "T4": ("West", None, None),
    "T5": ("West", None, "West"),
    "T6": (None, "West", "West"),
    "T7": ("West", "West", "West"),
}

# Maps transaction ID to (card, day, time, terminal, result).
TRANSACTIONS = {
    1: ("K1", 1, "10:00:00", "T1", "SUCCESS"),
    2: ("K1", 3, "10:00:00", "T1", "SUCCESS"),
    3: ("K9", 3, "10:00:00", "T1", "SUCCESS"),
    4: ("K2", 3, "12:00:00", "T1", "SUCCESS"),
    5: ("K3", 2, "09:00:00", "T1", "SUCCESS"),
    6: ("K4", 1, "09:00:00", "T1", "SUCCESS"),
    7: ("K4", 2, "09:00:00", "T1", "SUCCESS"),
    8: ("K6", 2, "09:00:00", "T1", "SUCCESS"),
    9: ("K6", 3, "09:00:00", "T1", "SUCCESS"),
    10: ("K7", 2, "09:00:00", "T1", "SUCCESS"),
    11: ("K5", 1, "10:00:00", "T1", "SUCCESS"),
    12: ("K5", 1, "10:59:59", "T2", "SUCCESS"),
    13: ("K5", 1, "11:59:59", "T1", "SUCCESS"),
    14: ("K5", 1, "12:05:00", "T9", "SUCCESS"),
    15: ("K5", 1, "12:10:00", "T2", "SUCCESS"),
    16: ("K5", 2, "12:00:00", "T1", "SUCCESS"),
    17: ("K5", 2, "12:10:00", "T3", "SUCCESS"),
    18: ("K8", 1, "23:45:00", "T1", "REJECT"),
    19: ("K8", 1, "23:50:00", "T1", "REJECT"),
    20: ("K8", 1, "23:55:00", "T1", "REJECT"),
    21: ("K8", 2, "00:05:00", "T1", "REJECT"),
    22: ("K8", 2, "00:19:59", "T1", "SUCCESS"),
    23: ("K8", 3, "10:00:00", "T1", "REJECT"),
    24: ("K8", 3, "10:10:00", "T1", "REJECT"),
    25: ("K8", 3, "10:20:00", "T1", "REJECT"),
    26: ("K8", 3, "10:30:00", "T1", "SUCCESS"),
}

DIMENSIONS = {
    "bank_clients": [
        (f"C{i}", f"L{i}", f"F{i}", None, None, f"P{i}", expiry, f"N{i}")
        for i, expiry in PASSPORT_EXPIRIES.items()
    ],
    "bank_accounts": ACCOUNTS,
    "bank_cards": CARDS,
}
FEEDS = {
    "card_transactions": [
        (
            str(txn_id),
            march(day, time_str),
            "10,50",
            card,
            "PAYMENT",
            result,
            terminal,
            march(day),
        )
        for txn_id, (card, day, time_str, terminal, result) in TRANSACTIONS.items()
    ],
    "terminal_snapshots": [
        (
            terminal,
            "POS",
            city,
            None if (terminal, day) == ("T7", 1) else "Main Street",
            march(day),
        )
        for terminal, cities in CITIES_BY_TERMINAL.items()
        for day, city in enumerate(cities, 1)
        if city
    ],
    "passport_blacklist": [
        (march(2), passport, march(2)) for passport in BLACKLISTED_ON_DAY_2
    ],
}


def write_as_tables(data_dir: Path) -> str:
    return write_bank_tables(data_dir, **DIMENSIONS, **FEEDS)


def write_as_raw_files(data_dir: Path) -> str:
    """Write the dimensions as tables and the feeds as daily text files and workbooks for a single office."""
    write_bank_tables(
        data_dir, skip=[*FEEDS, "transaction_files", "workbook_files"], **DIMENSIONS
    )
    (data_dir / "head office").mkdir()
    for day in map(march, (1, 2, 3)):
        transactions, terminals, blacklist = (
            [row[:-1] for row in feed if row[-1] == day] for feed in FEEDS.values()
        )
        lines = [HEADER, *(";".join(map(str, row)) for row in transactions)]
        files = {
            f"transactions_{day:%d%m%Y}.txt": "\n".join(lines).encode(),
            f"terminals_{day:%d%m%Y}.xlsx": build_workbook(
                [TERMINAL.names, *terminals]
            ),
            f"passport_blacklist_{day:%d%m%Y}.xlsx": build_workbook(
                [("date", "passport"), *(map(str, row) for row in blacklist)]
            ),
        }
        for name, content in files.items():
            (data_dir / "head office" / name).write_bytes(content)
    return str(data_dir)
