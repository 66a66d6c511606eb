"""A small bank dataset dense with edge cases and data quality issues. All people and numbers are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

from tests.support import HEADER, march

# The dates are non-contiguous and extend past the jobs' default cutoff into a daylight saving time transition.
DAYS = [date(2021, 2, 28), march(1), march(3), march(13), march(14)]
OVERLONG_TEXT = "я" * 129
CITIES = [
    "Север",
    "Юг",
    "СЕВЕР",
    "Юг ",
    "",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
    None,
]
AMOUNTS = [
    "1",
    "-3,5",
    "0.07",
    "9999999999999999,99",
    "NA",
    "1e3",
    " 5",
    "5\n",
    "1,234",
    "1" * 17,
    "",
    None,
]
GAP_SECONDS = [0, 0, 0.25, 1, 40, 300, 599.5, 600, 1799, 1800, 3599.999, 3600, 86_400]


def tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    transactions = _generate_transactions(rng)
    expiry_dates = [
        None,
        date(2030, 1, 1),
        date(2030, 1, 1),
        date(2021, 4, 2),
        date(2021, 4, 3),
        march(2),
        *DAYS,
    ]
    clients = [
        (
            f"C{number}",
            rng.choice(["Иванов", "ИВАНОВ", "Иванова", "Ивонов", "Петров", "", None]),
            rng.choice(["Ян", "Яна", None]),
            rng.choice(["Ильич", None]) if number else OVERLONG_TEXT,
            rng.choice([date(1980, 1, 1), date(1990, 1, 1), None]),
            rng.choice([f"P{number}", f"P{number}", f"P{number // 2}", "", None]),
            rng.choice(expiry_dates),
            rng.choice([f"F{number}", f"F{number + 1}", f"P{number}", "", None]),
        )
        for number in range(24)
    ]
    accounts = [
        (f"A{n}", rng.choice(expiry_dates), _key(rng, "C", 26), march(1))
        for n in range(20)
    ]
    cards = [(f"K{n}", _key(rng, "A", 22), march(1)) for n in range(30)] + [
        ("", "A1"),
        (OVERLONG_TEXT, "A1"),
        ("T1", None),
    ]
    snapshots = [
        (
            f"T{n}",
            rng.choice(["POS"] * 6 + ["ATM", None]),
            rng.choice([CITIES[n % 2]] * 14 + CITIES),
            "ул. 1",
            day,
        )
        for day in DAYS[:-1]
        for n in range(10)
        if rng.random() < 0.8
    ]
    blacklist_dates = [None, date(2020, 1, 1), *DAYS]
    blacklist = [
        (rng.choice(blacklist_dates), _key(rng, "P", 40), rng.choice([march(2), *DAYS]))
        for _ in range(25)
    ]
    reviews = [
        (rng.choice(transactions)[0], rng.choice([True, False, False, None]))
        for _ in range(150)
    ]
    return {
        "bank_clients": _inject_bad_keys(rng, clients),
        "bank_accounts": _inject_bad_keys(rng, accounts),
        "bank_cards": _inject_bad_keys(rng, cards),
        "card_transactions": transactions,
        "terminal_snapshots": _inject_bad_keys(rng, snapshots)
        + [(None, "POS", "Юг", OVERLONG_TEXT, march(5))],
        "passport_blacklist": blacklist + blacklist[:3],
        "fraud_reviews": reviews + [(None, True), ("never delivered", True)],
        "transaction_files": list(FILES.items()),
    }


def _key(rng: random.Random, prefix: str, cardinality: int) -> str | None:
    return None if rng.random() < 0.05 else f"{prefix}{rng.randrange(cardinality)}"


def _inject_bad_keys(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Add exact duplicates, rows with null keys, and duplicate keys with conflicting values."""
    duplicates, null_key_rows, key_rows, value_rows = (
        rng.sample(rows[1:], 2) for _ in range(4)
    )
    conflicting_rows = [
        (key_row[0], *value_row[1:]) for key_row, value_row in zip(key_rows, value_rows)
    ]
    return (
        rows
        + duplicates
        + [(None, *row[1:]) for row in null_key_rows]
        + conflicting_rows
    )


def _generate_transactions(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(110):
        card = rng.choice(["K0", "K0", "", "T1", None] + [f"K{rng.randrange(33)}"] * 8)
        event_time = datetime.combine(rng.choice(DAYS), time()) + timedelta(
            minutes=rng.choice([-20, 0, 110, 700, 1430])
        )
        results = rng.choice(
            [
                ["REJECT"] * 6 + ["SUCCESS"],
                ["SUCCESS", "SUCCESS", "REJECT", "reject", None],
            ]
        )
        for step in range(rng.randrange(1, 12)):
            event_time += timedelta(
                seconds=rng.choice(GAP_SECONDS[:8] * 2 + GAP_SECONDS)
            )
            expected_batch_date = next(
                (day for day in DAYS if day >= event_time.date()), DAYS[-1]
            )
            rows.append(
                (
                    f"{len(rows):04}" if rng.random() < 0.93 else _key(rng, "00", 40),
                    rng.choice([event_time] * 60 + [None, None, datetime(1970, 1, 1)]),
                    rng.choice([f"{100 - step},50"] * 30 + AMOUNTS),
                    card,
                    rng.choice(["PAYMENT", "WITHDRAW"] * 20 + [None, OVERLONG_TEXT]),
                    rng.choice(results),
                    _key(rng, "T", 11),
                    expected_batch_date if rng.random() < 0.85 else rng.choice(DAYS),
                )
            )
    redelivered = [(*row[:-1], rng.choice(DAYS)) for row in rng.sample(rows, 25)]
    misdated = [
        ("old", datetime(21, 3, 1), "1", "K1", "PAYMENT", "REJECT", "T1", DAYS[1])
    ]
    duplicates = [
        ("0001", march(1, "12:00:00"), "7", "K2", "PAYMENT", "REJECT", "T2", march(1))
    ] * 60
    return rows + rng.sample(rows, 15) + redelivered + misdated + duplicates


_TRANSACTION_LINE = "007;2021-03-01 10:00:00;5,00;K1;PAYMENT;SUCCESS;T1"

# Malformed files, each named for its expected validation status, and valid files covering every allowed format variant.
FILES = {
    "accepted/plain/transactions_01032021.txt": f"{HEADER}\n{_TRANSACTION_LINE}\n{_TRANSACTION_LINE}",
    "accepted/windows/transactions_28022021.txt": f"\N{ZERO WIDTH NO-BREAK SPACE}\r\n{HEADER}\r\n\r\n{_TRANSACTION_LINE}\r\n",
    "accepted/quoted/transactions_01032021.txt": f'{HEADER}\n"a;b";"";"say ""NA""";;NA;5" x 7"\n;',
    "accepted/reordered/transactions_02032021.txt": f"terminal;fee;{HEADER}\nT9;{OVERLONG_TEXT};{_TRANSACTION_LINE}",
    "accepted/numbers/transactions_02032021.txt": f"{HEADER};fee;Fee;n\n{_TRANSACTION_LINE};1.5;;-4\n{_TRANSACTION_LINE};{'9' * 19};;07",
    "accepted/no lines/transactions_02032021.txt": f"{HEADER};extra\n",
    "bad name/day/transactions_30022021.txt": f"{HEADER}\n{_TRANSACTION_LINE}",
    "bad name/none/transactions_today.txt": "",
    "missing header/empty/transactions_01032021.txt": "",
    "missing header/case/transactions_01032021.txt": f"{HEADER.title()}\n{_TRANSACTION_LINE}",
    "missing header/blank/transactions_01032021.txt": "a;;b\n1;2;3",
    "bad line/surplus/transactions_01032021.txt": f"{HEADER}\n{_TRANSACTION_LINE}\n1;yesterday;;;;;;",
    "bad line/quote/transactions_01032021.txt": f'{HEADER}\n1;unchecked;"5\n{_TRANSACTION_LINE}',
    "bad line/header/transactions_01032021.txt": f'{HEADER};"note\n{_TRANSACTION_LINE}',
    "too long/id/transactions_01032021.txt": f"{HEADER}\n{OVERLONG_TEXT};never",
    "bad time/many/transactions_01032021.txt": f"{HEADER}\n1;2021-02-30 10:00:00;;nobody\n\n{_TRANSACTION_LINE}\n"
    '3;"2021-03-01 25:00:00"\n4;2021-03-01T10:00:00\n5;2021-3-1 10:00:00\n6;2021-03-01 10:00:00 ',
    "unknown card/padded/transactions_01032021.txt": f"{HEADER}\n{_TRANSACTION_LINE}\n1;;;K1 ",
}
