"""Synthetic source tables with a high density of edge cases.

Values come from small pools to produce key collisions, ties and duplicates. Dates cluster around
report boundaries, and each table is skewed so that one hot key has about a third of the rows.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from random import Random

# The epoch, all report window boundaries, a leap day, the trial launch and a DST transition.
BOUNDARY_DATES = [
    date(1970, 1, 1),
    date(2017, 1, 1),
    date(2018, 1, 1),
    date(2019, 1, 1),
    date(2020, 1, 1),
    date(2020, 2, 29),
    date(2020, 8, 1),
    date(2021, 1, 1),
    date(2021, 1, 26),
    date(2021, 2, 2),
    date(2021, 2, 8),
    date(2021, 3, 14),
    date(2021, 6, 1),
    date(2021, 7, 25),
    date(2021, 8, 1),
]
TIMES = [time(0), time(2, 30), time(3, 30), time(23, 59, 59, 999_999)]
BAD_DATE_KEYS = [
    None,
    -1,
    0,
    101,
    20210230,
    20211301,
    20210700,
    99991231,
    2_000_000_000,
]

# Edge-case labels: case and whitespace variants, composed and decomposed Unicode, characters that
# sort differently in UTF-8 and UTF-16, and punctuation that needs escaping in delimited files.
COUNTRIES = [
    "Aland",
    "aland ",
    "\u00d1and",
    "N\u0303AND",
    "\uffee",
    "\U0001f30d",
    "",
    "  ",
    None,
]
CHANNELS = ["Direct", "Direct", "Email", "email", "Social", "", None]
DETAILS = ["spring", 'a,"b"\nc', "\uffee", "\U0001f30d", None]
PLANS = [
    "solo_monthly",
    "solo_annual",
    "annual",
    "xannual",
    "\nannual",
    "A_ANNUAL",
    "",
    None,
]
PLATFORMS = (
    ["recurly"] * 4 + ["braintree"] * 3 + ["Braintree", " recurly", "wallet", None]
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def nullable(value, null_rate=0.1):
        return None if rng.random() < null_rate else value

    def skewed_key(hot_key, other_key):
        return hot_key if rng.random() < 1 / 3 else other_key

    def random_date() -> date:
        return choice(BOUNDARY_DATES) + timedelta(
            days=choice([-30, -8, -1, -1, 0, 0, 1])
        )

    def random_timestamp(
        day: date, day_offsets=(0, 0, 0, 1, 2, 3, 9, 400, -1)
    ) -> datetime:
        return datetime.combine(
            day + timedelta(days=choice(day_offsets)), choice(TIMES)
        )

    def random_date_key(day: date) -> int | None:
        nearby_day = day + timedelta(days=choice([-2, -1, 0, 0, 0, 1]))
        return (
            choice(BAD_DATE_KEYS)
            if rng.random() < 0.15
            else int(f"{nearby_day:%Y%m%d}")
        )

    def random_labels() -> tuple:
        return choice(CHANNELS), choice(["Video", None]), choice(DETAILS)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 12)
        rng.shuffle(rows)
        return rows

    session_days = {f"s{i}": random_date() for i in range(150)}

    def random_session(hot_key: str) -> tuple[str | None, date]:
        sessionid = skewed_key(
            hot_key, choice([*session_days, "(not set)", "(not set)", ""])
        )
        return nullable(sessionid), session_days.get(sessionid) or random_date()

    sessions = []
    channel_rows = []
    signups = []
    subscriptions = []
    transactions = []
    for _ in range(400):
        sessionid, day = random_session("(not set)")
        day += timedelta(days=choice([0, 0, 0, 1, 7, 8]))
        visitor_ids = (
            [""]
            if sessionid == "(not set)"
            else [f"0{sessionid}", f"v{choice(range(60))}"]
        )
        content = (
            sessionid,
            nullable(skewed_key("robot", choice(visitor_ids))),
            choice(COUNTRIES),
            nullable(day),
        )
        date_key = random_date_key(day)
        sessions += [
            (*content, date_key, random_timestamp(day))
            for _ in range(choice([1, 1, 1, 2]))
        ]
    for _ in range(300):
        sessionid, day = random_session("(unknown)")
        channel_rows.append((sessionid, *random_labels(), random_timestamp(day)))
    for _ in range(200):
        sessionid, day = random_session("(not set)")
        signups.append(
            (
                skewed_key(0, choice(range(120))),
                sessionid,
                nullable(random_timestamp(day)),
                random_timestamp(day),
            )
        )
    for key in range(300):
        day = random_date()
        locations = (choice([1, 1, 1, 2, 3, 4, -1, 9, None]) for _ in range(2))
        recurring_id = nullable(skewed_key("shared", f"r{choice(range(70))}"), 0.3)
        end_times = (
            nullable(random_timestamp(day, (-1, 0, 0, 1, 14, 15, 45, 60, 61, 365)), 0.3)
            for _ in range(3)
        )
        flags = (nullable(choice([True, False, bias])) for bias in (True, True, False))
        platform = choice(PLATFORMS)
        start_time = nullable(random_timestamp(day, [0]), 0.03)
        subscriptions.append(
            (
                key,
                *locations,
                recurring_id,
                platform,
                start_time,
                *end_times,
                *flags,
                choice(PLANS),
            )
        )
        for _ in range(choice(range(4))):
            coupon_key = choice([0, 0, 1, 2, 3, 4, 5, -1, 9, None])
            transactions.append(
                (
                    nullable(skewed_key(-1, key)),
                    coupon_key,
                    random_date_key(day),
                    random_timestamp(day),
                )
            )
    braintree_copies = [
        (row[0] + 1000, *row[1:3], None, "braintree", *row[5:])
        for row in subscriptions[:90]
    ]

    channels = [(key, *random_labels()) for key in (1, 2, 2, 3, 4)] + [
        (-1, None, None, None)
    ]
    locations = [
        (1, "Aland"),
        (2, "\u00d1and"),
        (2, None),
        (3, "\U0001f30d"),
        (3, "\uffee"),
    ]
    owners = [(key, skewed_key(0, choice(range(150)))) for key in range(20, 320)]
    start_dates = {row[0]: row[5].date() for row in subscriptions if row[5]}
    invoice_rows = []
    for i in range(700):
        key = nullable(skewed_key(-1, choice(range(320))))
        day = start_dates.get(key, random_date()) + timedelta(
            days=choice([-1, 0, 0, 15, 30, 60, 365])
        )
        for version in range(choice([1, 1, 2, 3])):
            period_end = day + timedelta(days=choice([30, 30, 30, 365, 7, 1, 0, -3]))
            amount = nullable(
                choice([0, 100, 101, 1650, 1650, 19_799, 10**15, -5]), 0.05
            )
            status = choice(["paid"] * 8 + ["Paid", "failed", "failed", "void", None])
            invoice_fields = (
                nullable(day, 0.03),
                nullable(period_end, 0.03),
                amount,
                0,
                status,
                random_timestamp(day),
            )
            invoice_rows.append((10 * i + version, i, key, *invoice_fields))
    coupons = [(0, "free", 100), (1, "Gift", 100), (2, "CareFREE", 10), (3, None, None)]
    return {
        "web_sessions": add_duplicates(sessions),
        "session_channels": add_duplicates(channel_rows),
        "signups": add_duplicates(signups),
        "subscriptions": add_duplicates(subscriptions + braintree_copies),
        "subscription_transactions": add_duplicates(transactions),
        "subscription_owners": add_duplicates(owners),
        "invoices": add_duplicates(invoice_rows),
        "channels": channels + channels[3:4],
        "geo_networks": locations + [(4, "ALAND"), (4, "ALAND"), (-1, None)],
        "coupons": coupons
        + [(4, "Half", 50), (4, "Free", None), (5, "Ten", 10), (5, "Ten", 10)],
    }
