"""Builders of small event tables for tests (all values are made up)."""

import datetime as dt

from subfunnel.schema import EVENT_SCHEMA

INSTALL = dt.date(2024, 1, 1)
RECEIVED = dt.datetime(2024, 3, 1, 12, 0, 0)


def event(user, payment_type, offset, country="United States", refund=False, theme="dark", install=INSTALL, **kw):
    """One event row; ``offset`` days after install (None for a missing event date)."""
    row = {
        "user_id": user,
        "install_date": install,
        "subscription_name": kw.get("subscription_name", "premium_weekly"),
        "payment_type": payment_type,
        "event_date": None if offset is None or install is None else install + dt.timedelta(days=offset),
        "country": country,
        "device_family": kw.get("device_family", "phone"),
        "device_type": kw.get("device_type", "model_01"),
        "os_version": kw.get("os_version", "17.10"),
        "language": kw.get("language", "en"),
        "system_theme": theme,
        "refund": refund,
        "transaction_id": kw.get("transaction_id", f"txn_{abs(hash((user, payment_type, offset, kw.get('copy', 0)))) % 16**16:016x}"),
        "received_at": kw.get("received_at", RECEIVED),
    }
    return tuple(row[f.name] for f in EVENT_SCHEMA.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def edge_case_rows():
    """23 rows covering the cleaning, population and region rules."""
    rows = [event("a", "free_trial", 0)]
    rows += [event("a", "recurrent", d) for d in (7, 14, 21, 28, 35, 42)]
    rows += [event("b", "free_trial", 0, "Germany", theme=None)]
    rows += [event("c", "free_trial", 0, "Spain"), event("c", "recurrent", 7, "Spain", refund=True)]
    rows += [event("d", "free_trial", -1, "Canada")] + [event("d", "recurrent", d, "Canada") for d in (7, 14)]
    rows += [event("e", "free_trial", 0, "Mexico", refund=None)]
    rows += [event("e", "recurrent", 7, "Mexico", refund=None, copy=i) for i in (0, 1)]
    rows += [event("f", "free_trial", 0, "France"), event("f", "recurrent", 7, "Australia")]
    rows += [event("g", "recurrent", 7, None)]
    rows += [event("h", "other", 0, "Japan")]
    rows += [event("i", "free_trial", None, "Chile")]
    rows += [event(None, "free_trial", 0, "Japan"), event(None, "recurrent", 7, "Japan")]
    return rows


# Users per number of weekly payments in the golden cohort (every user has one trial).
GOLDEN_PAYMENTS = {0: 2070, 1: 286, 2: 141, 3: 99, 4: 67, 5: 524}


def golden_rows():
    rows, n = [], 0
    for payments, users in GOLDEN_PAYMENTS.items():
        for _ in range(users):
            u = f"user{n:05d}"
            n += 1
            rows.append(event(u, "free_trial", 0))
            rows += [event(u, "recurrent", 7 * k) for k in range(1, payments + 1)]
    return rows
