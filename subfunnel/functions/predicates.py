"""Row predicates of the event feed.

All of them are built-in Catalyst expressions, so simple ones reach the
Parquet scan as pushed filters and the rest stay inside whole-stage codegen.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment types that carry meaning; every other spelling is neither.
TRIAL_TYPE = "free_trial"
PAYMENT_TYPE = "recurrent"


def is_trial(payment_type: str = "payment_type") -> Column:
    """True for a trial start; exact text, so 'FREE_TRIAL' is not a trial."""
    return F.coalesce(F.col(payment_type) == F.lit(TRIAL_TYPE), F.lit(False))


def is_payment(payment_type: str = "payment_type") -> Column:
    """True for a weekly renewal; exact text, so 'recurrent ' is not one."""
    return F.coalesce(F.col(payment_type) == F.lit(PAYMENT_TYPE), F.lit(False))


def not_refunded(refund: str = "refund") -> Column:
    """False only for a refunded row; a missing flag keeps the row."""
    return ~F.col(refund).eqNullSafe(F.lit(True))


def dated_on_or_after_install(event: str = "event_date", install: str = "install_date") -> Column:
    """Both dates present and the event not before the install (same day kept)."""
    return F.col(event).isNotNull() & F.col(install).isNotNull() & (F.col(event) >= F.col(install))


def dated_before_install(event: str = "event_date", install: str = "install_date") -> Column:
    """Both dates present and the event strictly before the install."""
    return F.col(event).isNotNull() & F.col(install).isNotNull() & (F.col(event) < F.col(install))


def is_clean(event: str = "event_date", install: str = "install_date", refund: str = "refund") -> Column:
    """The validity rule every funnel and LTV job applies; never NULL."""
    return not_refunded(refund) & dated_on_or_after_install(event, install)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def received_between(ts: str, first_day: dt.date, end_day: dt.date) -> Column:
    """Instants on UTC days first_day up to, not including, end_day.

    A plain range on the column itself, so the Parquet scan receives it as a
    pushed filter and skips row groups outside the range, unlike a test on
    the derived UTC date.
    """
    start = dt.datetime(first_day.year, first_day.month, first_day.day, tzinfo=dt.timezone.utc)
    end = dt.datetime(end_day.year, end_day.month, end_day.day, tzinfo=dt.timezone.utc)
    c = F.col(ts)
    return (c >= F.lit(start)) & (c < F.lit(end))


def week_start(date: str | Column) -> Column:
    """The Monday on or before a date."""
    c = F.col(date) if isinstance(date, str) else date
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday is 0 days back.
    return F.date_sub(c, (F.dayofweek(c) + F.lit(5)) % F.lit(7))
