"""Validity filters applied before any funnel or LTV computation.

The decision is made per row, never per user, and nothing is deduplicated:
a row stored twice is kept twice.  Each filter is a single ``where`` of
built-in predicates, so the refund test and the not-null tests reach the
Parquet scan as pushed filters.
"""

from pyspark.sql import DataFrame

from subfunnel.functions.predicates import dated_before_install, dated_on_or_after_install, is_clean, not_refunded


def drop_refunds(events: DataFrame) -> DataFrame:
    """Drop refunded rows; a false or missing refund flag keeps the row."""
    return events.where(not_refunded())


def drop_pre_install(events: DataFrame) -> DataFrame:
    """Keep rows dated on or after install; a missing date drops the row."""
    return events.where(dated_on_or_after_install())


def clean_events(events: DataFrame) -> DataFrame:
    """Both validity filters at once: the input of every funnel and LTV job."""
    return events.where(is_clean())


def events_before_install(events: DataFrame) -> DataFrame:
    """Rows dated strictly before their install date (both dates present)."""
    return events.where(dated_before_install())
