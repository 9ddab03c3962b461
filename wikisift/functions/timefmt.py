"""Dump timestamps and calendar buckets, always in UTC."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

DUMP_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def epoch_seconds(ts: Column | str) -> Column:
    """'2018-05-01T00:00:00Z' -> 1525132800, whatever the session time zone.

    The pattern letter X reads the trailing Z as an offset, so the result is
    UTC; a text that does not parse gives null.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(F.try_to_timestamp(c, F.lit(DUMP_TIMESTAMP_FORMAT)))


def utc_date(epoch: Column | str) -> Column:
    """The UTC calendar date of an epoch-seconds value.

    Built from whole days since 1970-01-01, so the session time zone plays
    no part.
    """
    c = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int"))


def month_of(epoch: Column | str) -> Column:
    """'yyyy-MM' of an epoch-seconds value, in UTC."""
    return F.date_format(utc_date(epoch), "yyyy-MM")


def utc_hour_start(epoch: Column | str) -> Column:
    """Start of the UTC hour holding an epoch-seconds value, as a timestamp."""
    c = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.timestamp_seconds(c - F.pmod(c, F.lit(3600)))


def month_index(epoch: Column | str) -> Column:
    """Whole calendar months since year 0 of an epoch-seconds value, in UTC
    (year * 12 + month - 1), so that month windows are integer ranges."""
    d = utc_date(epoch)
    return (F.year(d) * F.lit(12) + F.month(d) - F.lit(1)).cast("int")
