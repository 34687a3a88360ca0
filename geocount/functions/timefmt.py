"""Instants, cutoffs and calendar texts.

Cutoffs are typed as ``yyyyMMdd`` (midnight) or ``yyyyMMddHHmmss``; both are
UTC instants and inclusive.  Texts are produced with ``date_format`` in a UTC
session (see :func:`geocount.config.use_utc`).
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_CUTOFF_RE = re.compile(r"^[0-9]{8}([0-9]{6})?$")


def parse_cutoff(text: str) -> dt.datetime:
    """Parse an 8 or 14 digit cutoff into an aware UTC datetime; raise on bad input."""
    text = text.strip(" \t")
    if not _CUTOFF_RE.fullmatch(text):
        raise ValueError(f"cutoff must be yyyyMMdd or yyyyMMddHHmmss, got {text!r}")
    fmt = "%Y%m%d%H%M%S" if len(text) == 14 else "%Y%m%d"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)


def cutoff_literal(cutoff: str | dt.datetime) -> Column:
    """A timestamp literal for a cutoff given as text or datetime (naive means UTC)."""
    if isinstance(cutoff, str):
        cutoff = parse_cutoff(cutoff)
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    text = cutoff.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(text + "+00:00"), "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")


def cutoff_from_text(text: Column) -> Column:
    """Column form of :func:`parse_cutoff`: null unless 8 or 14 ASCII digits forming a real instant."""
    t = F.regexp_replace(text, r"^[ \t]+|[ \t]+$", "")
    digits8 = t.rlike(r"^[0-9]{8}\z")
    digits14 = t.rlike(r"^[0-9]{14}\z")
    return (
        F.when(digits8, F.try_to_timestamp(F.concat(t, F.lit("000000Z")), F.lit("yyyyMMddHHmmssX")))
        .when(digits14, F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyyMMddHHmmssX")))
    )


CALENDAR_FORMATS = {
    "year": "yyyy",
    "month": "MM",
    "year_month": "yyyyMM",
    "date": "yyyyMMdd",
    "time": "HHmmss",
    "hour": "HH",
    "minute": "mm",
    "second": "ss",
    "stamp": "yyyyMMddHHmmss",
}


def stamp14(ts: Column | str) -> Column:
    """yyyyMMddHHmmss text of an instant (UTC session)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyyMMddHHmmss")
