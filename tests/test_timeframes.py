"""Parsing of wall-clock text and trailing-window edges."""

import datetime as dt

import pytest

from ledgerlens.functions.timeframes import AsOf, parse_event_date, parse_event_ts
from pyspark.sql import functions as F

# Made-up timestamps in the layouts found in the ledger export.
CASES = [
    ("2025-03-31 07:00:00.114000", dt.date(2025, 3, 31), dt.datetime(2025, 3, 31, 7, 0, 0)),
    ("2025-03-29T00:30:00-07:00", dt.date(2025, 3, 29), dt.datetime(2025, 3, 29, 0, 30, 0)),
    ("2024-11-08T20:25:55Z", dt.date(2024, 11, 8), dt.datetime(2024, 11, 8, 20, 25, 55)),
    ("2024-08-30", dt.date(2024, 8, 30), dt.datetime(2024, 8, 30)),
    ("2024-11-09 xx", dt.date(2024, 11, 9), None),
    ("2025-07-04 25:61:00", dt.date(2025, 7, 4), None),
    ("2025-02-30 10:00:00", None, None),
    ("2025-13-01 08:00:00", None, None),
    ("2025-3-1 10:00:00", None, None),
    ("31/12/2024 21:15", None, None),
    ("0000-00-00 00:00:00", None, None),
    ("N/A", None, None),
    ("", None, None),
    ("  ", None, None),
    (None, None, None),
]


def test_parsing(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
    got = df.select("s", parse_event_date(F.col("s")).alias("d"), parse_event_ts(F.col("s")).alias("t")).collect()
    assert [(r["s"], r["d"], r["t"]) for r in got] == CASES


@pytest.mark.parametrize("clock,days,first", [
    ("2025-12-31 12:00:00", 7, dt.date(2025, 12, 25)),
    ("2025-12-31 12:00:00", 28, dt.date(2025, 12, 4)),
    ("2025-12-31 00:00:00", 7, dt.date(2025, 12, 24)),
])
def test_window_start(clock, days, first):
    assert AsOf.parse(clock).window_start(days) == first
