"""Per-(parameter, day, salt) state for the daily summary stream.

This module is shipped to the Python workers by value (see :mod:`kerbside.streaming.jobs`),
so it imports only pandas and the standard library.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd

OUTPUT_COLUMNS = ("parameter", "day", "salt", "n", "min_value", "max_value", "sum_value")


def close_day(key, chunks, state):
    """Fold a (parameter, day, salt) group's arriving values into its state; emit it once the day closes.

    A day's readings are split over several salts so no task gets all of a busy day; each
    salt emits its partial count, min, max and sum, which readers merge. The state holds
    count, min, max and sum, and the timeout is set to the day's closing instant, so the
    group is emitted exactly once, when the arrival watermark passes it.

    Lines normally land in arrival order, so a day's values arrive before the watermark
    passes its close. Values that land after the watermark has passed their day's close
    (landing out of order by more than the watermark's slack) are dropped as late, whatever
    salt they fall in; a group still holding state for that day is emitted at once without
    them, and no day is emitted twice.
    """
    parameter, day, salt = key
    if state.hasTimedOut:
        n, lo, hi, total = state.get
        state.remove()
        yield _row(parameter, day, salt, n, lo, hi, total)
        return
    chunks = iter(chunks)
    first = next(chunks)
    closes_after = int(first["closes_at_ms"].iloc[0])
    if closes_after < state.getCurrentWatermarkMs():
        for _ in chunks:
            pass
        if state.exists:
            n, lo, hi, total = state.get
            state.remove()
            yield _row(parameter, day, salt, n, lo, hi, total)
        return
    n, lo, hi, total = state.get if state.exists else (0, float("inf"), float("-inf"), 0.0)
    for pdf in (first, *chunks):
        v = pdf["value"]
        n += len(v)
        lo = min(lo, float(v.min()))
        hi = max(hi, float(v.max()))
        total += float(v.sum())
    state.update((n, lo, hi, total))
    state.setTimeoutTimestamp(closes_after)


def _row(parameter, day, salt, n, lo, hi, total) -> pd.DataFrame:
    return pd.DataFrame({
        "parameter": [parameter], "day": [day], "salt": [salt], "n": [n], "min_value": [lo],
        "max_value": [hi], "sum_value": [total],
    })


def closing_millis(day: _dt.date, lateness_days: int) -> int:
    """Epoch ms of 00:00 UTC ``lateness_days + 1`` days after ``day``."""
    start = _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)
    return int((start + _dt.timedelta(days=lateness_days + 1)).timestamp() * 1000)
