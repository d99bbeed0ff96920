"""State of the silent-node alerts: when each node was last heard, in microseconds.

This module is shipped to the Python workers by value (see :mod:`kerbside.streaming.jobs`),
so it imports only pandas and the standard library.
"""

from __future__ import annotations

import pandas as pd

MICROS_PER_HOUR = 3_600_000_000


def span_ends(hours: int):
    """Of each node's rows in a batch, the first and last ``heard`` in every span of ``hours`` hours."""
    def reduce(batches):
        for pdf in batches:
            spans = pdf.groupby(["node_id", pdf["heard"] // (hours * MICROS_PER_HOUR)])["heard"]
            yield pdf.loc[pd.concat([spans.idxmin(), spans.idxmax()]).unique()]

    return reduce


def alerts(hours: int, slack_ms: int):
    """The state function of :func:`kerbside.streaming.jobs.silent_node_alerts`.

    A timer goes off once the watermark, which trails the latest arrival by ``slack_ms``, shows
    that the node has been silent for too long.
    """
    limit = hours * MICROS_PER_HOUR

    def rows(node, silences) -> pd.DataFrame:
        last, resumed = zip(*silences)
        return pd.DataFrame({"node_id": [node] * len(last), "last": last, "resumed": pd.array(resumed, "Int64")})

    def update(key, chunks, state):
        if state.hasTimedOut:
            yield rows(key[0], [(state.get[0], None)])
            return
        heard = sorted({int(t) for pdf in chunks for t in pdf["heard"]})
        times = [state.get[0] if state.exists else heard[0], *heard]
        silences = [(a, b) for a, b in zip(times, times[1:]) if b - a > limit]
        last = max(times)
        state.update((last,))
        state.setTimeoutTimestamp(max((last + limit) // 1000 - slack_ms, state.getCurrentWatermarkMs() + 1))
        if silences:
            yield rows(key[0], silences)

    return update
