"""Silent-node alerts of landing lines against plain Python, in one run and across restarts."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from kerbside.streaming import jobs
from tests.conftest import first_difference, same_bag
from tests.test_streaming import batch_lines, forget_last_commit, land, stream

START, DAY = dt.datetime(2024, 1, 1), dt.timedelta(days=1)


def expected(rows, latest):
    out, heard = [], {}
    for at, node in sorted(rows, key=lambda r: r[0]):
        if node is not None:
            if node in heard and at - heard[node] > DAY:
                out.append((node, heard[node], at))
            heard[node] = at
    return out + [(node, last, None) for node, last in heard.items() if latest - last > DAY]


@pytest.fixture(scope="module")
def made_up():
    """Arrivals on a six-hour grid, so silences of exactly a day occur; the last line is unusable but moves time on."""
    rng = random.Random(2)
    rows = sorted(((START + dt.timedelta(hours=6 * rng.randint(0, 60)), rng.choice(["a", "b", "c", "c", None])) for _ in range(70)), key=lambda r: r[0])
    return rows + [(START + dt.timedelta(hours=361), "d"), (START + dt.timedelta(hours=385), None)]


def lines_of(schema, rows):
    import pyarrow as pa

    text = ['{"features":{"node_id":"%s"}}' % node if node else "no object" for _, node in rows]
    return pa.table({"line_id": range(len(rows)), "file": ["made-up.jsonl"] * len(rows),
                     "received_at": [at.replace(tzinfo=dt.timezone.utc) for at, _ in rows], "line": text}).cast(schema)


@pytest.mark.parametrize("cuts", [[], [20, 50], [10, 11, 30, 45, 71]])
def test_each_silence_gives_one_alert(spark, scratch_dir, data_root, made_up, cuts):
    schema = pq.read_schema(f"{data_root}/sf0.001/sensor_lines.parquet")
    source, table, progress = (f"{scratch_dir}/{x}" for x in ("landing", "alerts", "progress"))
    for a, b in zip([0, *cuts], [*cuts, len(made_up)]):
        land(source, [lines_of(schema, made_up[a:b])])
        run = lambda: jobs.silent_node_alerts(stream(spark, source, batch_lines(spark, source).schema), table, progress).awaitTermination()
        run()
        got = jobs.current_rows(spark, table, ["node_id", "last_heard"]).collect()
        want = expected(made_up[:b], made_up[b - 1][0])
        assert same_bag(got, want), first_difference(got, want)
    forget_last_commit(progress)
    run()
    assert same_bag(jobs.current_rows(spark, table, ["node_id", "last_heard"]).collect(), want)
