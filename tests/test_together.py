"""Items used in the same sessions, against a count in plain Python.

The events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations

from civitas.operators.together import used_together
from tests.compare import assert_same_rows

START = dt.datetime(2026, 7, 1)


def _events(rng):
    """Sessions of up to five events, some longer than one gap, an hour or more apart."""
    rows, sessions = [], []
    for host in range(40):
        at = START + dt.timedelta(seconds=rng.randrange(3600))
        for _ in range(3):
            used = set()
            for _ in range(rng.randrange(1, 6)):
                item = rng.choice(["/a", "/b", "/Z", "/\u00e9", None, rng.randbytes(1000).hex()])
                rows.append((f"h{host}", at, item))
                used.add(item)
                at += dt.timedelta(seconds=rng.choice((0, 5, 1799, 1800)))
            sessions.append(used - {None})
            at += dt.timedelta(seconds=3601)
    return rows, sessions


def test_pairs_equal_a_plain_count_and_rare_items_are_stored_once(spark, scratch_dir):
    rows, sessions = _events(random.Random(3))
    events = spark.createDataFrame(rows + [(None, START, "/a"), ("h1", None, "/b")], "host string, time timestamp_ntz, item string")
    n = Counter(item for used in sessions for item in used)
    pairs = Counter(pair for used in sessions for pair in combinations(sorted(used), 2))
    want = [(a, b, v, v * len(sessions) / (n[a] * n[b])) for (a, b), v in pairs.items() if v * 1000 >= 50 * len(sessions)]
    assert len(want) > 3
    assert_same_rows(used_together(events, "host", "time", "item", scratch_dir, per_mille=50), want)
    stored = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(scratch_dir) for f in files)
    assert stored < 1.5 * sum(len(item or "") for _, _, item in rows)
