"""Operators on visits, links, names and periods against plain versions.

All hosts, pages, names and lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from civitas.operators.asof import with_last_time
from civitas.operators.editdistance import similar_pairs
from civitas.operators.history import first_state, state_at, with_state
from civitas.operators.intervals import open_per_minute
from civitas.operators.pagerank import page_rank
from civitas.operators.templates import text_templates
from civitas.plans.weblog_visitors import daily_host_sketches, hosts_in_ranges

NOON = dt.datetime(2026, 7, 1, 12)


def after(seconds):
    return NOON + dt.timedelta(seconds=seconds)


def test_last_time_carries_over_blocks(spark):
    rng = random.Random(1)
    times = [None, 0, 5, 9, 10, 11, 3600, 7300, 90_000]
    rows = [(i, rng.choice(["a", "b", None]), rng.choice(times)) for i in range(120)]
    good = [(rng.choice(["a", "c", None]), rng.choice(times[:7])) for _ in range(15)]
    schema = "id int, k string, t timestamp_ntz"
    events = spark.createDataFrame([(i, k, t if t is None else after(t)) for i, k, t in rows], schema)
    states = spark.createDataFrame([(k, t if t is None else after(t)) for k, t in good], "k string, t timestamp_ntz")
    for block in (10, 3600):
        got = {r.id: r.last for r in with_last_time(events, states, "k", "t", "last", block).collect()}
        for i, k, t in rows:
            earlier = [u for own, u in good if own == k and None not in (k, t, u) and u <= t]
            assert got[i] == (after(max(earlier)) if earlier else None)


def test_open_intervals_equal_a_count_by_seconds(spark, scratch_dir):
    rng = random.Random(2)
    spans = [(0, 0), (59, 60), (60, 60), (3599, 3600), (7100, 20_000), (90_000, 90_000)]
    spans += [(s, s + rng.randrange(400)) for s in (rng.randrange(9000) for _ in range(60))]
    frame = spark.createDataFrame([(after(a), after(b)) for a, b in spans], "a timestamp_ntz, b timestamp_ntz")
    levels, touching = Counter(), defaultdict(set)
    for i, (a, b) in enumerate(spans):
        levels.update(range(a, b + 1))
        for minute in range(a // 60, b // 60 + 1):
            touching[minute].add(i)
    want = {(after(m * 60), len(own), max(levels[s] for s in range(m * 60, m * 60 + 60))) for m, own in touching.items()}
    got = [tuple(r) for r in open_per_minute(frame, "a", "b", f"{scratch_dir}/spans").collect()]
    assert len(got) == len(want) and set(got) == want
    assert open_per_minute(frame.limit(0), "a", "b", f"{scratch_dir}/none").collect() == []


def test_host_estimates_stay_near_on_every_range(spark):
    rng = random.Random(3)
    seen = {day: {rng.randrange(30_000) for _ in range(rng.choice([1, 20, 3000, 9000]))} for day in range(9)}
    rows = [(f"h{h}", NOON + dt.timedelta(days=day)) for day, hosts in seen.items() for h in hosts]
    frame = spark.createDataFrame(rows + [("h", None)], "host string, timestamp timestamp_ntz")
    got = {(r.first_date, r.last_date): r.hosts_approx for r in hosts_in_ranges(daily_host_sketches(frame)).collect()}
    assert len(got) == 45
    for (first, last), estimate in got.items():
        exact = len(set().union(*(seen[d] for d in range(int(first[-2:]) - 1, int(last[-2:])))))
        assert abs(estimate - exact) <= 0.05 * exact


def test_page_rank_solves_its_equation(spark, scratch_dir):
    rng = random.Random(4)
    links = {(f"p{rng.randrange(12)}", f"p{rng.choice([0, 0, rng.randrange(20)])}"): rng.randrange(1, 9) for _ in range(40)}
    links["loop", "loop"] = 3
    frame = spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "source string, target string, times int")
    rank = {r["page"]: r["rank"] for r in page_rank(frame, f"{scratch_dir}/ranks", tolerance=1e-8).collect()}
    assert set(rank) == {p for link in links for p in link} and abs(sum(rank.values()) - 1) < 1e-9
    out = Counter()
    for (a, _), n in links.items():
        out[a] += n
    idle = sum(r for p, r in rank.items() if not out[p])
    for page, own in rank.items():
        linked = sum(rank[a] * n / out[a] for (a, b), n in links.items() if b == page)
        assert abs(own - (0.15 / len(rank) + 0.85 * (linked + idle / len(rank)))) < 1e-7
    assert page_rank(frame.limit(0), f"{scratch_dir}/none").collect() == []


def test_templates_star_what_varies(spark, scratch_dir):
    rows = [("f", i, f"GET /{i} now") for i in range(11)] + [("a", i, f"POST {i}") for i in range(9)] + [("f", 99, ""), ("f", 98, " ")]
    frame = spark.createDataFrame(rows, "file string, line int, value string")
    got = {r.template: (r.lines, r.example) for r in text_templates(frame, "value", ["file", "line"], scratch_dir + "/t").collect()}
    assert got == {"GET * now": (11, "GET /0 now"), "": (1, ""), " ": (1, " ")} | {f"POST {i}": (1, f"POST {i}") for i in range(9)}


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_are_all_found(spark):
    rng = random.Random(5)
    names = ["", "a", "ab", "ba", "sol", "SOL", "niño", "nino", "𝄞sol", "ño", "ño", " sol"]
    names += ["".join(rng.choice("aeñ ") for _ in range(rng.randrange(8))) for _ in range(60)]
    left, right = names[::2] + [None, "sol"], names[1::2] + [None, "sol"]
    got = similar_pairs(spark.createDataFrame([(n,) for n in left], "l string"), spark.createDataFrame([(n,) for n in right], "r string"), "l", "r")
    want = {(a, b, plain_distance(a, b)) for a in left for b in right if None not in (a, b) and plain_distance(a, b) <= 2}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(want) and set(found) == want


def test_history_rebuilds_every_state(spark):
    rng = random.Random(6)
    states = [{(rng.randrange(6), rng.choice([None, "x"])) for _ in range(rng.randrange(9))} for _ in range(5)]
    frames = [spark.createDataFrame(sorted(s, key=str), "n int, name string") for s in states]
    history = first_state(frames[0].union(frames[0]))
    for number, frame in enumerate(frames[1:], 2):
        history = with_state(history, frame, number)
    for number, state in enumerate(states, 1):
        rows = [tuple(r) for r in state_at(history, number).collect()]
        assert len(rows) == len(state) and set(rows) == state
    again = with_state(history, frames[-1], len(states) + 1)
    assert again.exceptAll(history).count() == history.exceptAll(again).count() == 0
    assert history.where(F.col("valid_to") < F.col("valid_from")).count() == 0
