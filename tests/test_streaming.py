import datetime as dt
import os
import random
from collections import Counter

import pytest
from tidewatch.sources.store import level_store
from tidewatch.streaming.jobs import stream_backfill

T0 = dt.datetime(2025, 1, 5, 2, 45)
H = dt.timedelta(hours=1)


def plain_backfill(rows, stored):
    """The same backfill file by file: inserted readings and refusals."""
    added, refusals = {}, []
    for name in sorted({r[3] for r in rows}, key=str.encode):
        own = [r for r in rows if r[3] == name]
        bad = Counter(r[0] for r in own if not r[1].startswith("2025-01-"))
        new = Counter((r[0], r[1]) for r in own if r[1].startswith("2025-01-") and (r[0], r[1]) not in stored | added.keys())
        repeated = {k: n for k, n in new.items() if n > 1}
        if bad or repeated:
            refusals += [(name, "repeated_key", *k, n) for k, n in repeated.items()] + [(name, "bad_time", s, None, n) for s, n in bad.items()]
        else:
            added |= {(r[0], r[1]): (r[2], name) for r in own if (r[0], r[1]) in new}
    return added, refusals


def land_history(spark, rows, folder):
    writer = spark.createDataFrame(rows, "station string, ts_text string, level_text string, source_file string").write
    writer.mode("append").partitionBy("source_file").option("header", "true").option("ignoreTrailingWhiteSpace", "false").csv(folder)


@pytest.mark.parametrize("seed", [1, 2])
def test_backfill_of_many_files_equals_one_file_after_another(spark, scratch, seed):
    """Made-up files that repeat readings of their own and of earlier files, some with unreadable times."""
    rng = random.Random(seed)
    time = lambda: f"2025-01-{rng.randrange(1, 29):02d} 02:45:00" if rng.random() < 0.995 else rng.choice(["", "2025-02-30 01:00:00"])
    rows = [(rng.choice(["A", "A ", "É"]), time(), str(rng.randrange(9)), f"f{i:02d}.csv") for i in range(40) for _ in range(rng.randrange(5, 15))]
    stored = {("A", "2025-01-01 02:45:00"), ("É", "2025-01-02 02:45:00")}
    store = level_store(os.path.join(scratch, "levels")).ensure(spark)
    store.append(spark.createDataFrame([(s, t, None) for s, t in stored], "station string, t string, level double").selectExpr("station", "cast(t as timestamp_ntz) ts", "level"))
    history = os.path.join(scratch, "history")
    for names in (range(20), range(20, 40), []):
        wave = [r for r in rows if int(r[3][1:3]) in names]
        if wave:
            land_history(spark, wave, history)
        log = stream_backfill(spark, history, store, os.path.join(scratch, "cp"), os.path.join(scratch, "log"))
    added, refusals = plain_backfill(rows, stored)
    assert len(refusals) > 5 and added
    text = lambda ts: ts and str(ts)
    assert {(r.station, str(r.ts)): (f"{r.level:.0f}", r.source_file) for r in log.added.collect()} == added
    assert sorted(((r[0], r[1], r[2], text(r[3]), r[4]) for r in log.refusals.collect()), key=str) == sorted(refusals, key=str)
    assert store.read(spark).count() == len(added) + len(stored)
