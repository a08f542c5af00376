"""Assignment history against a direct computation, with one very busy user."""

import datetime as dt
import random

from feedlens.operators import assignments
from feedlens.sources import ARM_ASSIGNMENTS_SCHEMA


def _expected(rows):
    # Latest-recorded record per (user, assigned_at), then runs of equal arms.
    best = {}
    for aid, user, arm, at, rec, _ in rows:
        if arm is None:
            continue
        key = (user, at)
        if key not in best or (rec, aid) > best[key][0]:
            best[key] = ((rec, aid), arm)
    out = []
    for user in sorted({u for u, _ in best}):
        seq = sorted((at, arm) for (u, at), (_, arm) in best.items() if u == user)
        starts = [s for i, s in enumerate(seq) if i == 0 or seq[i - 1][1] != s[1]]
        for i, (at, arm) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            out.append((user, arm, at, nxt, nxt is None))
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_history_of_a_busy_user(spark):
    # Made-up assignment log: user 1 is reassigned hundreds of times, often within one hour.
    rnd = random.Random(4)
    t0 = dt.datetime(2024, 1, 1)
    rows, aid = [], 0
    for user, n in ((1, 600), (2, 3), (3, 1)):
        t = t0
        for _ in range(n):
            t += dt.timedelta(minutes=rnd.choice([1, 7, 30, 90, 600]))
            arm = rnd.choice([0, 1, 1, None]) if user == 1 else rnd.choice([2, 3])
            aid += 1
            rows.append((aid, user, arm, t, t + dt.timedelta(seconds=5), "initial"))
            if rnd.random() < 0.1:  # logged twice, possibly with another arm
                aid += 1
                rows.append((aid, user, rnd.choice([0, 1]), t, t + dt.timedelta(seconds=9), None))
    df = spark.createDataFrame(rows, ARM_ASSIGNMENTS_SCHEMA)
    got = sorted(
        (tuple(r) for r in assignments.assignment_history(df).collect()), key=lambda r: (r[0], r[2])
    )
    assert got == _expected(rows)
