"""The saved dashboard tables, map layer and place suggestions against reference SQL and all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from helpers import assert_same_rows, duck_for
from incidentscope.plans import cleaning_job


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_correction_log_equals_comparing_neighbours(spark, odd):
    log = cleaning_job.correction_log(spark, odd)
    found = {(r["id"], r["received_at"], r["field"]) for r in log.collect()}
    held = {}
    for r in spark.read.parquet(f"{odd}/raw_incidents.parquet").collect():
        held.setdefault(r["id"], {})[r["received_at"]] = r.asDict()
    same = lambda a, b: a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))
    wanted = set()
    for id_, by_time in held.items():
        times = sorted(by_time)
        for before, after in zip(times, times[1:], strict=False):
            old, new = by_time[before], by_time[after]
            wanted |= {(id_, after, c) for c in old if c != "received_at" and not same(old[c], new[c])}
    assert found == wanted and log.count() == len(wanted) > 0
