"""Properties: transfers conserve size, and the interval join equals a day-by-day expansion."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casebook.operators.temporal import interval_join
from casebook.plans import maintenance
from casebook.plans.common import table


def test_transfer_conserves_total_size(spark, sf001):
    dets = table(spark, sf001, "detective_roster")
    deps = table(spark, sf001, "police_departments")
    known = deps.select(F.col("department_id").alias("department"))
    staffed = dets.join(known, "department", "left_semi")
    # Move every staffed detective to the next department id that exists, wrapping around.
    ids = sorted(r.department_id for r in deps.select("department_id").collect())
    nxt = {a: b for a, b in zip(ids, ids[1:] + ids[:1])}
    moves = [(r.detective_id, nxt[r.department]) for r in staffed.select("detective_id", "department").collect()]
    before = deps.agg(F.sum("department_size")).first()[0]
    after_df = maintenance.transfer_detectives(spark, sf001, moves)
    assert after_df.agg(F.sum("department_size")).first()[0] == before
    moved = {r.department_id: r.department_size for r in after_df.collect()}
    counts = Counter(r.department for r in staffed.select("department").collect())
    for d in ids:
        expected = {r.department_id: r.department_size for r in deps.collect()}[d] - counts[d] \
            + sum(c for src, c in counts.items() if nxt[src] == d)
        assert moved[d] == expected


day0 = dt.date(2020, 1, 1)
ranges = st.tuples(st.integers(0, 3), st.integers(0, 30), st.integers(-3, 12))


def _rows(draws, value):
    return [(i, f"{value}{n}", day0 + dt.timedelta(days=s), day0 + dt.timedelta(days=s + length))
            for n, (i, s, length) in enumerate(draws)]


def _days(lo, hi):
    return [lo + dt.timedelta(days=k) for k in range((hi - lo).days + 1)]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=st.lists(ranges, max_size=6), right=st.lists(ranges, max_size=6))
def test_interval_join_matches_day_expansion(spark, left, right):
    lrows, rrows = _rows(left, "L"), _rows(right, "R")
    schema = "detective_id bigint, v string, valid_from date, valid_to date"
    l = spark.createDataFrame(lrows, schema).withColumnRenamed("v", "a")
    r = spark.createDataFrame(rrows, schema).withColumnRenamed("v", "b")
    got = Counter()
    for row in interval_join(l, r, "detective_id", "valid_from", "valid_to", ["a"], ["b"]).collect():
        for d in _days(row.valid_from, row.valid_to):
            got[(row.detective_id, row.a, row.b, d)] += 1
    want = Counter()
    rids, lids = {x[0] for x in rrows}, {x[0] for x in lrows}
    for i, a, lf, lt in lrows:
        if i not in rids:
            for d in _days(lf, lt):
                want[(i, a, None, d)] += 1
            continue
        for j, b, rf, rt in rrows:
            if j == i:
                for d in _days(max(lf, rf), min(lt, rt)):
                    want[(i, a, b, d)] += 1
    for j, b, rf, rt in rrows:
        if j not in lids:
            for d in _days(rf, rt):
                want[(j, None, b, d)] += 1
    assert got == want
