"""Series, caseloads, refreshed crimes and department packages, against answers worked out by hand or by plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from casebook.plans import caseload, versions
from tests.cases import write_tables

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1, 12)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def crime(i, at=START, place=1, kind="Theft", detective=1):
    return i, at, place, kind, detective


def test_series_end_after_a_pause_longer_than_the_gap(spark):
    edge = dt.timedelta(microseconds=1)
    crimes = [crime(1), crime(1), crime(2, START + 28 * DAY, kind=" THEFT "), crime(3, START + 56 * DAY + edge),
              crime(4, START + 56 * DAY + edge, kind="thEft"), crime(4, START + 80 * DAY), crime(5, START, place=2), crime(5, START + DAY, place=2),
              crime(6, START, None), crime(7, START, None), crime(8, START, 3, "Car  theft"), crime(9, START, 3, "car\ttheft")]
    got = rows(caseload.repeat_crime_series(spark, write_tables(spark, crime_reports=crimes)))
    assert got == [(1, "theft", START, START + 28 * DAY, 2), (1, "theft", START + 56 * DAY + edge, START + 80 * DAY, 2),
                   (3, "car theft", START, START, 2)]


def test_series_match_a_plain_loop(spark):
    pick = random.Random(4)
    crimes = [crime(pick.randrange(150), START + dt.timedelta(hours=pick.randrange(-20000, 20000)), pick.randrange(3)) for _ in range(200)]
    expected = []
    for place in range(3):
        run = []
        for at, i in [*sorted((c[1], c[0]) for c in crimes if c[2] == place), (dt.datetime.max, None)]:
            if run and at - run[-1][0] > 9 * DAY:
                if len({i for _, i in run}) > 1:
                    expected.append((place, "theft", run[0][0], run[-1][0], len({i for _, i in run})))
                run = []
            run.append((at, i))
    assert rows(caseload.repeat_crime_series(spark, write_tables(spark, crime_reports=crimes), gap_days=9)) == sorted(expected, key=str)


def staff(i, department=1):
    return i, "A B", 1, 1, department


def test_new_detectives_even_out_caseloads(spark):
    pick = random.Random(6)
    roster = [staff(i) for i in range(8)] + [staff(8, None), staff(9, None)]
    for share in (3, 12):
        crimes = [crime(i, detective=min(pick.randrange(share), 9) if i % 3 else None) for i in range(90)]
        crimes += [crime(0, kind="Fraud", detective=None), crime(1, detective=77), *crimes[:20]]
        folder = write_tables(spark, crime_reports=crimes, detective_roster=roster)
        got = dict(rows(caseload.reassign_unhandled_crimes(spark, folder)))
        handled = {c[0] for c in crimes if c[4] in range(8)}
        assert set(got) == {c[0] for c in crimes} - handled and got
        before = Counter(d for _, d in {(c[0], c[4]) for c in crimes if c[4] in range(8)})
        after = before + Counter(got.values())
        assert set(got.values()) <= set(range(8))
        assert max(after[d] for d in got.values()) <= min(after[d] for d in range(8)) + 1


def test_crimes_without_anybody_to_handle_them(spark):
    folder = write_tables(spark, crime_reports=[crime(1), crime(2)], detective_roster=[staff(1, None)])
    assert rows(caseload.reassign_unhandled_crimes(spark, folder)) == [(1, None), (2, None)]
    folder = write_tables(spark, crime_reports=[crime(1)], detective_roster=[staff(1)])
    assert rows(caseload.reassign_unhandled_crimes(spark, folder)) == []


def test_slots_of_one_worker_are_cut_into_ranges(spark):
    loads = spark.createDataFrame([(1, 0), (2, 20)], "worker long, load long")
    got = Counter(tuple(r) for r in caseload.even_slots(loads, 25, chunk=4).collect())
    assert got == Counter([(1, n) for n in range(23)] + [(2, n) for n in range(20, 23)])


def change(i, crime_id, op, kind="Arson"):
    return (i, crime_id, op, START, *((None,) * 4 if op == "D" else (START, None, kind, 5)))


def test_staffing_counts_each_day(spark):
    pick = random.Random(2)
    first = dt.date(2024, 1, 1)
    history = [(pick.choice([1, 2, 3, 4, None]), pick.randrange(3), first + pick.randrange(60) * DAY, first + pick.randrange(60) * DAY) for _ in range(40)]
    history += [(5, 1, first + 50 * DAY, dt.date(5999, 12, 31)), *history[:5]]
    got = versions.department_staffing_timeline(spark, write_tables(spark, assignment_history=history)).collect()
    for n in [*range(-1, 70), 9999]:
        day = first + n * DAY
        held = {}
        for who in range(1, 6):
            best = min(((-h[2].toordinal(), h[1]) for h in history if h[0] == who and h[2] <= day <= h[3]), default=None)
            if best:
                held[who] = best[1]
        assert Counter(held.values()) == {r.department: r.detectives_num for r in got if r.valid_from <= day <= r.valid_to}
    spans = sorted((r.department, r.valid_from, r.valid_to, r.detectives_num) for r in got)
    assert all(a[0] != b[0] or a[2] + DAY < b[1] or a[2] + DAY == b[1] and a[3] != b[3] for a, b in zip(spans, spans[1:]))
