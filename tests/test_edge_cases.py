"""Semantic corner cases on small tables built here, including odd rows.

All names, ids, documents and crime lines below, malformed ones included,
are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter


from pyspark.sql import functions as F

from casebook.operators.aggregates import positions
from casebook.operators.hierarchy import forest_levels
from casebook.operators.relational import salted_join
from casebook.plans import (
    dashboard, documents, history, lookups, maintenance, reports,
)
from tests.cases import write_tables

T = dt.datetime
D = dt.date


def crime(i, when, place=None, kind="Theft", det=None):
    return (i, when, place, kind, det)


def det(i, exp, solved, dep, name="Ann Example"):
    return (i, name, exp, solved, dep)


def sus(i, age, town="Town", crimes=1, name="Sam Example", at=T(2020, 1, 1)):
    return (i, name, "f", age, town, crimes, at)


def dep(i, size=10):
    return (i, "1 Main St", size, "(555) 012-3456", "dept@example.org")


def test_year_bound_is_midnight(spark):
    folder = write_tables(spark, crime_reports=[
        crime(1, T(2003, 12, 31, 0, 0)), crime(2, T(2003, 12, 31, 12, 0)),
        crime(3, T(2003, 1, 1)), crime(3, T(2003, 1, 1)), crime(4, T(2002, 12, 31, 23, 59))])
    got = [r.crime_id for r in lookups.crimes_in_year(spark, folder, 2003).collect()]
    assert got == [3, 3, 1]


def test_greater_than_all_rules(spark):
    rows = [sus(1, 30, "A"), sus(2, 40, "B"), sus(3, None, "B"), sus(4, 50, "C")]
    folder = write_tables(spark, suspect_records=rows)
    ids = lambda town: sorted(r.suspect_id for r in lookups.suspects_older_than_town(spark, folder, town).collect())
    assert ids("A") == [2, 4]
    assert ids("B") == []            # a null age in the set blocks every row
    assert ids("Nowhere") == [1, 2, 3, 4]   # empty set: all rows, null ages too


def test_rounding_half_away_from_zero(spark):
    folder = write_tables(spark, detective_roster=[
        det(1, 1, 4, 10), det(2, 1, 27, 10), det(3, 1, -2, 20), det(4, 1, -3, 20)])
    got = {r.detective_id: (r.dept_mean_rounded, r.deviation)
           for r in lookups.solved_deviation_from_department(spark, folder).collect()}
    assert got == {1: (16, -12), 2: (16, 11), 3: (-3, 1), 4: (-3, 0)}


def test_suspect_count_is_null_without_links(spark):
    folder = write_tables(
        spark, crime_reports=[crime(1, T(2020, 1, 1), kind="Robbery", det=7),
                              crime(2, T(2020, 1, 2), kind="Robbery")],
        detective_roster=[det(7, 1, 1, None, "Dee Example")],
        suspect_links=[(5, 1), (5, 1)], suspect_records=[sus(5, 30), sus(5, 31)])
    got = {r.crime_id: (r.detective_name, r.suspects_num)
           for r in lookups.crimes_by_type_with_detective(spark, folder, "Robbery").collect()}
    assert got == {1: ("Dee Example", 4), 2: (None, None)}


def test_recency_labels(spark):
    folder = write_tables(spark, crime_reports=[
        crime(1, T(2026, 1, 1)), crime(2, T(2025, 12, 31)), crime(3, T(2024, 6, 30, 13, 0)),
        crime(4, T(2024, 6, 30, 11, 0)), crime(5, T(1900, 1, 1)), crime(6, T(2030, 1, 1)), crime(7, None)])
    got = {r.crime_id: r.when_label for r in
           lookups.crime_age_labels(spark, folder, T(2026, 6, 30, 12, 0)).collect()}
    assert got == {1: "This year", 2: "Last year", 3: "1 years ago", 4: "2 years ago",
                   5: "12 years ago", 6: "-3 years ago", 7: None}


def test_best_department_ties_and_empty(spark):
    folder = write_tables(spark, police_departments=[dep(1), dep(2), dep(3)],
                          detective_roster=[det(1, 1, 50, 2), det(2, 1, 50, 3), det(3, 1, 0, 1)])
    row = reports.most_productive_department(spark, folder).collect()
    assert [(r.department_id, r.solve_ratio) for r in row] == [(2, 50.0)]
    zero = write_tables(spark, police_departments=[dep(1)], detective_roster=[det(1, 1, 0, 1)])
    assert [(r.department_id, r.solve_ratio) for r in reports.most_productive_department(spark, zero).collect()] \
        == [(None, None)]


def test_top_k_total_order_with_nulls(spark):
    folder = write_tables(spark, crime_reports=[
        crime(9, T(2020, 1, 1), kind=None), crime(9, T(2020, 1, 1), kind="A"), crime(8, T(2020, 1, 1)),
        crime(None, T(2020, 1, 1))])
    got = [(r.position, r.crime_id, r.crime_type) for r in lookups.top_crime_ids(spark, folder, 3).collect()]
    assert sorted(got) == [(1, 9, "A"), (2, 9, None), (3, 8, "Theft")]


def test_temporal_join_known_answer(spark):
    end = D(5999, 12, 31)
    folder = write_tables(
        spark,
        assignment_history=[(7, 31, D(2021, 2, 10), D(2021, 6, 30)), (7, 32, D(2021, 7, 1), D(2022, 1, 4)),
                            (7, 33, D(2022, 1, 5), end), (8, 31, D(2020, 5, 5), D(2020, 5, 9)), (None, 40, D(2020, 1, 1), end)],
        grade_history=[(7, "junior", D(2021, 2, 10), D(2021, 11, 2)), (7, "senior", D(2021, 11, 3), end),
                       (9, "junior", D(2019, 4, 1), D(2019, 4, 2)), (9, "none", D(2019, 8, 1), D(2019, 7, 1))])
    got = Counter(tuple(r) for r in history.assignment_grade_timeline(spark, folder).collect())
    assert got == Counter([
        (7, 31, "junior", D(2021, 2, 10), D(2021, 6, 30)), (7, 32, "junior", D(2021, 7, 1), D(2021, 11, 2)),
        (7, 32, "senior", D(2021, 11, 3), D(2022, 1, 4)), (7, 33, "senior", D(2022, 1, 5), end),
        (8, 31, None, D(2020, 5, 5), D(2020, 5, 9)), (None, 40, None, D(2020, 1, 1), end),
        (9, None, "junior", D(2019, 4, 1), D(2019, 4, 2))])


def test_history_problems(spark):
    folder = write_tables(spark, assignment_history=[
        (1, 10, D(2020, 1, 1), D(2020, 1, 10)), (1, 11, D(2020, 1, 10), D(2020, 1, 20)),
        (1, 12, D(2020, 1, 25), D(2020, 2, 1)), (1, 12, D(2020, 1, 25), D(2020, 2, 1)),
        (2, 13, D(2020, 3, 1), D(2020, 2, 1)), (None, 14, D(2020, 1, 1), D(2020, 1, 2))])
    got = Counter((r.detective_id, r.value, r.problem) for r in history.check_history_ranges(spark, folder).collect())
    assert got == Counter([(1, "10", "overlap"), (1, "11", "overlap"), (1, "11", "gap"),
                          (2, "13", "reversed"), (None, "14", "null_id")])


def test_ladder_ties_and_levels(spark):
    rows = [det(1, 15, 27, 9), det(2, 12, 7, 9), det(3, 4, 32, 9), det(5, 1, 20, 9), det(4, 1, 20, 9),
            det(6, 0, 1, 9), det(7, 0, 1, 9), det(8, 0, 0, 9), det(9, 5, 5, None)]
    folder = write_tables(spark, detective_roster=rows)
    bosses = {r.detective_id: (r.dept_rank, r.boss) for r in history.detective_boss_assignment(spark, folder).collect()}
    assert bosses == {1: (1, None), 2: (2, 1), 3: (3, 1), 4: (4, 2), 5: (4, 2), 6: (5, 3), 7: (5, 3), 8: (6, 4)}
    levels = {r.detective_id: r.boss_level for r in history.detective_boss_levels(spark, folder).collect()}
    assert levels == {i: bosses[i][0] // 2 for i in bosses}


def test_deep_hierarchy_cycles_and_orphans(spark):
    n = 300
    edges = [(i, i - 1 if i > 0 else None) for i in range(n)] + [(1000, 1001), (1001, 1000), (2000, 555)]
    df = spark.createDataFrame(edges, "node bigint, parent bigint")
    got = {r.node: r.level for r in forest_levels(df, "node", "parent").collect()}
    assert got == {i: i for i in range(n)}


def test_documents_null_versus_absent_and_type_change(spark):
    # Documents and patches are invented for the test.
    folder = write_tables(
        spark,
        case_documents=[(1, "crime", '{"a": null, "n": "100"}', T(2026, 1, 1)),
                        (2, "crime", '{"b": {"a": 1}}', T(2026, 1, 1)),
                        (3, "crime", '{"a": 1', T(2026, 1, 1)),
                        (4, "crime", '[1, 2]', T(2026, 1, 1)),
                        (5, "crime", '{"a": 1, "a": 2}', T(2026, 1, 1))],
        document_patches=[(10, 1, '{"n": 101}', T(2026, 2, 1)), (11, 1, '{"n": [1]}', T(2026, 1, 15)),
                          (12, 2, '{"b": null}', T(2026, 2, 1)), (13, 9, '{"x": 1}', T(2026, 2, 1)),
                          (14, 2, '{bad', T(2026, 2, 2))])
    has = {r.doc_id: r.has_key for r in documents.documents_with_key(spark, folder, "a").collect()}
    assert has == {1: True, 2: False, 3: None, 4: None, 5: True}
    patched = {r.doc_id: (json.loads(r.doc) if r.patches_applied else r.doc, r.patches_applied)
               for r in documents.apply_document_patches(spark, folder).collect()}
    assert patched[1] == ({"a": None, "n": 101}, 2)
    assert patched[2] == ({"b": None}, 1)
    assert patched[3] == ('{"a": 1', 0)
    reasons = {r.doc_id: r.reason for r in documents.check_documents_json(spark, folder).collect()}
    assert reasons == {3: "malformed", 4: "not_object", 5: "duplicate_key"}


def test_update_sees_old_table_and_null_predicate(spark):
    folder = write_tables(spark, police_departments=[dep(100, 5), dep(150, None), dep(250, 7)])
    got = {r.department_id: r.department_size for r in maintenance.grow_low_id_departments(spark, folder).collect()}
    assert got == {100: 55, 150: None, 250: 7}
    folder = write_tables(spark, crime_reports=[crime(1, T(2000, 1, 1), kind=None), crime(2, None),
                                                crime(3, T(2000, 1, 1)), crime(4, T(2020, 1, 1))])
    kept = sorted(r.crime_id for r in maintenance.delete_crimes_where(spark, folder).collect())
    assert kept == [1, 2, 4]


def test_insert_from_query_shares_one_id(spark):
    folder = write_tables(spark, crime_reports=[crime(7, T(2020, 1, 1))],
                          detective_roster=[det(1, 1, 1, None, "Twin"), det(2, 1, 1, None, "Twin")],
                          crime_places=[(5, None, None, "Transit", "Rail station"),
                                        (3, None, None, "Transit", "Rail station")])
    rows = maintenance.insert_crime_from_query(spark, folder, "Twin", "2024-01-15").collect()
    new = sorted((r.crime_id, r.crime_place, r.detective) for r in rows if r.crime_id == 8)
    assert new == [(8, 3, 1), (8, 3, 2)]


def test_transfers_strides_and_charges(spark):
    folder = write_tables(spark, police_departments=[dep(1, 10), dep(2, 10), dep(3, 10)],
                          detective_roster=[det(1, 1, 1, 1), det(2, 1, 1, 2), det(3, 1, 1, None)])
    sizes = {r.department_id: r.department_size for r in maintenance.transfer_detectives(
        spark, folder, [(1, 3), (1, 2), (2, 2), (3, 3), (99, 1)]).collect()}
    assert sizes == {1: 9, 2: 11, 3: 11}
    same = {r.department_id: r.department_size for r in maintenance.reduce_department_sizes(
        spark, folder, cur=1, start=1, stride=0, n=3, amount=5).collect()}
    assert same == {1: -5, 2: 10, 3: 10}
    untouched = {r.department_id: r.department_size for r in maintenance.reduce_department_sizes(
        spark, folder, cur=1, start=1, stride=1, n=3, amount=101).collect()}
    assert untouched == {1: 10, 2: 10, 3: 10}
    folder = write_tables(spark, suspect_records=[sus(5, 30, crimes=1), sus(5, 31, crimes=3), sus(6, 30)],
                          suspect_links=[(5, 1), (5, 1), (6, 2), (None, 1)])
    got = sorted((r.suspect_id, r.crimes_num) for r in maintenance.drop_charges(spark, folder, [1]).collect())
    assert got == [(5, -1), (5, 1), (6, 1)]


def test_renumber_swaps(spark):
    folder = write_tables(spark, crime_places=[(1, None, None, "Indoor", "Bar"), (2, None, None, "Indoor", "Bar")],
                          crime_reports=[crime(1, T(2020, 1, 1), place=1), crime(2, T(2020, 1, 1), place=2),
                                         crime(3, T(2020, 1, 1), place=None)])
    got = {r.crime_id: r.crime_place for r in maintenance.renumber_places(spark, folder, [(1, 2), (2, 1)]).collect()}
    assert got == {1: 2, 2: 1, 3: None}


def test_time_spine(spark):
    folder = write_tables(spark, crime_reports=[crime(1, T(2014, 6, 9, 13)), crime(2, T(2014, 6, 10, 4)),
                                                crime(3, T(2014, 6, 10, 20))])
    spine = history.crime_time_spine(spark, folder, T(2014, 6, 9, 6), T(2014, 6, 10, 15), dt.timedelta(hours=7))
    got = sorted((r.slot_start, r.crimes_num) for r in spine.collect())
    assert [n for _, n in got] == [0, 1, 0, 1, 0] and got[0][0] == T(2014, 6, 9, 6) and got[-1][0] == T(2014, 6, 10, 10)
    empty = history.crime_time_spine(spark, folder, T(2014, 6, 12), T(2014, 6, 11), dt.timedelta(hours=7))
    assert empty.count() == 0


def test_age_histogram_counts_before_cut(spark):
    folder = write_tables(spark, suspect_records=[sus(i, 20 + i % 3) for i in range(10)] + [sus(99, None)])
    got = {r.age: r.suspects_num for r in dashboard.panel_age_histogram(spark, folder, 5).collect()}
    assert got == {20: 4, 21: 1}
    allrows = {r.age: r.suspects_num for r in dashboard.panel_age_histogram(spark, folder, 100).collect()}
    assert allrows == {20: 4, 21: 3, 22: 3, None: 1}


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(i, 7 if i % 3 else i % 11, i % 5) for i in range(3000)] + [(-1, None, 0)],
                                "id bigint, k bigint, v bigint")
    small = spark.createDataFrame([(7, "hot"), (7, "hot again"), (1, "one"), (5, "five")], "k bigint, label string")
    for how in ["inner", "left"]:
        plain = big.join(small, "k", how)
        salted = salted_join(big, small, "k", how, fraction=0.1, buckets=8)
        assert salted.select(*plain.columns).exceptAll(plain).isEmpty()
        assert plain.exceptAll(salted.select(*plain.columns)).isEmpty()



def test_salted_join_spreads_copies_of_one_row(spark):
    copies = [(1, 7, 0)] * 4000
    others = [(i, i % 50, i % 5) for i in range(2, 2002)]
    big = spark.createDataFrame(copies + others, "id bigint, k bigint, v bigint").repartition(8)
    small = spark.createDataFrame([(7, "hot"), (3, "three")], "k bigint, label string")
    for how in ["inner", "left"]:
        plain = big.join(small, "k", how)
        salted = salted_join(big, small, "k", how, fraction=0.1)
        assert salted.select(*plain.columns).exceptAll(plain).isEmpty()
        assert plain.exceptAll(salted.select(*plain.columns)).isEmpty()
    saved = {k: spark.conf.get(k) for k in ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_join(big, small, "k", fraction=0.1, buckets=8).where(F.col("id") == 1)
        per_task = [r["n"] for r in joined.groupBy(F.spark_partition_id().alias("p"))
                    .agg(F.count(F.lit(1)).alias("n")).collect()]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sum(per_task) == 4000
    assert len(per_task) >= 3 and max(per_task) < 0.6 * 4000

def test_positions_across_partitions(spark):
    rows = [(i, f"k{(i * 7919) % 5000:05d}") for i in range(5000)]
    df = spark.createDataFrame(rows, "id bigint, key string")
    got = positions(df, [F.col("key").desc()], partitions=7).collect()
    ordered = sorted(got, key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, 5001))
    assert [r.key for r in ordered] == sorted((k for _, k in rows), reverse=True)


def test_size_repair_leaves_nothing_stale(spark):
    deps = [dep(1, 2), dep(2, 5), dep(3, None), dep(4, 0), dep(5, 3), dep(5, 1), dep(None, 9)]
    roster = [det(1, 1, 0, 1), det(2, 1, 0, 1), det(3, 1, 0, 2), det(4, 1, 0, 3),
              det(5, 1, 0, 5), det(6, 1, 0, None), det(7, 1, 0, 8)]
    folder = write_tables(spark, police_departments=deps, detective_roster=roster)
    stale = Counter((r.department_id, r.department_size, r.members, r.drift)
                    for r in reports.stale_department_sizes(spark, folder).collect())
    assert stale == Counter({(2, 5, 1, 4): 1, (3, None, 1, None): 1, (5, 3, 1, 2): 1, (None, 9, 0, 9): 1})
    loose = {r.department_id for r in reports.stale_department_sizes(spark, folder, tolerance=3).collect()}
    assert loose == {2, 3, None}
    repaired = Counter((r.department_id, r.department_size)
                       for r in maintenance.repair_department_sizes(spark, folder).collect())
    assert repaired == Counter({(1, 2): 1, (2, 1): 1, (3, 1): 1, (4, 0): 1, (5, 1): 2, (None, 9): 1})
    again = write_tables(spark, police_departments=[dep(i, n) for i, n in repaired.elements() if i is not None],
                         detective_roster=roster)
    assert reports.stale_department_sizes(spark, again).count() == 0


def test_range_problems_match_pairwise_check(spark):
    import random
    from casebook.operators.temporal import range_problems
    rnd = random.Random(7)
    start = D(2020, 1, 1)
    rows = []
    for _ in range(400):
        f = start + dt.timedelta(days=rnd.randrange(120))
        t = f + dt.timedelta(days=rnd.randrange(-3, 12))
        rows.append((rnd.choice([1, 1, 1, 2, 3, None]), rnd.choice([10, 11, 12, None]), f, t))
    rows += rows[:40]
    hist = spark.createDataFrame(rows, "k bigint, v bigint, vf date, vt date").repartition(5)
    got = Counter(tuple(r) for r in range_problems(hist, "k", "v", "vf", "vt").collect())
    distinct = {(k, None if v is None else str(v), f, t) for k, v, f, t in rows}
    want = Counter()
    for k, v, f, t in distinct:
        if k is None:
            want[(k, v, f, t, "null_id")] += 1
        if f > t:
            want[(k, v, f, t, "reversed")] += 1
    ok = [r for r in distinct if r[0] is not None and r[2] <= r[3]]
    for r in ok:
        k, v, f, t = r
        same = [o for o in ok if o[0] == k and o != r]
        if any(o[2] <= t and o[3] >= f for o in same):
            want[(k, v, f, t, "overlap")] += 1
        later = [o[2] for o in same if o[2] > f]
        if later and (min(later) - t).days > 1:
            want[(k, v, f, t, "gap")] += 1
    assert got == want


def test_as_of_value_matches_brute_force(spark):
    import random
    from casebook.operators.temporal import as_of_value
    rnd = random.Random(11)
    base = D(2015, 1, 1)
    versions = []
    for _ in range(300):
        f = base + dt.timedelta(days=rnd.randrange(900))
        t = D(5999, 12, 31) if rnd.random() < 0.1 else f + dt.timedelta(days=rnd.randrange(-5, 200))
        versions.append((rnd.choice([1, 1, 1, 1, 2, 3, None]), rnd.choice([10, 20, 30, None]), f, t))
    versions.append((2, 40, None, D(2016, 1, 1)))
    events = [(rnd.choice([1, 1, 2, 3, 4, None]), base + dt.timedelta(days=rnd.randrange(-30, 1000)))
              for _ in range(1500)] + [(1, None)]
    ev = spark.createDataFrame(events, "k bigint, d date")
    hist = spark.createDataFrame(versions, "k bigint, v bigint, vf date, vt date")
    got = {(r.k, r.d): r.v for r in as_of_value(ev, "k", "d", hist, "k", "v", "vf", "vt").collect()}
    want = {}
    for k, d in {e for e in events if e[0] is not None and e[1] is not None}:
        hits = [(f, -(v if v is not None else 0), v) for hk, v, f, t in versions
                if hk == k and f is not None and t is not None and f <= d <= t]
        if hits:
            best = max(hits, key=lambda h: (h[0], h[1]))
            want[(k, d)] = best[2]
    assert got.keys() == want.keys()
    assert all(got[x] == want[x] for x in want if want[x] is not None)


def test_interval_join_matches_brute_force(spark):
    import random
    from casebook.operators.temporal import interval_join
    rnd = random.Random(5)
    base = D(2018, 1, 1)

    def versions(keys, values, n):
        out = []
        for _ in range(n):
            f = base + dt.timedelta(days=rnd.randrange(700))
            t = D(5999, 12, 31) if rnd.random() < 0.1 else f + dt.timedelta(days=rnd.randrange(-5, 90))
            out.append((rnd.choice(keys), rnd.choice(values), None if rnd.random() < 0.03 else f, t))
        return out

    left = versions([1, 1, 1, 2, 4, None], [100, 200], 250)
    right = versions([1, 1, 2, 3, None], ["A", "B"], 250)
    ldf = spark.createDataFrame(left, "k bigint, dep bigint, vf date, vt date")
    rdf = spark.createDataFrame(right, "k bigint, grade string, vf date, vt date")
    got = Counter(tuple(r) for r in interval_join(ldf, rdf, "k", "vf", "vt", ["dep"], ["grade"]).collect())

    def later(a, b):
        return a if b is None else b if a is None else max(a, b)

    def earlier(a, b):
        return a if b is None else b if a is None else min(a, b)

    want = Counter()
    lkeys = {k for k, *_ in left if k is not None}
    rkeys = {k for k, *_ in right if k is not None}
    for k, dep, f, t in left:
        if k is None or k not in rkeys:
            if f is not None and t is not None and f <= t:
                want[(k, dep, None, f, t)] += 1
            continue
        for rk, grade, g, u in right:
            if rk == k:
                s, e = later(f, g), earlier(t, u)
                if s is not None and e is not None and s <= e:
                    want[(k, dep, grade, s, e)] += 1
    for k, grade, g, u in right:
        if (k is None or k not in lkeys) and g is not None and u is not None and g <= u:
            want[(k, None, grade, g, u)] += 1
    assert got == want
