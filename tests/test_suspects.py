"""Jobs on suspects, against answers worked out by hand or by plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from casebook.operators.components import components
from casebook.operators.relational import block_join
from casebook.plans import suspects
from casebook.sources.generate import GIVEN_NAMES
from tests.cases import write_tables

DAY = dt.datetime(2024, 3, 1)


def person(i, name="A B", gender="f", age=30, town="Corvane", at=DAY):
    return i, name, gender, age, town, 0, at


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_groups_follow_chains_of_shared_crimes(spark):
    links = [(9, 1), (4, 1), (4, 2), (7, 2), (7, 2), (5, 3), (None, 3), (None, 1), (8, 4), (6, None), (3, None), (2, 5), (8, 5)]
    got = rows(suspects.suspect_groups(spark, write_tables(spark, suspect_links=links)))
    assert got == sorted([(4, 4, 3), (7, 4, 3), (9, 4, 3), (5, 5, 1), (2, 2, 2), (8, 2, 2), (6, 6, 1), (3, 3, 1)], key=str)


def test_components_of_random_graphs_and_of_a_long_path(spark):
    pick = random.Random(3)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(90)]
    edges += [(2000, 2001 + i) for i in range(200)] + [(5, 5)]
    root = {x: x for edge in edges for x in edge}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    linked = {x for a, b in edges if a != b for x in (a, b)}
    got = components(spark.createDataFrame(edges, "a long, b long"))
    assert rows(got) == sorted(((x, find(x)) for x in linked), key=str)
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_accomplices(spark):
    early, late = dt.datetime(2001, 1, 1), dt.datetime(2005, 5, 5)
    links = [(1, 10), (2, 10), (2, 10), (3, 10), (1, 11), (2, 11), (None, 10), (1, 12), (3, 99), (2, 99), (4, None), (5, None)]
    crimes = [(10, late, 1, "Theft", 1), (10, early, 1, "Theft", 1), (11, None, 1, "Theft", 1), (12, early, 1, "Theft", 1)]
    got = rows(suspects.suspect_accomplices(spark, write_tables(spark, suspect_links=links, crime_reports=crimes)))
    assert got == [(1, 2, 2, early, late), (1, 3, 1, early, late), (2, 3, 2, early, late)]


def test_block_join_equals_a_join(spark):
    pick = random.Random(5)
    left = [(min(pick.randrange(9), 3), i) for i in range(150)]
    right = [(min(pick.randrange(7), 4), i) for i in range(120)]
    got = block_join(spark.createDataFrame(left, "k int, a int"), spark.createDataFrame(right, "k int, b int"), ["k"], block_rows=10)
    assert Counter(map(tuple, got.select("k", "a", "b").collect())) == Counter((k, a, b) for k, a in left for j, b in right if k == j)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_identities_match_a_comparison_of_all_pairs(spark):
    pick = random.Random(8)
    names = ["Ida Fenn", "Ida  Fen ", "IDA FENN", "Idà Fenn", "Adi Fenn", "Ia Fenn", "dIa Fenn", "I", "", "Jo", "oJ", "J", "𝒳da Fenn"]
    people = [(i, pick.choice(names), pick.choice(["f", "F", "m", None]), pick.choice([30, 31, 33, None]), pick.choice(["Vale", " vale", "Moor"]), 0, DAY)
              for i in range(120)]
    people.append((5, "Someone Else", "f", 30, "Vale", 0, DAY - dt.timedelta(1)))
    plain = lambda text: " ".join(text.split()).lower()
    expected = []
    current = [p for p in people if p[6] == DAY]
    for a in current:
        for b in current:
            if a[0] < b[0] and None not in (a[2], b[2], a[3], b[3]) and abs(a[3] - b[3]) <= 1 \
                    and all(plain(a[c]) == plain(b[c]) for c in (2, 4)) and edits(plain(a[1]), plain(b[1])) <= 1:
                expected.append((a[0], b[0], edits(plain(a[1]), plain(b[1]))))
    assert expected
    got = suspects.match_suspect_identities(spark, write_tables(spark, suspect_records=people))
    assert rows(got) == sorted(expected, key=str)


def test_pseudonyms_fit_and_avoid_real_names(spark):
    people = [person(i, f"Real Name{i}", g) for i, g in enumerate(["f", "M", "x", None, "m"] * 30)]
    people += [person(7, "Older Name", "f", at=DAY - dt.timedelta(9)), person(None, "No Id"), person(None, "No Id 2")]
    first = suspects.pseudonymize_suspects(spark, write_tables(spark, suspect_records=people)).collect()
    assert sorted(((r.suspect_id, r.gender, r.registered_at) for r in first), key=str) == sorted(((p[0], p[2], p[6]) for p in people), key=str)
    chosen = {r.suspect_id: r.pseudonym for r in first}
    assert all(chosen[r.suspect_id] == r.pseudonym for r in first)
    assert not set(GIVEN_NAMES["f"]) & set(GIVEN_NAMES["m"])
    for i, _, gender, *_ in people[:150]:
        given, surname = chosen[i].split(" ")
        assert given in (GIVEN_NAMES["f"] + GIVEN_NAMES["m"] if gender in ("x", None) else GIVEN_NAMES[gender.lower()])
    # Whoever really bears the chosen name gets another; everybody else keeps theirs.
    clash = people + [person(3, chosen[3].upper().replace(" ", "  "), None, at=DAY - dt.timedelta(1))]
    again = {r.suspect_id: r.pseudonym for r in suspects.pseudonymize_suspects(spark, write_tables(spark, suspect_records=clash[::-1])).collect()}
    assert again.pop(3) != chosen.pop(3)
    assert again == chosen


def test_batches_are_added_whole_or_not_at_all(spark):
    folder = write_tables(spark, suspect_records=[person(1), person(1), person(2, age=3)])
    batches = [[person(3), person(4, "x" * 41)], [person(3), person(4)], [person(4)], [person(5), person(5)], [person(6, None)], [person(7)], []]
    got = suspects.append_checked_suspects(spark, folder, batches)
    assert Counter(r.suspect_id for r in got.collect()) == {1: 2, 2: 1, 3: 1, 4: 1, 7: 1}


def test_cohorts_count_later_years_without_crimes(spark):
    crimes = [(1, dt.datetime(2001, 5, 1), 1, "Theft", 1), (1, dt.datetime(2003, 5, 1), 1, "Theft", 1), (2, dt.datetime(2003, 1, 1), 1, "Theft", 1),
              (3, dt.datetime(2004, 1, 1), 1, "Theft", 1), (4, None, 1, "Theft", 1)]
    links = [(7, 1), (7, 1), (7, 2), (8, 1), (9, 3), (9, 3), (None, 2), (10, 4), (10, 99)]
    got = suspects.suspect_reoffending_cohorts(spark, write_tables(spark, crime_reports=crimes, suspect_links=links))
    assert rows(got) == [(2001, 0, 2, 2), (2001, 1, 2, 0), (2001, 2, 2, 1), (2001, 3, 2, 0), (2004, 0, 1, 1)]
