"""Removal of repeated lines against a plain reading of the rule."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from casebook.llm.repeated_lines import drop_repeated_lines

WHITE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def expected(rows, least_chars=20, least_docs=3):
    ids = [-2**63 if i is None else i for i, _ in rows]
    holders = defaultdict(set)
    for i, (_, text) in zip(ids, rows):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, (own, text) in zip(ids, rows):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_chars or len(holders[key(x)]) < least_docs or i == max(holders[key(x)])]
        out.append((own, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def made_up_rows():
    pick = random.Random(9)
    pool = [f"{'Åé' * (n % 3)} Common Line number {n} {'x' * pick.randrange(9)}" for n in range(25)]
    rows = []
    for i in range(120):
        lines = [pick.choice(["", " ", "\t", "\r"]) + f(pick.choice(pool)) + pick.choice(["", "\x0b", " \r"])
                 for f in pick.choices([str, str.upper, str.lower], k=pick.randrange(7))]
        rows.append((i * 7 % 120, "\n".join(lines + ["own line of document %d, not repeated" % i, "short"])))
    same = rows[5][1]
    long_text = "\n".join(pool * 400 + ["", ""])
    return rows + [(5, same), (5, same), (None, same), (None, pool[0]), (500, None), (501, ""), (502, "\n\n"),
                   (60, long_text), (-3, long_text), (7, pool[0] + "\n" + pool[1])]


@pytest.mark.parametrize("batches,fanout", [(1, 4), (5, 2)])
def test_matches_brute_force(spark, batches, fanout):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, True, 1) for r in rows], "doc_id long, text string, gone boolean, place int")
    got = drop_repeated_lines(docs.repartition(3), batches=batches, fanout=fanout)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = drop_repeated_lines(docs)._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))
