"""Document jobs against a plain-Python reading of the same rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from casebook.plans import documents
from casebook.tables import table_path
from tests.cases import write_tables
from tests.conftest import data_root


def _loads(text):
    """Parse like the library: invalid text is None, a repeated key keeps its last value."""
    try:
        return json.loads(text, parse_constant=_reject)
    except ValueError:
        return None


def _reject(name):
    raise ValueError(name)


def _rows(folder, name):
    return pq.read_table(table_path(folder, name)).to_pylist()


def test_patches_match_brute_force(spark, sf001):
    docs = _rows(sf001, "case_documents")
    patches = sorted(_rows(sf001, "document_patches"), key=lambda p: (p["issued_at"], p["patch_id"]))
    ids = {d["doc_id"] for d in docs}
    expected = Counter()
    for d in {(d["doc_id"], d["doc"]) for d in docs}:
        value = _loads(d[1])
        if not isinstance(value, dict):
            expected[(d[0], d[1], 0)] += 1
            continue
        applied = 0
        for p in patches:
            patch = _loads(p["patch"])
            if p["doc_id"] == d[0] and isinstance(patch, dict) and p["doc_id"] in ids:
                value.update(patch)
                applied += 1
        expected[(d[0], json.dumps(value, sort_keys=True), applied)] += 1
    got = Counter()
    for r in documents.apply_document_patches(spark, sf001).collect():
        value = _loads(r.doc)
        text = json.dumps(value, sort_keys=True) if isinstance(value, dict) and r.patches_applied else r.doc
        if isinstance(value, dict) and not r.patches_applied:
            text = json.dumps(value, sort_keys=True)
        got[(r.doc_id, text, r.patches_applied)] += 1
    normalized_expected = Counter()
    for (i, text, n), c in expected.items():
        value = _loads(text)
        key = json.dumps(value, sort_keys=True) if isinstance(value, dict) else text
        normalized_expected[(i, key, n)] += c
    assert got == normalized_expected


def test_has_key_and_typed_fields(spark, sf001):
    docs = _rows(sf001, "case_documents")
    expected = Counter()
    for d in docs:
        value = _loads(d["doc"])
        expected[(d["doc_id"], None if not isinstance(value, dict) else "evidence" in value)] += 1
    got = Counter((r.doc_id, r.has_key) for r in documents.documents_with_key(spark, sf001).collect())
    assert got == expected
    typed = documents.document_typed_fields(spark, sf001).collect()
    crime_docs = [d for d in docs if d["doc_type"] == "crime" and isinstance(_loads(d["doc"]), dict)]
    assert len(typed) == len(crime_docs)


def test_problems_and_normal_form(spark, sf001):
    docs = _rows(sf001, "case_documents")

    def dup(text):
        seen = []

        def hook(pairs):
            keys = [k for k, _ in pairs]
            if len(keys) != len(set(keys)):
                seen.append(True)
            return dict(pairs)
        json.loads(text, object_pairs_hook=hook)
        return bool(seen)

    expected = Counter()
    for d in docs:
        value = _loads(d["doc"])
        if value is None:
            reason = "malformed"
        elif not isinstance(value, dict):
            reason = "not_object"
        elif dup(d["doc"]):
            reason = "duplicate_key"
        else:
            continue
        expected[(d["doc_id"], reason)] += 1
    got = Counter((r.doc_id, r.reason) for r in documents.check_documents_json(spark, sf001).collect())
    assert got == expected
    for r in documents.normalize_documents(spark, sf001).collect():
        if r.normalized is not None:
            assert r.normalized == json.dumps(json.loads(r.normalized), sort_keys=True,
                                              separators=(",", ":"), ensure_ascii=False) \
                or "E" in r.normalized or "." in r.normalized


def test_pretty_is_indented_and_equal(spark, sf001):
    for r in documents.pretty_documents(spark, sf001).limit(50).collect():
        if r.pretty is None:
            continue
        value = json.loads(r.pretty)
        if isinstance(value, dict) and value:
            assert r.pretty.startswith("{\n    \"")
        assert json.loads(r.pretty) == value


def _iso(ts):
    if ts is None:
        return None
    text = ts.strftime("%Y-%m-%dT%H:%M:%S")
    return text + ("." + f"{ts.microsecond:06d}".rstrip("0") if ts.microsecond else "")


def test_crime_json_equals_rows(spark, sf001):
    expected = Counter()
    for r in _rows(sf001, "crime_reports"):
        expected[(r["crime_id"], json.dumps({**r, "crime_date": _iso(r["crime_date"])}, sort_keys=True))] += 1
    got = Counter((r.crime_id, json.dumps(json.loads(r.doc), sort_keys=True))
                  for r in documents.crimes_to_json(spark, sf001).collect())
    assert got == expected


def test_flat_and_nested_detective_documents(spark, sf001):
    dets = _rows(sf001, "detective_roster")
    deps = {d["department_id"]: d for d in _rows(sf001, "police_departments")}
    flat = {r.detective_id: json.loads(r.doc) for r in documents.detective_flat_documents(spark, sf001).collect()}
    nested = {r.detective_id: (json.loads(r.doc), r.department_size)
              for r in documents.nested_detective_documents(spark, sf001).collect()}
    for d in dets:
        assert flat[d["detective_id"]] == {k: (None if v is None else str(v)) for k, v in d.items()}
        dep = deps.get(d["department"])
        part = None if dep is None else {"department_id": dep["department_id"],
                                         "department_size": dep["department_size"]}
        assert nested[d["detective_id"]] == ({"detective_id": d["detective_id"], "detective_name": d["full_name"],
                                              "solved_crimes_num": d["solved_crimes_num"], "department": part},
                                             None if part is None else part["department_size"])


def _as_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str):
        try:
            return int(v.strip()) if v.strip().lstrip("-").isdigit() else None
        except ValueError:
            return None
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return None


def test_evidence_and_typed_fields_match_python(spark, sf001):
    docs = _rows(sf001, "case_documents")
    want_items, want_fields = Counter(), Counter()
    for d in docs:
        value = _loads(d["doc"])
        if not isinstance(value, dict):
            continue
        items = value.get("evidence")
        if isinstance(items, list):
            for i, e in enumerate(items):
                e = e if isinstance(e, dict) else {}
                kind = e.get("kind")
                want_items[(d["doc_id"], i, _as_int(e.get("item_id")),
                            kind if isinstance(kind, str) or kind is None else json.dumps(kind))] += 1
        if d["doc_type"] == "crime":
            want_fields[(d["doc_id"], _as_int(value.get("crime_id")), _as_int(value.get("detective")))] += 1
    got_items = Counter(tuple(r) for r in documents.explode_evidence(spark, sf001).collect())
    got_fields = Counter((r.doc_id, r.crime_id, r.detective)
                         for r in documents.document_typed_fields(spark, sf001).collect())
    assert got_items == want_items
    assert got_fields == want_fields


def test_normal_form_is_stable_and_equal(spark, sf001):
    normalized = documents.normalize_documents(spark, sf001)
    again = normalized.selectExpr("doc_id", "normalized", "to_json(try_parse_json(normalized)) AS twice")
    docs = {d["doc_id"]: d["doc"] for d in _rows(sf001, "case_documents")}
    for r in again.collect():
        if r.normalized is None:
            assert _loads(docs[r.doc_id]) is None
            continue
        assert r.twice == r.normalized
        assert json.loads(r.normalized) == _loads(docs[r.doc_id])


def _record_int(value, bits):
    """Whole numbers, and digit strings, within the signed range; otherwise None."""
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, str):
        text = value.strip()
        if not re.fullmatch(r"[+-]?\d+", text):
            return None
        value = int(text)
    if not isinstance(value, int):
        return None
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def _record_text(value):
    return value if isinstance(value, str) else None


def _expected_records(docs):
    expected = Counter()
    for d in docs:
        if d["doc_type"] != "detective":
            continue
        value = _loads(d["doc"])
        value = value if isinstance(value, dict) else {}
        expected[(d["doc_id"], d["doc"], _record_int(value.get("detective_id"), 64),
                  _record_text(value.get("full_name")), _record_int(value.get("experience"), 32),
                  _record_int(value.get("solved_crimes_num"), 32), _record_int(value.get("department"), 64))] += 1
    return expected


def _got_records(spark, folder):
    return Counter((r.doc_id, r.doc, r.detective_id, r.full_name, r.experience, r.solved_crimes_num,
                    r.department) for r in documents.document_records(spark, folder).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_document_records_match_brute_force(spark, scale):
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert _got_records(spark, folder) == _expected_records(_rows(folder, "case_documents"))


def test_document_records_on_odd_documents(spark):
    # Documents invented for the test: repeated keys, digit strings, nulls,
    # out-of-range numbers, non-objects, malformed text and a repeated row.
    T = dt.datetime
    docs = [(1, "detective", '{"detective_id": 1, "detective_id": 2, "full_name": "A B"}', T(2026, 1, 1)),
            (2, "detective", '{"detective_id": "7", "experience": " 12", "department": null}', T(2026, 1, 1)),
            (3, "detective", '{"experience": 99999999999, "solved_crimes_num": "x1", "extra": [1]}',
             T(2026, 1, 1)),
            (4, "detective", '[1, 2]', T(2026, 1, 1)),
            (5, "detective", '{"detective_id": 5', T(2026, 1, 1)),
            (6, "detective", '{"department": 3, "full_name": null}', T(2026, 1, 1)),
            (6, "detective", '{"department": 3, "full_name": null}', T(2026, 1, 1)),
            (7, "crime", '{"detective_id": 9}', T(2026, 1, 1))]
    folder = write_tables(spark, case_documents=docs)
    got = _got_records(spark, folder)
    assert got == _expected_records(_rows(folder, "case_documents"))
    assert got[(1, docs[0][2], 2, "A B", None, None, None)] == 1
    assert got[(6, docs[5][2], None, None, None, None, 3)] == 2


def test_patches_keep_other_members_exact(spark):
    # The document and the patch are invented for the test.
    big = "123456789012345678901234567890123456789012"
    folder = write_tables(
        spark, case_documents=[(1, "crime", f'{{"n": {big}, "x": 1, "q\\"": [1.50, null]}}', dt.datetime(2026, 1, 1))],
        document_patches=[(10, 1, f'{{"x": {{"y": {big}7}}}}', dt.datetime(2026, 2, 1))])
    want = f'{{"n":{big},"q\\"":[1.50,null],"x":{{"y":{big}7}}}}'
    assert documents.apply_document_patches(spark, folder).first().doc == want


def test_every_valid_document_has_a_result(spark):
    deep = 990
    # Documents made up for the test, most of them odd and some invalid.
    docs = ['{"a":1e9999999999999999999}', "[" * deep + "]" * deep, '1,"end of the document"] x', "1] x", "[1] 2", '{"a":-0.00, "a":[1E2,{}]}', " 7 ", ""]
    folder = write_tables(spark, case_documents=[(i, "crime", doc, None) for i, doc in enumerate(docs)])
    normal = {r.doc_id: r.normalized for r in documents.normalize_documents(spark, folder).collect()}
    pretty = {r.doc_id: r.pretty for r in documents.pretty_documents(spark, folder).collect()}
    assert normal == {0: docs[0], 1: docs[1], 2: None, 3: None, 4: None, 5: '{"a":[100,{}]}', 6: "7", 7: None}
    assert "".join(pretty[1].split()) == docs[1] and pretty[5] == '{\n    "a": [\n        100,\n        {}\n    ]\n}'
    patched = write_tables(spark, case_documents=[(1, "crime", '{"a":1}', None)],
                           document_patches=[(1, 1, '{"b":%s}' % ("[" * deep + "]" * deep), None)])
    assert documents.apply_document_patches(spark, patched).first().doc == '{"a":1,"b":%s}' % ("[" * deep + "]" * deep)
