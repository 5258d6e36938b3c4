"""Streams drained in several runs equal the batch answers, with no loss or double counting."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from casebook.plans import documents, live, reports
from casebook.streaming.counts import running_type_counts
from casebook.streaming.mirror import mirror_changes
from casebook.streaming.patches import patch_documents
from casebook.plans.common import table
from casebook.tables import table_path


def _split(folder: str, name: str, parts: int) -> list[str]:
    """Write a table as ``parts`` Parquet files in a fresh folder; return the file paths."""
    rows = pq.read_table(table_path(folder, name))
    out = tempfile.mkdtemp(prefix=f"stream-{name}-")
    size = -(-rows.num_rows // parts)
    files = []
    for i in range(parts):
        files.append(os.path.join(out, f"part-{i:03d}.parquet"))
        pq.write_table(rows.slice(i * size, size), files[-1])
    return files


def _stage(files, upto, target):
    os.makedirs(target, exist_ok=True)
    for f in files[:upto]:
        dest = os.path.join(target, os.path.basename(f))
        if not os.path.exists(dest):
            os.link(f, dest)


def _same_bag(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_running_counts_resume_after_stop(spark, sf001):
    files = _split(sf001, "crime_reports", 4)
    source, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    _stage(files, 2, source)
    running_type_counts(spark, source, root)
    _stage(files, 4, source)
    got = running_type_counts(spark, source, root)
    _same_bag(got, reports.crime_type_frequency(spark, sf001))


def test_mirror_matches_latest_change_per_key(spark, sf001):
    files = _split(sf001, "crime_changes", 3)
    source, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    _stage(files, 1, source)
    mirror_changes(spark, source, root)
    _stage(files, 3, source)
    mirror, counts = mirror_changes(spark, source, root)
    latest = {}
    for r in pq.read_table(table_path(sf001, "crime_changes")).to_pylist():
        if r["crime_id"] not in latest or r["change_id"] > latest[r["crime_id"]]["change_id"]:
            latest[r["crime_id"]] = r
    expected = {k: v["change_id"] for k, v in latest.items() if v["op"] != "D"}
    got = {r.crime_id: r.change_id for r in mirror.collect()}
    assert got == expected
    assert sum(r.crimes_num for r in counts.collect()) == len(expected)


def test_streamed_patches_equal_batch(spark, sf001):
    files = _split(sf001, "document_patches", 3)
    source, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    docs = table(spark, sf001, "case_documents")
    _stage(files[::-1], 1, source)
    patch_documents(spark, docs, source, root)
    _stage(files, 3, source)
    got = patch_documents(spark, docs, source, root)
    want = documents.apply_document_patches(spark, sf001)
    norm = ["doc_id", "coalesce(to_json(try_parse_json(doc)), doc) AS doc", "patches_applied"]
    _same_bag(got.selectExpr(*norm), want.selectExpr(*norm))


def test_periodic_trigger_publishes_full_counts(spark, sf001):
    files = _split(sf001, "crime_reports", 2)
    source, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    _stage(files, 2, source)
    got = running_type_counts(spark, source, root, every="1 second", timeout_s=12)
    _same_bag(got, reports.crime_type_frequency(spark, sf001))


def test_a_second_run_reads_the_last_version_and_new_deltas_only(spark, sf001):
    files = _split(sf001, "crime_changes", 3)
    source, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    _stage(files, 2, source)
    first, _ = mirror_changes(spark, source, root)
    old = {name for name in os.listdir(f"{root}/deltas") if name.startswith("epoch=")}
    # What the first run merged is hidden from the next one.
    for name in old:
        os.rename(f"{root}/deltas/{name}/_SUCCESS", f"{root}/deltas/{name}/_HIDDEN")
    _stage(files, 3, source)
    mirror, _ = mirror_changes(spark, source, root)
    assert {name for name in os.listdir(f"{root}/deltas") if name.startswith("epoch=")} > old
    _same_bag(mirror, live.mirror_crime_changes(spark, sf001))
    again, _ = mirror_changes(spark, source, root)
    assert again.inputFiles() == mirror.inputFiles() != first.inputFiles()
