"""Snapshots of the published tables, exports that replace earlier ones, and name lists from text files."""

from __future__ import annotations

import os
import tempfile

import pytest

from shopforge.operators import events
from shopforge.plans import jobs
from shopforge.sources import folders, tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_all_tables_share_the_cleaned_events(spark, root, monkeypatch):
    cleaned, clean = [], events.clean_events
    monkeypatch.setattr(events, "clean_events", lambda *given: cleaned.append(given) or clean(*given))
    report = {r.table_name: r.row_count for r in jobs.publish_warehouse(spark, root).collect()}
    assert len(cleaned) == 1
    assert report["users"] == jobs.publish_users(spark, root).count() > 0


def test_all_tables_share_the_search_for_heavy_sessions(spark, root, monkeypatch):
    searched, search = [], jobs.heavy_keys
    monkeypatch.setattr(jobs, "heavy_keys", lambda rows, key: searched.append(key) or search(rows, key))
    jobs.publish_warehouse(spark, root)
    assert searched == ["session_id"]


def test_csv_export_replaces_the_last_one(spark, root):
    folder = tempfile.mkdtemp(prefix="csv-")
    n = [jobs.export_tables_csv(spark, root, folder).count() for _ in range(2)]
    assert n[0] == n[1] == tables.read_table(spark, root, "order_lines").count()
    assert folders.names_in(spark, f"{folder}/order_lines") == ["version=1", "version=2"]


def test_lines_of_text_files_keep_their_numbers(spark):
    """Files that several tasks read in blocks, with empty lines, tabs and outer spaces."""
    folder = tempfile.mkdtemp(prefix="names-")
    want = {name: [f"{name} {i}\t" if i % 5 else "" for i in range(n)] for name, n in (("last", 9000), ("female", 7))}
    for name, lines in want.items():
        with open(f"{folder}/{name}.txt", "w") as f:
            f.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = {(r.list, r.line_no): r.line for r in tables.read_name_files(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(name, i + 1): line for name, lines in want.items() for i, line in enumerate(lines)}
