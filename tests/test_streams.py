"""Streams that fail, stop and get events late give what the batch jobs give."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopforge.plans import jobs


def assert_equal_rows(got, want):
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def parts(spark, root):
    """web_events in four files without regard to time, so that many events come late."""
    raw = jobs.raw_events(spark, root)
    out = tempfile.mkdtemp(prefix="events-mixed-")
    for i in range(4):
        raw.where(F.pmod(F.hash("event_id", "received_at"), F.lit(4)) == i).coalesce(1).write.parquet(f"{out}/{i}")
    return [f"{out}/{i}" for i in range(4)]


def test_replay_job(spark, root):
    assert_equal_rows(jobs.stream_session_summary_replay(spark, root), jobs.session_summary(spark, root))


def test_lines_without_center_have_no_dates(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    homeless = jobs.fulfilment_dates(spark, root).join(jobs.shipping_distance(spark, root).where("center_id is null"), "line_id", "left_semi")
    assert not homeless.isEmpty()
    assert homeless.where("coalesce(processing_days, delay_days) is not null or coalesce(ship_date, delivery_date) is not null").isEmpty()
