"""Tests for bronze layer file storage and retention."""

import gzip
import json
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from footfall.jobs.ingest import load_bronze
from footfall.sources import storage
from footfall.sources.bronze import RAW_CLICKS, UPLOADS
from tests.support.faults import list_files_with_mtimes
from tests.support.rows import at, make_click, clicks, values


def test_uploads_are_append_only_gzipped_json_lines(spark, lake):
    lake.bronze.upload_clicks(
        clicks(spark, make_click("a", "10:00:00.000001", received="23:59"))
    )
    initial_files = list_files_with_mtimes(lake.bronze.location, "part-*.gz")
    lake.bronze.upload_clicks(clicks(spark, make_click("b", "11:00")))

    assert initial_files < list_files_with_mtimes(lake.bronze.location, "part-*.gz")
    ((path, _),) = initial_files
    assert path.parent.name == "ingest_date=2024-03-01"
    assert json.loads(gzip.decompress(path.read_bytes())) == {
        "user_id": "a",
        "event_type": "view",
        "product_id": "p1",
        "event_time": "2024-03-01T10:00:00.000001+00:00",
    }


def test_named_upload_is_idempotent_across_failures_and_retries(spark, lake):
    def upload():
        lake.bronze.upload_clicks(
            clicks(spark, make_click("a", "10:00")), name="web/2024-03-01 10:00"
        )

    with patch.object(storage, "reveal", side_effect=OSError("made-up outage")):
        with pytest.raises(OSError):
            upload()
    assert lake.bronze.read().isEmpty()
    for _ in range(2):
        upload()
        load_bronze(lake)
    assert values(lake.bronze.read(), "ingest_date") == [(date(2024, 3, 1),)]
    assert values(lake.events.read(), "user_id") == [("a",)]


def test_loads_files_written_by_external_tools(lake):
    upload_dir = Path(lake.bronze.folder(UPLOADS, RAW_CLICKS), "2024", "03")
    upload_dir.mkdir(parents=True)
    # The second line is intentionally malformed.
    lines = '{"user_id": "a", "event_time": "2024-03-01T10:00:00Z"}\n{"user_id": \n'
    (upload_dir / "clicks.json.gz").write_bytes(gzip.compress(lines.encode()))
    load_bronze(lake)
    assert values(lake.events.read(), "user_id") == [("a",)]
    rejects_df = lake.bronze_rejects.read()
    assert values(rejects_df, "payload", "reason") == [('{"user_id": ', "malformed")]


def test_retention_uses_ingest_date_and_readers_skip_expired_files(spark, lake):
    expired_click = make_click("expired", "2024-03-31 00:00", received="23:59:59")
    retained_click = make_click("kept", "2001-01-01 00:00", received="2024-03-02 00:00")
    lake.bronze.upload_clicks(clicks(spark, expired_click, retained_click))
    retained_files = list_files_with_mtimes(
        lake.bronze.location, "ingest_date=2024-03-02/*"
    )

    assert lake.bronze.expire(at("2024-04-01 23:00")) == date(2024, 3, 2)
    for path, _ in list_files_with_mtimes(
        lake.bronze.location, "ingest_date=2024-03-01/part-*"
    ):
        path.write_bytes(b"corrupted for the test, so that opening it would fail")

    assert values(lake.bronze.read(), "ingest_date") == [(date(2024, 3, 2),)]
    load_bronze(lake)
    assert values(lake.events.read(), "user_id") == [("kept",)]
    assert (
        list_files_with_mtimes(lake.bronze.location, "ingest_date=2024-03-02/*")
        == retained_files
    )


def test_retention_cutoff_never_moves_backward(lake):
    assert lake.bronze.expire(at("10:00"), retention_days=0) == date(2024, 3, 1)
    assert lake.bronze.expire(at("10:00"), retention_days=90) == date(2024, 3, 1)
    with pytest.raises(ValueError, match="negative"):
        lake.bronze.expire(at("10:00"), retention_days=-1)
