"""Tests for JSON click encoding and decoding. The corrupted payloads are synthetic."""

import json
import random
from datetime import datetime

from footfall.jobs.ingest import publish_clicks, quarantine_records
from footfall.operators.records import accepted_clicks, decode_records, profile_fields
from footfall.plans.ingestion import click_stream_publish
from footfall.schemas import CLICK, KEYED_RECORD, STREAM_RECORD
from footfall.sources.feed import Feed
from tests.support import shop
from tests.support.rows import (
    at,
    make_click,
    clicks,
    make_df,
    sort_rows,
    collect_dicts,
    values,
)


def make_stream_records_df(spark, payloads):
    rows = [
        (index, "key", payload, at("10:00")) for index, payload in enumerate(payloads)
    ]
    return make_df(spark, rows, STREAM_RECORD)


def timed(text):
    return json.dumps({"user_id": "a", "event_time": text})


def test_decode_reports_first_matching_reject_reason(spark):
    valid = timed("2024-03-01T10:00:00Z")
    expected_reasons = {
        valid: None,
        f"\t{valid} ": None,
        "": "malformed",
        valid[:-1]: "malformed",
        valid.replace("}", ', "_end_of_line": {}}'): None,
        valid + "}": "malformed",
        valid + "]}": "malformed",
        valid + ',{"_end_of_line":""}]}': "malformed",
        f"{valid},{valid}": "malformed",
        f"[{valid}]": "malformed",
        valid.replace(", ", ",\n"): "malformed",
        valid.replace("}", ",}"): "malformed",
        valid.replace('"a"', "NaN"): "malformed",
        f"{valid} {valid}": "malformed",
        f"[{valid}": "malformed",
        valid.replace("}", ', "extra": {}'): "malformed",
        valid.replace("}", ', "url": "}'): "malformed",
        valid.replace("}", ', "url": "\\x"}'): "malformed",
        valid.replace("}", ', "_damage": "none"}'): None,
        "{,}": "malformed",
        "}": "malformed",
        " { } ": "null_user",
        '{"User_Id": "a"}': "null_user",
        '{"user_id": "a", "user_id": null}': "null_user",
        '{"user_id": ""}': "bad_time",
        timed("2023-02-29T10:00:00Z"): "bad_time",
        timed("2024-03-01T10:00Z"): "bad_time",
        timed("2024-03-01T10:00:60Z"): "bad_time",
        timed("2024-03-01T10:00:00+0200"): "bad_time",
        timed("2024-03-01T10:00:00Z\n"): "bad_time",
    }
    decoded_df = decode_records(make_stream_records_df(spark, expected_reasons))
    assert dict(values(decoded_df, "payload", "reason")) == expected_reasons


def test_reject_reasons_match_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(6)
    valid_json = (
        '{"user_id": "a", "n": [-1.5, {"b": null}], "url": "/\\u00e9\\"", "ok": true}'
    )

    def make_corrupted_payload():
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            replacement = rng.choice(["", *"{}[]\",:\\ \t\x00'0e/"])
            text = (
                text[:position]
                + replacement
                + text[position + rng.choice([0, 1, 1, 9, 99]) :]
            )
        return text

    def classify(text):
        try:
            fields = json.loads(text)
        except ValueError:
            return "malformed"
        if not isinstance(fields, dict):
            return "malformed"
        return "null_user" if fields.get("user_id") is None else "bad_time"

    expected = {
        text: classify(text)
        for text in [make_corrupted_payload() for _ in range(20_000)]
    }
    decoded_df = decode_records(make_stream_records_df(spark, expected))
    assert set(values(decoded_df, "payload", "reason")) ^ set(expected.items()) == set()


def test_timestamps_are_normalized_to_utc(spark):
    expected = {
        "2024-03-01T10:00:00Z": at("10:00"),
        "2024-03-01 10:00:00": at("10:00"),
        "2024-03-01T12:00:00.5+02:00": at("10:00:00.5"),
        "2024-02-29T23:30:00.000001-10:30": at("10:00:00.000001"),
    }
    decoded_df = decode_records(make_stream_records_df(spark, map(timed, expected)))
    assert values(decoded_df, "record_id", "event_time") == list(
        enumerate(expected.values())
    )


def test_non_string_values_decode_as_json_text(spark):
    payload = (
        '{"user_id": 17, "event_type": true, "product_id": 1.5, "url": " \\u00e9 ",'
        ' "event_time": "2024-03-01T10:00:00Z", "extra": {"user_id": "x"}}'
    )
    decoded_df = accepted_clicks(
        decode_records(make_stream_records_df(spark, [payload]))
    )
    assert values(decoded_df) == [("17", "true", "1.5", " é ", at("10:00"))]


def test_decode_preserves_numeric_literals(spark):
    literals = ["1.50", "1e3", "-0", "1E+400", "9" * 40, '[1.0,{"a":-2e1},"3.0"]']
    quoted = {'"1.50"': "1.50", r'"a\": 1.50,"': 'a": 1.50,'}
    expected = (
        dict(zip(literals, literals)) | quoted | dict.fromkeys(["01", "1.", "-", "1 2"])
    )
    payloads = [f'{{"n": 1.0, "user_id": {value} }}' for value in expected]
    decoded_df = decode_records(make_stream_records_df(spark, payloads))
    assert values(decoded_df, "record_id", "user_id") == list(
        enumerate(expected.values())
    )


def test_schema_drift_distinguishes_numeric_strings_from_numbers(spark):
    payloads = [
        '{"user_id": "17", "a": [1]}',
        '{"user_id": 17, "a": 1, "a": {"b": null}}',
        "[1]",
    ]
    profile_df = profile_fields(make_stream_records_df(spark, payloads))
    assert values(profile_df, "field", "json_type", "records", "expected") == [
        ("a", "array", 1, False),
        ("a", "object", 1, False),
        ("user_id", "number", 1, False),
        ("user_id", "string", 1, True),
    ]


def test_published_records_round_trip_to_source_clicks(spark, odd_extract):
    published = collect_dicts(click_stream_publish(spark, odd_extract))
    decoded_rows = []
    for record in published:
        fields = json.loads(record["payload"])
        assert set(fields) <= set(CLICK.names) and "\n" not in record["payload"]
        if "event_time" in fields:
            fields["event_time"] = datetime.fromisoformat(fields["event_time"])
        assert record["partition_key"] == fields["user_id"]
        assert record["event_time"] == fields.get("event_time")
        decoded_rows.append(tuple(fields.get(name) for name in CLICK.names))
    keyed_rows = [
        row[:-1] for row in shop.generate_edge_case_tables()["click_events"] if row[0]
    ]
    assert sort_rows(decoded_rows) == sort_rows(keyed_rows)


def test_clicks_without_partition_key_are_quarantined(spark, lake):
    feed = Feed(spark, f"{lake.location}/feed", KEYED_RECORD)
    quarantine = lake.silver("unkeyed")
    users = ["a", "", None]
    publish_clicks(
        clicks(spark, *[make_click(user, "10:00") for user in users]), feed, quarantine
    )
    assert values(feed.read(), "partition_key") == [("a",)]
    assert values(quarantine.read(), "user_id") == [("",), (None,)]


def test_quarantine_records_is_idempotent(spark, lake):
    table = lake.silver("rejects")
    for payloads in (["{", "{"], ["{", "{", "{}"]):
        quarantine_records(make_stream_records_df(spark, payloads), table)
    assert values(table.read()) == [
        (0, "{", "malformed"),
        (1, "{", "malformed"),
        (2, "{}", "null_user"),
    ]
