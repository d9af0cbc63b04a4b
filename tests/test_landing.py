"""Readers of landed files on small made-up files."""

import json

import pytest

from tripwright.schema import TRIP_COLUMNS
from tripwright.sources.landing import read_landed

TRIPS = [{"id": f"id{i}", "vendor_id": 1 + i % 2, "pickup_datetime": "2024-01-01 10:00:00", "dropoff_datetime": None, "passenger_count": str(i),
          "pickup_longitude": -73.5 - i, "pickup_latitude": 40, "dropoff_longitude": None, "dropoff_latitude": 1e-7, "store_and_fwd_flag": "",
          "trip_duration": "soon" if i == 3 else 60 * i} for i in range(12)]


def _write(root, name, text):
    folder = root / f"file_name={name}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{len(list(folder.iterdir()))}.json").write_text(text)


def test_json_documents(spark, tmp_path):
    columns = {c: {str(i): t[c] for i, t in reversed(list(enumerate(TRIPS)))} for c in TRIP_COLUMNS}
    _write(tmp_path, "both", json.dumps([t | {"note": "x"} for t in TRIPS], indent=3))
    _write(tmp_path, "both", "\n " + json.dumps(columns, indent=1))
    _write(tmp_path, "empty", "[]")
    _write(tmp_path, "none", "")  # a file without any document
    odd = [" ", "7", "null", '[{"id": "a"}, 7]', '[{"id": "a"}', '{"id": "a"}', "{'id': {}}", json.dumps(columns | {"id": {"first": "a"}})]
    for text in odd:
        _write(tmp_path, "odd", text)
    rows, rejected = read_landed(spark, "json_document", str(tmp_path))
    got = {(r.layout, r.position): r for r in rows.collect()}
    assert set(got) == {(layout, i) for layout in ("records", "columns") for i in range(12)} and rows.count() == 24
    for (_, i), r in got.items():
        t = TRIPS[i]
        assert (r.file_name, r.id, r.vendor_id, r.passenger_count, r.pickup_longitude, r.pickup_latitude) == ("both", t["id"], t["vendor_id"], i, -73.5 - i, 40.0)
        assert (r.dropoff_datetime, r.dropoff_latitude, r.store_and_fwd_flag, r.trip_duration) == (None, 1e-7, "", None if i == 3 else 60 * i)
    assert rejected.count() == len(odd)


def test_json_lines_and_unknown_formats(spark, tmp_path):
    _write(tmp_path, "lines", "\n".join(map(json.dumps, TRIPS)) + "\nnot an object")
    rows, rejected = read_landed(spark, "json", str(tmp_path))
    assert sorted(r.id for r in rows.collect()) == sorted(t["id"] for t in TRIPS) and rejected.count() == 1
    for unknown in ("xml", " CSV", ""):
        with pytest.raises(ValueError, match="unknown source format"):
            read_landed(spark, unknown, str(tmp_path))
