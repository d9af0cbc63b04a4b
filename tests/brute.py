"""Plain-Python restatements of the ingest rules, used to check the Spark jobs."""

from __future__ import annotations

import json
import math

import pandas as pd

TRIP = ["id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "pickup_longitude",
        "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "store_and_fwd_flag", "trip_duration"]
LONGS = {"vendor_id", "passenger_count", "trip_duration"}
DOUBLES = {"pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"}


def _convert(name, v):
    if v is None:
        return None
    text = v if isinstance(v, str) else json.dumps(v)
    if name in LONGS:
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v
        if isinstance(v, float):
            return None
        try:
            return int(text.strip())
        except ValueError:
            return None
    if name in DOUBLES:
        if isinstance(v, bool):
            return None
        if isinstance(v, (int, float)):
            return float(v)
        try:
            return float(text.strip())
        except ValueError:
            return None
    if isinstance(v, str):
        return v
    return text


def parse_json_lines(lines: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    good, bad = [], []
    for rec in lines.itertuples(index=False):
        body = rec.body
        try:
            obj = json.loads(body)
        except (ValueError, TypeError):
            obj = None
        if not isinstance(obj, dict):
            bad.append((rec.file_name, rec.line_no, body))
            continue
        good.append([rec.file_name, rec.line_no] + [_convert(c, obj.get(c)) for c in TRIP])
    return (pd.DataFrame(good, columns=["file_name", "line_no"] + TRIP),
            pd.DataFrame(bad, columns=["file_name", "line_no", "body"]))


def _norm(b, n):
    b = b + n if b < 0 else b
    return min(max(b, 0), n)
