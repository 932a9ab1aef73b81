"""Trigger request validation on made-up requests."""

from __future__ import annotations

import datetime as dt

from strata.plans.requests import validate_requests


def test_request_reasons(spark):
    t0, t1 = dt.datetime(2026, 1, 1, 0, 0), dt.datetime(2026, 1, 1, 0, 5)
    rows = [
        (1, t0, "/raw-to-bronze", '{"file_name": "a.xlsx", "sheet_name": "Total"}'),
        (1, t1, "/raw-to-bronze", '{"file_name": "b.xlsx", "sheet_name": "Total"}'),
        (2, t0, "/raw-to-bronze", '{"file_name": "a.xlsx", "sheet_name": 0}'),
        (3, t0, "/raw-to-bronze", '{"file_name": "../a.xlsx", "sheet_name": "Total"}'),
        (4, t0, "/raw-to-bronze", '{"file_name": "a.xlsx"}'),
        (5, t0, "/raw-to-bronze", '{"file_name": "a.xl'),
        (6, t0, "/split-ml-data", '{"train_size": "0.8", "test_size": 0.3}'),
        (7, t0, "/split-ml-data", '{"train_size": "{{ params.train }}", "test_size": 0.2}'),
        (8, t0, "/split-ml-data", '{"train_size": -0.8, "test_size": 0.2}'),
        (9, t0, "/train-ml-model", None),
        (10, t0, "/silver-to-gold", "{"),
        (11, t0, "/raw-to-bronze", '{"file_name": "a.xlsx", "sheet_name": -1}'),
        (12, t0, "/split-ml-data", None),
        (13, t0, "/raw-to-bronze", '{"file_name": 5, "sheet_name": "Total"}'),
        (14, t0, "/bronze-to-silver", None),
        (14, t0, "/bronze-to-silver", "{}"),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, route string, body string")
    got = {r.request_id: (r.valid, r.reason, r.file_name, r.sheet_name, r.train_size, r.test_size) for r in validate_requests(df).collect()}
    assert got[1] == (True, None, "a.xlsx", "Total", None, None)
    assert got[2] == (True, None, "a.xlsx", "0", None, None)
    assert got[3][:2] == (False, "bad_value")
    assert got[4][:2] == (False, "missing_field")
    assert got[5][:2] == (False, "bad_json")
    assert got[6] == (True, None, None, None, 0.8, 0.3)
    assert got[7][:2] == (False, "bad_value")
    assert got[8][:2] == (False, "bad_value")
    assert got[9] == (True, None, None, None, None, None)
    assert got[10][:2] == (True, None)  # this route needs no body
    assert got[11][:2] == (False, "bad_value")
    assert got[12][:2] == (False, "bad_json")
    assert got[13][:2] == (False, "bad_value")
    assert got[14][:2] == (True, None)
    assert len(got) == 14
