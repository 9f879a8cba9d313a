"""Reply bodies in every envelope. The bodies are made up for the test."""
from pricelens.plans.ingest import dataset_cells, parsed_replies, reply_cells

FETCH = ("fetch_id bigint, request_id bigint, comcat_id string, commodity string, attempt int, "
         "fetched_at timestamp_ntz, landed_at timestamp_ntz, http_status int, error string, body string")


def _fetches(spark, rows):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(fid, req, cat, cat.upper(), att, t + dt.timedelta(minutes=fid), t + dt.timedelta(minutes=fid), st, err, body)
         for fid, req, cat, att, st, err, body in rows], FETCH)


BODIES = [
    (1, 10, "a", 1, 200, None, '{"data": [], "rows": [{"NAME": "X", "LEVEL": "2", "Jan 2024": "1,000"}]}'),
    (2, 10, "b", 1, 200, None, '{"items": [{"name": "Y", "level": 1, "Feb 2024": 12.5, "Mar 2024": null}]}'),
    (3, 10, "c", 1, 200, None, "{}"),
    (4, 10, "d", 1, 200, None, '[{"name": "Z", "level": 0, "x": 1}, 5, {"name": "W", "level": 1.5}]'),
    (5, 10, "e", 1, 200, None, '{"data": ['),
    (6, 10, "e", 2, 503, "503 Server Error", "<html>upstream</html>"),
    (7, 11, "a", 1, None, "Read timed out.", None),
    (8, 11, "a", 2, 200, None, "[]"),
]


def test_a_requests_records_are_numbered_through_its_chosen_replies(spark):
    # Made-up replies: a second attempt replaces the first, and a record without periods takes no row at the end.
    record = '{"name": "X", "Jan 2024": "1"}'
    bodies = [(1, 1, "a", 1, 200, None, f"[{record}]"), (2, 1, "a", 2, 200, None, f'[{record}, {record}, {{"name": "Y"}}]'),
              (3, 1, "b", 1, 200, None, "{"), (4, 1, "c", 1, 200, None, f"[{record}]"), (4, 1, "c", 1, 200, None, f"[{record}]")]
    parsed = parsed_replies(_fetches(spark, bodies))
    assert parsed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r["fetch_id"], r["chosen"], r["first_row"], r["records"] and len(r["records"])) for r in parsed.collect()) == [
        (1, False, 0, None), (2, True, 0, 3), (3, True, 2, None), (4, True, 2, 1)]
    cells, invalid = reply_cells(parsed)
    assert [r["fetch_id"] for r in invalid.collect()] == [3]
    assert sorted(r["row_order"] for r in dataset_cells(cells).collect()) == [0, 1, 2]
