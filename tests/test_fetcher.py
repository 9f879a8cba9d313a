"""The fetcher's retry loop with a transport made up for the test."""

from pricelens.sources.fetcher import LoggedReplies, fetch_grids

PLAN = "request_id long, comcat_id string, commodity_name string"


class FlakyService:
    """Made-up service: 'a' times out once then answers, 'b' always fails, 'c' answers empty."""

    def __call__(self, task, attempt):
        if task["comcat_id"] == "a":
            return (None, None, "Read timed out.") if attempt == 1 else (200, '[{"name": "X"}]', None)
        if task["comcat_id"] == "b":
            return 503, "<html>down</html>", "503 Server Error"
        if task["comcat_id"] == "c":
            return 200, "[]", None
        raise RuntimeError("connection reset")


def test_retries_until_success_and_keeps_going(spark):
    plan = spark.createDataFrame([(1, "a", "A"), (1, "b", "B"), (1, "c", "C"), (2, "d", "D")], PLAN)
    log = fetch_grids(plan, FlakyService(), retries=3, backoff=()).collect()
    attempts = {}
    for r in log:
        attempts.setdefault((r["request_id"], r["comcat_id"]), []).append((r["attempt"], r["http_status"]))
    assert sorted(attempts[(1, "a")]) == [(1, None), (2, 200)]
    assert sorted(attempts[(1, "b")]) == [(1, 503), (2, 503), (3, 503)]
    assert attempts[(1, "c")] == [(1, 200)]
    assert sorted(attempts[(2, "d")]) == [(1, None), (2, None), (3, None)]
    assert all(r["error"].startswith("RuntimeError") for r in log if r["comcat_id"] == "d")


def test_logged_replies_by_attempt():
    t = LoggedReplies()
    task = {"logged": [{"attempt": 2, "http_status": 200, "body": "[]", "error": None},
                       {"attempt": 1, "http_status": 502, "body": None, "error": "502"}]}
    assert t(task, 1) == (502, None, "502")
    assert t(task, 2) == (200, "[]", None)
    assert t(task, 3) == (None, None, "no logged reply")
