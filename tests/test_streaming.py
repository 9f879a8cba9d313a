"""Streaming jobs stopped and restarted over landing folders written here.

Reply bodies are made up for the test.
"""

import datetime as dt
from pricelens.streaming.ingest import FETCH_SCHEMA, incremental_ingest, new_fetches, read_ingested
from pricelens.streaming.summary import current_summaries, stream_ingest_summary

T0 = dt.datetime(2024, 1, 1)


def _rows(batch):
    body = '{"data": [{"name": " Kota A ", "level": 2, "Jan 2024": "1,000", "Feb 2024": "-"}]}'
    out = []
    for fid, req, cat, att, status in batch:
        out.append((fid, req, cat, cat.upper(), att, T0 + dt.timedelta(minutes=fid),
                    T0 + dt.timedelta(hours=fid), status, None if status == 200 else "err",
                    body if status == 200 else "{bad"))
    return out


WAVE1 = [(1, 10, "a", 1, 503), (2, 10, "a", 2, 200), (3, 10, "b", 1, 200), (3, 10, "b", 1, 200)]
WAVE2 = [(2, 10, "a", 2, 200), (4, 11, "a", 1, 200), (5, 10, "c", 1, 500)]


def test_incremental_ingest_restarts_without_duplicates(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    spark.createDataFrame(_rows(WAVE1), FETCH_SCHEMA).write.mode("append").parquet(landing)
    incremental_ingest(spark, landing, out, ckpt)
    first = read_ingested(spark, out).count()
    spark.createDataFrame(_rows(WAVE2), FETCH_SCHEMA).write.mode("append").parquet(landing)
    incremental_ingest(spark, landing, out, ckpt)
    incremental_ingest(spark, landing, out, ckpt)
    got = sorted((r["fetch_id"], r["period_label"], r["price"], r["region"]) for r in read_ingested(spark, out).collect())
    assert first == 4
    assert got == [(2, "Feb 2024", None, "Kota A"), (2, "Jan 2024", 1000.0, "Kota A"),
                   (3, "Feb 2024", None, "Kota A"), (3, "Jan 2024", 1000.0, "Kota A"),
                   (4, "Feb 2024", None, "Kota A"), (4, "Jan 2024", 1000.0, "Kota A")]


def test_late_replies_are_stored_once(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    recent = [(1000, 10, "a", 1, 200)]
    # Fetch 1 lands over 40 days behind fetch 1000, and then once more; fetch 1000 comes again too.
    for wave in (recent, [(1, 10, "b", 1, 200)], [(1, 10, "b", 1, 200), *recent, (2, 10, "c", 1, 200)]):
        spark.createDataFrame(_rows(wave), FETCH_SCHEMA).write.mode("append").parquet(landing)
        incremental_ingest(spark, landing, out, ckpt)
    stored = read_ingested(spark, out).groupBy("fetch_id").count().collect()
    assert sorted((r["fetch_id"], r["count"]) for r in stored) == [(1, 2), (2, 2), (1000, 2)]


def test_a_batch_run_again_keeps_its_fetches(spark, scratch):
    batch = spark.createDataFrame(_rows(WAVE1), FETCH_SCHEMA)
    spark.createDataFrame([(1,)], "fetch_id bigint").write.parquet(f"{scratch}/ids/batch_id=0")
    spark.createDataFrame([(2,), (3,)], "fetch_id bigint").write.parquet(f"{scratch}/ids/batch_id=1")
    again = new_fetches(batch, 1, f"{scratch}/ids")
    assert sorted(r["fetch_id"] for r in again.collect()) == [2, 3]


def test_stream_summary_leaves_out_unlisted_requests(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    spark.createDataFrame(_rows(WAVE1 + WAVE2), FETCH_SCHEMA).write.parquet(landing)
    stream_ingest_summary(spark, landing, out, ckpt, requests=spark.createDataFrame([(11,)], "request_id bigint"))
    assert [r["request_id"] for r in current_summaries(spark, out).collect()] == [11]
