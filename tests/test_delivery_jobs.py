"""Delivery jobs against a direct pandas computation of what the target must hold."""

import hashlib

import pandas as pd
import pytest

from tests.test_sinks import _java_text
from tidepool.plans import delivery
from tidepool.streaming import jobs as stream_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _readings(data_dir):
    df = pd.read_parquet(f"{data_dir}/sensor_readings.parquet")
    return df[df["temperature"].notna()]


@pytest.mark.parametrize("job", [delivery.kv_hash_job, stream_jobs.kv_hash_stream_job])
def test_kv_hash_fields(spark, data_dir, job):
    r = _readings(data_dir).sort_values("seq")
    latest = r.groupby("id", sort=False)["temperature"].last()
    want = {(i, _java_text(t)) for i, t in latest.items()}
    rows = job(spark, data_dir).collect()
    assert {(row.field, row.value) for row in rows} == want
    assert {row.hash_key for row in rows} == {"SensorReading"}


@pytest.mark.parametrize("job", [delivery.search_index_job, stream_jobs.search_index_stream_job])
def test_search_documents(spark, data_dir, job):
    r = _readings(data_dir)
    want = {(int(s), i, _java_text(t), str(int(ts)))
            for s, i, t, ts in zip(r.seq, r.id, r.temperature, r.timestamp)}
    docs = job(spark, data_dir).collect()
    assert {(d.seq, d.sensor_id, d.temperature, d.ts) for d in docs} == want
    assert len({d.doc_id for d in docs}) == len(docs)
    one = docs[0]
    expected_id = hashlib.sha256(f"{one.sensor_id}\u001f{one.seq}".encode()).hexdigest()
    assert one.doc_id == expected_id


def test_topic_documents_follow_parsed_messages(spark, data_dir):
    from tidepool.plans import topic_jobs
    parsed = {(r.msg_offset, r.id, _java_text(r.temperature), str(r.timestamp))
              for r in topic_jobs.parse_sensor_readings(spark, data_dir).collect()}
    docs = stream_jobs.topic_to_index_job(spark, data_dir).collect()
    assert {(d.msg_offset, d.sensor_id, d.temperature, d.ts) for d in docs} == parsed
    assert len({d.doc_id for d in docs}) == len(docs)
