"""The feed check against a plain comparison, and publishing."""

import json

import pytest

from mailgraph.config import scratch_dir
from mailgraph.operators import reconciliation as RC
from mailgraph.schemas import RECORD_FIELDS
from mailgraph.sources import feed as FD
from mailgraph.sources import sinks
from mailgraph.sources import tables as TB


def slow_statuses(spark, raw, feed):
    archive = {r.file_path: r.asDict() for r in RC.archived_records(raw).collect()}
    position = {tuple(r[:3]): r.asDict() for r in FD.decode_feed(feed).collect()}
    latest, keys = {}, set()
    for r in sorted(feed.collect(), key=lambda r: (r.arrived_at, r.partition, r.offset)):
        keys.add(r.key)
        if (r.topic, r.partition, r.offset) in position:
            latest[r.key] = position[r.topic, r.partition, r.offset]

    def text(v):
        return "" if v is None else str(v).strip()

    out = {}
    for f in keys | archive.keys():
        changed = [c for c in sorted(RECORD_FIELDS) if f in archive and f in latest
                   and text(archive[f][c]) != text(latest[f][c])]
        out[f] = ("missing" if f not in keys else "broken" if f in archive and f not in latest
                  else "lost" if f not in latest else "unarchived" if f not in archive
                  else "changed" if changed else "same", changed)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_statuses_and_a_second_run(spark, request, which):
    base = request.getfixturevalue(which)
    raw, feed = TB.read_table(spark, base, TB.MAIL_RAW), TB.read_table(spark, base, TB.MAIL_FEED)
    feed = feed.where("pmod(crc32(key), 9) <> 0")  # some files never arrived
    statuses = RC.reconciled(raw, feed)
    got = {r.file_path: (r.status, r.changed_fields) for r in statuses.collect()}
    assert got == slow_statuses(spark, raw, feed)
    gone = sorted(f for f, (s, _) in got.items() if s in ("missing", "broken"))
    folder = scratch_dir(spark, "feed")
    sinks.publish_files(RC.to_republish(raw, statuses), folder, "again")
    sent = spark.read.parquet(folder)
    assert sorted(r.key for r in sent.collect()) == gone != []
    again = {r.file_path: r.status for r in RC.reconciled(raw, feed.unionByName(sent)).collect()}
    assert {again[f] for f in gone} == {"same"} and not {"missing", "broken"} & set(again.values())


def test_kafka_sends_need_all_replicas():
    given = {"kafka.bootstrap.servers": "broker:1", "kafka.acks": "1", "subscribe": "t"}
    assert sinks.kafka_sink_options(given) == {"kafka.bootstrap.servers": "broker:1", "kafka.acks": "all"}
