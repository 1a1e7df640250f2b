"""Archives written and read back."""

from __future__ import annotations

import gzip
import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from racemart.llm import warc

PAGES = [
    (1, "http://a.org/é", "<p>one</p>"), (2, "http://b.org/", "<p>one</p>"), (3, None, None), (4, "", ""), (5, "http://c.org/\r\nX: y", "ü" * 300_000),
    (2, "http://b.org/2", "<p>other</p>"), (None, "http://d.org/", "<p>one</p>"), (5, "http://c.org/\r\nX: y", "ü" * 300_000), (7, "x", "\r\n\r\n<p>\r\n\r\n"),
]
SCHEMA = "page_id long, url string, html string"


def archived(spark, scratch, rows: list[tuple]) -> str:
    warc.register(spark)
    folder = os.path.join(scratch, f"warc-{uuid.uuid4().hex}")
    warc.records(spark.createDataFrame(rows, SCHEMA)).write.format("warc").mode("append").save(folder)
    return folder


def test_round_trip(spark, scratch):
    read = spark.read.format("warc").load(archived(spark, scratch, PAGES))
    rows = read.select(warc.page_number("record_id").alias("page_id"), warc.page_number("refers_to").alias("first"), "payload_bytes", "payload_digest", "payload").collect()
    got = sorted(((r["page_id"], r["first"], r["payload_bytes"], r["payload_digest"], None if r["payload"] is None else bytes(r["payload"])) for r in rows), key=str)
    first = {2: {"<p>one</p>": 1}, 4: {"": 3}}
    want = []
    for page, _, html in PAGES:
        data, original = (html or "").encode(), first.get(page, {}).get(html)
        want.append((page, original, len(data), warc.digest(data), None if original else data))
    assert got == sorted(want, key=str)


def test_headers_only_and_predicates(spark, scratch):
    folder = archived(spark, scratch, PAGES)
    heads = spark.read.format("warc").schema(warc.HEADER_SCHEMA).load(folder)
    assert heads.count() == len(PAGES)
    assert {warc_id["record_id"] for warc_id in heads.where("record_type = 'revisit'").collect()} == {"<urn:page:2>", "<urn:page:4>"}
    assert heads.where("record_id IN ('<urn:page:1>', '<urn:page:9>')").count() == 1


def test_files_of_other_tools(spark, scratch):
    folder = archived(spark, scratch, PAGES)
    data = b"".join(gzip.open(os.path.join(folder, name)).read() for name in sorted(os.listdir(folder)) if name.endswith(".gz"))
    other = os.path.join(scratch, f"warc-{uuid.uuid4().hex}")
    os.makedirs(other)
    with open(os.path.join(other, "plain.warc.gz"), "wb") as file:
        for part in data.split(b"WARC/1.1\r\n")[1:]:
            file.write(gzip.compress(b"WARC/1.1\r\n" + part))
    same = lambda path: sorted(map(str, spark.read.format("warc").load(path).collect()))
    assert same(other) == same(folder)


def test_empty_table(spark, scratch):
    assert spark.read.format("warc").load(archived(spark, scratch, [])).collect() == []


def test_records_hold_what_the_standard_asks_for(spark, scratch):
    folder = archived(spark, scratch, PAGES)
    assert all(name.endswith(".warc.gz") for name in os.listdir(folder))
    data = b"".join(gzip.open(os.path.join(folder, name)).read() for name in os.listdir(folder))
    heads = [warc.parsed(b"WARC/1.1\r\n" + part.partition(b"\r\n\r\n")[0]) for part in data.split(b"WARC/1.1\r\n")[1:]]
    assert len(heads) == len(PAGES)
    for head in heads:
        assert head["warc-record-id"].startswith("<urn:")
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", head["warc-date"])
        assert head["warc-payload-digest"].startswith("sha1:") and int(head["content-length"]) > 0
        assert ("warc-profile" in head) == (head["warc-type"] == "revisit") == ("warc-refers-to" in head)


def test_failed_write_leaves_nothing(spark, scratch):
    warc.register(spark)
    folder = os.path.join(scratch, f"warc-{uuid.uuid4().hex}")
    rows = warc.records(spark.createDataFrame(PAGES, SCHEMA))
    failing = rows.withColumn("payload", F.when(F.col("record_id") == "<urn:page:7>", F.expr("CAST(raise_error('unreadable') AS BINARY)")).otherwise(F.col("payload")))
    with pytest.raises(Exception, match="unreadable"):
        failing.write.format("warc").mode("append").save(folder)
    assert not os.path.exists(folder) or os.listdir(folder) == []
