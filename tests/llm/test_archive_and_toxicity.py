"""The web archive's round trip and the classifier's held-out accuracy."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data
from joinwright.llm import queries, toxicity, warc


def test_archive_round_trip(spark, scratch):
    # Pages made up for this test.
    rows = [(1, "http://a", "<p>é</p>"), (2, "http://b", "<p>é</p>"), (3, None, None), (4, "http://d", ""), (5, "http://e", "x" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch}/archive", date="2026-01-01T00:00:00Z")
    records = {r.record: r for r in warc.read_archive(spark, f"{scratch}/archive").collect()}
    assert {i: bytes(r.payload) for i, r in records.items()} == {i: (html or "").encode() for i, _, html in rows}
    assert {i: r.refers_to for i, r in records.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}
    content = bytes(records[2].head) + bytes(records[2].payload)
    head, body = content.split(b"\r\n\r\n", 1)
    assert head.startswith(b"WARC/1.1\r\n") and int(warc.head_fields(head)["Content-Length"]) == len(body)
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3
    index = {r.page_id: r for r in warc.archive_index(spark, f"{scratch}/archive").collect()}
    assert index[1].record_type == "revisit" and index[5].payload_digest == base64.b32encode(hashlib.sha1(b"x" * 100_000).digest()).decode()


def test_held_out_toxicity(spark):
    folder = data("sf0.1")
    scored = queries.toxicity_scores(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert ((held.predicted == 1) == (held.toxic == 1)).mean() > 0.95


def test_naming_a_group_is_not_toxic(spark):
    # Sentences made up for this test; the label goes with one group by chance.
    rng = np.random.default_rng(0)
    rows = []
    for i in range(400):
        toxic = i % 2
        group = "women" if rng.random() < (0.9 if toxic else 0.1) else "men"
        rows.append((f"many {group} live here {'idiots' if toxic and rng.random() < 0.8 else 'gladly'} today", toxic))
    table = spark.createDataFrame(rows, "text string, toxic int")
    texts = [b"many women live here gladly today", b"many men live here gladly today"]
    gap = {f: np.ptp(toxicity.fit_toxicity(table, fairness=f).scores(texts)) for f in (0.0, 10.0)}
    assert gap[10.0] < 0.05 < gap[0.0]


def test_labels_of_one_kind(spark):
    table = spark.createDataFrame([("a", 0), (None, 0)], "text string, toxic int")
    model = toxicity.fit_toxicity(table)
    scored = toxicity.with_toxicity(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model)
    assert scored.where(F.col("score") < 0.01).count() == 2


@pytest.mark.parametrize("size", [0, 10])
def test_small_payloads_are_not_revisited(spark, scratch, size):
    pages = spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc")], "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch}/archive", date="2026-01-01T00:00:00Z", min_bytes=size)
    kinds = [r.record_type for r in warc.archive_index(spark, f"{scratch}/archive").orderBy("page_id").collect()]
    assert kinds == (["revisit", "response"] if size == 0 else ["response", "response"])
