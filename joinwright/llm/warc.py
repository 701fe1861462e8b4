"""A content-addressed web archive.

An archive folder holds two tables.  ``payloads`` has the bytes of each
distinct payload once, compressed, under their SHA-256.  ``heads`` has the exact
header bytes of every WARC/1.1 record and the digest of its payload.  Reading
joins the two, checks each payload against its digest and gives back every
record as it was, revisits with the payload they refer to.

Null payloads are empty.  Of equal payloads of at least ``min_bytes`` bytes the
record with the largest id is the response and the others revisit it; a null id
is smaller than all others.  Repeated rows are records with the same headers.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinwright.llm.batches import NO_ID, order_key, text_slices

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


_CONTROLS = re.compile(r"[\x00-\x1f\x7f]")


def _address(record: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'record:{record}')}>"


def record_head(record: int, uri: str, date: str, size: int, sha1: str, response: int | None) -> bytes:
    """The header block of a record and the HTTP header that opens its content.

    ``response`` is the record that a revisit refers to.  Control characters in
    ``uri`` are percent-encoded, so they cannot end its header line.
    """
    uri = _CONTROLS.sub(lambda c: f"%{ord(c[0]):02X}", uri)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    fields = {
        "WARC-Type": "response" if response is None else "revisit",
        "WARC-Record-ID": _address(record),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + (size if response is None else 0)),
    }
    if response is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _address(response)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n{http}".encode()


def head_fields(head: bytes) -> dict[str, str]:
    """The named fields of a record's header block."""
    lines = head.split(b"\r\n\r\n", 1)[0].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "payload"):
        payloads = [p or b"" for p in part.column("payload").to_pylist()]
        strong = pa.array([hashlib.sha256(p).digest() for p in payloads], pa.binary())
        sha1 = pa.array([base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads])
        sizes = pa.array([len(p) for p in payloads], pa.int64())
        yield pa.RecordBatch.from_arrays([part.column("record"), part.column("uri"), sizes, sha1, strong], ["record", "uri", "size", "sha1", "digest"])


def _compressed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "payload"):
        payloads = [p or b"" for p in part.column("payload").to_pylist()]
        packed = [len(p).to_bytes(8, "little") + pa.compress(p, codec="zstd", asbytes=True) for p in payloads]
        digests = pa.array([hashlib.sha256(p).digest() for p in payloads], pa.binary())
        yield pa.RecordBatch.from_arrays([part.column("record"), digests, pa.array(packed, pa.binary())], ["record", "digest", "packed"])


def write_archive(pages: DataFrame, folder: str, date: str, record: str = "page_id", uri: str = "url", payload: str = "html", min_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` into a new archive folder."""
    captures = pages.select(order_key(record).alias("record"), F.coalesce(F.col(uri), F.lit("")).alias("uri"), F.col(payload).cast("binary").alias("payload"))
    known = captures.mapInArrow(_digests, "record long, uri string, size long, sha1 string, digest binary")

    def heads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [
                record_head(r["record"], r["uri"], date, r["size"], r["sha1"], r["holder"] if r["size"] >= min_bytes and r["holder"] != r["record"] else None)
                for r in batch.to_pylist()
            ]
            refers = [h if n >= min_bytes and h != r else None for r, n, h in zip(*(batch.column(c).to_pylist() for c in ("record", "size", "holder")))]
            yield pa.RecordBatch.from_arrays([batch.column("record"), batch.column("digest"), pa.array(refers, pa.int64()), pa.array(made, pa.binary())], ["record", "digest", "refers_to", "head"])

    path = f"{folder}/digests"
    known.write.parquet(path)
    known = pages.sparkSession.read.parquet(path)
    holders = known.groupBy("digest").agg(F.max("record").alias("holder"))
    known.join(holders, "digest").mapInArrow(heads, "record long, digest binary, refers_to long, head binary").write.parquet(f"{folder}/heads")
    packed = captures.mapInArrow(_compressed, "record long, digest binary, packed binary")
    once = packed.join(holders.select(F.col("holder").alias("record"), "digest"), ["record", "digest"], "left_semi")
    once.dropDuplicates(["digest"]).select("digest", "packed").write.option("compression", "none").parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record: ``record, refers_to, head, payload, payload_bytes``.

    ``head + payload`` is a response as it was written; a revisit's ``head`` is
    the whole record and ``payload`` is what it refers to.  A payload that does
    not match its digest fails the job.  Without ``with_payload`` the payload is
    checked but not returned.
    """

    def restore(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[bytes, bytes] = (b"", b"")
        for part in text_slices(batches, "packed"):
            payloads = []
            for digest, packed in zip(part.column("digest").to_pylist(), part.column("packed")):
                if digest != held[0]:
                    data = packed.as_py()
                    size = int.from_bytes(data[:8], "little")
                    payload = pa.decompress(data[8:], decompressed_size=size, codec="zstd", asbytes=True) if size else b""
                    if hashlib.sha256(payload).digest() != digest:
                        raise ValueError(f"archived payload does not match its digest {digest.hex()}")
                    held = digest, payload
                payloads.append(held[1])
            sizes = pa.array([len(p) for p in payloads], pa.int64())
            shown = pa.array(payloads if with_payload else [None] * len(payloads), pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("record"), part.column("refers_to"), part.column("head"), shown, sizes], ["record", "refers_to", "head", "payload", "payload_bytes"])

    records = spark.read.parquet(f"{folder}/heads").join(spark.read.parquet(f"{folder}/payloads"), "digest")
    return records.mapInArrow(restore, "record long, refers_to long, head binary, payload binary, payload_bytes long")


def archive_index(spark: SparkSession, folder: str, record: str = "page_id") -> DataFrame:
    """What the archived records say of themselves: payload size and digest, type and response referred to."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [head_fields(h) for h in batch.column("head").to_pylist()]
            digests = pa.array([f["WARC-Payload-Digest"].removeprefix("sha1:") for f in fields], pa.string())
            kinds = pa.array([f["WARC-Type"] for f in fields], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("record"), batch.column("payload_bytes"), digests, kinds, batch.column("refers_to")], ["record", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    rows = read_archive(spark, folder, with_payload=False).mapInArrow(describe, "record long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    return rows.withColumn("record", F.when(F.col("record") != F.lit(NO_ID), F.col("record"))).withColumnRenamed("record", record)
