"""Dictionary-compressed web archives: WARC records, each in a Zstandard frame of its own.

A dictionary trained on a bounded sample of the payloads stands first in every file, in a
skippable frame, and every record is compressed with it. Records of equal payload are stored
once: the record with the largest id holds the payload, the others refer to it.

Between records stands an empty skippable frame, which decoders pass over. Its eight bytes
are plain ASCII and serve as Spark's line separator, so Spark's text writer and its
splittable text reader handle archives record by record on any file system.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradsift.llm.rows import spread_sample
from gradsift.session import cut_lineage, new_work_dir
from gradsift.sources.tables import read_table

SEPARATOR = "P*M\x18\0\0\0\0"
DICTIONARY_MAGIC = b"]*M\x18"

DICTIONARY_BYTES = 64 << 10
SAMPLE_RECORDS = 1000
SAMPLE_BYTES = 16 << 10
LEVEL = 6

_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


def train_dictionary(payloads: DataFrame) -> bytes:
    """A dictionary from the first 16 KB of about 1,000 payloads, spread over the table.

    Empty when there are too few different payloads to learn from; archives then hold none.
    """
    sample = spread_sample(payloads.where(F.octet_length("payload") > 0), "page_id", SAMPLE_RECORDS)
    heads = [bytes(r[0]) for r in sample.select(F.substring("payload", 1, SAMPLE_BYTES)).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, heads).as_bytes() if heads else b""
    except zstandard.ZstdError:
        return b""


def _record(page_id, url, kind, refers_to, digest, date, payload: bytes) -> bytes:
    """One WARC 1.1 record. A revisit keeps the digest and names the record it repeats."""
    headers = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
               f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: <urn:page:{refers_to}>"]
    headers += [f"X-Payload-Length: {len(payload)}"]
    body = b"" if refers_to is not None else payload
    head = "\r\n".join([*headers, f"Content-Length: {len(body)}"])
    return head.encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _frames(dictionary: bytes, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        press = zstandard.ZstdCompressor(level=LEVEL, dict_data=trained)
        plain = zstandard.ZstdCompressor(level=1)
        lead = [DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary] * bool(dictionary)
        for batch in batches:
            frames = lead
            for page_id, url, refers_to, payload in zip(*(c.to_pylist() for c in batch.columns),
                                                        strict=True):
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                kind = "response" if refers_to is None else "revisit"
                record = _record(page_id, url, kind, refers_to, digest, date, payload)
                frame = press.compress(record)
                # A frame that happens to hold the separator's bytes is compressed otherwise.
                frames.append(plain.compress(record) if SEPARATOR.encode() in frame else frame)
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
                lead = []
    return write


def write_archives(pages: DataFrame, path: str, date: str, revisit_min_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives under ``path``.

    A null html is an empty payload. Payloads of at least ``revisit_min_bytes`` that occur
    more than once are stored with the largest page_id. A null url leaves out its header.
    An empty table writes no records. ``date`` is the WARC-Date of all records.
    """
    payloads = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary")
                            .alias("payload"))
    digested = payloads.withColumn("sha", F.sha1("payload"))
    stored = (digested.where(F.octet_length("payload") >= revisit_min_bytes)
              .groupBy("sha").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    stored = cut_lineage(stored)  # only payloads that repeat, so a small table to join
    marked = digested.join(stored, "sha", "left").select(
        "page_id", "url", F.when(F.col("stored_id") != F.col("page_id"), F.col("stored_id"))
        .alias("refers_to"), "payload")
    frames = marked.mapInArrow(_frames(train_dictionary(payloads), date), "frame binary")
    (frames.select(F.col("frame").cast("string").alias("value"))
           .write.option("lineSep", SEPARATOR).text(path))


def _parse(dictionary: bytes):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        press = zstandard.ZstdDecompressor(dict_data=trained)
        for batch in batches:
            rows = []
            for frame in batch.column(0).to_pylist():
                head, _, body = press.decompress(frame).partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                number = lambda name: int(fields[name][10:-1]) if name in fields else None
                rows.append({
                    "page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
                    "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
                    "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                    "payload_bytes": int(fields["X-Payload-Length"]),
                    "payload": None if "WARC-Refers-To" in fields else body[:-4]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                ("payload_bytes", pa.int64()), ("payload", pa.binary())]))
    return read


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives that ``write_archives`` put under ``path``.
    Revisits have a null payload."""
    frames = (spark.read.option("lineSep", SEPARATOR).text(path)
              .select(F.col("value").cast("binary").alias("frame")).where(F.octet_length("frame") > 0))
    leads = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    first = frames.where(leads).head()  # the same in every file
    return frames.where(~leads).mapInArrow(_parse(bytes(first[0][8:]) if first else b""), _SCHEMA)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder, then list what the archives hold."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path, date="2026-01-01T00:00:00Z")
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
