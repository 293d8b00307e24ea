"""WARC archives: write page captures as transactions and assemble them again.

A capture is a request, a response (or a revisit of an equal payload) and a
metadata record. The request and the metadata name the response in
``WARC-Concurrent-To``; reading joins the records through those identifiers and
returns one nested row per capture.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.llm.tables import land
from reelcraft.session import fresh_work_dir, resolve_path
from reelcraft.sources.tables import read_table

END = "\r\n\r\n"  # closes a record's header block and its body
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 1 << 24  # record bodies that a reading task hands over at a time
_SALTS = 8  # shares of a payload that very many pages have
RECORDS = ("id string, type string, concurrent_to string, refers_to string, uri string, "
           "payload_digest string, body binary")
_FIELDS = {"id": "warc-record-id", "type": "warc-type", "concurrent_to": "warc-concurrent-to",
           "refers_to": "warc-refers-to", "uri": "warc-target-uri",
           "payload_digest": "warc-payload-digest"}


def _record(kind: str, headers: dict[str, Column], body: Column) -> Column:
    """One record without its closing line ends; headers whose value is null are left out."""
    lines = [F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))
             for name, value in headers.items()]
    return F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: 1970-01-01T00:00:00Z"),
                    *lines, F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit(END), body)


def _record_id(part: str, page: Column) -> Column:
    """Identifier of one part of a capture, from its page id and row number."""
    return F.concat(F.lit(f"<urn:capture:{part}:"), F.coalesce(page["page_id"].cast("string"), F.lit("")),
                    F.lit(":"), page["row"].cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 1000,
                   records_per_file: int = 20_000) -> None:
    """Write request, response or revisit, and metadata of every page under ``path``.

    The files are gzipped WARC 1.1. ``pages`` has ``page_id``, ``url`` and
    ``html`` and reads stored data; its other columns are not read. Of pages
    with equal payloads of at least ``min_revisit_bytes`` bytes the one with the
    largest id carries the payload and the others revisit it; rows that share
    that id all carry it. Null html is an empty payload, and a null url or page
    id leaves its header out.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.struct("page_id", F.monotonically_increasing_id().alias("row"))
                         .alias("page"), F.regexp_replace("url", r"[\r\n]", "").alias("url"),
                         payload.alias("payload"), F.octet_length(payload).alias("size"),
                         F.sha1(payload.cast("binary")).alias("digest"))
    # Equal payloads may be a large share of all pages: they are reduced to one
    # row before the join, and that row is copied once per share. As a stored
    # table its size is known, so Spark broadcasts it only while it is small.
    copies = land(pages.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
                  .agg(F.max("page").alias("first"), F.count("*").alias("n")).where("n > 1")
                  .select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
                          .alias("salt")), "equal-payloads")
    pages = pages.withColumn("salt", F.pmod(F.col("page.row"), F.lit(_SALTS)).cast("int")).join(
        copies, ["digest", "salt"], "left")
    is_revisit = F.col("first").isNotNull() & ~F.col("first.page_id").eqNullSafe(F.col("page.page_id"))
    page, response = F.col("page"), _record_id("response", F.col("page"))
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END)
    target = {"WARC-Target-URI": F.col("url")}
    held = {**target, "WARC-Record-ID": response,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest")}
    records = F.array(
        _record("request", {**target, "WARC-Record-ID": _record_id("request", page),
                            "WARC-Concurrent-To": response}, F.lit("GET / HTTP/1.1" + END)),
        F.when(is_revisit, _record("revisit", {
            **held, "WARC-Profile": F.lit(REVISIT_PROFILE),
            "WARC-Refers-To": _record_id("response", F.col("first"))}, http))
        .otherwise(_record("response", held, F.concat(http, "payload"))),
        _record("metadata", {**target, "WARC-Record-ID": _record_id("metadata", page),
                             "WARC-Concurrent-To": response},
                F.concat(F.coalesce(F.concat(F.lit("page-id: "), page["page_id"].cast("string"),
                                             F.lit("\r\n")), F.lit("")),
                         F.lit("payload-bytes: "), F.col("size").cast("string"))))
    (pages.select(F.explode(records).alias("value")).write.option("compression", "gzip")
     .option("lineSep", END).option("maxRecordsPerFile", records_per_file).text(path))


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of one archive, plain or gzipped, as values of ``RECORDS``.

    A gzipped archive is unpacked one record at a time.
    """
    archive = io.BytesIO(data)
    if data[:2] == b"\x1f\x8b":
        archive = gzip.GzipFile(fileobj=archive)
    while first := archive.readline():
        at, headers = archive.tell() - len(first), {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        if not first.startswith(b"WARC/") or "content-length" not in headers:
            raise ValueError(f"no WARC record at byte {at}")
        size = int(headers["content-length"])
        body = archive.read(size)
        if len(body) < size:
            raise ValueError(f"the WARC record at byte {at} is cut off")
        archive.read(len(END))
        yield *map(headers.get, _FIELDS.values()), body


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``; each file is read by one task."""
    names = [*_FIELDS, "body"]

    def packed(part: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, pa.binary() if name == "body" else pa.string())
             for name, column in zip(names, zip(*part))], names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                part, held = [], 0
                for record in parse_records(content.as_py()):
                    part.append(record)
                    held += len(record[-1])
                    if held >= _BATCH_BYTES or len(part) == 1000:
                        yield packed(part)
                        part, held = [], 0
                if part:
                    yield packed(part)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture, joined through the concurrent-to identifiers.

    Columns: ``response`` (id, type, uri, refers_to, payload_digest, payload),
    ``request`` and ``metadata`` (id, body). Every response and revisit record
    gives a row; parts that an archive lacks are null, and a revisit's payload
    is null. Records that name no known response belong to no capture.
    """
    # The HTTP header block is ASCII, so its length in characters is its length in bytes.
    payload = F.substring("body", F.instr(F.col("body").cast("string"), END) + len(END),
                          F.octet_length("body"))
    responses = records.where(F.col("type").isin("response", "revisit")).select(
        F.col("id").alias("capture"), F.struct(
            "id", "type", "uri", "refers_to", "payload_digest",
            F.when(F.col("type") == "response", payload).alias("payload"))
        .alias("response"))
    parts = records.where(F.col("type").isin("request", "metadata")).groupBy(
        F.col("concurrent_to").alias("capture")).agg(*(
            F.max(F.when(F.col("type") == kind, F.struct("id", "body"))).alias(kind)
            for kind in ("request", "metadata")))
    return responses.join(parts, "capture", "left").drop("capture")


def capture_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to archives, read them back and report each capture's payload."""
    path = resolve_path(fresh_work_dir(spark, "archives"))
    write_archives(read_table(spark, sf_dir, "pages"), path)
    captures = assemble_captures(read_records(spark, path))
    fields, payload = F.col("metadata.body").cast("string"), F.col("response.payload")

    def number(text: Column, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).cast("long")

    return captures.select(
        number(fields, r"page-id: (-?\d+)").alias("page_id"),
        F.coalesce(F.octet_length(payload).cast("long"), number(fields, r"payload-bytes: (\d+)"))
        .alias("payload_bytes"),
        F.coalesce(F.sha1(payload), F.regexp_replace("response.payload_digest", "^sha1:", ""))
        .alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        number(F.col("response.refers_to"), r"response:(-?\d+):").alias("refers_to"))
