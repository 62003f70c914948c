"""Legacy ARC archives converted to WARC, and WARC archives read back.

An ARC file opens with a block that names its version; the version tells which fields
the line before every record has. The last field is the length of what follows, which
alone says where a record ends. WARC records need more than ARC has: identifiers are
derived from the record's place, digests from its payload. The opening block becomes a
'warcinfo' record, which the records of its file name as theirs.

Records with equal payloads are stored once; the others are written as revisits.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotrade.llm.corpus import written
from macrotrade.session import new_work_dir, ship_package

# Fields of the line before a record, by the version of the file.
ARC_FIELDS = {
    b"1": ("uri", "ip", "date", "content_type", "length"),
    b"2": ("uri", "ip", "date", "content_type", "status", "checksum", "location", "offset", "file", "length"),
}
# What such a line looks like for certain; addresses, types and redirects may hold spaces.
ARC_START = rb"(\w[\w+.-]*:.*) ([0-9a-fA-F.:]{2,45}|-) (\d{4,17}) (.*) "
ARC_LINES = {
    b"1": re.compile(ARC_START + rb"(\d{1,10})"),
    b"2": re.compile(ARC_START + rb"(\d{3}|-) (\S+) (.*) (\d+|-) (\S+) (\d{1,10})"),
}
END = "\r\n\r\n"
BATCH_BYTES = 8_000_000
LEAST_REVISIT = 1000
RECORDS_PER_FILE = 4000

CONVERTED = ("record_id string, info_id string, file_name string, uri string, ip string, date string, "
             "content_type string, http binary, payload binary, digest string")
SKIPPED = "path string, start long, n_bytes long, payload binary"
READ = ("record_id string, record_type string, info_id string, uri string, date string, refers_to string, "
        "digest string, http binary, payload binary")


def opened(content: bytes) -> io.BufferedIOBase:
    """The archive's bytes, unpacked as they are read if they are compressed."""
    plain = io.BytesIO(content)
    return gzip.GzipFile(fileobj=plain) if content[:2] == b"\x1f\x8b" else plain


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Head and payload of an HTTP response; anything else is all payload."""
    if block.startswith(b"HTTP/"):
        head, gap, payload = block.partition(b"\r\n\r\n")
        if gap:
            return head + gap, payload
    return b"", block


def record_name(path: str, place: str | int) -> str:
    """The identifier of what lies at some place of an archive, the same in every run."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{place}')}"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def about_archive(path: str, start: int, values: list[bytes], block: bytes) -> dict:
    """The 'warcinfo' record that an ARC file's opening line and block amount to."""
    uri, _, date = (v.decode("utf-8", "replace") for v in (*values[:-1], b"", b"")[:3])
    name = uri.removeprefix("filedesc://")
    version, _, origin = block.split(b"\n", 1)[0].decode("utf-8", "replace").strip().partition(" ")
    fields = {"format": "WARC File Format 1.1", "isPartOf": name, "publisher": origin.partition(" ")[2],
              "description": f"Converted from ARC version {version}"}
    payload = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v).encode()
    return {"record_id": record_name(path, f"info-{start}"), "file_name": name, "date": warc_date(date),
            "content_type": "application/warc-fields", "http": b"", "payload": payload, "digest": digest_of(payload)}


def arc_parts(content: bytes, path: str) -> Iterator[dict]:
    """The records of one ARC file, and between them what is none, as rows of ``SKIPPED``.

    After a garbled line, or a length beyond the file's end, the next line that is one
    for certain goes on.
    """
    file = opened(content)
    version, place, start, skipped, info = b"1", 0, 0, bytearray(), None
    while line := file.readline():
        if not skipped and not line.strip():
            start += len(line)
            continue
        text = line.rstrip(b"\r\n")
        values, sure = text.split(b" "), ARC_LINES[version].fullmatch(text)
        numbered = re.fullmatch(rb"\d{1,10}", values[-1])
        opens = line.startswith(b"filedesc://") and numbered
        if sure:
            values = sure.groups()
        known = sure or not skipped and len(values) == len(ARC_FIELDS[version]) and numbered
        if skipped and opens:
            known = opens = any(p.fullmatch(text) for p in ARC_LINES.values())
        block = file.read(int(values[-1])) if known or opens else b""
        if not (known or opens) or len(block) < int(values[-1]):
            # A record may begin within what the length claimed.
            file = io.BytesIO(block) if block else file
            skipped += line
            continue
        if skipped:
            yield {"path": path, "start": start, "n_bytes": len(skipped), "payload": bytes(skipped)}
            start, skipped = start + len(skipped), bytearray()
        began, start = start, start + len(line) + len(block)
        if opens:
            # The first line's own layout is that of version 1 or 2; its block names which.
            named = block.split(b" ", 1)[0].strip()
            version = named if named in ARC_FIELDS else version
            about = about_archive(path, began, values, block)
            info = about["record_id"]
            yield about
            continue
        record = dict(zip(ARC_FIELDS[version], (v.decode("utf-8", "replace") for v in values)))
        http, payload = split_http(block)
        yield {"record_id": record_name(path, place), "info_id": info,
               "uri": record["uri"], "ip": record["ip"], "date": warc_date(record["date"]),
               "content_type": record["content_type"], "http": http, "payload": payload,
               "digest": digest_of(payload)}
        place += 1
    if skipped:
        yield {"path": path, "start": start, "n_bytes": len(skipped), "payload": bytes(skipped)}


def arc_records(content: bytes, path: str) -> Iterator[dict]:
    return (part for part in arc_parts(content, path) if "record_id" in part)


def arc_gaps(content: bytes, path: str) -> Iterator[dict]:
    return (part for part in arc_parts(content, path) if "n_bytes" in part)


def warc_date(stamp: str) -> str:
    """'20240131235959' as '2024-01-31T23:59:59Z'; missing digits are those of a first moment."""
    digits = re.sub(r"\D", "", stamp)[:14]
    full = digits + "00000101000000"[len(digits):]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def _in_batches(records: Iterator[dict], columns: list[str]) -> Iterator[pd.DataFrame]:
    rows, size = [], 0
    for record in records:
        rows.append([record.get(c) for c in columns])
        size += len(record["payload"] or b"")
        if size > BATCH_BYTES:
            yield pd.DataFrame(rows, columns=columns)
            rows, size = [], 0
    yield pd.DataFrame(rows, columns=columns)


def _parser(parse, schema: str):
    columns = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch.itertuples():
                yield from _in_batches(parse(file.content or b"", file.path), columns)
    return run


def convert_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC files given as (``path``, ``content``), with what WARC adds.

    This is what Spark's ``binaryFile`` source gives. Both versions, plain or gzipped.
    Null and empty archives have no records; repeated ones have theirs each time.
    ``skipped_parts`` tells what in them is no record.
    """
    ship_package(archives.sparkSession)
    return archives.select("path", "content").mapInPandas(_parser(arc_records, CONVERTED), CONVERTED)


def skipped_parts(archives: DataFrame) -> DataFrame:
    """What ``convert_arc`` has to skip: garbled or cut parts, with their place once unpacked."""
    ship_package(archives.sparkSession)
    return archives.select("path", "content").mapInPandas(_parser(arc_gaps, SKIPPED), SKIPPED)


def mark_revisits(records: DataFrame, rank: Column) -> DataFrame:
    """``records`` with ``record_type`` and, for revisits, ``refers_to``.

    A record about an archive is 'warcinfo', one with an HTTP head a 'response', any
    other a 'resource'.
    Of records with equal payloads of at least 1000 bytes, that with the greatest
    ``rank`` (then identifier) keeps its payload; the others revisit it. The records are
    written first, so that archives are parsed once and payloads not read to compare them.
    """
    archived = F.col("file_name").isNull()
    ranked = written(records.withColumn("rank", F.when(archived, rank))
                     .withColumn("n_bytes", F.octet_length("payload")), "records")
    kept = (ranked.filter((F.col("n_bytes") >= LEAST_REVISIT) & archived)
            .groupBy("digest").agg(F.max(F.struct("rank", "record_id")).alias("kept"), F.count(F.lit(1)).alias("n"))
            .filter("n > 1").select("digest", F.col("kept.record_id").alias("kept_id")))
    again = F.col("kept_id").isNotNull() & (F.col("kept_id") != F.col("record_id")) & archived
    return (ranked.join(kept, "digest", "left")
            .withColumn("record_type", F.when(again, "revisit").when(~archived, "warcinfo")
                        .when(F.octet_length("http") > 0, "response").otherwise("resource"))
            .withColumn("refers_to", F.when(again, F.col("kept_id"))).drop("rank", "n_bytes", "kept_id"))


def write_warc(records: DataFrame, folder: str | None = None,
               records_per_file: int = RECORDS_PER_FILE) -> str:
    """Write marked records as gzipped WARC files; returns their folder.

    A revisit holds the HTTP head but not the payload. Spark's text writer puts the blank
    lines that end a record after each, and commits whole files only.
    """
    folder = folder or new_work_dir(records.sparkSession, "warc") + "/archives"
    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))

    def line(name: str, value: Column) -> Column:
        """A line of the head; none if there is no value."""
        return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))

    head = F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("uri")),
        line("WARC-Filename", F.col("file_name")), line("WARC-Warcinfo-ID", F.concat(F.lit("<"), "info_id", F.lit(">"))),
        line("WARC-IP-Address", F.col("ip")),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
        .otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("Content-Type", F.when(F.octet_length("http") > 0, "application/http; msgtype=response")
             .otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(END))
    (records.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(folder))
    return folder


def warc_records(content: bytes, path: str) -> Iterator[dict]:
    """The records of one WARC file, by their declared lengths."""
    file = opened(content)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        http, payload = split_http(file.read(int(head["content-length"])))
        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:"))
        revisit = head["warc-type"] == "revisit"
        if not revisit and hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"{path}: {head['warc-record-id']} does not match its digest")
        yield {"record_id": head["warc-record-id"].strip("<>"), "record_type": head["warc-type"],
               "info_id": head["warc-warcinfo-id"].strip("<>") if "warc-warcinfo-id" in head else None,
               "uri": head.get("warc-target-uri"), "date": head["warc-date"],
               "refers_to": head["warc-refers-to"].strip("<>") if revisit else None,
               "digest": digest.hex(), "http": http, "payload": None if revisit else payload}


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in a folder; a revisit has no payload of its own."""
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInPandas(_parser(warc_records, READ), READ)


def payload_index(records: DataFrame, name: Column) -> DataFrame:
    """What was archived: ``name``, size, digest and type, and the name a revisit refers to."""
    named = records.filter("record_type != 'warcinfo'").select("record_id", name.alias("name"), "digest", "record_type", "refers_to",
                           F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    kept = named.filter((F.col("record_type") != "revisit") & (F.col("payload_bytes") >= LEAST_REVISIT)).select(
        F.col("record_id").alias("refers_to"), F.col("name").alias("kept_name"), F.col("payload_bytes").alias("kept_bytes"))
    return named.join(kept, "refers_to", "left").select(
        "name", F.coalesce("payload_bytes", "kept_bytes").alias("payload_bytes"), "digest", "record_type",
        F.col("kept_name").alias("refers_to"))
