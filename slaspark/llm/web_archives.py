"""Conversion of ARC web archives into the WARC format that replaced them.

An ARC file begins with a version block that names the fields of its header lines; each
record is one such line, which declares the length of what follows.  WARC records need
more than ARC has, so record ids, dates, types and payload digests are made from it.
Ids depend on the content alone, so a repeated conversion gives the same ones.  Of
captures with equal payloads one is written whole and the others refer to it.

Old crawlers were careless: HTTP heads may end their lines without a carriage return, and
lengths or header lines may be wrong.  What cannot be read is set aside with a reason, and
reading goes on at the next header line.

Archives may be gzip-compressed.  One task reads a whole file, so files should stay far
below 2 GB, as crawlers write them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slaspark.operators.joins import checked_broadcast
from slaspark.sources.storage import new_run_dir, rename_parts, stored

#: HTTP header with the number a crawler gave to a capture.
NUMBER_HEADER = "X-Capture-Number"
#: Fields of a header line by ARC version, for files whose version block doesn't name them.
ARC_FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
#: Bytes of payload that leave a reading task at once, and originals small enough to broadcast.
BATCH_BYTES, MAX_BROADCAST_ORIGINALS = 8 << 20, 200_000

#: Longer records are compressed in several parts.
MEMBER_BYTES = (1 << 24) - 1

CAPTURES = "problem string, record_id string, number long, url string, ip string, date string, content_type string, headers binary, payload binary, payload_bytes long, payload_digest string"
RECORDS = "record_id string, record_type string, number long, url string, date string, refers_to string, payload binary, payload_bytes long, payload_digest string"


_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's head, with its blank line, and its payload.  Other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = _BLANK_LINE.search(block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def _number(head: bytes) -> int | None:
    """The capture's number, if its HTTP head has one that is a number."""
    for line in head.splitlines()[1:]:
        name, _, value = line.partition(b":")
        if name.strip().lower() == NUMBER_HEADER.lower().encode():
            return int(value) if value.strip().isdigit() and len(value.strip()) < 19 else None
    return None


def parse_arc(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of each record.

    A record cut off at the end is kept as far as it goes.  Where a header line is due but
    none is found, the only field is ``problem`` and the block is all that was passed over.
    """
    fields, lost = ARC_FIELDS["1"].split(), []
    while line := file.readline():
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        about = text.startswith("filedesc://") and text.rsplit(" ", 1)[-1].isdigit()
        values = text.rsplit(" ", len(fields) - 1)  # an old crawler's address may hold spaces
        found = dict(zip(fields, values)) if len(values) == len(fields) else {}
        captured = found.get("Archive-length", "").isdigit() and found.get("Archive-date", "").isdigit()
        if lost and (about or captured):
            yield {"problem": f"no header line: {lost[0][:200].decode('utf-8', 'replace').strip()}"}, b"".join(lost)
            lost = []
        if about:
            block = file.read(int(text.rsplit(" ", 1)[1])).decode("utf-8", "replace").split("\n")
            named = block[1].split() if len(block) > 1 else []
            fields = named if "Archive-length" in named else ARC_FIELDS.get(block[0][:1], ARC_FIELDS["1"]).split()
        elif captured:
            yield found, file.read(int(found["Archive-length"]))
        elif line.strip():
            lost.append(line)
    if lost:
        yield {"problem": f"no header line: {lost[0][:200].decode('utf-8', 'replace').strip()}"}, b"".join(lost)


def parse_warc(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The named fields, in lower case, and block of each record."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def _read_files(spark: SparkSession, path: str, ddl: str, read_file) -> DataFrame:
    schema = T.StructType.fromDDL(ddl)
    names = schema.names
    types = [pa.binary() if f.dataType == T.BinaryType() else pa.int64() if f.dataType == T.LongType() else pa.string() for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array([row[name] for row in rows], kind) for name, kind in zip(names, types)], names=names)
        for batch in batches:
            for content in batch.column(0):
                data = pa.BufferReader(content.as_buffer())
                packed = data.read(2) == b"\x1f\x8b"
                data.seek(0)
                rows, size = [], 0
                for row in read_file(io.BufferedReader(gzip.GzipFile(fileobj=data) if packed else data, 1 << 20)):
                    rows.append(row)
                    size += 1000 + len(row["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield to_batch(rows)
                        rows, size = [], 0
                yield to_batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


def read_arcs(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The captures in a folder of ARC files; without ``payloads`` that column is null.

    A row with a ``problem`` stands for what could not be read, which is its payload.
    """

    def captures(file: io.BufferedIOBase) -> Iterator[dict]:
        for fields, block in parse_arc(file):
            head, payload = split_http(block)
            names = {"url": "URL", "ip": "IP-address", "date": "Archive-date", "content_type": "Content-type"}
            row = {"number": _number(head)} | {column: fields.get(name) for column, name in names.items()}
            digest = payload_digest(payload)
            name = uuid.uuid5(uuid.NAMESPACE_URL, "\n".join([*map(str, row.values()), digest]))
            yield row | {"problem": fields.get("problem"), "record_id": f"urn:uuid:{name}", "headers": head, "payload": payload if payloads else None, "payload_bytes": len(payload), "payload_digest": digest}

    return _read_files(spark, path, CAPTURES, captures)


def _warc_date(date: str) -> Column:
    return F.regexp_replace(F.rpad(date, 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")


def _warc_record(kind: str, block: Column, *more: tuple[str, Column]) -> Column:
    fields = [
        ("WARC-Type", F.lit(kind)), ("WARC-Record-ID", F.concat(F.lit("<"), F.col("record_id"), F.lit(">"))), ("WARC-Target-URI", F.col("url")),
        ("WARC-Date", _warc_date("date")), ("WARC-IP-Address", F.col("ip")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        ("X-Payload-Length", F.col("payload_bytes").cast("string")), *more,
        ("Content-Type", F.when(F.length("headers") > 0, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        ("Content-Length", F.length(block).cast("string")),
    ]
    head = F.concat(F.lit("WARC/1.1\r\n"), *[F.concat(F.lit(f"{name}: "), F.coalesce(value, F.lit("-")), F.lit("\r\n")) for name, value in fields], F.lit("\r\n"))
    return F.concat(head.cast("binary"), block, F.lit("\r\n\r\n").cast("binary")).alias("record")


def _write_members(records: DataFrame, path: str) -> None:
    """Write each record as a gzip member of its own, as WARC readers expect.

    A member ends with the length of its content, whose highest byte is 0 below 16 MB.  That
    byte is left to the text writer, which ends every value with its separator.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in batch.column(0).to_pylist():
                parts = [gzip.compress(record[at : at + MEMBER_BYTES], mtime=0)[:-1] for at in range(0, len(record), MEMBER_BYTES)]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], names=["member"])

    records.mapInArrow(compress, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)
    rename_parts(records.sparkSession, path, ".warc.gz")


def convert_arcs(spark: SparkSession, path: str, min_bytes: int = 0) -> str:
    """Write the captures in a folder of ARC files as WARC files; returns their folder.

    Of captures with equal payloads of at least ``min_bytes`` one is a ``response`` and the
    others are ``revisit`` records without payload.  The response is the one with the
    greatest number, or without numbers the latest, ties decided by the record ids.
    Captures that share that number, or are the same in all, are all responses.  What could
    not be read is set aside; see ``unread_parts``.
    """
    heads = stored(read_arcs(spark, path, payloads=False), "web-archives")
    captured = heads.where("problem is null")
    groups = captured.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
    latest = groups.agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("number", "date", "record_id", "url")).alias("original")).where("n > 1")
    latest = stored(latest.select("payload_digest", "original"), "web-archives")
    is_original = F.coalesce(F.col("number") == F.col("original.number"), F.col("original.number").isNull() & (F.col("record_id") == F.col("original.record_id")))

    whole = read_arcs(spark, path).where("problem is null").join(checked_broadcast(latest, MAX_BROADCAST_ORIGINALS), "payload_digest", "left")
    whole = whole.where(F.col("original").isNull() | is_original)
    revisits = captured.join(latest, "payload_digest").where(~is_original)
    revisits = revisits.select(_warc_record(
        "revisit", F.col("headers"),
        ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.concat(F.lit("<"), F.col("original.record_id"), F.lit(">"))),
        ("WARC-Refers-To-Target-URI", F.col("original.url")), ("WARC-Refers-To-Date", _warc_date("original.date")),
    ))
    out = new_run_dir(spark, "web-archives") + "/warc"
    _write_members(whole.select(_warc_record("response", F.concat("headers", "payload"))).unionByName(revisits), out)
    return out


def unread_parts(spark: SparkSession, path: str) -> DataFrame:
    """What could not be read in a folder of ARC files: the ``problem`` and the bytes passed over."""
    return read_arcs(spark, path).where("problem is not null").select("problem", F.concat("headers", "payload").alias("content"))


def read_warcs(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records in a folder of WARC files; length and digest are those of the full payload.

    They are measured where a record holds its payload, and taken from its fields where
    it refers to another record.
    """

    def records(file: io.BufferedIOBase) -> Iterator[dict]:
        for fields, block in parse_warc(file):
            head, payload = split_http(block)
            whole = fields["warc-type"] != "revisit"
            yield {
                "record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"], "number": _number(head), "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"), "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
                "payload": payload if payloads and whole else None,
                "payload_bytes": len(payload) if whole else int(fields["x-payload-length"]),
                "payload_digest": payload_digest(payload) if whole else fields["warc-payload-digest"].removeprefix("sha1:"),
            }

    return _read_files(spark, path, RECORDS, records)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a folder of WARC files by its capture's number, with the number it refers to."""
    records = stored(read_warcs(spark, path, payloads=False), "web-archives")
    originals = records.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("number").alias("original")).distinct()
    revisits = records.where("refers_to is not null").join(originals, "refers_to", "left")
    columns = ["number", "payload_bytes", "payload_digest", "record_type"]
    return records.where("refers_to is null").select(*columns, F.lit(None).cast("long").alias("refers_to")).unionByName(revisits.select(*columns, F.col("original").alias("refers_to")))
