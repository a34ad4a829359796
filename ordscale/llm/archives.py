"""Convert legacy ARC web archives to WARC, and read WARC archives back.

ARC files hold one header line per capture, whose fields depend on the version
that the file's first record declares, and then as many bytes as the line says.
The converter gives each capture what WARC asks for: a record id, a timestamp, a
type and digests.  Later captures of a payload refer to the first one instead of
repeating it.  Which ones do is found from ids and digests in a pass of its own;
then captures go straight from one archive into the other.

Both kinds of file may be packed with gzip, whole or record by record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordscale.llm.groups import join_groups
from ordscale.session import materialize

RECORDS_PER_FILE = 10_000
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Fields of a header line after the URL, by ARC version.
ARC_FIELDS = {
    1: ("ip", "date", "content_type", "length"),
    2: ("ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
CAPTURES = (
    "record_id string, uri string, ip string, date string, http_headers binary, payload binary, "
    "payload_bytes long, payload_digest string"
)
RECORDS = (
    "record_id string, record_type string, uri string, http_headers string, payload binary, "
    "payload_bytes long, payload_digest string, refers_to string"
)


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers give it (without the algorithm's name)."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Headers and payload of an HTTP response; a block without a status line is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, blank, payload = block.partition(b"\r\n\r\n")
    return head + blank, payload


def _timestamp(date: str) -> str:
    """``YYYYMMDDhhmmss``, or its beginning, as a WARC date."""
    d = date[:14] if date.isdigit() else ""
    d += "19700101000000"[len(d) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def parse_arc(name: str, content: bytes) -> Iterator[dict]:
    """The captures of one ARC file; raises if its lengths don't add up."""
    at, fields = 0, ARC_FIELDS[1]
    while at < len(content):
        if content[at : at + 1] == b"\n":
            at += 1
            continue
        end = content.index(b"\n", at)
        line = content[at:end].decode("utf-8", "replace").rstrip("\r")
        if line.startswith("filedesc:"):
            length = int(line.rsplit(" ", 1)[1])
            fields = ARC_FIELDS[int(content[end + 1 : end + 1 + length].split(b" ", 1)[0])]
        else:
            uri, *values = line.rsplit(" ", len(fields))
            head = dict(zip(fields, values, strict=True))
            length = int(head["length"])
            block = content[end + 1 : end + 1 + length]
            if len(block) < length:
                raise ValueError(f"{name}: the record at {at} is cut off")
            http, payload = split_http(block)
            yield {
                "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}",
                "uri": uri,
                "ip": head["ip"],
                "date": _timestamp(head["date"]),
                "http_headers": http,
                "payload": payload,
                "payload_bytes": len(payload),
                "payload_digest": digest(payload),
            }
        at = end + 1 + length


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += len(row["payload"] or b"")
        if total >= size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(n, kinds[k]) for n, k in (f.split() for f in ddl.split(", "))])


def _parsed(spark: SparkSession, path: str, parse, ddl: str, payloads: bool) -> DataFrame:
    schema = _arrow(ddl)

    def records(name: str, content: bytes) -> Iterator[dict]:
        for record in parse(name, gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content):
            yield record if payloads else record | {"payload": None}

    def run(batches):
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                yield from _batches(records(name.as_py(), content.as_py()), schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, ddl)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All captures of an ARC file or a folder of them, with the ids, dates and digests that WARC needs.

    Files may have any name but one that begins with a dot or an underscore, and
    up to 2 GB as stored.  A file that isn't ARC or is cut off raises an error.
    An empty one has no captures.  Without ``payloads`` these are null.
    """
    return _parsed(spark, path, parse_arc, CAPTURES, payloads)


def find_revisits(captures: DataFrame, order: Column, min_bytes: int = 0) -> DataFrame:
    """``record_id`` and ``refers_to`` of the captures that repeat an earlier payload.

    Of captures with equal payloads of at least ``min_bytes`` the first by
    ``order`` (ties: by id) is a response, and the others revisit it.
    """
    spark = captures.sparkSession
    keys = captures.where(F.col("payload_bytes") >= min_bytes)
    keys = materialize(keys.select("record_id", "payload_digest", order.alias("_order")), spark, "digests")
    first = keys.groupBy("payload_digest").agg(F.min(F.struct("_order", "record_id")).alias("_first"), F.count("*").alias("copies"))
    first = first.where("copies > 1").select("payload_digest", F.col("_first.record_id").alias("refers_to"), "copies")
    found = join_groups(keys, materialize(first, spark, "copies"), "payload_digest", "copies")
    return found.where("record_id <> refers_to").select("record_id", "refers_to")


def write_warc(captures: DataFrame, revisits: DataFrame, path: str) -> None:
    """Write captures as packed WARC 1.1 files; one of ``revisits`` keeps its HTTP headers but not its payload.

    ``revisits`` should be a written table: if that is small, Spark broadcasts it
    and no payload is shuffled.
    """
    captures = captures.join(revisits, "record_id", "left")
    revisit = F.col("refers_to").isNotNull()
    block = F.concat("http_headers", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "uri"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {_PROFILE}\r\nWARC-Refers-To: <"), "refers_to", F.lit(">"))),
        F.when(revisit, F.concat(F.lit("X-Payload-Length: "), "payload_bytes")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
        F.lit("\r\n"),
    )
    # Every WARC record ends with two line breaks, which the text writer sets after each row.
    record = F.concat(header.cast("binary"), block).cast("string")
    write_packed(captures.select(record), path, _END)


def write_packed(records: DataFrame, path: str, end: str) -> None:
    """Write one text column as gzip files, each row followed by ``end``."""
    options = {"lineSep": end, "maxRecordsPerFile": RECORDS_PER_FILE, "zlib.compress.level": "BEST_SPEED"}
    records.write.options(**options).text(path, compression="gzip")


def parse_warc(name: str, content: bytes) -> Iterator[dict]:
    """The response and revisit records of one WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"{name}: no record begins at {at}")
        head = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(head["content-length"])
        http, payload = split_http(content[end + 4 : end + 4 + length])
        at = end + 4 + length + 4
        kind = head["warc-type"]
        if kind in ("response", "revisit"):
            whole = kind == "response"
            yield {
                "record_id": head["warc-record-id"].strip("<>"),
                "record_type": kind,
                "uri": head["warc-target-uri"],
                "http_headers": http.decode("utf-8", "replace"),
                "payload": payload if whole else None,
                "payload_bytes": len(payload) if whole else int(head["x-payload-length"]),
                "payload_digest": digest(payload) if whole else head["warc-payload-digest"].partition(":")[2],
                "refers_to": None if whole else head["warc-refers-to"].strip("<>"),
            }


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of a WARC file or a folder of them; digests of stored payloads are computed anew."""
    return _parsed(spark, path, parse_warc, RECORDS, payloads)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, order: Column, min_bytes: int = 0) -> None:
    """Convert the ARC files of one folder to WARC files in another, a new one.

    ``order`` tells which of several equal payloads is kept.  Captures without a
    payload count as equal too, unless ``min_bytes`` is above zero.
    """
    revisits = materialize(find_revisits(read_arc(spark, arc_path, payloads=False), order, min_bytes), spark, "revisits")
    write_warc(read_arc(spark, arc_path), revisits, warc_path)
