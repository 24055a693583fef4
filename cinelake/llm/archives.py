"""Turning legacy ARC archives into WARC archives.

An ARC archive opens with a version block that names its fields, and each
record has one line of space-separated fields ending in the declared length,
then that many bytes. The converter reads the fields in the order of the
archive's own version, and makes for each record the identifier, timestamp,
type and digests that a WARC record needs. Equal payloads are stored once: the
others become revisit records that refer to it.

Archives come as (path, content), as Spark's ``binaryFile`` source gives them.
Null and empty contents hold no records. A record cut short at the end of an
archive is taken with the bytes that are there; a header line that can't be
read raises an error naming the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.workspace import fresh_dir

LEAST_REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Fields of a record's header line in each version of the format.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}

_RECORD = "archive string, place long, id string, url string, ip string, date string, head binary, payload binary, payload_bytes long, digest string, priority long"


def arc_records(content: bytes, name: str = "") -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, body) of every record of an ARC archive after its version block."""
    if content[:2] == b"\x1f\x8b":
        content = b"".join(_members(iter([content])))
    if not content:
        return
    end = content.index(b"\n")
    length = int(content[:end].split(b" ")[-1])
    version = content[end + 1 :].split(b" ", 1)[0]
    fields, at = ARC_FIELDS.get(version), end + 1 + length
    if fields is None:
        raise ValueError(f"{name}: unknown ARC version {version!r}")
    while at < len(content):
        if content[at : at + 1] == b"\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        parts = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").split(" ")
        if len(parts) != len(fields) or not parts[-1].isdigit():
            raise ValueError(f"{name}: no record header at byte {at}")
        record = dict(zip(fields, parts, strict=True))
        yield record, content[end + 1 : end + 1 + int(record["length"])]
        at = end + 1 + int(record["length"])


def _members(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Plain bytes of each gzip member of a stream."""
    unpack, out = zlib.decompressobj(31), []
    for chunk in chunks:
        while chunk:
            out.append(unpack.decompress(chunk))
            chunk = unpack.unused_data
            if unpack.eof:
                yield b"".join(out)
                unpack, out = zlib.decompressobj(31), []


def _split(body: bytes) -> tuple[bytes, bytes]:
    """HTTP head with its blank line, and payload; a body without a head is all payload."""
    end = body.find(b"\r\n\r\n")
    return (body[: end + 4], body[end + 4 :]) if body.startswith(b"HTTP/") and end >= 0 else (b"", body)


def head_field(head: bytes, name: str) -> str | None:
    """Value of a field of an HTTP or WARC head."""
    for line in head.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def _described(name: str | None, content: bytes, priority: str | None = None) -> Iterator[tuple]:
    """What :func:`read_arc` returns for each record of one archive."""
    for place, (record, body) in enumerate(arc_records(content, str(name))):
        head, payload = _split(body)
        rank = head_field(head, priority) if priority else None
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{place}')}>"
        yield name, place, own, record["url"], record["ip"], record["date"], head, payload, len(payload), hashlib.sha1(payload).hexdigest(), int(rank) if rank else None


def read_arc(archives: DataFrame, priority: str | None = None) -> DataFrame:
    """One row per record of (path, content) archives.

    ``priority`` names an HTTP head field with a number: of equal payloads, the
    record with the largest one is kept in full.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows, size = [], 0
                for row in _described(name, content.as_py() or b"", priority):
                    rows.append(row)
                    size += len(row[6]) + len(row[7])
                    if size > 4 << 20:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    return archives.select(F.col("path").cast("string"), "content").mapInArrow(parse, _RECORD)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [x.split() for x in _RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, kinds[k]) for x, (_, k) in zip(zip(*rows, strict=True), fields, strict=True)], [n for n, _ in fields])


def _base32(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _warc_record(row: dict) -> bytes:
    """A WARC/1.1 record; without a payload it is a revisit that refers to ``first_id``."""
    d = row["date"]
    when = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z" if len(d) == 14 and d.isdigit() else "1970-01-01T00:00:00Z"
    head = row["head"] or f"HTTP/1.0 200 OK\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    if head_field(head, "Content-Length") != str(row["payload_bytes"]):
        kept = [x for x in head[:-4].split(b"\r\n") if not x.lower().startswith(b"content-length:")]
        head = b"\r\n".join([*kept, f"Content-Length: {row['payload_bytes']}".encode()]) + b"\r\n\r\n"
    block = head + (row["payload"] or b"")
    fields = [
        ("WARC-Type", "revisit" if row["first_id"] else "response"), ("WARC-Record-ID", row["id"]), ("WARC-Date", when),
        ("WARC-Target-URI", row["url"]), ("WARC-IP-Address", row["ip"]), ("WARC-Payload-Digest", _base32(bytes.fromhex(row["digest"]))),
        ("WARC-Block-Digest", _base32(hashlib.sha1(block).digest())), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block)),
    ]
    if row["first_id"]:
        fields += [("WARC-Refers-To", row["first_id"]), ("WARC-Profile", PROFILE)]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode() + block + b"\r\n\r\n"


def convert_archives(archives: DataFrame, out_dir: str, priority: str | None = None) -> DataFrame:
    """Write the records of ARC archives as WARC files, a gzip member each.

    Returns (path, records) of the files, from a manifest that is written last.
    Archives are parsed twice: first for the digests alone, which tell the
    records that repeat another's payload, then to write. So payloads are
    neither stored in between nor shuffled, unless the list of repeats is too
    long to broadcast. Record ids come from an archive's path and a record's
    place in it; archives that share a path share the ids too.
    """
    spark = archives.sparkSession
    work = fresh_dir(spark, "arc-records")
    read_arc(archives, priority).select("archive", "place", "id", "payload_bytes", "digest", "priority").write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records").where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    rank = F.struct("priority", "archive", "place", "id")
    equal = records.groupBy("digest", "payload_bytes").agg(F.count("*").alias("n"), F.max(rank).alias("first"))
    equal = equal.where("n > 1").select("digest", "payload_bytes", F.col("first.id").alias("first_id"))
    repeats = records.join(equal, ["digest", "payload_bytes"]).where("id != first_id")
    # an archive's own repeats, at most one for each of its records
    repeats.groupBy(F.col("archive").alias("path")).agg(F.collect_set(F.struct("place", "first_id")).alias("repeats")).write.parquet(f"{work}/repeats")
    typed = archives.select(F.col("path").cast("string"), "content").join(spark.read.parquet(f"{work}/repeats"), "path", "left")
    fields = [x.split()[0] for x in _RECORD.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{out_dir}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz"
        system, target = fs.FileSystem.from_uri(path)
        out, n = None, 0
        for batch in batches:
            for name, content, known in zip(*batch.columns, strict=True):
                first = {r["place"]: r["first_id"] for r in known.as_py() or []}
                for row in _described(name.as_py(), content.as_py() or b""):
                    record = dict(zip(fields, row, strict=True), first_id=first.get(row[1]))
                    if record["first_id"]:
                        record["payload"] = None
                    if out is None:
                        system.create_dir(os.path.dirname(target), recursive=True)
                        out = system.open_output_stream(target, compression=None)
                    out.write(gzip.compress(_warc_record(record), 5, mtime=0))
                    n += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    typed.mapInArrow(write, "path string, records long").write.parquet(f"{out_dir}/manifest")
    return spark.read.parquet(f"{out_dir}/manifest")


def read_warc(files: DataFrame) -> DataFrame:
    """One row per record of the WARC files in column ``path``, without payloads.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) are those of the
    full payload, for revisits too. A stored payload is checked against its
    digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, place = fs.FileSystem.from_uri(path)
                with system.open_input_stream(place, compression=None) as file:
                    rows = []
                    for record in _members(iter(lambda file=file: file.read(1 << 20), b"")):
                        end = record.index(b"\r\n\r\n") + 4
                        fields, block = record[:end], record[end:-4]
                        head, payload = _split(block)
                        kind = head_field(fields, "WARC-Type")
                        digest = base64.b32decode(head_field(fields, "WARC-Payload-Digest").partition(":")[2])
                        if kind == "response" and hashlib.sha1(payload).digest() != digest:
                            raise ValueError(f"{path}: a payload doesn't match its digest")
                        rows.append((head_field(fields, "WARC-Record-ID"), head_field(fields, "WARC-Target-URI"), head_field(fields, "WARC-Date"), kind, int(head_field(head, "Content-Length")), digest.hex(), head_field(fields, "WARC-Refers-To"), head.decode("utf-8", "replace")))
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64() if i == 4 else pa.string()) for i, x in enumerate(zip(*rows, strict=True))], names)

    schema = "id string, url string, date string, record_type string, payload_bytes long, payload_digest string, refers_to_id string, http_head string"
    names = [x.split()[0] for x in schema.split(", ")]
    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(read, schema)
