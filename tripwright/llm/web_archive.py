"""Web archives in ZIP packages: WARC records written, indexed and read back by byte ranges."""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.staging import shared_path, staged
from tripwright.llm.zip_archive import open_folder, read_directory

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit with the response's HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    uri = (url or "").replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {uri}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    number = lambda name: int(x) if (x := fields.get(name, "").strip("<>").rpartition(":")[2]) else None
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    whole = fields["WARC-Type"] == "response"
    if whole and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} isn't what its headers say")
    url = fields.get("WARC-Target-URI")
    return {"page_id": number("WARC-Record-ID"), "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest.hex(), "payload": payload if whole else None}


def write_packages(pages: DataFrame, folder: str | None = None, least: int = 1000, package_bytes: int = 1 << 28, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a WARC record per row of pages (page_id, url, html) into ZIP packages.

    The payload is the html in UTF-8 (null: none). Of records with equal payloads of `least` bytes
    or more, the one with the largest page_id is the response and the others are revisits that
    refer to it; a row that repeats this page_id is a response too. Shorter payloads, and equal
    ones without any page_id, are all responses.

    A package is a ZIP file with two stored members: gzipped records one after another,
    and an index with a line for each. Every task writes packages of about `package_bytes` with new names
    straight to `folder` (by default a new one in the shared checkpoint folder). What a
    lost or repeated task leaves there isn't in the result and so is never read.

    Returns (path, records), written down before it returns.
    """
    folder = folder or shared_path(pages.sparkSession, "packages")
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("payload"), F.unhex(F.sha1(html)).alias("digest"))
    same = (records.where(F.octet_length("payload") >= least).groupBy("digest")
            .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    records = records.join(same, "digest", "left").select("page_id", "url", "payload", "digest", refers)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        rows = (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist())
        row = next(rows, None)
        while row is not None:
            path, index, at = f"{root}/{uuid.uuid4().hex}.wacz", [], 0
            with system.open_output_stream(path) as stream, zipfile.ZipFile(stream, "w") as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while row is not None and at < package_bytes:
                        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                        data = packer.compress(_record(**row, date=date)) + packer.flush()
                        archive.write(data)
                        index.append(json.dumps({"page_id": row["page_id"], "offset": at, "length": len(data)}))
                        at += len(data)
                        row = next(rows, None)
                with package.open(INDEX, "w", force_zip64=True) as lines:
                    lines.write("\n".join(index).encode())
            yield pa.RecordBatch.from_pydict({"path": [path.removeprefix(root).lstrip("/")], "records": pa.array([len(index)], pa.int64())})

    written = records.mapInArrow(write, "path string, records long")
    return staged(written.select(F.concat(F.lit(f"{folder}/"), "path").alias("path"), "records"), "packages-written")


def read_packages(packages: DataFrame, range_bytes: int = 1 << 24) -> DataFrame:
    """Read all records of ZIP packages (path) without unpacking them.

    First each package's directory and index are read, and records next to each other
    put together to ranges of about `range_bytes`. Then tasks read these ranges, however
    many lie in one package, and check each payload against its digest.

    Returns (page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload): the digest is
    the bare SHA-1 in hex; revisits have the size and digest of the payload but not itself.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, name = open_folder(path)
            with system.open_input_file(name) as file:
                members = {m.name: m for m in read_directory(file)}
                file.seek(members[INDEX].start)
                entries = [json.loads(x) for x in file.read(members[INDEX].size).decode().splitlines()]
            cuts: list[list[int]] = []
            for entry in entries:
                start = members[ARCHIVE].start + entry["offset"]
                if not cuts or start + entry["length"] - cuts[-1][0] > range_bytes:
                    cuts.append([start, start])
                cuts[-1][1] = start + entry["length"]
            yield pa.RecordBatch.from_pydict({
                "path": pa.array([path] * len(cuts), pa.string()), "start": pa.array([a for a, _ in cuts], pa.int64()), "stop": pa.array([b for _, b in cuts], pa.int64())})

    fields = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            system, name = open_folder(row["path"])
            with system.open_input_file(name) as file:
                file.seek(row["start"])
                rest, found, size = file.read(row["stop"] - row["start"]), [], 0
            at = 0
            while at < len(rest):
                unpacker, record = zlib.decompressobj(31), b""
                while not unpacker.eof:
                    part = rest[at: at + (1 << 15)]
                    record += unpacker.decompress(part)
                    at += len(part) - len(unpacker.unused_data)
                found.append(_parse(record))
                size += len(record)
                if size > 1 << 24:
                    yield pa.RecordBatch.from_pylist(found, fields)
                    found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, fields)

    cuts = staged(packages.select("path").mapInArrow(ranges, "path string, start long, stop long"), "package-ranges")
    return cuts.repartition(max(1, cuts.count()), "path", "start").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
