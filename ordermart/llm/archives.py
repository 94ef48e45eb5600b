"""Web archives in ZIP packages: WARC records written to them, and read by byte range without unpacking.

A package is a ZIP file with stored (uncompressed) members: `archive/data.warc.gz`
with one gzip member per record, and `indexes/index.jsonl` with each record's
place in it.  A reader finds the members through the central directory, ZIP64
fields included, reads the index, and then fetches any record by its range; so
large packages are read by many tasks.

Of pages with equal payloads of at least `least` bytes, the one with the largest
page_id is stored as a response and the others as revisits that refer to it.

Every task writes files of its own names and reports them; only reported files
are read, so a repeated task does no harm.

Edge cases: a null payload is an empty one; null urls are left out; page_id may
be null and comes back as null; an empty table writes no file.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import ready_to_checkpoint
from ordermart.llm.store import located

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_URL = {c: f"%{c:02X}" for c in [*range(33), 127]}

#: Bytes of records in a package, and in one task that reads them.
PACKAGE, READ = 1 << 29, 1 << 24


def _record(kind: str, page, url: str | None, digest: str, size: int, refers, block: bytes) -> bytes:
    name = lambda x: f"<urn:page:{'' if x is None else x}>"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", name(page)), ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", size),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if url is not None:
        fields.append(("WARC-Target-URI", url.translate(_URL)))
    if refers is not None:
        fields += [("WARC-Refers-To", name(refers)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def _responses(batches):
    """Every page as a packed response record."""
    for batch in batches:
        out = []
        for page, url, payload in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload"))):
            payload = payload.encode()
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            out.append((digest, len(payload), _record("response", page, url, digest, len(payload), None, _HTTP + payload)))
        digest, size, record = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), batch.column("sha1"), pa.array(digest, pa.string()),
             pa.array(size, pa.int64()), pa.array(record, pa.binary())],
            names=["page_id", "url", "sha1", "digest", "size", "record"])


def _package(folder: str):
    """Writes records to packages and reports their paths."""
    def run(batches):
        rows = (row for batch in batches for row in
                zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "size", "record", "refers_to"))))
        row = next(rows, None)
        while row is not None:
            path = f"{folder}/{uuid.uuid4().hex}.zip"
            store, at = located(path)
            store.create_dir(at.rpartition("/")[0], recursive=True)
            index, done = [], 0
            with store.open_output_stream(at) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as data:
                    while row is not None and done < PACKAGE:
                        page, url, digest, size, record, refers = row
                        if refers is not None:
                            record = _record("revisit", page, url, digest, size, refers, b"")
                        data.write(record)
                        index.append(json.dumps({"page": page, "offset": done, "length": len(record)}))
                        done += len(record)
                        row = next(rows, None)
                with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as lines:
                    lines.write("\n".join(index).encode())
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)], pa.int64())], names=["path", "records"])

    return run


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Writes `page_id, url, html` as packages under `folder`; returns `path, records` of each."""
    ready_to_checkpoint(pages)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn("sha1", F.sha1("payload"))
    marks = pages.filter(F.octet_length("payload") >= least).select("page_id", "sha1")
    kept = marks.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    again = marks.join(kept, "sha1").filter("page_id < refers_to").select("page_id", "sha1", "refers_to").distinct()
    packed = pages.select("page_id", "url", "sha1", "payload").mapInArrow(
        _responses, "page_id long, url string, sha1 string, digest string, size long, record binary")
    files = packed.join(again, ["page_id", "sha1"], "left").mapInArrow(_package(folder), "path string, records long")
    return files.checkpoint()  # runs the writing once


def stored_members(size: int, read: Callable[[int, int], bytes]) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member's bytes, from the central directory alone.

    `read(offset, length)` gives a range of the ZIP file of `size` bytes.
    """
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no ZIP directory found")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail_at + end - 20
    if locator >= 0 and (found := read(locator, 20)).startswith(b"PK\6\7"):
        record = read(struct.unpack_from("<Q", found, 8)[0], 56)
        length, start = struct.unpack_from("<QQ", record, 40)
    directory, at, members = read(start, length), 0, {}
    while directory[at:at + 4] == b"PK\1\2":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        at += 46 + name_size + extra_size + comment_size
        while len(extra) >= 4:
            kind, field = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: 8 bytes for each value that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{field // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + field:]
        if method == 0:
            name_size, extra_size = struct.unpack_from("<HH", read(header, 30), 26)
            members[name] = header + 30 + name_size + extra_size, packed
    return members


def _range_reader(path: str):
    store, at = located(path)
    source = store.open_input_file(at)
    return source, lambda offset, length: source.read_at(length, offset)


def _records_in(batches):
    """Where each record lies, from the packages' indexes."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            source, read = _range_reader(path)
            with source:
                members = stored_members(source.size(), read)
                base, _ = members[DATA]
                offset, left = members[INDEX]
                rest = b""
                while left:
                    step = min(left, READ)
                    *lines, rest = (rest + read(offset, step)).split(b"\n")
                    offset, left = offset + step, left - step
                    if not left:
                        lines.append(rest)
                    found = [json.loads(line) for line in lines if line]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(found), pa.string()), pa.array([base + x["offset"] for x in found], pa.int64()),
                         pa.array([x["length"] for x in found], pa.int64())], names=["path", "offset", "length"])


def _parsed(record: bytes) -> tuple:
    head, _, block = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(name[10:-1]) if name and name[10:-1] else None
    payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    return (page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"]),
            page(fields.get("WARC-Refers-To")), payload)


def _fetch(batches) -> Iterator[pa.RecordBatch]:
    """Reads records by range; neighbours in a file are read at once."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])
    opened, source, read = None, None, None
    for batch in batches:
        rows = list(zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "length"))))
        at = 0
        while at < len(rows):
            path, first, length = rows[at]
            end = at + 1
            while end < len(rows) and rows[end][:2] == (path, first + length) and length + rows[end][2] <= READ:
                length += rows[end][2]
                end += 1
            if path != opened:
                if source:
                    source.close()
                opened, (source, read) = path, _range_reader(path)
            whole = read(first, length)
            found = [_parsed(whole[o - first:o - first + n]) for _, o, n in rows[at:end]]
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*found), schema)], schema=schema)
            at = end
    if source:
        source.close()


def read_archives(files: DataFrame) -> DataFrame:
    """The records of the packages named in `path`: their page, url, type, digest, size, reference and payload."""
    places = files.select("path").mapInArrow(_records_in, "path string, offset long, length long")
    spread = places.repartition("path", F.floor(F.col("offset") / READ)).sortWithinPartitions("path", "offset")
    return spread.mapInArrow(_fetch, "page_id long, url string, record_type string, payload_digest string, "
                                     "payload_bytes long, refers_to long, payload binary")
