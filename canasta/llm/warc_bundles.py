"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A seek table
in the file's last, skippable frame lists their sizes, and an index maps
each record to its frame and its place there, so one record can be read
without the rest of the file. A payload is stored once; records that
repeat it are revisits and refer to the one with the smallest id.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canasta.session import materialize, scratch_path

FRAME_BYTES = 1 << 20  # of records in a frame, or one larger record
LEVEL = 3
DATE = "1970-01-01T00:00:00Z"  # of records that carry no date: equal pages give equal archives
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table's frame and end
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def warc_record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    name = lambda x: f"<urn:page:{'' if x is None else x}>"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page_id)}",
            f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{digest}"]
    head += [f"WARC-Target-URI: {target}"] if target else []
    head += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {REVISIT}"] if revisit else []
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record."""
    fields = lambda head: dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        head = fields(data[at:body - 4])
        end = body + int(head["Content-Length"])
        payload = data.index(b"\r\n\r\n", body, end) + 4
        yield head, fields(data[body:payload - 4]), data[payload:end]
        at = end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    rows = b"".join(struct.pack("<II", *f) for f in frames)
    return struct.pack("<II", SKIPPABLE, len(rows) + 9) + rows + struct.pack("<IBI", len(frames), 0, SEEKABLE)


@lru_cache(maxsize=64)
def read_seek_table(path: str) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame of a bundle."""
    fs, name = file_system(path)
    with fs.open_input_file(name) as file:
        n, _, magic = struct.unpack("<IBI", file.read_at(9, file.size() - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        rows = file.read_at(8 * n, file.size() - 9 - 8 * n)
    frames, at = [], 0
    for packed, _ in struct.iter_unpack("<II", rows):
        frames.append((at, packed))
        at += packed
    return frames


def read_frame(path: str, frame: int) -> bytes:
    import zstandard

    at, size = read_seek_table(path)[frame]
    fs, name = file_system(path)
    with fs.open_input_file(name) as file:
        return zstandard.ZstdDecompressor().decompress(file.read_at(size, at))


def read_record(path: str, frame: int, offset: int, length: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """One record, found by its index row."""
    return next(parse_records(read_frame(path, frame)[offset:offset + length]))


def with_first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add digest (hex SHA-1) and refers_to: for a payload of at least
    ``least_bytes`` whose smallest page_id is another one, that id."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    ids = materialize(pages.select("page_id", "digest", F.octet_length("html").alias("bytes")), "payload-digests")
    firsts = ids.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    revisits = (ids.join(firsts, "digest").where("not page_id <=> first and first is not null")
                .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "first").distinct())
    # By page and digest, so that a payload's many copies do not meet in one task.
    return pages.join(revisits, pages["page_id"].eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")),
                      "left").select("page_id", "url", "html", "digest", F.col("first").alias("refers_to"))


def write_bundles(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for each page (page_id, url, html; null html: empty)
    and return the index: page_id, path, frame, offset and length.

    Each task writes a bundle of its own to ``folder``, which all machines
    must share. A task that runs again writes another one, and the index
    has only the bundles of tasks that ended well."""
    id_type = pages.schema["page_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        task = TaskContext.get()
        path = f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.zst"
        fs, name = file_system(path)
        packer, frames = zstandard.ZstdCompressor(level=LEVEL), []
        out, records, places, size = None, [], [], 0

        def close_frame() -> pa.RecordBatch:
            packed = packer.compress(b"".join(records))
            out.write(packed)
            rows = pa.record_batch([pa.array([p[0] for p in places], ids), pa.array([path] * len(places)),
                                    pa.array([len(frames)] * len(places), pa.int32()),
                                    pa.array([p[1] for p in places], pa.int64()), pa.array([p[2] for p in places], pa.int64())],
                                   ["page_id", "path", "frame", "offset", "length"])
            frames.append((len(packed), size))
            return rows

        for batch in batches:
            ids = batch.column("page_id").type
            for i in range(batch.num_rows):
                if out is None:
                    fs.create_dir(name.rpartition("/")[0], recursive=True)
                    out = fs.open_output_stream(name, compression=None)
                page, url, html, digest, first = (batch.column(c)[i].as_py() for c in batch.schema.names)
                record = warc_record(page, url, html.encode(), base64.b32encode(bytes.fromhex(digest)).decode(), first)
                places.append((page, size, len(record)))
                records.append(record)
                size += len(record)
                if size >= FRAME_BYTES:
                    yield close_frame()
                    records, places, size = [], [], 0
        if records:
            yield close_frame()
        if out is not None:
            out.write(seek_table(frames))
            out.close()

    return materialize(with_first_copies(pages, least_bytes).mapInArrow(
        write, f"page_id {id_type}, path string, frame int, offset long, length long"), "record-index")


def read_bundles(index: DataFrame) -> DataFrame:
    """Read all records of the bundles in ``index`` back, frame by frame:
    page_id, url, payload_bytes and payload_digest (of the full payload),
    record_type, refers_to. A response whose payload does not have its
    digest is an error."""
    schema = index.schema["page_id"].dataType
    number = schema.simpleString() != "string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda urn: None if urn in (None, "<urn:page:>") else int(urn[10:-1]) if number else urn[10:-1]
        for batch in batches:
            for path, frame in zip(batch.column("path").to_pylist(), batch.column("frame").to_pylist()):
                rows = []
                for head, http, payload in parse_records(read_frame(path, frame)):
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if head["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{path}: {head['WARC-Record-ID']} is damaged")
                    rows.append({"page_id": page(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"),
                                 "payload_bytes": int(http["Content-Length"]), "payload_digest": digest,
                                 "record_type": head["WARC-Type"], "refers_to": page(head.get("WARC-Refers-To"))})
                yield pa.RecordBatch.from_pylist(rows, fields)

    kind = pa.string() if not number else pa.int32() if schema.simpleString() == "int" else pa.int64()
    fields = pa.schema([("page_id", kind), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", kind)])
    name = schema.simpleString()
    return index.select("path", "frame").distinct().mapInArrow(
        read, f"page_id {name}, url string, payload_bytes long, payload_digest string, record_type string, refers_to {name}")


def archive_and_read_back(pages: DataFrame) -> DataFrame:
    """Write all pages into bundles in a new folder and read them back."""
    return read_bundles(write_bundles(pages, scratch_path(pages.sparkSession, "warc")))
