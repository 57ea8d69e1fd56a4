"""Web archives: write pages as WARC records and read archives as a table of payload chunks.

Payloads travel as rows of (record, chunk number, bytes), so neither writing nor reading
holds a whole record. The reader carries each payload's digest from chunk to chunk: the last
chunk's digest is that of the payload.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.work import Workspace

CHUNK_BYTES = 1 << 18
#: Smaller payloads are always stored, since a reference would save nothing.
MIN_REVISIT_BYTES = 100
#: A batch of chunks is passed on at this size.
BATCH_BYTES = 8 << 20

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
CHUNKS = (
    "page_id long, url string, record_type string, refers_to long, chunk long, data binary, "
    "payload_bytes long, payload_digest string, last boolean"
)


def _open(path: str, mode: str):
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(path)
    if mode == "r":
        return store.open_input_stream(name)
    store.create_dir(name.rsplit("/", 1)[0], recursive=True)
    return store.open_output_stream(name)


def _header(page: dict) -> bytes:
    """The WARC and HTTP header lines of a record. A revisit has no payload; its HTTP header
    still tells the length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n".encode()
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    revisit = page["refers_to"] is not None
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page['page_id'])}",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{page['digest']}", "Content-Type: application/http; msgtype=response",
    ]
    if page["url"] is not None:
        lines.append("WARC-Target-URI: " + _UNSAFE.sub(lambda c: f"%{ord(c.group()):02X}", page["url"]))
    if revisit:
        lines += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: {name(page['refers_to'])}"]
    lines.append(f"Content-Length: {len(http) + (0 if revisit else page['size'])}")
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + http


def write_archives(pages: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write one compressed archive per task below ``folder`` and return their paths.

    Takes page_id, url and html (null: empty). Of pages with equal payloads of at least
    MIN_REVISIT_BYTES, the one with the smallest page_id is stored and the others refer to
    it. Archives that a failed or repeated task leaves behind are not in the returned table."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    work = Workspace(pages.sparkSession, "warc")
    repeated = pages.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    repeated = work.save(repeated.where("n > 1").select("digest", "first_id"))
    pieces = F.transform(
        F.sequence(F.lit(0).cast("long"), F.floor(F.greatest(F.col("size") - 1, F.lit(0)) / chunk_bytes)),
        lambda i: F.substring(F.col("payload"), (i * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes)),
    )
    rows = (
        pages.join(repeated, "digest", "left")
        .withColumn("refers_to", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")))
        .withColumn("pieces", F.when(F.col("refers_to").isNull(), pieces).otherwise(F.array(F.lit(b""))))
        .select("page_id", "url", "size", "digest", "refers_to", F.size("pieces").alias("chunks"), F.posexplode("pieces").alias("chunk", "data"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, records, out, packed = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None, None
        for batch in batches:
            for row in batch.to_pylist():
                out = out or _open(path, "w")
                if row["chunk"] == 0:
                    packed = zlib.compressobj(1, zlib.DEFLATED, 31)
                    out.write(packed.compress(_header(row)))
                out.write(packed.compress(row["data"]))
                if row["chunk"] == row["chunks"] - 1:
                    out.write(packed.compress(b"\r\n\r\n") + packed.flush())
                    records += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [path], "records": pa.array([records], pa.int64())})

    archives = Workspace(pages.sparkSession, "warc_list").save(rows.mapInArrow(write, "archive string, records long"))
    work.close()
    return archives


def _lines(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, by lower-case name, and the bytes they took."""
    fields, taken = {}, 0
    while (line := stream.readline()).strip():
        taken += len(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields, taken + len(line)


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def chunks_of(stream: io.BufferedIOBase, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The payload chunks of an uncompressed archive, in the columns of CHUNKS."""
    while stream.peek(1):
        warc, _ = _lines(stream)
        if not warc:
            continue
        left = int(warc["content-length"])
        http, taken = _lines(stream)
        left -= taken
        known = (_page(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"], _page(warc.get("warc-refers-to")))
        if warc["warc-type"] == "revisit":
            yield *known, 0, b"" if with_data else None, int(http["content-length"]), warc["warc-payload-digest"].partition(":")[2], True
            continue
        digest, size, number = hashlib.sha256(), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if len(data) < min(left, chunk_bytes):
                raise EOFError(f"the archive ends within record {warc['warc-record-id']}")
            digest.update(data)
            left, size = left - len(data), size + len(data)
            yield *known, number, data if with_data else None, size, digest.copy().hexdigest(), not left
            number += 1
            if not left:
                break


def read_archives(archives: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """All payload chunks of the archives listed in column ``archive``.

    payload_bytes and payload_digest cover the payload up to and including the chunk; the
    chunk marked ``last`` has those of the whole. Revisits have one empty chunk with the size and
    digest of what they refer to. Without ``with_data`` the bytes are read and hashed but
    not returned."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        names = [c.split()[0] for c in CHUNKS.split(", ")]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                rows, held = [], 0
                with _open(path, "r") as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16) as stream:
                    for row in chunks_of(stream, with_data, chunk_bytes):
                        rows.append(row)
                        held += len(row[5] or b"")
                        if held >= BATCH_BYTES or len(rows) >= 10_000:
                            yield pack(rows)
                            rows, held = [], 0
                if rows:
                    yield pack(rows)

    listed = archives.select("archive")
    return listed.repartitionByRange(max(1, archives.count()), "archive").mapInArrow(read, CHUNKS)
