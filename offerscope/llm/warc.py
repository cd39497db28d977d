"""WARC archives that are written with their index and read through it.

Every task writes one compressed archive and reports where each record lies:
archive, offset, length, URL and payload digest.  Reading starts from any
selection of index rows.  They are sorted by place, neighbours are fetched in
one byte range, and the records are unpacked from it.

A page whose payload another page already holds is stored as a revisit that
names the first.  The index is the only list of archives: a task that ran twice
leaves a file that nothing refers to.  The folder must be one that
``pyarrow.fs`` can open on every executor.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.session import materialize

INDEX_SCHEMA = "archive string, offset long, length long, url string, digest string"
RECORD_SCHEMA = "page_id long, record_type string, refers_to long, payload_bytes long, digest string, payload binary"
ARCHIVE_BYTES = 1 << 30
GAP, RANGE = 1 << 16, 1 << 23


def _record(page_id, url, payload: bytes, digest: str, first) -> bytes:
    """One gzip member: WARC headers, then HTTP headers and (unless it revisits ``first``) the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        headers += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{first}>",
        ]
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def _write_archives(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, text, first in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "first"))):
                    if out is None or offset > ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    payload = (text or "").encode()
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    record = _record(page_id, url, payload, digest, first)
                    out.write(record)
                    rows.append((name, offset, len(record), url, digest))
                    offset += len(record)
                columns = list(zip(*rows)) or [()] * 5
                types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    names=["archive", "offset", "length", "url", "digest"],
                )
        finally:
            if out is not None:
                out.close()

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write page_id, url and html below ``folder`` and return the stored index.

    Of pages with equal payloads the smallest page_id is a response and the
    others revisit it; rows that repeat that page_id are responses too, as are
    pages without an id.  A null html counts as empty.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("payload", F.sha1(F.col("html").cast("binary")))
    repeated = materialize(
        pages.groupBy("payload").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "warc-repeated",
    )
    first = F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("first")
    told = pages.join(repeated, "payload", "left").select("page_id", "url", "html", first)
    return materialize(told.mapInArrow(_write_archives(folder), INDEX_SCHEMA), "warc-index")


def _ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Sorted index rows in groups that one read covers: near each other and not too long together."""
    group: list[dict] = []
    for row in rows:
        if group:
            end = group[-1]["offset"] + group[-1]["length"]
            apart = row["archive"] != group[0]["archive"] or row["offset"] > end + GAP
            if apart or row["offset"] + row["length"] > group[0]["offset"] + RANGE:
                yield group
                group = []
        group.append(row)
    if group:
        yield group


def parse_record(member: bytes) -> tuple:
    """page_id, record_type, refers_to, payload_bytes, digest and payload of one record."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").rstrip(">")
        return int(number) if number else None

    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    record_id, refers_to = page("WARC-Record-ID"), page("WARC-Refers-To")
    return record_id, fields["WARC-Type"], refers_to, size, digest, None if revisit else payload


BYTES_PER_TASK = 64 << 20


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the given index rows; a revisit has no payload of its own."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for group in _ranges(batch.to_pylist()):
                start = group[0]["offset"]
                with store.open_input_file(f"{path}/{group[0]['archive']}") as archive:
                    data = archive.read_at(group[-1]["offset"] + group[-1]["length"] - start, start)
                records = [parse_record(data[r["offset"] - start :][: r["length"]]) for r in group]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records), types)], names=names)

    places = index.select("archive", "offset", "length")
    # A stated number of tasks: Spark would merge them by the size of the index, which is far below that of the records.
    size = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // BYTES_PER_TASK))
    return (
        places.repartitionByRange(tasks, "archive", "offset")
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read, RECORD_SCHEMA)
    )
