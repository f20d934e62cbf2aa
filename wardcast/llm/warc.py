"""Web archives: write pages as WARC, give every record its own gzip member, read records by offset.

A gzip file that is one long stream can only be read from its start.  The
normaliser inflates such a file once and writes each record as a member of its
own, beside an index of offsets, so that any record can be read alone.

Files go through ``pyarrow.fs`` to the folder that the caller names, which all
executors must share.  Each attempt of a task writes files with names of its own
and returns them; only those of the attempts that Spark accepts are read.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.session import keep_table

HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
URL_SAFE = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
PIECE = 1 << 20


def file_system(path: str):
    """The file system and the path on it; a path without a scheme is a local one."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(f"file:///{rest.lstrip('/')}" if scheme == "file" else path)


def create_file(path: str):
    """A new file to write bytes to, in a folder that is made if need be."""
    system, at = file_system(path)
    system.create_dir(at.rpartition("/")[0], recursive=True)
    return system.open_output_stream(at, compression=None)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header alone as its block."""
    name = f"urn:page:{'' if page_id is None else page_id}"
    block = HTTP_HEADER + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=URL_SAFE) if url else name,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(stream: io.BufferedIOBase) -> tuple[dict[str, str], bytes, bytes] | None:
    """The next record: its fields, its block, and all its bytes; None at the end."""
    head = [stream.readline()]
    if not head[0]:
        return None
    while (line := stream.readline()) not in (b"\r\n", b""):
        head.append(line)
    fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in head[1:])
    block = stream.read(int(fields["Content-Length"]))
    return fields, block, b"".join(head) + b"\r\n" + block + stream.read(4)


def write_streams(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write each partition of ``records`` as one WARC file in a single gzip stream; returns their paths."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = f"{folder}/stream-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to"))):
                page_id, url, html, digest, refers_to = (x.as_py() for x in row)
                if out is None:
                    out = gzip.GzipFile(fileobj=create_file(path), mode="wb", compresslevel=1, mtime=0)
                out.write(record(page_id, url, (html or "").encode(), digest, refers_to, date))
        if out is not None:
            raw = out.fileobj
            out.close()
            raw.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return records.mapInArrow(write, "path string")


def normalise(streams: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzipped WARC files (``path``) with one gzip member for each record.

    Each file is inflated once, piece by piece.  Beside each new archive stands an
    index with the offset and length of every member, one JSON object a line.
    Returns ``archive`` and ``index``, the paths of both.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("path").to_pylist():
                archive = f"{folder}/archive-{uuid.uuid4().hex}.warc.gz"
                (system, at), offset = file_system(source), 0
                with system.open_input_stream(at, compression=None) as raw, gzip.GzipFile(fileobj=raw) as inflated, create_file(archive) as out, create_file(f"{archive}.index") as index:
                    stream = io.BufferedReader(inflated, PIECE)
                    while found := read_record(stream):
                        deflate = zlib.compressobj(6, wbits=31)
                        member = deflate.compress(found[2]) + deflate.flush()
                        out.write(member)
                        index.write(json.dumps({"archive": archive, "offset": offset, "length": len(member)}).encode() + b"\n")
                        offset += len(member)
                yield pa.RecordBatch.from_pydict({"archive": [archive], "index": [f"{archive}.index"]})

    return streams.mapInArrow(rewrite, "archive string, index string")


def read_indexes(archives: DataFrame) -> DataFrame:
    """The entries (archive, offset, length) of all indexes that ``archives`` names."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("index").to_pylist():
                system, at = file_system(path)
                with system.open_input_stream(at, compression=None) as lines:
                    entries = [json.loads(line) for line in lines.read().splitlines()]
                yield pa.RecordBatch.from_pylist(entries, pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))

    return archives.mapInArrow(read, "archive string, offset bigint, length bigint")


def one_task_each(files: DataFrame) -> DataFrame:
    """Spread a list of files so that each task handles about one."""
    return files.repartition(max(1, files.count()))


def read_members(index: DataFrame) -> DataFrame:
    """Read each record that ``index`` (archive, offset, length) names, and nothing else of its archive."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                if archive != opened:
                    if file:
                        file.close()
                    system, at = file_system(archive)
                    opened, file = archive, system.open_input_file(at)
                file.seek(offset)
                fields, block, _ = read_record(io.BytesIO(gzip.decompress(file.read(length))))
                payload = block.partition(b"\r\n\r\n")[2]
                number = lambda name: int(x) if (x := fields.get(name, "").strip("<>").removeprefix("urn:page:")) else None
                own = hashlib.sha256(payload).hexdigest() if fields["WARC-Type"] == "response" else None
                rows.append((number("WARC-Record-ID"), fields["WARC-Type"], number("WARC-Refers-To"), len(payload), own, fields["WARC-Payload-Digest"].removeprefix("sha256:")))
            names = ("page_id", "record_type", "refers_to", "stored_bytes", "stored_digest", "named_digest")
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds)], names)

    return index.mapInArrow(read, "page_id bigint, record_type string, refers_to bigint, stored_bytes bigint, stored_digest string, named_digest string")


def mark_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add ``digest`` and ``refers_to``: the smallest page with the same payload, null on that page itself.

    Payloads under ``min_bytes`` never refer to others.  Of repeated rows of that page
    the first one keeps the payload and the others refer to it.  Pages without an id
    come last, and nothing can refer to them.
    """
    payload = F.coalesce("html", F.lit(""))
    place = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", F.monotonically_increasing_id().alias("row"))
    hashed = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"), place.alias("place"))
    repeated = hashed.where(F.octet_length(payload) >= min_bytes).groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    joined = hashed.join(repeated, "digest", "left")
    return joined.select("page_id", "url", "html", "digest", F.when(F.col("first") < F.col("place"), F.col("first.page_id")).alias("refers_to"))


def archive_pages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 100) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC archives in ``folder``; returns archive and index paths.

    A null html is an empty payload, other columns are ignored, and each row gives
    one record.  An empty table writes nothing.
    """
    streams = keep_table(write_streams(mark_revisits(pages, min_revisit_bytes), folder, date), "streams")
    return keep_table(normalise(one_task_each(streams), folder), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record back through the indexes.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type`` and ``refers_to``.  A revisit takes its payload from
    the record that it refers to.
    """
    records = keep_table(read_members(read_indexes(one_task_each(archives))), "records")
    responses = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), F.col("stored_digest").alias("named_digest")).agg(F.first("stored_bytes").alias("full_bytes"))
    joined = records.join(responses, ["refers_to", "named_digest"], "left")
    size = F.when(F.col("record_type") == "response", F.col("stored_bytes")).otherwise(F.col("full_bytes"))
    return joined.select("page_id", size.alias("payload_bytes"), F.coalesce("stored_digest", "named_digest").alias("payload_digest"), "record_type", "refers_to")
