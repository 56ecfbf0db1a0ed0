"""Web archives: write pages as WARC records, index them, read selected ones."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.frames import kept
from eddy.session import ship_package, work_dir

INDEX = "file string, offset bigint, length bigint, url string, digest string, page_id bigint, record_type string"
RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
          "intact boolean, payload binary")
PRINTABLE = "".join(map(chr, range(33, 127)))


def record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def page_of(identifier: str | None) -> int | None:
    number = (identifier or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def warc_record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC 1.1 record. A revisit keeps the HTTP headers, which tell the
    length of the payload, and names the record that has the payload itself."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=PRINTABLE),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": record_id(refers_to) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The values of ``RECORD`` for the bytes of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length"))
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = kind == "revisit"
    intact = revisit or (len(payload) == size and digest == base32_sha1(payload))
    return (page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, page_of(fields.get("WARC-Refers-To")), size, digest,
            intact, None if revisit else payload)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``)
    and return the index of what was written, a row of ``INDEX`` each.

    Of pages with equal payloads of at least ``revisit_from`` bytes, those with
    the smallest id are stored in full and the others as revisits of them. A
    null html is an empty payload; a row without an id is a revisit if its
    payload is stored elsewhere; extra columns are ignored.

    Each task writes one archive of gzipped records under a name of its own, so
    a task that runs again after a lost executor cannot spoil another's file:
    the index, kept in the checkpoint folder, only lists files of tasks that
    ended well. ``folder`` is any path that pyarrow can open on all executors.
    Only digests and ids are grouped; a payload moves at most once, by page id.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = rows.select("page_id", F.unhex(F.sha1("html")).alias("digest"), F.octet_length("html").alias("size"))
    shared = (digests.where(F.col("size") >= revisit_from).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1 AND first IS NOT NULL").drop("n"))
    again = (digests.join(shared, "digest").where(~F.col("page_id").eqNullSafe(F.col("first")))
             .select(F.col("page_id").alias("again"), F.col("digest").alias("same"), "first").distinct())
    rows = rows.join(again, F.col("page_id").eqNullSafe(F.col("again")) & (F.unhex(F.sha1("html")) == F.col("same")), "left")

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, offset, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            index = []
            out = out or store.open_output_stream(name, compression=None)
            for page, url, html, first in zip(*(c.to_pylist() for c in batch.columns)):
                payload = html.encode()
                digest = base32_sha1(payload)
                data = gzip.compress(warc_record(page, url, payload, digest, first, first is not None, date), 5, mtime=0)
                out.write(data)
                index.append((name, offset, len(data), url, digest, page, "response" if first is None else "revisit"))
                offset += len(data)
            yield as_batch(index, INDEX)
        if out:
            out.close()

    return kept(rows.select("page_id", "url", "html", "first").mapInArrow(write, INDEX))


ARROW = {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}


def as_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, ARROW[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def read_records(index: DataFrame, folder: str, gap: int = 1 << 16, most: int = 1 << 23, unpacked: int = 1 << 25) -> DataFrame:
    """The records that the rows of an index name, as ``RECORD`` rows.

    The rows are sorted by file and offset. Ranges with no more than ``gap``
    unused bytes between them are read in one go of at most ``most`` bytes (or
    one record), and each record is unpacked by itself. Records are passed on as
    soon as they hold ``unpacked`` bytes, so highly compressible pages do not pile
    up. ``intact`` tells whether a stored payload has the length and digest that
    its record states.
    """
    ship_package(index.sparkSession)

    def read(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            ranges: list[list] = []  # file, start, end, records
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                last = ranges[-1] if ranges else None
                if last and last[0] == file and offset - last[2] <= gap and offset + length - last[1] <= most:
                    last[2] = offset + length
                    last[3].append((offset, length))
                else:
                    ranges.append([file, offset, offset + length, [(offset, length)]])
            for file, start, end, parts in ranges:
                with store.open_input_file(file) as source:
                    data = source.read_at(end - start, start)
                records, held = [], 0
                for at, size in parts:
                    records.append(parse_record(gzip.decompress(data[at - start:at - start + size])))
                    held += len(records[-1][-1] or b"")
                    if held >= unpacked:
                        yield as_batch(records, RECORD)
                        records, held = [], 0
                yield as_batch(records, RECORD)

    places = index.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, RECORD)


def archived_pages(pages: DataFrame, **options) -> DataFrame:
    """Archive all pages in a new folder under the shared checkpoint folder and
    read every record back through the index; see ``write_archives``."""
    folder = work_dir(pages.sparkSession, "warc")
    return read_records(write_archives(pages, folder, **options), folder)
