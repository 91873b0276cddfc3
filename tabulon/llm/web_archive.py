"""Web archives (WARC) with an index, and reads by byte range.

Writing gives an index first: the archive, offset, length, URL and digest of
every record. Readers select records in the index, sort them by archive and
offset, and join neighbouring ranges into long sequential reads.

Archives are written by the tasks themselves, one file or more each, under
names that no other attempt uses. The index lists only what successful tasks
wrote, so what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.workspace import Workspace

#: Payloads below this size are always stored; a reference would save nothing.
LEAST_REVISIT = 100
#: A task begins a new archive beyond this size.
ARCHIVE_BYTES = 256 << 20
#: About so many bytes of archives are read by one task.
TASK_BYTES = 16 << 20
#: Records at most so far apart are read together, up to so many bytes at once.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20

INDEX = "archive string, offset long, length long, url string, digest string, page string"
RECORD = "page string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _uri(page: str | None) -> str:
    return f"<urn:page:{quote(page, safe='')}>" if page is not None else f"<urn:uuid:{uuid.uuid4()}>"


def _page(uri: str | None) -> str | None:
    return unquote(uri[10:-1]) if uri and uri.startswith("<urn:page:") else None


def encode_record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, revisit: bool, date: str) -> bytes:
    """One WARC record, compressed as a gzip member of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [f"WARC-Type: {REVISIT if revisit else RESPONSE}", f"WARC-Record-ID: {_uri(page)}", f"WARC-Date: {date}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if revisit:
        fields += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {_uri(refers_to)}"]
    fields += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    head = "\r\n".join(["WARC/1.1", *fields]).encode()
    return gzip.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=5, mtime=0)


def decode_record(member: bytes) -> tuple:
    """The columns of ``RECORD`` from one gzip member; fails if it is damaged."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    kind = fields["WARC-Type"]
    if kind == RESPONSE and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return _page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, _page(fields.get("WARC-Refers-To")), size, digest, payload if kind == RESPONSE else None


def write_archives(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Writes a record for every page to archives in ``folder``; returns the
    plan of their index, with the columns of ``INDEX``. Run it once, by
    writing the index to a table.

    Of pages with equal payloads of ``LEAST_REVISIT`` bytes or more, that with
    the smallest key is stored in full and the others refer to it. A null
    payload is an empty one. Pages without a key are stored in full. Rows that
    repeat the key of the stored page are stored in full too.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    parts = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), body.alias("body"), F.sha2(body, 256).alias("digest"))
    firsts = (
        parts.where(F.octet_length("body") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.min("key").alias("first"), F.count("key").alias("pages"))
        .where("pages > 1")
        .select("digest", "first")
    )
    marked = parts.join(firsts, "digest", "left").select(
        F.col("key").cast("string").alias("page"), "url", "body", "digest",
        F.when(F.col("key") != F.col("first"), F.col("first")).cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        out, path, offset = None, "", 0
        for batch in batches:
            index = []
            for page, address, content, digest, refers_to in batch.itertuples(index=False):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    path, offset = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(path, compression=None)
                record = encode_record(page, address, bytes(content), digest, refers_to, refers_to is not None, date)
                out.write(record)
                index.append((path, offset, len(record), address, digest, page))
                offset += len(record)
            yield pd.DataFrame(index, columns=["archive", "offset", "length", "url", "digest", "page"])
        if out is not None:
            out.close()

    return marked.mapInPandas(write, INDEX)


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that ``index`` lists, with the columns of ``RECORD``.

    Every full payload is checked against its digest. Without ``payloads``
    that column is null. The records are dealt to tasks by their summed length,
    for the index itself is far too small to tell how much there is to read.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = FileSystem.from_uri(folder)
        path, source = "", None
        for batch in batches:
            for start, size, members in joined_ranges(batch):
                archive = members[0][0]
                if archive != path:
                    path, source = archive, system.open_input_file(archive)
                data = source.read_at(size, start)
                rows = [decode_record(data[at - start : at - start + length]) for _, at, length in members]
                out = pd.DataFrame(rows, columns=["page", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])
                yield out if payloads else out.assign(payload=None)

    placed = index.select("archive", "offset", "length")
    total = placed.agg(F.sum("length")).first()[0] or 0
    return placed.repartitionByRange(1 + total // TASK_BYTES, "archive", "offset").sortWithinPartitions("archive", "offset").mapInPandas(read, RECORD)


def joined_ranges(index: pd.DataFrame) -> Iterator[tuple[int, int, list[tuple[str, int, int]]]]:
    """Sorted records as ranges to read at once: start, size and records."""
    members: list[tuple[str, int, int]] = []
    for record in index.itertuples(index=False, name=None):
        archive, offset, length = record
        if members:
            first, last = members[0], members[-1]
            end = last[1] + last[2]
            if archive != first[0] or offset - end > GAP_BYTES or offset + length - first[1] > READ_BYTES:
                yield first[1], end - first[1], members
                members = []
        members.append(record)
    if members:
        yield members[0][1], members[-1][1] + members[-1][2] - members[0][1], members


def archive_pages(pages: DataFrame, date: str, key: str = "page_id", url: str = "url", payload: str = "html") -> tuple[DataFrame, str]:
    """Writes all pages to archives in a new shared folder; returns the index,
    as a finished table, and the folder."""
    work = Workspace(pages.sparkSession, "archives")
    folder = f"{work.path}/warc"
    return work.stage(write_archives(pages, folder, date, key, url, payload)), folder
