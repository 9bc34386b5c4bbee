"""Web pages in WARC archives that can be read at any record.

An archive is a row of independent Zstandard frames, each with a few records,
and ends in a seek table: a skippable frame that lists the size of every
frame, so ordinary Zstandard tools still read the whole. An index names the
archive, the frame and the offset inside the frame of every page.

Of pages with equal content of at least ``REVISIT_BYTES`` bytes only the one
with the smallest id is stored whole; the others become ``revisit`` records
that refer to it. A null page has an empty payload, and a page without an id
is always stored whole. A task that fails leaves an archive that no index row
names; the next attempt writes one of its own.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from uuid import uuid4

import pandas as pd
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenary.llm.storage import broadcast_if_small, written
from plenary.session import run_folder

REVISIT_BYTES = 100
FRAME_BYTES = 1 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
#: Number of frames, a byte of flags, and the mark of a seek table.
FOOTER = "<IBI"
INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORD = (
    "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def with_record_types(pages: DataFrame) -> DataFrame:
    """Rows of ``page_id``, ``url``, ``html`` with ``digest`` and ``refers_to``, null for pages stored whole."""
    text = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", text.alias("html"), F.sha2(text, 256).alias("digest"))
    keys = pages.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", "digest")
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = written(keys.join(first, "digest").where("page_id <> refers_to").distinct(), "warc")
    return pages.join(broadcast_if_small(copies, 200_000), ["page_id", "digest"], "left")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page in an HTTP response, or a reference to an equal page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        fields.append(("WARC-Refers-To", f"<urn:page:{refers_to}>"))
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """The columns of ``RECORD`` from one record; the payload of a revisit is null, its size and digest those of the full one."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page_id, refers_to = (re.fullmatch(r"<urn:page:(-?\d*)>", fields.get(k, "<urn:page:>"))[1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    whole = fields["WARC-Type"] == "response"
    return (
        int(page_id) if page_id else None, fields["WARC-Type"], int(refers_to) if refers_to else None, size,
        fields["WARC-Payload-Digest"].removeprefix("sha256:"), payload if whole else None,
    )


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` as one archive per task, in
    a folder that all executors reach, and return the written index."""
    folder = _full_uri(pages.sparkSession, folder)
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = FileSystem.from_uri(folder)
        name, out, sizes = f"{uuid4().hex}.warc.zst", None, []
        compress = zstandard.ZstdCompressor().compress
        frame, rows, length = [], [], 0

        def end_frame() -> pd.DataFrame:
            nonlocal out, frame, rows, length
            if out is None:
                files.create_dir(path)
                out = files.open_output_stream(f"{path}/{name}", compression=None)
            data = compress(b"".join(frame))
            out.write(data)
            sizes.append((len(data), length))
            index = pd.DataFrame(rows, columns=["page_id", "bundle", "frame", "offset", "length"]).astype({"page_id": "Int64"})
            frame, rows, length = [], [], 0
            return index

        for batch in batches:
            for page_id, url, html, digest, refers_to in batch[["page_id", "url", "html", "digest", "refers_to"]].astype(object).itertuples(index=False):
                known = [None if pd.isna(x) else int(x) for x in (page_id, refers_to)]
                data = record(known[0], url, html.encode("utf-8", "surrogatepass"), digest, known[1], date)
                rows.append((known[0], name, len(sizes), length, len(data)))
                frame.append(data)
                length += len(data)
                if length >= FRAME_BYTES:
                    yield end_frame()
        if frame:
            yield end_frame()
        if out is not None:
            table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack(FOOTER, len(sizes), 0, SEEKABLE)
            out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
            out.close()

    return written(with_record_types(pages).mapInPandas(archive, INDEX), "warc")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, each from its own place in an archive."""
    folder = _full_uri(index.sparkSession, folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = FileSystem.from_uri(folder)
        for batch in batches:
            for bundle, wanted in batch.groupby("bundle"):
                with files.open_input_file(f"{path}/{bundle}") as source:
                    starts = seek_table(source)
                    for number, rows in wanted.groupby("frame"):
                        source.seek(starts[number])
                        data = zstandard.ZstdDecompressor().decompress(source.read(starts[number + 1] - starts[number]))
                        found = [parse(data[o : o + n]) for o, n in zip(rows["offset"], rows["length"])]
                        yield pd.DataFrame(found, columns=re.findall(r"(\w+) \w+", RECORD)).astype({"page_id": "Int64", "refers_to": "Int64"})

    near = index.repartition("bundle").sortWithinPartitions("bundle", "frame", "offset")
    return near.mapInPandas(read, RECORD)


def seek_table(source) -> list[int]:
    """Where each frame of an open archive starts, and where the last one ends."""
    size = source.size()
    source.seek(size - struct.calcsize(FOOTER))
    count, _, magic = struct.unpack(FOOTER, source.read(struct.calcsize(FOOTER)))
    if magic != SEEKABLE:
        raise ValueError("the archive has no seek table")
    source.seek(size - struct.calcsize(FOOTER) - 8 * count)
    starts = [0]
    for compressed, _ in struct.iter_unpack("<II", source.read(8 * count)):
        starts.append(starts[-1] + compressed)
    return starts


def archive_folder(spark: SparkSession) -> str:
    return run_folder(spark, "archives")


def _full_uri(spark: SparkSession, folder: str) -> str:
    """The folder with the file system that Spark would use for it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return re.sub(r"^file:/(?!/)", "file:///", full)
