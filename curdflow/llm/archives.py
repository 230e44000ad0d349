"""Web archives in seekable Zstandard files.

Pages become WARC records. Records are grouped into frames of about FRAME_BYTES
that can be decompressed alone, and a skippable frame at the end of each archive
lists the frames' sizes, so a record is read by fetching one frame. The index
maps every record to its archive, frame and place in the frame.

Of pages with equal payloads of at least `least` bytes, the one with the largest
page_id is stored as a response, and the others are revisits that refer to it
and carry no payload. Smaller payloads are always stored.

Null html is empty, and a null url becomes about:blank. Pages that share a
page_id are stored one by one; where they also hold the payload that stays, each
of them is a response. A null page_id is stored as an empty one, reads as null
again, and is only referred to if no other page has the payload.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curdflow.llm.shared import copied_if_small, cut
from curdflow.session import new_work_dir

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
#: Frames that one task reads.
TASK_FRAMES = 32

#: Of the seekable format: the magic numbers of the skippable frame and of its footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the plain path of a path or URI."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def record(page_id, url: str | None, html: str | None, digest: str, refers_to, date: str) -> bytes:
    """One WARC record, a revisit if it refers to another page."""
    payload = (html or "").encode()
    revisit = refers_to is not None
    block = b"" if revisit else _HTTP % len(payload) + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(sign if sign > " " else f"%{ord(sign):02X}" for sign in url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class Archive:
    """Writes records to one seekable file; file names sort by task and, within it, by number."""

    def __init__(self, folder: str, number: int):
        self.path = f"{folder}/{TaskContext.get().partitionId():06}-{number:06}-{uuid.uuid4().hex}.warc.zst"
        store, path = opened(self.path)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.file, self.packer = store.open_output_stream(path, compression=None), zstandard.ZstdCompressor()
        self.frames, self.open, self.written = [], bytearray(), 0

    def add(self, content: bytes) -> tuple[str, int, int]:
        """Where the record goes: archive, frame, place in the frame."""
        if len(self.open) >= FRAME_BYTES:
            self.end_frame()
        place = (self.path, len(self.frames), len(self.open))
        self.open += content
        return place

    def end_frame(self) -> None:
        packed = self.packer.compress(bytes(self.open))
        self.file.write(packed)
        self.frames.append((len(packed), len(self.open)))
        self.written += len(packed)
        self.open = bytearray()

    def close(self) -> None:
        """End the last frame and write the seek table."""
        if self.open:
            self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Store (page_id, url, html) under `folder`, which all executors reach; return the index: page_id, archive, frame, place."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    hashed = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    shared = hashed.where(F.octet_length("html") >= least).groupBy("digest").agg(F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("pages"))
    shared = copied_if_small(cut(shared.where("pages > 1").select("digest", "kept_id")), 80)
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("kept_id")) & (F.octet_length("html") >= least), F.col("kept_id"))
    decided = hashed.join(shared, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, numbers = None, itertools.count()
        for batch in batches:
            places = []
            for page_id, url, html, digest, refers_to in zip(*[column.to_pylist() for column in batch.columns]):
                archive = archive or Archive(folder, next(numbers))
                name = base64.b32encode(bytes.fromhex(digest)).decode()
                places.append(archive.add(record(page_id, url, html, name, refers_to, date)))
                if archive.written >= ARCHIVE_BYTES:
                    archive.close()
                    archive = None
            columns = [pa.array(column) for column in zip(*places)] if places else [pa.array([], kind) for kind in (pa.string(), pa.int64(), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *columns], ["page_id", "archive", "frame", "place"])
        if archive:
            archive.close()

    return cut(decided.mapInArrow(stored, f"page_id {dict(pages.dtypes)['page_id']}, archive string, frame long, place long"))


class Frames:
    """Reads single frames of an archive through its seek table."""

    def __init__(self, path: str):
        store, path = opened(path)
        self.file, size = store.open_input_file(path), store.get_file_info(path).size
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = list(struct.iter_unpack("<II", self.file.read_at(8 * count, size - 9 - 8 * count)))
        self.sizes, self.starts = sizes, [0]
        for packed, _ in sizes:
            self.starts.append(self.starts[-1] + packed)

    def read(self, frame: int) -> bytes:
        packed, whole = self.sizes[frame]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, self.starts[frame]), max_output_size=whole)


def parsed(content: bytes, place: int) -> tuple[dict[str, str], bytes]:
    """Fields and payload of the record at a place in a frame."""
    end = content.index(b"\r\n\r\n", place)
    fields = dict(line.split(": ", 1) for line in content[place:end].decode().split("\r\n")[1:])
    block = content[end + 4 : end + 4 + int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def read_archives(index: DataFrame) -> DataFrame:
    """The records that the index names: page_id, payload, payload_bytes, payload_digest, record_type, refers_to.

    A frame is fetched once for all of its records that are asked for, and each record is read from its place.
    """
    kind = dict(index.dtypes)["page_id"]
    names = ["page_id", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, frames = None, None
        for batch in batches:
            for archive, frame, places in zip(*[column.to_pylist() for column in batch.columns]):
                if archive != path:
                    path, frames = archive, Frames(archive)
                content, rows = frames.read(frame), []
                for place in places:
                    fields, payload = parsed(content, place)
                    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
                    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{archive}: the payload of {fields['WARC-Record-ID']} does not have its digest")
                    own, other = [fields.get(name, "<urn:page:>")[10:-1] or None for name in ("WARC-Record-ID", "WARC-Refers-To")]
                    rows.append((own, None if revisit else payload, int(fields["Payload-Length"]), digest, fields["WARC-Type"], other))
                kinds = (pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    frames = cut(index.groupBy("archive", "frame").agg(F.sort_array(F.collect_list("place")).alias("places")))
    # The rows are tiny but stand for a frame each, so their bytes can't tell how many tasks they need.
    tasks = 1 + frames.count() // TASK_FRAMES
    dealt = frames.repartitionByRange(tasks, "archive", "frame").sortWithinPartitions("archive", "frame")
    found = dealt.mapInArrow(read, "page_id string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to string")
    return found.withColumn("page_id", F.col("page_id").cast(kind)).withColumn("refers_to", F.col("refers_to").cast(kind))


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it reads back from the archives, without its payload."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return read_archives(write_archives(pages, new_work_dir(spark, "archives"))).drop("payload")
