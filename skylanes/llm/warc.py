"""WARC archives as a Spark data source that reads and writes.

Each task writes one archive, each record as a gzip member of its own. A
listing written at the end names the finished archives, so files of failed
attempts are never read. Reading plans one partition per archive, parses each
record's headers first, and unpacks a payload only if the record passes the
pushed filters and the payload is asked for.
"""

from __future__ import annotations

import base64
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualNullSafe,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

from skylanes.llm.text import stage
from skylanes.operators.joins import bounded_broadcast

SCHEMA = (
    "record_id string, record_type string, date string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)
# Column of the source, and the record header that holds it.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
LISTING = "archives.json"
READ_BYTES = 1 << 20
# Rows handed to Spark together, and payload bytes after which they go earlier.
BATCH_ROWS, BATCH_BYTES = 4096, 16 << 20
# Groups of equal payloads that are broadcast at most; more are joined by a shuffle.
BROADCAST_GROUPS = 1_000_000


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder's URI or absolute path."""
    return fs.FileSystem.from_uri(path)


def header_line(name: str, value: str | None) -> str:
    """One header, with line ends in the value escaped; none for a missing value."""
    return "" if value is None else f"{name}: " + value.replace("\r", "%0D").replace("\n", "%0A") + "\r\n"


def record_bytes(row: dict) -> bytes:
    """One WARC record; a revisit keeps the payload's length and digest but not the payload."""
    row = row | {"payload_digest": "sha1:" + base64.b32encode(row["payload_sha1"]).decode()}
    revisit = row["record_type"] == "revisit"
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = "WARC/1.1\r\n" + "".join(header_line(header, row[column]) for column, header in HEADERS.items())
    if revisit:
        head += header_line("WARC-Profile", SAME_PAYLOAD)
    head += f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


@dataclass
class Archives(WriterCommitMessage):
    names: list[str] = field(default_factory=list)


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive per task and lists the finished ones."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Archives:
        files, folder = open_folder(self.path)
        name = f"{uuid.uuid4().hex}.warc.gz"
        out = None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    files.create_dir(folder, recursive=True)
                    out = files.open_output_stream(f"{folder}/{name}", compression=None)
                out.write(gzip_member(record_bytes(row)))
        if out is None:
            return Archives()
        out.close()
        return Archives([name])

    def commit(self, messages: list[Archives | None]) -> None:
        files, folder = open_folder(self.path)
        files.create_dir(folder, recursive=True)
        with files.open_output_stream(f"{folder}/{LISTING}") as out:
            out.write(json.dumps([name for m in messages if m for name in m.names]).encode())

    def abort(self, messages: list[Archives | None]) -> None:
        files, folder = open_folder(self.path)
        for name in [name for m in messages if m for name in m.names]:
            files.delete_file(f"{folder}/{name}")


class Members:
    """The gzip members of an archive, unpacked only as far as asked for."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self.stream, self.rest = stream, b""

    def __iter__(self) -> Iterator[Members]:
        while self.rest or self.fill():
            self.unpacker, self.seen = zlib.decompressobj(31), b""
            yield self
            self.skip()

    def fill(self) -> bool:
        self.rest = self.stream.read(READ_BYTES)
        return bool(self.rest)

    def more(self) -> bytes:
        """The next unpacked bytes of this member; none at its end."""
        while not self.unpacker.eof and (self.unpacker.unconsumed_tail or self.rest or self.fill()):
            data = self.unpacker.decompress(self.unpacker.unconsumed_tail or self.rest, READ_BYTES)
            self.rest = self.unpacker.unused_data if self.unpacker.eof else b""
            if data:
                return data
        return b""

    def until(self, mark: bytes) -> bytes:
        """Unpacked bytes up to and with a mark, or all if it is missing."""
        while mark not in self.seen and (data := self.more()):
            self.seen += data
        end = self.seen.find(mark)
        end = len(self.seen) if end < 0 else end + len(mark)
        found, self.seen = self.seen[:end], self.seen[end:]
        return found

    def exactly(self, n: int) -> bytes:
        parts, size = [self.seen], len(self.seen)
        while size < n and (data := self.more()):
            parts.append(data)
            size += len(data)
        return b"".join(parts)[:n]

    def skip(self) -> None:
        """Pass over what is left of the member."""
        while self.more():
            pass


def parse_headers(head: bytes) -> dict[str, str]:
    """Headers by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class WarcReader(DataSourceReader):
    """Reads the records that pass the pushed filters on header columns."""

    def __init__(self, path: str, columns: pa.Schema) -> None:
        self.path, self.columns = path, columns
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, EqualNullSafe, In)) and len(f.attribute) == 1 else None
            if column not in HEADERS:
                yield f
                continue
            values = set(f.value) if isinstance(f, In) else {f.value}
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> list[InputPartition]:
        files, folder = open_folder(self.path)
        if files.get_file_info(f"{folder}/{LISTING}").type == fs.FileType.File:
            with files.open_input_stream(f"{folder}/{LISTING}") as listing:
                return [InputPartition(f"{folder}/{name}") for name in json.loads(listing.read())]
        found = files.get_file_info(fs.FileSelector(folder))
        return [InputPartition(f.path) for f in found if f.path.endswith((".warc.gz", ".warc"))]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition is None or partition.value is None:
            return
        files, _ = open_folder(self.path)
        rows, size = [], 0
        with files.open_input_stream(partition.value, compression=None) as stream:
            for member in Members(stream):
                row = self.record(member)
                if row is None:
                    continue
                rows.append(row)
                size += len(row.get("payload") or b"")
                if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self.columns)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.columns)

    def record(self, member: Members) -> dict | None:
        """One record's row, or None if its headers do not pass the filters."""
        headers = parse_headers(member.until(b"\r\n\r\n"))
        row = {column: headers.get(header.lower()) for column, header in HEADERS.items()}
        if any(row[column] not in values for column, values in self.wanted.items()):
            return None
        left = int(headers.get("content-length", 0))
        names = set(self.columns.names)
        if headers.get("content-type", "").startswith("application/http") and names & {"payload", "payload_bytes"}:
            http = member.until(b"\r\n\r\n")
            left -= len(http)
            row["payload_bytes"] = int(parse_headers(http).get("content-length", left))
        else:
            row["payload_bytes"] = left
        if "payload" in names:
            row["payload"] = None if row["record_type"] == "revisit" else member.exactly(left)
        return {name: row[name] for name in self.columns.names}


class WarcDataSource(DataSource):
    """Format ``warc`` over a folder of archives; give a schema with fewer columns to read less."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        from pyspark.sql.pandas.types import to_arrow_schema

        return WarcReader(self.options["path"], to_arrow_schema(schema))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make format ``warc`` known to the session, with its filters pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def mark_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Columns ``payload_sha1``, ``payload_bytes`` and ``refers_to`` for each page.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with
    the largest key stands for all; the others get its key in ``refers_to``.
    """
    digested = pages.withColumns(
        {"payload_sha1": F.unhex(F.sha1(payload)), "payload_bytes": F.octet_length(payload).cast("long")}
    )
    groups = (
        digested.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_sha1")
        .agg(F.max(key).alias("_first"), F.count("*").alias("_copies"))
        .where("_copies > 1")
        .drop("_copies")
    )
    repeated = bounded_broadcast(stage(groups, "payloads"), BROADCAST_GROUPS)
    return (
        digested.join(repeated, "payload_sha1", "left")
        .withColumn("refers_to", F.when(~F.col("_first").eqNullSafe(F.col(key)), F.col("_first")))
        .drop("_first")
    )


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page to a new folder of archives.

    The payload is the page's HTML in UTF-8; null counts as empty. Repeated
    payloads are stored once, and their other pages revisit them. ``date`` is
    the capture time to record.
    """
    register(pages.sparkSession)
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    marked = mark_revisits(pages.select(F.col(key).alias("key"), F.col(url).alias("target_uri"), payload.alias("payload")), "key", "payload")
    revisit = F.col("refers_to").isNotNull()

    def record_id(of):
        return F.concat(F.lit("<urn:page:"), F.coalesce(of.cast("string"), F.lit("")), F.lit(">"))

    marked.select(
        record_id(F.col("key")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.lit(date).alias("date"),
        "target_uri",
        F.when(revisit, record_id(F.col("refers_to"))).alias("refers_to"),
        "payload_sha1",
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)
