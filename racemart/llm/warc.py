"""Web archives (WARC) as a Spark data source, for reading and writing.

``register(spark)`` adds the format ``warc``.  Records are compressed one by one,
and a field in each record's gzip header gives its compressed length.  A reader
gets a file per task, inflates only the start of a record, parses its headers,
applies the pushed-down predicates to them, and steps over the rest of the record
unless its payload is asked for: leave ``payload`` out of the schema to skip it.
Records that other tools wrote, without that field, are inflated to find their end.

Files are written to a folder of this write alone and moved into place when all tasks
have succeeded; then the folder goes, with all that failed or repeated tasks left in it.

Digests are written with the label ``sha1:``, as the standard asks, and read without it.

Defined results: a null payload is written as an empty one; a record without an id
gets a new one; other null headers are left out and read back as null; an empty table gives a folder without records; pages
without an id are always responses, as are all rows of the id that the others revisit.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from racemart.session import materialize

RESPONSE, REVISIT = "response", "revisit"
HEADER_SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long"
SCHEMA = HEADER_SCHEMA + ", payload binary"
# The columns that a predicate on headers may name, and the headers they come from.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
FILE_BYTES = 128 << 20
_START_BYTES = 4096
_DATE, _PROFILE = "WARC-Date", "WARC-Profile"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LABEL = "sha1:"
_BREAK = b"\r\n\r\n"
_GZIP = "<4sIBBHccHI"  # magic and flags, time, two more flags, extra length, "s" "l", its length, record's compressed length


def digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(headers: dict[str, str | None], payload: bytes) -> bytes:
    """One compressed record holding an HTTP response; a revisit keeps the response's head only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if headers["WARC-Type"] == REVISIT else http + payload
    fields = headers | {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    data = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + _BREAK
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush() + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    return struct.pack(_GZIP, b"\x1f\x8b\x08\x04", 0, 0, 255, 8, b"s", b"l", 4, struct.calcsize(_GZIP) + len(body)) + body


def parsed(lines: bytes) -> dict[str, str]:
    """Header lines by name, names in lower case."""
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.names
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for item in filters:
            if isinstance(item, (EqualTo, In)) and item.attribute[0] in HEADERS:
                values = item.value if isinstance(item, In) else [item.value]
                self.wanted.append((item.attribute[0], frozenset(values)))
            else:
                yield item

    def partitions(self) -> list[InputPartition]:
        system, folder = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(fs.FileSelector(folder))
        return [ArchiveFile(info.path) for info in found if info.is_file and info.size and info.path.endswith(".warc.gz")] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if not partition.path:
            return
        system, _ = fs.FileSystem.from_uri(self.path)
        with system.open_input_file(partition.path) as file:
            at, size = 0, file.size()
            while at < size:
                row, at = self.row(file, at)
                if row:
                    yield row

    def row(self, file: pa.NativeFile, at: int) -> tuple[tuple | None, int]:
        """The record at a place in the file, None where it isn't wanted, and the place of the next."""
        start = file.read_at(_START_BYTES, at)
        marked = len(start) > struct.calcsize(_GZIP) and start[3] == 4 and start[12:14] == b"sl"
        end = at + struct.unpack_from(_GZIP, start)[-1] if marked else None
        unpacker = zlib.decompressobj(31)
        data, read = unpacker.decompress(start), at + len(start)

        def more() -> bool:
            nonlocal data, read
            if unpacker.eof or not (part := file.read_at(1 << 20, read)):
                return False
            data, read = data + unpacker.decompress(part), read + len(part)
            return True

        while data.count(_BREAK) < 2 and more():
            pass
        head, _, block = data.partition(_BREAK)
        headers = parsed(head)
        values = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
        values["payload_digest"] = (values["payload_digest"] or "").removeprefix(_LABEL) or None
        wanted = all(values[column] in allowed for column, allowed in self.wanted)
        if end is None or wanted and "payload" in self.columns:
            while more():
                pass
            end = end or read - len(unpacker.unused_data)
            block = data.partition(_BREAK)[2]
        if not wanted:
            return None, end
        http, _, rest = block.partition(_BREAK)
        length = parsed(http).get("content-length")
        values["payload_bytes"] = int(length) if length else None
        values["payload"] = None if values["record_type"] == REVISIT else rest[: values["payload_bytes"]]
        return tuple(values[column] for column in self.columns), end


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path
        self.pending = f"_pending-{uuid.uuid4().hex}"
        self.date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def headers(self, row: dict, payload: bytes) -> dict[str, str | None]:
        values = {name: row.get(column) for column, name in HEADERS.items()}
        values[HEADERS["record_id"]] = row.get("record_id") or f"<urn:uuid:{uuid.uuid4()}>"
        profile = _SAME_PAYLOAD if row["record_type"] == REVISIT else None
        return values | {_DATE: self.date, _PROFILE: profile, HEADERS["payload_digest"]: _LABEL + digest(payload)}

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        system, folder = fs.FileSystem.from_uri(self.path)
        system.create_dir(f"{folder}/{self.pending}")
        names, file = [], None
        for batch in iterator:
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    if file is None or file.tell() > FILE_BYTES:
                        if file:
                            file.close()
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        file = system.open_output_stream(f"{folder}/{self.pending}/{names[-1]}", compression=None)
                    payload = row["payload"] or b""
                    file.write(record(self.headers(row, payload), payload))
        if file:
            file.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        system, folder = fs.FileSystem.from_uri(self.path)
        system.create_dir(f"{folder}/{self.pending}")
        for name in (name for message in messages if message for name in message.names):
            system.move(f"{folder}/{self.pending}/{name}", f"{folder}/{name}")
        system.delete_dir(f"{folder}/{self.pending}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        system, folder = fs.FileSystem.from_uri(self.path)
        if system.get_file_info(f"{folder}/{self.pending}").type == fs.FileType.Directory:
            system.delete_dir(f"{folder}/{self.pending}")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Add the format and let Spark push predicates down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def records(pages: DataFrame, least_bytes: int = 0, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Archive records of pages: of equal payloads of ``least_bytes`` or more, all but the smallest id's revisit that one."""
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), F.encode(F.coalesce(html_column, F.lit("")), "UTF-8").alias("payload"))
    keyed = rows.select("page_id", F.sha1("payload").alias("sha1"), F.length("payload").alias("bytes")).where(F.col("bytes") >= least_bytes)
    firsts = keyed.groupBy("sha1", "bytes").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    # Stored, so that Spark knows how small the list is before it plans to move any payload.
    copies = materialize(keyed.join(firsts, ["sha1", "bytes"]).where(F.col("page_id") > F.col("first")).select("page_id", "sha1", "first").distinct(), "revisits")
    name = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    return rows.withColumn("sha1", F.sha1("payload")).join(copies, ["page_id", "sha1"], "left").select(
        name("page_id").alias("record_id"),
        F.when(F.col("first").isNull(), RESPONSE).otherwise(REVISIT).alias("record_type"),
        F.regexp_replace("url", r"[\r\n]", "").alias("target_uri"),
        name("first").alias("refers_to"),
        "payload",
    )


def page_number(record_id: str) -> Column:
    """The page id in a record id that ``records`` made."""
    return F.regexp_extract(record_id, r"<urn:page:(-?\d+)>", 1).try_cast("long")
