"""WARC archives as a Spark data source.

    spark.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).filter("warc_type = 'response'")

Every record is a gzip member of its own. The member's header tells its compressed length (subfield "sl", as the WARC
standard suggests), so a reader can go from record to record. It first decompresses a record's WARC headers only;
if a filter on record type or header excludes the record, its payload is neither read nor decompressed.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence

from pyspark import TaskContext
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import Row, StructType

from stackrank.llm.files import list_files, new_file, open_file

ENDING = ".warc.gz"
#: Columns that come from or go to WARC headers; `payload` is the block after the headers.
HEADERS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload binary"
#: Bytes read for the headers of a record; longer headers are read in further steps of this size.
HEAD = 4096
#: Compressed bytes of archives that one task reads, if the files are larger; files are split between records.
SPLIT = 64 * 2**20
_GZIP = struct.Struct("<4BI2BHBBHII")  # fixed header, extra field "sl" with compressed and plain length


def compress_record(record: bytes) -> bytes:
    """A gzip member that names its own length."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    size = _GZIP.size + len(body) + 8
    header = _GZIP.pack(0x1F, 0x8B, 8, 4, 0, 0, 255, 12, ord("s"), ord("l"), 8, size, len(record) & 0xFFFFFFFF)
    return header + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def write_record(headers: dict[str, str | None], payload: bytes) -> bytes:
    """An uncompressed WARC record. Headers without a value are left out, and line ends in values become spaces."""
    lines = ["WARC/1.1", *(f"{name}: {' '.join(value.split())}" for name, value in headers.items() if value is not None)]
    return "\r\n".join([*lines, f"Content-Length: {len(payload)}", "", ""]).encode() + payload + b"\r\n\r\n"


def read_records(file, start: int, end: int, wanted: Sequence[tuple[str, frozenset]], with_payload: bool = True) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """(headers, payload) of the records that start in [start, end) and whose headers have one of the wanted values."""
    place = start
    while place < end:
        data = file.read_at(HEAD, place)
        fields = _GZIP.unpack_from(data)
        if fields[:2] != (0x1F, 0x8B) or fields[8:10] != (ord("s"), ord("l")):
            raise ValueError(f"no record with a length at byte {place}")
        size, read = fields[11], len(data)
        inflate = zlib.decompressobj(-15)
        plain = inflate.decompress(data[_GZIP.size :], HEAD)
        while (head_end := plain.find(b"\r\n\r\n")) < 0:
            if not inflate.unconsumed_tail:
                data = file.read_at(HEAD, place + read)
                read += len(data)
            plain += inflate.decompress(inflate.unconsumed_tail or data, HEAD)
        headers = dict(line.split(": ", 1) for line in plain[:head_end].decode().split("\r\n")[1:])
        if all(headers.get(name) in values for name, values in wanted):
            payload = None
            if with_payload:
                rest = inflate.unconsumed_tail + (file.read_at(size - read, place + read) if size > read else b"")
                length = int(headers["Content-Length"])
                payload = (plain[head_end + 4 :] + inflate.decompress(rest))[:length]
            yield headers, payload
        place += size


class _Part(InputPartition):
    def __init__(self, path: str, start: int, end: int):
        super().__init__((path, start, end))


def _splits(path: str, size: int, most: int) -> Iterator[_Part]:
    """Parts of a file that begin and end between records, found by going from length to length."""
    if size <= most:
        yield _Part(path, 0, size)
        return
    with open_file(path) as file:
        start = place = 0
        while place < size:
            place += _GZIP.unpack(file.read_at(_GZIP.size, place))[11]
            if place - start >= most or place >= size:
                yield _Part(path, start, place)
                start = place


class _Reader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self._columns, self._path = schema.names, options["path"]
        self._most = int(options.get("splitBytes", SPLIT))
        self._wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over comparisons of header columns with given values; Spark applies the others."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) else None
            if name in HEADERS and len(f.attribute) == 1:
                self._wanted.append((HEADERS[name], frozenset(f.value if isinstance(f, In) else [f.value]) - {None}))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        return [part for path, size in list_files(self._path, ENDING) for part in _splits(path, size, self._most)] or [_Part("", 0, 0)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        path, start, end = partition.value
        if start == end:
            return
        with open_file(path) as file:
            for headers, payload in read_records(file, start, end, self._wanted, "payload" in self._columns):
                yield tuple(payload if c == "payload" else headers.get(HEADERS[c]) for c in self._columns)


class _Written(WriterCommitMessage):
    pass


class _Writer(DataSourceWriter):
    def __init__(self, schema: StructType, options: dict):
        self._names, self._path = [n for n in schema.names if n in HEADERS], options["path"]

    def write(self, rows: Iterator[Row]) -> WriterCommitMessage:
        """One archive for each task. It gets its name when complete, after the task's partition, so that a repeated task replaces it."""
        context = TaskContext.get()
        name = f"part-{context.partitionId():06d}" if context else uuid.uuid4().hex
        with new_file(f"{self._path}/{name}{ENDING}") as out:
            for row in rows:
                out.write(compress_record(write_record({HEADERS[n]: row[n] for n in self._names}, bytes(row["payload"] or b""))))
        return _Written()

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        pass

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        pass


class WarcDataSource(DataSource):
    """Reads a folder or file of WARC records, and writes records to a new folder."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return _Writer(schema, self.options)
