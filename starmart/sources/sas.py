"""Read SAS data files (.sas7bdat) in parallel, by ranges of their pages.

A file has a header and pages of equal size. The first pages describe the columns;
each later page holds whole records, so it can be read knowing only the layout.
Compressed files are refused. Numbers stay numbers, also under a date format.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

MAGIC = bytes(12) + bytes.fromhex("c2ea8160b31411cfbd92080009c7318c181f1011")
# Encoding numbers of the header; other files are read as Latin-1.
ENCODINGS = {20: "utf-8", 28: "ascii", 29: "latin-1", 62: "cp1252"}
# First bytes of the descriptions that tell the layout.
ROW_SIZE, TEXT, NAMES, ATTRIBUTES = b"\xf7\xf7\xf7\xf7", b"\xfd\xff\xff\xff", b"\xff\xff\xff\xff", b"\xfc\xff\xff\xff"
# Kinds of pages, in the third hexadecimal digit of their type.
DATA, MIXED = 0x100, 0x200
BYTES_PER_TASK = 64 * 1024 * 1024


class DamagedFile(ValueError):
    """The content is not a SAS data file that can be read to its last record."""


@dataclass
class Field:
    name: str
    start: int
    size: int
    number: bool


@dataclass
class Layout:
    """Where a file keeps its records."""

    header: int
    page: int
    wide: bool
    order: str
    encoding: str
    records: int = 0
    record_size: int = 0
    mixed_records: int = 0
    first_page: int = 0
    fields: list[Field] = field(default_factory=list)

    @property
    def word(self) -> int:
        return 8 if self.wide else 4

    @property
    def start(self) -> int:
        """Offset of the type of a page, after its own header."""
        return 32 if self.wide else 16

    def number(self, data: bytes, at: int, size: int | None = None) -> int:
        size = size or self.word
        return int.from_bytes(data[at : at + size], "little" if self.order == "<" else "big")

    def rows_of(self, page: bytes) -> tuple[int, int]:
        """Offset and number of the records on a page."""
        kind = self.number(page, self.start, 2) & 0xF00
        if kind == DATA:
            return self.start + 8, self.number(page, self.start + 2, 2)
        if kind == MIXED:
            at = self.start + 8 + self.number(page, self.start + 4, 2) * 3 * self.word
            return at + at % 8, min(self.records, self.mixed_records)
        return 0, 0


def _descriptions(layout: Layout, page: bytes) -> Iterator[bytes]:
    """The descriptions that a page lists after its type."""
    for i in range(layout.number(page, layout.start + 4, 2)):
        at = layout.start + 8 + i * 3 * layout.word
        begin, size = layout.number(page, at), layout.number(page, at + layout.word)
        compression = page[at + 2 * layout.word]
        if size and compression == 4:
            raise DamagedFile("compressed records")
        if size and compression != 1:
            yield page[begin : begin + size]


def _read(file: pa.NativeFile, at: int, size: int) -> bytes:
    """Up to ``size`` bytes, as many as the file has."""
    size = min(size, file.size() - at)
    return file.read_at(size, at) if size > 0 else b""


def read_layout(file: pa.NativeFile) -> Layout:
    """Layout of an open file; DamagedFile if it has none."""
    head = _read(file, 0, 288)
    if len(head) < 288 or head[: len(MAGIC)] != MAGIC:
        raise DamagedFile("not a SAS data file")
    wide, shift = head[32] == 0x33, 4 * (head[35] == 0x33)
    order = "<" if head[37] == 1 else ">"
    header, size = struct.unpack_from(f"{order}2i", head, 196 + shift)
    layout = Layout(header, size, wide, order, ENCODINGS.get(head[70], "latin-1"))
    texts, names, places = [], [], []
    word = layout.word
    while True:
        page = _read(file, header + layout.first_page * size, size)
        if len(page) < layout.start + 8:
            raise DamagedFile("ends within the description of its columns")
        kind = layout.number(page, layout.start, 2) & 0xF00
        if kind == DATA:
            break
        for part in _descriptions(layout, page):
            signature, count = part[:4] if order == "<" or not wide else part[4:8], 0
            if signature == ROW_SIZE:
                layout.record_size, layout.records = layout.number(part, 5 * word), layout.number(part, 6 * word)
                layout.mixed_records = layout.number(part, 15 * word)
            elif signature == TEXT:
                texts.append(part[word:])
            elif signature == NAMES:
                count = (len(part) - 2 * word - 12) // 8
                entries = (struct.unpack_from(f"{order}3H", part, word + 8 * (i + 1)) for i in range(count))
                names += [texts[text][at : at + length] for text, at, length in entries]
            elif signature == ATTRIBUTES:
                count = (len(part) - 2 * word - 12) // (word + 8)
                for at in range(word + 8, word + 8 + count * (word + 8), word + 8):
                    places.append((layout.number(part, at), layout.number(part, at + word, 4), part[at + word + 6] == 1))
        if kind == MIXED or (layout.records == 0 and places):
            break
        layout.first_page += 1
    if not layout.record_size or len(names) != len(places):
        raise DamagedFile("incomplete description of its columns")
    layout.fields = [Field(n.decode(layout.encoding, "replace").strip(), *p) for n, p in zip(names, places)]
    return layout


def _text(values: np.ndarray, encoding: str) -> pa.Array:
    """Text without trailing spaces; NULL where nothing is left."""
    text = pa.array(np.char.decode(np.char.rstrip(values, b" \0"), encoding, "replace").tolist(), pa.string())
    return pc.if_else(pc.equal(text, ""), None, text)


def _number(values: np.ndarray, order: str) -> pa.Array:
    """Numbers of 3 to 8 bytes; short ones lack the least significant bytes, and all that are not numbers are missing."""
    full = np.zeros((len(values), 8), np.uint8)
    full[:, 8 - values.shape[1] :] = values if order == "<" else values[:, ::-1]
    return pa.array(full.view("<f8")[:, 0], from_pandas=True)


def decode_records(layout: Layout, data: bytes, schema: pa.Schema) -> pa.RecordBatch:
    """Records as the columns of ``schema``, matched by name without regard to case; absent columns are NULL."""
    rows = np.frombuffer(data, np.uint8).reshape(-1, layout.record_size)
    fields = {f.name.lower(): f for f in reversed(layout.fields)}
    columns = []
    for wanted in schema:
        found = fields.get(wanted.name.lower())
        if found is None:
            columns.append(pa.nulls(len(rows), wanted.type))
            continue
        values = np.ascontiguousarray(rows[:, found.start : found.start + found.size])
        if found.number:
            column = _number(values, layout.order)
        else:
            column = _text(values.view(f"S{found.size}")[:, 0], layout.encoding)
        columns.append(column.cast(wanted.type))
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def record_batches(
    file: pa.NativeFile, layout: Layout, schema: pa.Schema, begin: int = 0, end: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Records of the pages that start at byte ``begin`` or later and before ``end``, some pages at a time."""
    first = max(layout.first_page, -(-(begin - layout.header) // layout.page))
    last = -(-(min(end or file.size(), file.size()) - layout.header) // layout.page)
    at_once = max(1, 4 * 1024 * 1024 // layout.page)
    for start in range(first, last, at_once):
        size = min(at_once, last - start) * layout.page
        pages = _read(file, layout.header + start * layout.page, size)
        blocks = []
        for at in range(0, len(pages) - layout.start - 8, layout.page):
            page = pages[at : at + layout.page]
            offset, count = layout.rows_of(page)
            blocks.append(page[offset : offset + min(count, (len(page) - offset) // layout.record_size) * layout.record_size])
        yield decode_records(layout, b"".join(blocks), schema)


def require_complete(file: pa.NativeFile, layout: Layout) -> None:
    """DamagedFile unless the file reaches to the last record that it declares. Reads one page at most.

    Every page of records but the last is as full as the first.
    """
    left, page = layout.records, layout.first_page
    while left > 0:
        head = _read(file, layout.header + page * layout.page, layout.page)
        if len(head) < layout.start + 8:
            raise DamagedFile("ends before its last record")
        offset, count = layout.rows_of(head)
        if layout.number(head, layout.start, 2) & 0xF00 == DATA and count:
            page += (left - 1) // count
            left = (left - 1) % count + 1
            count = left
        if layout.header + page * layout.page + offset + min(left, count) * layout.record_size > file.size():
            raise DamagedFile("ends before its last record")
        left, page = left - count, page + 1


def open_file(path: str) -> pa.NativeFile:
    """A local path or a URI of a store that Arrow knows, opened for reading at any place."""
    url = urlsplit(path)
    if url.scheme in ("", "file"):
        return fs.LocalFileSystem().open_input_file(path.removeprefix("file:").removeprefix("//"))
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def _opens(path: str) -> bool:
    """Whether Arrow knows the store of a URI."""
    url = urlsplit(path)
    try:
        return url.scheme in ("", "file") or bool(fs.FileSystem.from_uri(f"{url.scheme}://{url.netloc}/"))
    except (pa.ArrowException, OSError):
        return False


def scan_sas(spark: SparkSession, path: str, schema: T.StructType, bytes_per_task: int = BYTES_PER_TASK) -> DataFrame:
    """Records of a SAS data file, a folder or a glob of them, with the columns of ``schema``.

    Several tasks read one large file. Stores that only Spark can open are read file by file,
    each up to 2 GB. A file that ends before its last record fails the query.
    """
    found = spark.read.format("binaryFile").load(path)
    arrow = to_arrow_schema(schema)

    def read(open_row: Callable[[dict], pa.NativeFile]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (row for batch in parts for row in batch.to_pylist()):
                with open_row(part) as file:
                    try:
                        layout = read_layout(file)
                        if part["begin"] == 0:
                            require_complete(file, layout)
                    except DamagedFile as error:
                        raise DamagedFile(f"{part['path']}: {error}") from None
                    yield from record_batches(file, layout, arrow, part["begin"], part["end"])

        return batches

    first = found.select("path").head()
    if first is None:
        return spark.createDataFrame([], schema)
    if not _opens(first.path):
        whole = found.select("path", "content", F.lit(0).alias("begin"), F.lit(None).cast("bigint").alias("end"))
        return whole.mapInArrow(read(lambda row: pa.BufferReader(row["content"])), schema)
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("length"), F.lit(bytes_per_task).cast("bigint"))
    parts = found.select("path", F.explode(starts).alias("begin"))
    parts = parts.withColumn("end", F.col("begin") + bytes_per_task)
    return parts.repartition(max(1, parts.count())).mapInArrow(read(lambda row: open_file(row["path"])), schema)
