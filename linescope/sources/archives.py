"""Reads machine logs from the bytes of uploaded ZIP archives.

The archive's own directory, at its end, says where each member lies. One pass reads only that
and cuts the members out, still packed; tasks then unpack single members, so that one large
archive is spread over the cluster. A member is unpacked as a stream and never held whole as
text. What comes out are the listing and lines that landed archives have too.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBERS_SCHEMA = (
    "archive_id bigint, archive string, uploaded_at timestamp_ntz, problem string, member_no int, member_path string, "
    "is_dir boolean, packing int, checksum bigint, packed binary"
)
LINES_SCHEMA = "file_id bigint, row_no bigint, cells array<string>"
#: Row numbers of a member's header, and of the note that it could not be read to its end.
HEADER_ROW, BROKEN_ROW = -1, -2
BATCH_LINES = 4096
PIECE_BYTES = 1 << 16
LOCAL_HEADER_BYTES = 30
#: An archive's members share its id, shifted by this many bits; no archive may have more.
MEMBER_BITS = 20

# Number formats of date and time cells that spreadsheets know without naming them.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_DATE_LETTERS = re.compile(r"[ymdhs]", re.IGNORECASE)
_QUOTED = re.compile(r'"[^"]*"|\\.|\[(?!h|m|s)[^\]]*\]', re.IGNORECASE)


class BrokenMember(ValueError):
    """A member's bytes are cut off, damaged or packed in a way that is not supported."""


def archive_members(uploads: DataFrame) -> DataFrame:
    """Every member of every archive, with its packed bytes; one row with a `problem` for an unreadable archive.

    `uploads` has `archive_id`, `archive`, `uploaded_at` and `payload`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                about = [batch.column(c)[i].as_py() for c in ("archive_id", "archive", "uploaded_at")]
                payload = batch.column("payload")[i].as_buffer()
                yield from _members(about, b"" if payload is None else memoryview(payload))

    columns = F.col("archive_id").cast("long"), "archive", "uploaded_at", "payload"
    return uploads.select(*columns).mapInArrow(run, MEMBERS_SCHEMA)


def _members(about: list, payload: memoryview | bytes) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.string(), pa.timestamp("us"), pa.string(), pa.int32(), pa.string(), pa.bool_(), pa.int32(), pa.int64(), pa.binary()]
    names = [c.split()[0] for c in MEMBERS_SCHEMA.split(", ")]

    def row(*values: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip([*about, *values], types, strict=True)], names)

    try:
        entries = zipfile.ZipFile(io.BytesIO(payload)).infolist()
        if len(entries) >> MEMBER_BITS:
            raise zipfile.BadZipFile("too many members")
    except (zipfile.BadZipFile, ValueError, NotImplementedError, struct.error) as e:
        yield row(str(e) or "not an archive", None, None, None, None, None, None)
        return
    for number, entry in enumerate(entries):
        # The header before the member's bytes repeats its name, then holds extra fields.
        header = payload[entry.header_offset : entry.header_offset + LOCAL_HEADER_BYTES]
        start = entry.header_offset + LOCAL_HEADER_BYTES + sum(struct.unpack("<HH", header[26:30])) if len(header) == LOCAL_HEADER_BYTES else len(payload)
        packing = -1 if entry.flag_bits & 1 else entry.compress_type
        yield row(None, number, entry.filename, entry.is_dir(), packing, entry.CRC, bytes(payload[start : start + entry.compress_size]))


class _Unpacked(io.RawIOBase):
    """The content of a packed member as a stream; its end is an error if the checksum differs."""

    def __init__(self, packed: bytes, packing: int, checksum: int) -> None:
        if packing not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
            raise BrokenMember("unknown packing")
        self.source, self.expected, self.checksum = io.BytesIO(packed), checksum, 0
        self.inflate = zlib.decompressobj(-zlib.MAX_WBITS) if packing == zipfile.ZIP_DEFLATED else None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._inflated(len(buffer)) if self.inflate else self.source.read(len(buffer))
        self.checksum = zlib.crc32(data, self.checksum)
        if not data and self.checksum != self.expected:
            raise BrokenMember("damaged")
        buffer[: len(data)] = data
        return len(data)

    def _inflated(self, size: int) -> bytes:
        while not self.inflate.eof:
            packed = self.inflate.unconsumed_tail or self.source.read(PIECE_BYTES)
            data = self.inflate.decompress(packed, size)
            if data:
                return data
            if not packed:
                raise BrokenMember("cut off")
        return b""


def csv_lines(content: io.RawIOBase) -> Iterator[list[str]]:
    """The lines of a UTF-8 CSV with at least one character."""
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(io.BufferedReader(content), encoding="utf-8-sig", newline="")
    return filter(None, csv.reader(text))


def sheet_lines(content: io.RawIOBase) -> Iterator[list[str | None]]:
    """The rows with cells of a workbook's first sheet; missing cells are null, dates are text."""
    book = zipfile.ZipFile(io.BytesIO(io.BufferedReader(content).read()))
    listing = ElementTree.fromstring(book.read("xl/workbook.xml"))
    first = listing.find("{*}sheets/{*}sheet")
    link = next(v for k, v in first.attrib.items() if k.endswith("}id"))
    parts = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    sheet = parts[link].lstrip("/") if parts[link].startswith("/") else f"xl/{parts[link]}"
    settings = listing.find("{*}workbookPr")
    epoch = dt.datetime(1904, 1, 1) if settings is not None and settings.get("date1904") in ("1", "true") else dt.datetime(1899, 12, 30)
    texts, dates = _shared_texts(book), _date_styles(book)
    with book.open(sheet) as xml:
        for _, row in ElementTree.iterparse(xml):
            if not row.tag.endswith("}row"):
                continue
            cells: list[str | None] = []
            for cell in row:
                place = _column(cell.get("r")) if cell.get("r") else len(cells)
                cells += [None] * (place + 1 - len(cells))
                cells[place] = _cell_text(cell, texts, dates, epoch)
            row.clear()
            if cells:
                yield cells


def _column(reference: str) -> int:
    """The place of a cell such as `AB12` in its row, from 0."""
    place = 0
    for letter in reference.rstrip("0123456789"):
        place = place * 26 + ord(letter) - ord("A") + 1
    return place - 1


def _joined(text: ElementTree.Element) -> str:
    """Plain or formatted text, without the readings that some scripts print above it."""
    return "".join(t.text or "" for t in [*text.findall("{*}t"), *text.findall("{*}r/{*}t")])


def _shared_texts(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    return [_joined(t) for t in ElementTree.fromstring(book.read("xl/sharedStrings.xml"))]


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """The cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    styles = ElementTree.fromstring(book.read("xl/styles.xml"))
    own = {int(f.get("numFmtId")): f.get("formatCode") for f in styles.findall("{*}numFmts/{*}numFmt")}
    dates = DATE_FORMATS - set(own) | {i for i, code in own.items() if _DATE_LETTERS.search(_QUOTED.sub("", code))}
    return {i for i, style in enumerate(styles.findall("{*}cellXfs/{*}xf")) if int(style.get("numFmtId", 0)) in dates}


def _cell_text(cell: ElementTree.Element, texts: list[str], dates: set[int], epoch: dt.datetime) -> str | None:
    kind, value = cell.get("t", "n"), cell.findtext("{*}v")
    if kind == "inlineStr":
        inline = cell.find("{*}is")
        return None if inline is None else _joined(inline)
    if value is None:
        return None
    if kind == "s":
        return texts[int(value)]
    if kind == "n" and int(cell.get("s", 0)) in dates:
        return f"{epoch + dt.timedelta(seconds=round(float(value) * 86400)):%Y-%m-%d %H:%M:%S}"
    return value


#: What a member that is no readable log raises: its packing, encoding, CSV, package or XML is wrong.
UNREADABLE = (BrokenMember, zlib.error, UnicodeError, csv.Error, zipfile.BadZipFile, ElementTree.ParseError, LookupError, ValueError, AttributeError, OverflowError, RuntimeError, EOFError)


def member_lines(members: DataFrame) -> DataFrame:
    """The header, as row -1, and the numbered lines of every log member.

    A member that breaks off or turns out to be undecodable ends with row -2.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for member in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                lines: list[tuple[int, list[str | None] | None]] = []
                try:
                    content = _Unpacked(member["packed"], member["packing"], member["checksum"])
                    read = csv_lines if member["ext"] == ".csv" else sheet_lines
                    for row_no, cells in enumerate(read(content), HEADER_ROW):
                        lines.append((row_no, cells))
                        if len(lines) == BATCH_LINES:
                            yield _lines(member["file_id"], lines)
                            lines = []
                except UNREADABLE:
                    lines.append((BROKEN_ROW, None))
                yield _lines(member["file_id"], lines)

    return members.select("file_id", "ext", "packing", "checksum", "packed").mapInArrow(run, LINES_SCHEMA)


def _lines(file_id: int, lines: list[tuple[int, list[str | None] | None]]) -> pa.RecordBatch:
    numbers, cells = zip(*lines, strict=True) if lines else ((), ())
    columns = [pa.array([file_id] * len(lines), pa.int64()), pa.array(numbers, pa.int64()), pa.array(cells, pa.list_(pa.string()))]
    return pa.RecordBatch.from_arrays(columns, ["file_id", "row_no", "cells"])
