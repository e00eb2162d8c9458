"""Streaming parser for WARC records (ISO 28500)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

LINE_END = b"\r\n"
# A double CRLF terminates both a header and a record's content block.
BLANK_LINE = 2 * LINE_END


class Record(NamedTuple):
    """A WARC record's raw header, parsed header fields and content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes


def header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict with lowercase keys, skipping the first line."""
    unfolded = header.replace(LINE_END + b" ", b" ").replace(LINE_END + b"\t", b" ")
    lines = (
        line.partition(":")
        for line in unfolded.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip(" \t\r") for name, colon, value in lines if colon}


def records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream. Raise ``ValueError`` if malformed or truncated."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, but found {line[:40]!r}")
        header_lines = [line]
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
        header = b"".join(header_lines)
        fields = header_fields(header)
        length = fields.get("content-length", "")
        if not length.isdigit() or len(block := stream.read(int(length))) < int(length):
            raise ValueError(
                f"The WARC record {fields.get('warc-record-id')} is cut short"
            )
        yield Record(header, fields, block)
