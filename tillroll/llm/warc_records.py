"""Serialize WARC 1.1 records with generated headers and digests, and parse them with integrity checks."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class CorruptArchive(ValueError):
    pass


@dataclass(frozen=True)
class Page:
    page_id: int
    url: str | None

    @property
    def uri(self) -> str:
        """The target URI, percent-encoded so that a line break in the URL cannot terminate the header."""
        return (
            quote(self.url, safe=string.punctuation)
            if self.url
            else f"urn:page:{self.page_id}"
        )


@dataclass(frozen=True)
class WarcRecord:
    headers: Mapping[str, str]
    block: bytes

    def http_payload(self) -> tuple[int, bytes]:
        """Return the HTTP ``Content-Length`` and body. The body is empty for revisit records."""
        http_headers, _, body = self.block.partition(_END)
        return (
            int(_parse_fields(http_headers.split(b"\r\n")[1:])["Content-Length"]),
            body,
        )


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode("ascii")


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    block = b"software: tillroll\r\nformat: WARC File Format 1.1\r\n"
    return _record(
        "warcinfo",
        file_name,
        date,
        {"WARC-Filename": file_name},
        "application/warc-fields",
        block,
    )


def build_page_record(
    page: Page, payload: bytes, date: str, original: Page | None = None
) -> bytes:
    """Build a response record, or a revisit record if given the ``original`` page that stores the payload."""
    payload_digest = digest(payload)
    fields = {
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": payload_digest,
        "Page-ID": page.page_id,
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
        + _END
    )
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                f"{original.page_id} {original.uri} {payload_digest}", date
            ),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    record_type, block = (
        ("revisit", http_headers) if original else ("response", http_headers + payload)
    )
    name = f"{page.page_id} {page.uri} {payload_digest}"
    return _record(
        record_type, name, date, fields, "application/http; msgtype=response", block
    )


def _record_id(name: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {name}').urn}>"


def _record(
    record_type: str,
    name: str,
    date: str,
    fields: Mapping[str, object],
    content_type: str,
    block: bytes,
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(name, date),
        "WARC-Date": date,
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    header_bytes = "\r\n".join(
        f"{key}: {value}" for key, value in headers.items()
    ).encode()
    return b"".join((_VERSION, header_bytes, _END, block, _END))


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a decompressed stream, validating each record's length and block digest."""
    while version := stream.readline():
        if version != _VERSION:
            raise CorruptArchive(
                f"expected the start of a record, found {version[:40]!r}"
            )
        headers = _parse_fields(
            iter(lambda: stream.readline().removesuffix(b"\r\n"), b"")
        )
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(len(_END)) != _END
            or digest(block) != headers["WARC-Block-Digest"]
        ):
            raise CorruptArchive(
                f"record {headers['WARC-Record-ID']} does not match its length or digest"
            )
        yield WarcRecord(headers, block)


def _parse_fields(lines: Iterator[bytes] | list[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)
