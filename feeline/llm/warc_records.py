"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500)."""

import base64
import hashlib
import string
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a missing URL, since WARC-Target-URI is required.
_NO_URL = "urn:x-feeline:no-url"
_BLANK_LINE = b"\r\n\r\n"


class Page(NamedTuple):
    page_id: int | None
    url: str | None


def format_record(
    page: Page,
    payload: bytes,
    date: str,
    duplicate_index: int = 0,
    original: Page | None = None,
) -> bytes:
    """Serialize a response record or, given ``original``, a revisit of it without the payload.

    All headers are deterministic. ``duplicate_index`` gives identical rows distinct record ids.
    """
    digest = _digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _head("HTTP/1.1 200 OK", http_headers) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, date, digest, duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest(block),
        "Page-ID": page.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, date, digest, 0),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _head(_VERSION, fields) + block + _BLANK_LINE


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse records written by ``format_record``, raising ``ValueError`` on a digest mismatch."""
    while version := stream.readline():
        if version.rstrip() != _VERSION.encode():
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        fields = _parse_headers(stream)
        block = stream.read(int(fields["Content-Length"]))
        http_headers, _, payload = block.partition(_BLANK_LINE)
        is_revisit = fields["WARC-Type"] == "revisit"
        digest = fields["WARC-Payload-Digest"]
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or _digest(block) != fields["WARC-Block-Digest"]
            or not (is_revisit or _digest(payload) == digest)
        ):
            raise ValueError(f"the record {fields['WARC-Record-ID']} is damaged")
        yield {
            "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
            "payload_bytes": int(http_headers.rpartition(b"Content-Length: ")[2]),
            "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
            "record_type": fields["WARC-Type"],
            "refers_to": int(fields["Refers-To-Page-ID"]) if is_revisit else None,
            "url": (
                None
                if fields["WARC-Target-URI"] == _NO_URL
                else fields["WARC-Target-URI"]
            ),
            "record_id": fields["WARC-Record-ID"],
            "payload": None if is_revisit else payload,
        }


def _head(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
    return dict(line.split(": ", 1) for line in lines)


def _digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _target_uri(page: Page) -> str:
    """Percent-encode spaces, control and non-ASCII characters so the URL is safe in a header."""
    return quote(page.url, safe=string.punctuation) if page.url else _NO_URL


def _record_id(page: Page, date: str, digest: str, duplicate_index: int) -> str:
    name = f"{page.page_id} {_target_uri(page)} {date} {digest} {duplicate_index}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"
