"""Serialize and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member, so it can be read independently."""

import base64
import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END, _BLANK_LINE = b"\r\n", b"\r\n\r\n"
_GZIP_WBITS = 31


@dataclass(frozen=True)
class RecordFormat:
    """Deterministic WARC record serializer. Record ids are derived from ``name``, ``date`` and content."""

    name: str = "pages"
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 6

    def info(self, file_name: str) -> bytes:
        """Build the warcinfo record that starts a file."""
        fields = _encode_headers(
            {
                "software": "trophylake",
                "format": "WARC File Format 1.1",
                "isPartOf": self.name,
            }
        )
        headers = {
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        return self._record("warcinfo", file_name, headers, fields)

    def response(self, page: Mapping) -> bytes:
        """Build a page's response record. An archive has one per ``payload``, so the id derives from the payload key."""
        return self._page("response", _payload_key(page), page, {}, page["payload"])

    def revisit(self, page: Mapping) -> bytes:
        """Build the revisit record for a page whose payload is stored under ``original_url``."""
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id(_payload_key(page)),
            "WARC-Refers-To-Target-URI": _escape_uri(page["original_url"]),
            "WARC-Refers-To-Date": self.date,
        }
        return self._page(
            "revisit",
            f"{page['position']}/{page['digest']}",
            page,
            revisit_headers,
            b"",
        )

    def _page(
        self,
        record_type: str,
        key: str,
        page: Mapping,
        extra_headers: Mapping,
        payload: bytes,
    ) -> bytes:
        headers = {
            "WARC-Target-URI": _escape_uri(page["url"]),
            "WARC-Payload-Digest": _format_digest(bytes.fromhex(page["digest"])),
            **extra_headers,
            "Page-ID": page["page_id"],
            "Content-Type": "application/http;msgtype=response",
        }
        http_headers = _encode_headers(
            {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": page["bytes"],
            }
        )
        return self._record(
            record_type,
            key,
            headers,
            b"HTTP/1.1 200 OK\r\n" + http_headers + _LINE_END + payload,
        )

    def _record(
        self, record_type: str, key: str, headers: Mapping, block: bytes
    ) -> bytes:
        base_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(key),
            "WARC-Date": self.date,
        }
        block_headers = {
            "WARC-Block-Digest": _compute_digest(block),
            "Content-Length": len(block),
        }
        record = (
            b"WARC/1.1\r\n"
            + _encode_headers({**base_headers, **headers, **block_headers})
            + _LINE_END
            + block
            + _BLANK_LINE
        )
        return zlib.compress(record, self.compression_level, _GZIP_WBITS)

    def _record_id(self, key: str) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.name}/{self.date}/{key}').urn}>"
        )


def read_records(compressed: BinaryIO) -> Iterator[dict]:
    """Stream a file's response and revisit records. Raises ``ValueError`` on a corrupt record."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=compressed, mode="rb"), 1 << 20)
    while version := stream.readline():
        headers = {}
        while line := stream.readline().rstrip(_LINE_END):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers.get("Content-Length", 0)))
        is_well_formed = (
            version.startswith(b"WARC/")
            and stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        )
        if not is_well_formed or headers.get("WARC-Block-Digest") != _compute_digest(
            block
        ):
            raise ValueError(f"the record {headers.get('WARC-Record-ID')} is damaged")
        if headers["WARC-Type"] == "warcinfo":
            continue
        payload = (
            block.partition(_BLANK_LINE)[2]
            if headers["WARC-Type"] == "response"
            else None
        )
        if payload is not None and headers["WARC-Payload-Digest"] != _compute_digest(
            payload
        ):
            raise ValueError(
                f"the payload of {headers['WARC-Record-ID']} does not match its digest"
            )
        yield {
            "record_id": headers["WARC-Record-ID"],
            "record_type": headers["WARC-Type"],
            "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
            "url": headers["WARC-Target-URI"],
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            "original_id": headers.get("WARC-Refers-To"),
            "payload": payload,
        }


def _payload_key(page: Mapping) -> str:
    return f"{page['digest']}/{page['checksum']}"


def _encode_headers(fields: Mapping) -> bytes:
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def _escape_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _compute_digest(data: bytes) -> str:
    return _format_digest(hashlib.sha1(data, usedforsecurity=False).digest())


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
