"""WARC 1.1 record serialization. Each record is a separate gzip member, allowing random access."""

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def compress(content: bytes) -> bytes:
    return zlib.compress(content, 4, _GZIP_WBITS)


def decompress(member: bytes) -> bytes:
    """Decompress a single gzip member and verify its checksum."""
    return zlib.decompress(member, _GZIP_WBITS)


def labelled_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_header_uri(url: str) -> str:
    """Percent-encode spaces and control characters so the URL is safe to use in a header."""
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def build_http_headers(content_length: int) -> bytes:
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    return (
        "\r\n".join([*lines, f"Content-Length: {content_length}"]).encode()
        + _BLANK_LINE
    )


def extract_http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress a WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return compress(b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]))


def unpack_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a compressed WARC record into its headers and content block."""
    header_bytes, _, body = decompress(member).partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    content_length = int(headers["Content-Length"])
    if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
        raise ValueError("not a complete WARC record")
    return headers, body[:content_length]
