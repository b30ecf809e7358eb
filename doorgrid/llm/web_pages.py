"""Parse archived HTTP responses and extract text and links from HTML pages."""

from __future__ import annotations

import html
import re
import zlib
from typing import NamedTuple

from doorgrid.llm.warc import fields_to_dict, parse_fields

# Bodies that decompress beyond this size raise an error instead of exhausting memory.
MAX_BODY_BYTES = 256 << 20

# The elements that start a new line of text.
_BLOCK_TAGS = (
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr li main nav ol option p pre section table td th title tr ul"
).split()
_LINE_BREAKS = dict.fromkeys(_BLOCK_TAGS, "\0")

_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_HIDDEN_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|[!?][^<>]*+>)",
    re.DOTALL | re.IGNORECASE,
)
_TAG = re.compile(rf"<(/?)([A-Za-z][^\s/<>]*+)({_ATTRIBUTES})>")
_LINK_ATTRIBUTE = re.compile(
    r"""\s(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]+)(?:;[^\n]*)?[ \r]*\n")


class Response(NamedTuple):
    """An HTTP response; ``payload`` is the raw body as archived."""

    status: int
    headers: list[tuple[str, str]]
    payload: bytes


class Page(NamedTuple):
    """A page's title, visible text (one block per line) and links as ``(tag, URL)`` pairs."""

    title: str | None
    text: str
    links: list[tuple[str, str]]


def parse_response(block: bytes) -> Response:
    """Parse a record block, raising ``ValueError`` if it is not an HTTP response."""
    head, *body = _BLANK_LINE.split(block, maxsplit=1)
    status_line, *header_lines = head.split(b"\n")
    if not (status_match := re.match(rb"HTTP/\S+ +(\d{3})", status_line)):
        raise ValueError("not an HTTP response")
    return Response(int(status_match[1]), parse_fields(header_lines), b"".join(body))


def read_page(response: Response) -> Page | None:
    """Extract the page from a response, or return ``None`` if it is neither HTML nor plain text.

    Raises ``ValueError`` if the body cannot be decompressed. Undecodable bytes are replaced with
    U+FFFD, and unknown charsets fall back to UTF-8.
    """
    headers = fields_to_dict(response.headers)
    content_type = headers.get("content-type", "text/html").lower()
    if "html" not in content_type and not content_type.startswith("text/plain"):
        return None
    body = response.payload
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    if (content_encoding := headers.get("content-encoding", "").lower()) not in (
        "",
        "identity",
    ):
        body = _decompress_body(body, content_encoding)
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, 1024
    )
    try:
        text = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", errors="replace"
        )
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    text = text.removeprefix("\ufeff")
    return parse_html(text) if "html" in content_type else Page(None, text, [])


def parse_html(markup: str) -> Page:
    """Strip scripts, styles, comments and tags, unescape entities, and collapse whitespace."""
    parts = _TAG.split(_HIDDEN_MARKUP.sub("", markup.replace("\0", "")))
    title, links, text_parts = None, [], [parts[0]]
    for closing_slash, tag, attributes, text in zip(
        *(parts[i::4] for i in range(1, 5))
    ):
        tag = tag.lower()
        text_parts += _LINE_BREAKS.get(tag, ""), text
        if attributes and (link_match := _LINK_ATTRIBUTE.search(attributes)):
            links.append(
                (tag, link_match[link_match.lastindex].strip().replace("&amp;", "&"))
            )
        elif tag == "title" and not closing_slash and title is None:
            title = _normalize_text(text)
    lines = map(_normalize_text, filter(None, "".join(text_parts).split("\0")))
    return Page(title, "\n".join(filter(None, lines)), links)


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)).split())


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, if present. Some crawlers decode it but keep the header."""
    chunks, pos = [], 0
    while (match := _CHUNK_SIZE.match(body, pos)) and (size := int(match[1], 16)):
        pos = min(match.end() + size, len(body))
        chunks.append(body[match.end() : pos])
    return b"".join(chunks) if chunks or match else body


def _decompress_body(body: bytes, content_encoding: str) -> bytes:
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {content_encoding}")
    auto_detect_wbits = 32 + zlib.MAX_WBITS
    raw_deflate_wbits = -zlib.MAX_WBITS
    for wbits in (auto_detect_wbits, raw_deflate_wbits):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(body, MAX_BODY_BYTES)
        except zlib.error:
            continue
        if decompressor.unconsumed_tail:
            raise ValueError("body too large to unpack")
        return content
    raise ValueError("damaged content encoding")
