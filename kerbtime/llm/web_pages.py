"""Parse an HTTP response, decode its body and extract content from its HTML."""

import codecs
import html
import re
import zlib
from dataclasses import dataclass, field

import pyarrow as pa

from kerbtime.llm.warc import index_headers, parse_head

# A body that decompresses beyond this size is rejected as a decompression bomb.
MAX_INFLATED_BYTES = 256 * 1024 * 1024
HTML_TYPES = ("text/html", "application/xhtml+xml")

# Elements rendered on their own lines, and the URL attribute of each linking element.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th tr ul".split()
)
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

# Unclosed constructs match to the end of the page, which avoids rescanning the input.
_ATTRIBUTES = r"""[^>=]*(?:=\s*(?:"[^"]*"?|'[^']*'?)?[^>=]*)*"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|template|title)(?![\w-])({_ATTRIBUTES})>?(.*?)(?:</\1\b[^>]*>?|\Z)"
    rf"|(/?[a-z][^\s/>]*)({_ATTRIBUTES})>?"
    r"|[!?][^>]*>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# HTML requires the charset declaration to appear within this many bytes.
_CHARSET_SNIFF_BYTES = 1024
# As in browsers, a BOM overrides any declared charset, and two charsets are decoded as cp1252.
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_BE: "utf-16",
    codecs.BOM_UTF16_LE: "utf-16",
}
_ENCODING_OVERRIDES = {"ascii": "cp1252", "iso8859-1": "cp1252"}
# Content encodings handled by zlib, and the Arrow codec names for the others.
_ZLIB_CODINGS = ("gzip", "x-gzip", "deflate")
_ARROW_CODINGS = {"br": "brotli", "zstd": "zstd"}


class HttpResponse:
    """A parsed HTTP response. A block without a status line is treated entirely as payload."""

    def __init__(self, block: bytes):
        self.status_line = ""
        self.headers = []
        self.payload = block
        if block.startswith(b"HTTP/"):
            head, *payload = _HEAD_END.split(block, maxsplit=1)
            self.status_line, self.headers = parse_head(head)
            self.payload = b"".join(payload)
        self._named = index_headers(self.headers)
        self.media_type = (
            self._named.get("content-type", "").partition(";")[0].strip().lower()
        )

    def text(self) -> str:
        """Decode the payload to text using its transfer encoding, content encoding and charset.

        Raises ValueError if the content encoding is unsupported or the compressed data is corrupt.
        """
        body = self.payload
        if "chunked" in self._named.get("transfer-encoding", "").lower():
            body = _decode_chunked(body)
        coding = self._named.get("content-encoding", "").lower()
        if body and coding not in ("", "identity"):
            body = _inflate(body, coding)
        bom_charsets = [
            encoding for bom, encoding in _BOM_ENCODINGS.items() if body.startswith(bom)
        ]
        sources = (
            self._named.get("content-type", "").encode(),
            body[:_CHARSET_SNIFF_BYTES],
        )
        declared_charsets = [
            match[1].decode() for match in map(_CHARSET.search, sources) if match
        ]
        for charset in bom_charsets + declared_charsets:
            try:
                encoding = codecs.lookup(charset).name
                return body.decode(
                    _ENCODING_OVERRIDES.get(encoding, encoding), "replace"
                ).removeprefix("\ufeff")
            except (LookupError, UnicodeError):
                continue
        return body.decode(errors="replace")


@dataclass
class Page:
    """Text, metadata and links extracted from an HTML page."""

    title: str = ""
    text: str = ""
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_html(markup: str) -> Page:
    """Extract the title, visible text (one line per block element), meta tags and links."""
    page = Page()
    leading_text, *parts = _MARKUP.split(markup.replace("\0", "\ufffd"))
    text_parts, anchor = [leading_text], None
    for i in range(0, len(parts), _MARKUP.groups + 1):
        hidden_tag, hidden_attributes, content, normal_tag, attributes, tail_text = (
            parts[i : i + 6]
        )
        tag = (hidden_tag or normal_tag or "").lower()
        if anchor and tag in ("a", "/a"):
            link, start = anchor
            link["text"], anchor = (
                _normalize_text("".join(text_parts[start:]).replace("\0", " ")),
                None,
            )
        if tag.lstrip("/") in BLOCK_ELEMENTS:
            text_parts.append("\0")
        elif tag in LINK_ATTRIBUTES:
            name = LINK_ATTRIBUTES[tag]
            if url := _parse_attributes(attributes or hidden_attributes or "").get(
                name
            ):
                page.links.append({"path": f"{tag.upper()}@/{name}", "url": url})
                anchor = (page.links[-1], len(text_parts)) if tag == "a" else anchor
        elif tag == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif tag == "title":
            page.title = page.title or _normalize_text(content)
        text_parts.append(tail_text)
    lines = map(_normalize_text, filter(None, "".join(text_parts).split("\0")))
    page.text = "\n".join(filter(None, (page.title, *lines)))
    return page


def _normalize_text(text: str) -> str:
    return " ".join(_unescape(text).split())


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(text)
    }


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body. Some crawlers keep the header but store the body already decoded."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        if offset == size_match.end():
            return b"".join(chunks)
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks else body


def _inflate(body: bytes, coding: str) -> bytes:
    try:
        inflated = _decompress(body, coding, MAX_INFLATED_BYTES + 1)
    except (zlib.error, OSError) as error:
        raise ValueError(f"damaged {coding} body") from error
    if len(inflated) > MAX_INFLATED_BYTES:
        raise ValueError("the body inflates too far")
    return inflated


def _decompress(body: bytes, coding: str, max_bytes: int) -> bytes:
    if coding in _ARROW_CODINGS:
        with pa.input_stream(pa.py_buffer(body), _ARROW_CODINGS[coding]) as stream:
            return stream.read(max_bytes)
    if coding not in _ZLIB_CODINGS:
        raise ValueError(f"unsupported content encoding {coding}")
    try:
        return zlib.decompressobj(32 + zlib.MAX_WBITS).decompress(body, max_bytes)
    except zlib.error:
        # Some servers send deflate without a gzip or zlib header.
        return zlib.decompressobj(-zlib.MAX_WBITS).decompress(body, max_bytes)
