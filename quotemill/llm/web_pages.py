"""Extract the text, title and links from archived HTTP responses."""

import html
import re
import zlib
from hashlib import sha1
from itertools import accumulate

import pyarrow as pa

PAGE_TYPE = pa.struct(
    {
        "head": pa.string(),
        "block_sha1": pa.string(),
        "payload_sha1": pa.string(),
        "payload_length": pa.int32(),
        "skipped": pa.string(),
        "text": pa.string(),
        "title": pa.string(),
        "links": pa.list_(pa.struct({"tag": pa.string(), "url": pa.string()})),
    }
)

# The HTML elements that start a new line.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr li main nav ol option p pre section table td th tr ul".split()
)

# Matches a comment, a non-rendered element, or a tag. Each alternative also terminates at end of
# input, so malformed markup is parsed in linear time.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|template|title)(?=[\s/>])[^>]*+>?(.*?)(?:</\1\s*>|\Z)
    |[/!?]?([a-z][\w:-]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_LINK_TARGET = re.compile(
    r"""\s(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)

# Spark's size limit for a single value, which caps both compressed and decompressed page size.
_MAX_BODY_BYTES = (1 << 31) - 1

# Maximum number of decompressed bytes per byte of deflate input.
_MAX_COMPRESSION_RATIO = 1032
_INFLATE_CHUNK_BYTES = 1 << 12


class _ConversionError(Exception):
    """Raised when a response body cannot be converted to text."""


def _one_line(markup: str) -> str:
    text = html.unescape(markup)
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def read_html(markup: str) -> tuple[str, str | None, list[tuple[str, str]]]:
    """Extract the visible text (one line per block element), title and unresolved links."""
    parts = iter(_MARKUP.split(markup))
    line = [next(parts)]
    lines, title, links = [line], None, []
    for hidden_tag, content, tag, attributes, text in zip(*[parts] * 5, strict=True):
        if tag and tag.lower() in _BLOCK_TAGS:
            if line:
                lines.append(line := [])
        elif attributes and (link_match := _LINK_TARGET.search(attributes)):
            links.append(
                (tag.lower(), link_match[link_match.lastindex].replace("&amp;", "&"))
            )
        elif hidden_tag and title is None and hidden_tag.lower() == "title":
            title = _one_line(content)
        if text:
            line.append(text)
    visible_lines = map(_one_line, map("".join, lines))
    return "\n".join(filter(None, visible_lines)), title, links


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (header := _CHUNK.match(body, offset)) and (size := int(header[1], 16)):
        offset = header.end() + size
        chunks.append(body[header.end() : offset])
    return b"".join(chunks) if chunks or header else body


def _fits_decompressed_limit(body: bytes, wbits: int) -> bool:
    """Check the decompressed size in chunks, so an oversized body cannot exhaust memory."""
    if len(body) * _MAX_COMPRESSION_RATIO <= _MAX_BODY_BYTES:
        return True
    decompress = zlib.decompressobj(wbits).decompress
    sizes = (
        len(decompress(body[i : i + _INFLATE_CHUNK_BYTES]))
        for i in range(0, len(body), _INFLATE_CHUNK_BYTES)
    )
    return all(size <= _MAX_BODY_BYTES for size in accumulate(sizes))


def _inflate(body: bytes) -> bytes:
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            if not _fits_decompressed_limit(body, wbits):
                raise _ConversionError("unpacks to 2 GiB or more")
            return zlib.decompressobj(wbits).decompress(body)
        except zlib.error:
            continue
    raise _ConversionError("unsupported or damaged content encoding")


def _decode(body: bytes, headers: dict[str, str]) -> str:
    """Decode the body to text. Raises ``_ConversionError`` if it cannot be decompressed."""
    if "chunked" in headers.get("transfer-encoding", ""):
        body = _decode_chunked(body)
    if headers.get("content-encoding", "") not in ("", "identity"):
        body = _inflate(body)
    charset_match = _CHARSET.search(
        f"{headers.get('content-type')} {body[:1024].decode('latin-1')}"
    )
    try:
        text = body.decode(charset_match[1] if charset_match else "utf-8", "replace")
        return text.encode(errors="replace").decode("utf-8-sig")
    except (LookupError, UnicodeError):
        return body.decode("utf-8-sig", "replace")


def read_response(block: bytes) -> tuple:
    """Parse a response block into the fields of ``PAGE_TYPE``.

    A non-HTTP block is treated as a body with no headers. ``text`` is null for non-text content.
    """
    separator = _HEAD_END.search(block).span() if block.startswith(b"HTTP/") else (0, 0)
    head = block[: separator[0]].decode("latin-1")
    payload = block[separator[1] :]
    header_parts = (line.partition(":") for line in head.lower().split("\n")[1:])
    headers = {name: value.strip() for name, _, value in header_parts}
    content_type = headers.get("content-type") or "text/html"
    is_text = "html" in content_type or content_type.startswith("text/")
    try:
        text, skip_reason = _decode(payload, headers) if is_text else None, None
    except _ConversionError as error:
        text, skip_reason = None, str(error)
    content = read_html(text) if text and "html" in content_type else (text, None, [])
    return (
        head,
        sha1(block).hexdigest(),
        sha1(payload).hexdigest(),
        len(payload),
        skip_reason,
        *content,
    )


def read_responses(blocks: pa.Array) -> pa.Array:
    """Apply ``read_response`` to each block."""
    return pa.array(
        map(read_response, blocks.to_numpy(zero_copy_only=False)), PAGE_TYPE
    )
