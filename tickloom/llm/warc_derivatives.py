"""Derive metadata (WAT) and plain-text conversion (WET) records from WARC responses."""

import codecs
import json
import re
import uuid
import zlib
from contextlib import suppress
from functools import partial

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import map_rows, explode_structs
from tickloom.llm.markup import (
    BLOCK_TAGS,
    decode,
    read_attributes,
    normalize_whitespace,
    tokenize,
)
from tickloom.llm.warc import (
    Message,
    digest,
    verify_digest,
    format_record,
    parse_record,
)

METADATA = "metadata"
CONVERSION = "conversion"
UNREADABLE = "unreadable"

_DERIVED_SCHEMA = (
    "array<struct<warc_type: string, record_id: string, refers_to: string, target_uri: string, block_digest: string, "
    "source_payload_digest: string, source_intact: boolean, record: binary>>"
)
_CONTENT_TYPES = {METADATA: "application/json", CONVERSION: "text/plain; charset=utf-8"}
# Maps each HTML tag to the attribute that holds its target URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "form": "action",
}
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHARSET_BYTES = 1024
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})[^\n]*\n")
_WRAPPED = partial(zlib.decompressobj, zlib.MAX_WBITS | 32)
_BARE = partial(zlib.decompressobj, -zlib.MAX_WBITS)
# Decoders to try for each Content-Encoding. Many servers send raw deflate without the zlib wrapper HTTP requires.
_DECODERS = {
    "gzip": [_WRAPPED],
    "x-gzip": [_WRAPPED],
    "deflate": [_WRAPPED, _BARE],
    "zstd": [
        lambda: zstandard.ZstdDecompressor().decompressobj(read_across_frames=True)
    ],
}


def derive_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Derive a metadata record from each response, plus a conversion record for text or HTML, without a shuffle.

    Both reference the response in ``WARC-Refers-To``, and the metadata also references the conversion. The metadata
    contains all WARC and HTTP headers in order, the digests, and the page's title, meta tags and links. The
    conversion has one line per HTML block. IDs are deterministic, so reruns and duplicate rows give identical bytes.

    Output rows contain the other input columns plus the derived ``record``, its ``warc_type``, ``record_id``,
    ``refers_to``, ``target_uri`` and ``block_digest``, the ``source_payload_digest``, and ``source_intact`` (whether
    the response's declared digests match, or null if it declares none). Existing columns with these names are
    overwritten.

    Non-response records are skipped. A null, empty, malformed or truncated record produces one ``unreadable`` row
    with nulls in the other derived columns. Long records are converted in full, and empty input gives empty output.
    """
    return explode_structs(
        records, map_rows(_derive_from_response, _DERIVED_SCHEMA, F.col(record_col))
    )


def _derive_from_response(data: bytes | None) -> list[tuple]:
    source = parse_record(data or b"")
    if source is None:
        return [(UNREADABLE, *[None] * 7)]
    warc_headers = source.by_name()
    if warc_headers.get("warc-type") != "response":
        return []
    is_http = source.body.startswith(b"HTTP/")
    response = Message.parse(source.body) if is_http else Message("", [], source.body)
    declared_digests = warc_headers.get("warc-block-digest"), warc_headers.get(
        "warc-payload-digest"
    )
    digest_checks = {
        verify_digest(*pair)
        for pair in zip(declared_digests, (source.body, response.body))
    } - {None}
    intact = all(digest_checks) if digest_checks else None
    payload_digest = declared_digests[1] or digest(response.body)
    text, html_metadata = _read_payload(
        response.body, response.by_name() if is_http else warc_headers
    )
    envelope = {
        "WARC-Headers": source.fields,
        "HTTP-Status-Line": response.first_line,
        "HTTP-Headers": response.fields,
        "Block-Digest": declared_digests[0] or digest(source.body),
        "Payload-Digest": payload_digest,
        "Payload-Length": len(response.body),
        "Digests-Hold": intact,
        "HTML-Metadata": html_metadata,
    }
    blocks = {METADATA: json.dumps({"Envelope": envelope}).encode()}
    if text is not None:
        blocks[CONVERSION] = text.encode(errors="replace")
    source_id = warc_headers.get("warc-record-id") or _record_id(digest(data))
    return [
        (*fields, payload_digest, intact, record)
        for *fields, record in _build_linked_records(blocks, source_id, warc_headers)
    ]


def _build_linked_records(
    blocks: dict[str, bytes], source_id: str, source_headers: dict[str, str]
) -> list[tuple]:
    ids = {kind: _record_id(f"{source_id}#{kind}") for kind in blocks}
    uri = source_headers.get("warc-target-uri")
    date = source_headers.get("warc-date")
    records = []
    for kind, block in blocks.items():
        fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": ids[kind],
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": ids.get(CONVERSION) if kind == METADATA else None,
            "WARC-Truncated": (
                source_headers.get("warc-truncated") if kind == CONVERSION else None
            ),
            "WARC-Block-Digest": digest(block),
            "Content-Type": _CONTENT_TYPES[kind],
        }
        records.append(
            (
                kind,
                ids[kind],
                source_id,
                uri,
                fields["WARC-Block-Digest"],
                format_record(fields, block),
            )
        )
    return records


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _read_payload(
    body: bytes, headers: dict[str, str]
) -> tuple[str | None, dict | None]:
    """Extract plain text and, for HTML, page metadata. Return ``(None, None)`` for non-text or undecodable content."""
    content_type = headers.get("content-type", "text/html").lower()
    is_html = "html" in content_type
    if (
        not (is_html or content_type.startswith("text/"))
        or (content := _decode_http_body(body, headers)) is None
    ):
        return None, None
    charset_match = (
        _CHARSET.search(content_type.encode())
        or is_html
        and _CHARSET.search(content, 0, _CHARSET_BYTES)
    )
    text = _decode_text(
        content, charset_match[1].decode() if charset_match else "utf-8"
    )
    return _parse_html(text) if is_html else (text, None)


def _decode_text(content: bytes, charset: str) -> str:
    """Decode text as browsers do: a BOM overrides the charset, and ASCII and Latin-1 are treated as Windows-1252."""
    for encoding in ("utf-8", "utf-16-le", "utf-16-be"):
        if content.startswith(bom := "\N{BYTE ORDER MARK}".encode(encoding)):
            return content.removeprefix(bom).decode(encoding, errors="replace")
    try:
        codec = codecs.lookup(charset).name
        return content.decode(
            "cp1252" if codec in ("ascii", "iso8859-1") else codec, errors="replace"
        )
    except (LookupError, UnicodeError):
        return content.decode(errors="replace")


def _decode_http_body(body: bytes, headers: dict[str, str]) -> bytes | None:
    """Decode chunked transfer encoding, then each content encoding in reverse order. Return None on failure."""
    if "chunked" in headers.get(
        "transfer-encoding", ""
    ).lower() and _CHUNK_HEADER.match(body):
        chunks, offset = [], 0
        while (chunk_header := _CHUNK_HEADER.match(body, offset)) and (
            size := int(chunk_header[1], 16)
        ):
            offset = chunk_header.end() + size
            chunks.append(body[chunk_header.end() : offset])
        body = b"".join(chunks)
    for encoding in reversed(
        headers.get("content-encoding", "").lower().replace(",", " ").split()
    ):
        if encoding != "identity" and (body := _decompress(body, encoding)) is None:
            return None
    return body


def _decompress(body: bytes, encoding: str) -> bytes | None:
    for decoder in _DECODERS.get(encoding, ()):
        with suppress(zlib.error, zstandard.ZstdError):
            return decoder().decompress(body)
    return None


def _parse_html(html: str) -> tuple[str, dict]:
    titles, metas, links, blocks = [], [], [], [[]]
    for tag, tag_data, text in tokenize(html):
        if tag.removeprefix("/") in BLOCK_TAGS:
            if blocks[-1]:
                blocks.append([])
        elif tag in _LINK_ATTRIBUTES:
            if url := read_attributes(tag_data).get(_LINK_ATTRIBUTES[tag]):
                links.append({"tag": tag, "url": url})
        elif tag == "meta":
            metas.append(read_attributes(tag_data))
        elif tag == "!title":
            titles.append(normalize_whitespace(decode(tag_data)))
        if text:
            blocks[-1].append(text)
    lines = (normalize_whitespace("".join(block)) for block in blocks)
    return "\n".join(filter(None, lines)), {
        "Title": titles[0] if titles else None,
        "Metas": metas,
        "Links": links,
    }
