"""Decoders that remove one layer of encoding from a text and map decoded spans back to source offsets.

Decoded bytes are stored as Latin-1 text, one character per byte, so every layer can be handled as a string. Only
decompression can make a layer too large for memory; it then spills to a ``DiskBackedText``, which every decoder
scans in full.
"""

from __future__ import annotations

import binascii
import bz2
import html
import lzma
import re
import struct
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from typing import NamedTuple

import zstandard

from tickerhouse.llm.long_text import (
    DiskBackedText,
    Text,
    iter_chunks,
    extend_match_end,
    concat_pieces,
    matches,
)

Span = tuple[int, int]

_INPUT_CHUNK_BYTES = 4 << 10
_OUTPUT_CHUNK_BYTES = 4 << 20
_DICTIONARY_BYTES = 128 << 20
# The Zstandard decompressor has no output limit, so limit its input: four bytes expand to at most 128 KiB.
_ZSTD_INPUT_CHUNK_BYTES = 128
# The fixed-size part of a zip local file header, which ends with the file name and extra field lengths.
_ZIP_HEADER = "<26xHH"

# Magic bytes of gzip, zlib, bzip2, xz and Zstandard streams, and of deflated zip entries.
_COMPRESSION_MAGIC = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY)|(?P<xz>\xfd7zXZ\x00)"
    r"|(?P<zstd>\x28\xb5\x2f\xfd)|(?P<zip>PK\x03\x04[\x00-\xff]{4}\x08\x00[\x00-\xff]{20})"
)
_PRINTABLE_TEXT = re.compile(
    r"(?:[\x20-\x7e]\x00?){14}|(?:[\xe2\xef][\x80-\xbf]{2}[\x20-\x7e]*){4}"
)
_BASE64 = re.compile(r"[\w+/-]{19,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*", re.ASCII)
_BASE64_CONTINUATION = re.compile(
    r"[\w+/-]*(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*", re.ASCII
)
_LINE_BREAK = re.compile(r"\r?\n")
_CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_URLSAFE_TO_STANDARD = str.maketrans("-_", "+/")


class DecodedLayer(NamedTuple):
    """Decoded text, the name of its encoding, and a function that maps a decoded span to its source span."""

    encoding: str
    text: Text
    source: Callable[[int, int], Span]


def _make_constant_span_mapper(
    source_start: int, source_end: int
) -> Callable[[int, int], Span]:
    """Return a mapper to one fixed span, for layers derived from a compressed stream, where offsets are untraceable."""
    return lambda start, end: (source_start, source_end)


def _decode_matches(
    encoding: str, text: str, pattern: re.Pattern, decode: Callable[[re.Match], str]
) -> DecodedLayer:
    """Decode every match in the text. A span that overlaps a replacement maps back to cover the entire match."""
    edits = [(0, 0, 0, 0)]

    def replace(match: re.Match) -> str:
        decoded = decode(match)
        start = match.start() - edits[-1][3] + edits[-1][1]
        edits.append((start, start + len(decoded), *match.span()))
        return decoded

    def to_source(position: int) -> Span:
        _, end, source_start, source_end = edits[
            bisect_right(edits, position, key=lambda edit: edit[0]) - 1
        ]
        source_position = position - end + source_end
        return (
            (source_start, source_end)
            if position < end
            else (source_position, source_position + 1)
        )

    return DecodedLayer(
        encoding,
        pattern.sub(replace, text),
        lambda start, end: (to_source(start)[0], to_source(end - 1)[1]),
    )


def _decode_code_point(match: re.Match) -> str:
    return chr(min(int(match[match.lastindex], 16), 0x10FFFF))


def _decode_html_entity(match: re.Match) -> str:
    return html.unescape(f"&{match[1]};")


def _normalize_unicode(match: re.Match) -> str:
    """Convert full-width forms to ASCII, and strip invisible characters and UTF-16 null bytes."""
    char = match[0] if len(match[0]) == 1 else match[0].encode("latin-1").decode()
    return (
        ""
        if unicodedata.category(char) in ("Cc", "Cf")
        else unicodedata.normalize("NFKC", char)
    )


_ESCAPES = (
    (
        "backslash",
        re.compile(r"""\\([\\"'/nrt])"""),
        lambda match: _CONTROL_ESCAPES.get(match[1], match[1]),
    ),
    ("url", re.compile(r"%(?:25)*([0-9A-Fa-f]{2})"), _decode_code_point),
    (
        "unicode",
        re.compile(
            r"[\\%](?:u005[Cc]|u0025)*u([0-9A-Fa-f]{4})|\\(?:x5[Cc])*x([0-9A-Fa-f]{2})"
            r"|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}"
        ),
        _decode_code_point,
    ),
    (
        "entity",
        re.compile(r"&(?:amp;)*(#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[a-z]{2,8});"),
        _decode_html_entity,
    ),
    (
        "unicode",
        re.compile(
            r"\xe2\x80[\x8b-\x8f]|\xef[\xbb-\xbd][\x80-\xbf]|[\x00\xad\u200b-\u200f\u2060\ufeff\uff01-\uff5e]"
        ),
        _normalize_unicode,
    ),
    # Form encoding uses "+" for a space. Decode it only around an assignment, since base64 also uses "+".
    (
        "form",
        re.compile(r"""\+(?:(?=[:=]\+)|(?<=\+[:=]\+)|(?<=[:=]\+)(?=["']))"""),
        lambda match: " ",
    ),
)

# RE2 prefilter pattern that matches any text at least one decoder applies to.
ENCODED_HINT = (
    r"%[0-9A-Fa-fu]{2}|\\|&#?\w+;|[\w+/-]{19}|\xe2\x80|\xef[\xbb-\xbd]|\x1f\x8b|\x78[\x01\x5e\x9c\xda]|BZh"
    r"|\x28\xb5|[:=]\+"
    r"|[\x00\xad\x{200b}-\x{200f}\x{2060}\x{feff}\x{ff01}-\x{ff5e}]"
)


def _iter_replaced_chunks(
    text: DiskBackedText, pattern: re.Pattern, decode: Callable[[re.Match], str]
) -> Iterator[str]:
    position = 0
    for offset, match in matches(pattern, text):
        yield from iter_chunks(text, position, offset + match.start())
        yield decode(match)
        position = offset + match.end()
    yield from iter_chunks(text, position)


def _decode_escapes(text: Text) -> Iterator[DecodedLayer]:
    """Decode the first type of escape sequence present. Other types are left intact and decoded in later layers."""
    for encoding, pattern, decode in _ESCAPES:
        if isinstance(text, str):
            decoded = _decode_matches(encoding, text, pattern, decode)
            if decoded.text != text:
                yield decoded
                return
        elif any(decode(match) != match[0] for _, match in matches(pattern, text)):
            yield DecodedLayer(
                encoding,
                concat_pieces(_iter_replaced_chunks(text, pattern, decode)),
                _make_constant_span_mapper(0, len(text)),
            )
            return


def _map_base64_span(
    run: DecodedLayer, run_start: int, alignment: int, start: int, end: int
) -> Span:
    """Map a span of decoded bytes to the span of base64 characters that encode it."""
    source_start, source_end = run.source(
        alignment + 4 * start // 3, alignment + (4 * end + 2) // 3
    )
    return run_start + source_start, run_start + source_end


def _read_bytes(text: Text, start: int, count: int) -> bytes:
    return text[start : start + count].encode("latin-1", "replace")


def _is_raw_deflate(text: Text) -> bool:
    """Detect raw deflate, which has no magic bytes, by checking whether a prefix decompresses to scannable content."""
    data = _read_bytes(text, 0, _INPUT_CHUNK_BYTES)
    try:
        prefix = (
            zlib.decompressobj(-zlib.MAX_WBITS)
            .decompress(data, _INPUT_CHUNK_BYTES)
            .decode("latin-1")
        )
    except zlib.error:
        return False
    return bool(_PRINTABLE_TEXT.search(prefix) or _COMPRESSION_MAGIC.match(prefix))


def _is_scannable(text: Text) -> bool:
    return (
        any(matches(_PRINTABLE_TEXT, text))
        or any(matches(_COMPRESSION_MAGIC, text))
        or _is_raw_deflate(text)
    )


def _find_base64_spans(text: Text) -> Iterator[Span]:
    """Yield the span of each complete base64 run, extending matches across scan window boundaries."""
    end = 0
    for offset, match in matches(_BASE64, text):
        if offset + match.start() >= end:
            end = extend_match_end(_BASE64_CONTINUATION, text, offset + match.end())
            yield offset + match.start(), end


def _decode_base64_chunks(chunks: Iterable[str]) -> Iterator[str]:
    buffer = ""
    for chunk in chunks:
        buffer += chunk
        aligned_length = len(buffer) - len(buffer) % 4
        yield binascii.a2b_base64(buffer[:aligned_length]).decode("latin-1")
        buffer = buffer[aligned_length:]
    if len(buffer) > 1:
        yield binascii.a2b_base64(buffer + "==").decode("latin-1")


def _decode_base64_runs(text: Text) -> Iterator[DecodedLayer]:
    """Standard, URL-safe and line-wrapped base64, at all four alignments since a run may start with other text."""
    for start, end in _find_base64_spans(text):
        run = (
            chunk.translate(_URLSAFE_TO_STANDARD)
            for chunk in iter_chunks(text, start, end)
        )
        if isinstance(text, str):
            unwrapped = _decode_matches(
                "base64", "".join(run), _LINE_BREAK, lambda _: ""
            )
        else:
            unwrapped = DecodedLayer(
                "base64",
                concat_pieces("".join(chunk.split()) for chunk in run),
                _make_constant_span_mapper(0, end - start),
            )
        for alignment in range(4):
            chunks = _decode_base64_chunks(iter_chunks(unwrapped.text, alignment))
            decoded = (
                "".join(chunks) if isinstance(text, str) else concat_pieces(chunks)
            )
            if _is_scannable(decoded):
                yield DecodedLayer(
                    "base64",
                    decoded,
                    partial(_map_base64_span, unwrapped, start, alignment),
                )


def _decompress_chunks(
    codec: str, text: Text, stream_start: int
) -> Iterator[tuple[bytes, int]]:
    """Yield bounded decompressed chunks with the input offset reached, until the stream ends or is found corrupt."""
    if codec == "zstd":
        yield from _decompress_zstd_chunks(text, stream_start)
        return
    if codec == "bzip2":
        decompressor = bz2.BZ2Decompressor()
    elif codec == "xz":
        decompressor = lzma.LZMADecompressor(memlimit=_DICTIONARY_BYTES)
    else:
        decompressor = zlib.decompressobj(
            32 + zlib.MAX_WBITS if codec in ("gzip", "zlib") else -zlib.MAX_WBITS
        )
    if codec == "zip":
        header = _read_bytes(text, stream_start, struct.calcsize(_ZIP_HEADER))
        stream_start += len(header) + sum(struct.unpack(_ZIP_HEADER, header))
    with suppress(zlib.error, lzma.LZMAError, OSError, EOFError):
        for start in range(stream_start, len(text), _INPUT_CHUNK_BYTES):
            unconsumed = compressed = _read_bytes(text, start, _INPUT_CHUNK_BYTES)
            while chunk := decompressor.decompress(unconsumed, _OUTPUT_CHUNK_BYTES):
                yield chunk, start + len(compressed) - len(decompressor.unused_data)
                unconsumed = getattr(decompressor, "unconsumed_tail", b"")
            if decompressor.eof:
                return


def _decompress_zstd_chunks(
    text: Text, stream_start: int
) -> Iterator[tuple[bytes, int]]:
    decompressor = zstandard.ZstdDecompressor(
        max_window_size=_DICTIONARY_BYTES
    ).decompressobj()
    with suppress(zstandard.ZstdError):
        for start in range(stream_start, len(text), _ZSTD_INPUT_CHUNK_BYTES):
            compressed = _read_bytes(text, start, _ZSTD_INPUT_CHUNK_BYTES)
            if chunk := decompressor.decompress(compressed):
                yield chunk, start + len(compressed) - len(decompressor.unused_data)
            if decompressor.eof:
                return


def _decompress_stream(codec: str, text: Text, stream_start: int) -> DecodedLayer:
    """Decompress one stream. Compression does not preserve offsets, so every span maps to all the input consumed."""
    stream_end = stream_start

    def iter_decompressed() -> Iterator[str]:
        nonlocal stream_end
        for chunk, input_offset in _decompress_chunks(codec, text, stream_start):
            stream_end = input_offset
            yield chunk.decode("latin-1")

    decompressed = concat_pieces(iter_decompressed())
    return DecodedLayer(
        codec, decompressed, _make_constant_span_mapper(stream_start, stream_end)
    )


def _decode_compressed_streams(text: Text) -> Iterator[DecodedLayer]:
    if _is_raw_deflate(text):
        yield _decompress_stream("deflate", text, 0)
    for offset, match in matches(_COMPRESSION_MAGIC, text):
        yield _decompress_stream(match.lastgroup, text, offset + match.start())


def inner_layers(text: Text) -> Iterator[DecodedLayer]:
    """Yield every layer produced by applying one decoding step to all or part of the text."""
    yield from _decode_compressed_streams(text)
    yield from _decode_base64_runs(text)
    yield from _decode_escapes(text)
