"""Detect credentials in text, including under arbitrarily nested encodings.

Starting from the original text, each layer is scanned and then decoded into further layers: URL, Unicode and
HTML escapes, base64 and compressed streams. Decoding continues until no new layers appear. A layer is skipped if
its content was already seen for the same source span, which also prevents loops on self-reproducing streams.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tickerhouse.llm.decoding import ENCODED_HINT, DecodedLayer, Span, inner_layers
from tickerhouse.llm.frames import analyse_text, sanitize_text, with_text_analysis
from tickerhouse.llm.long_text import Text, iter_chunks

# One regex per kind of secret. Group 1 captures the secret value; the patterns are compatible with re and RE2.
DETECTORS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{12,})",
    "hex": r"([0-9a-f]{32,})",
}
_MIN_SECRET_LENGTH = 8
_PATTERNS = {kind: re.compile(pattern, re.ASCII) for kind, pattern in DETECTORS.items()}
_PREFILTER_PATTERN = "|".join([*DETECTORS.values(), ENCODED_HINT])
_SPACES = re.compile("  +")
# Overlap between windows. Longer than any detector needs to match a secret once repeated spaces are collapsed.
_CARRYOVER_SIZE = 1 << 10


class Secret(NamedTuple):
    """A secret's span in the original text (code points, end exclusive) and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


def _original_span(path: list[DecodedLayer], start: int, end: int) -> Span:
    for layer in reversed(path):
        start, end = layer.source(start, end)
    return start, end


def _digest(text: Text) -> bytes:
    hasher = hashlib.blake2b(digest_size=16)
    for chunk in iter_chunks(text):
        hasher.update(chunk.encode("utf-8", "surrogatepass"))
    return hasher.digest()


def _windows(text: Text) -> Iterator[str]:
    """Yield the windows to scan. Long layers have no offsets to preserve, so their repeated spaces are collapsed."""
    if isinstance(text, str):
        yield text
        return
    window = ""
    for chunk in iter_chunks(text):
        window = _SPACES.sub(" ", window[-_CARRYOVER_SIZE:] + chunk)
        yield window


def _iter_decoded_layers(text: str) -> Iterator[tuple[str, list[DecodedLayer]]]:
    """Yield each distinct layer with its decoding path, depth first so that only one path is held in memory."""
    path: list[DecodedLayer] = []
    yield text, path
    stack, seen = [inner_layers(text)], set()
    while stack:
        del path[len(stack) - 1 :]
        layer = next(stack[-1], None)
        if layer is None:
            stack.pop()
        elif layer.text:
            path.append(layer)
            if (
                key := (_digest(layer.text), _original_span(path, 0, len(layer.text)))
            ) not in seen:
                seen.add(key)
                yield from ((window, path) for window in _windows(layer.text))
                stack.append(inner_layers(layer.text))


def find_secrets(text: str, whole_matches: bool = False) -> list[Secret]:
    """Return the secrets in a text, sorted by start, then kind (in ``DETECTORS`` order), then end.

    Matches of the same secret in several layers of one source span are deduplicated, keeping the first. The span
    of an assignment covers its value or, with ``whole_matches``, runs from its name to the end of the value.
    """
    secrets: dict[tuple[int, int, int], Secret] = {}
    first_match_ends: dict[tuple[int, int, int], int] = {}
    for content, path in _iter_decoded_layers(text):
        for detector_index, (kind, pattern) in enumerate(_PATTERNS.items()):
            for match in pattern.finditer(content):
                if len(match[1]) >= _MIN_SECRET_LENGTH:
                    start, end = _original_span(
                        path, *match.span(0 if whole_matches else 1)
                    )
                    end = first_match_ends.setdefault(
                        (start, detector_index, hash(match[1])), end
                    )
                    layers = tuple(layer.encoding for layer in path)
                    secrets.setdefault(
                        (start, detector_index, end), Secret(kind, start, end, layers)
                    )
    return [secrets[key] for key in sorted(secrets)]


def _scan(texts: pa.Array, whole_matches: bool = False) -> list[list[Secret]]:
    """Find the secrets in each text, using a vectorised prefilter to skip texts no detector or decoder can match."""
    secrets: list[list[Secret]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
        secrets[row] = find_secrets(texts[row].as_py(), whole_matches)
    return secrets


def with_secrets(docs: DataFrame, whole_matches: bool = False) -> DataFrame:
    """Add a ``secrets`` column (``kind``, ``start``, ``end``, ``layers``) by scanning the full ``text``.

    Plaintext secrets have no layers; they are the leftmost non-overlapping matches of each kind. Rows are scanned
    independently, so duplicates get the same result. An existing ``secrets`` column is overwritten and other
    columns are preserved. A null or empty text gets an empty list, and empty input produces empty output. With
    ``whole_matches``, the span of an assignment includes its name.
    """
    schema = "secrets array<struct<kind: string, start: long, end: long, layers: array<string>>>"
    return with_text_analysis(
        docs,
        "text",
        schema,
        lambda: lambda texts: {"secrets": _scan(texts, whole_matches)},
    )


def redact_secrets(docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace each span of ``text`` that contains secrets with ``placeholder``. Nulls are preserved."""

    def redact_text(text: str, secrets: list[Secret]) -> str:
        parts, cursor = [], 0
        for secret in secrets:
            if secret.start >= cursor:
                parts += [text[cursor : secret.start], placeholder]
            cursor = max(cursor, secret.end)
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array) -> dict:
        return {"text": list(map(redact_text, texts.to_pylist(), _scan(texts)))}

    redacted = analyse_text(sanitize_text(), "text string", lambda: redact_batch)[
        "text"
    ]
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))
