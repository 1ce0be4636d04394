"""Tests for secret scanning. All credentials in this module are fake."""

from __future__ import annotations

import base64
import bz2
import gzip
import io
import json
import lzma
import random
import re
import zipfile
import zlib
from urllib.parse import quote, quote_plus

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    with_conflicting_columns,
)
from tickerhouse.llm import secret_scan
from tickerhouse.llm.decoding import DecodedLayer
from tickerhouse.llm.secret_scan import (
    Secret,
    find_secrets,
    redact_secrets,
    with_secrets,
)


def zip_text(text: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in [("README", "nothing here"), ("app/.env", text)]:
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


SECRET_LINE = 'password = "Made.Up-42"'
ENCODERS = {
    "url": lambda text: quote(text, safe=""),
    "unicode": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "entity": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "json": json.dumps,
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "wrapped base64": lambda text: base64.encodebytes(
        b"#" * 50 + text.encode()
    ).decode(),
    "utf-16": lambda text: base64.urlsafe_b64encode(text.encode("utf-16-le")).decode(),
    "gzip": lambda text: base64.b64encode(gzip.compress(text.encode())).decode(),
    "zlib": lambda text: quote(zlib.compress(text.encode())),
    "bzip2": lambda text: base64.b64encode(bz2.compress(text.encode())).decode(),
    "xz": lambda text: base64.b64encode(
        lzma.compress(text.encode(), preset=0)
    ).decode(),
    "zstd": lambda text: base64.b64encode(zstandard.compress(text.encode())).decode(),
    "zip": lambda text: base64.b64encode(zip_text(text)).decode(),
    "deflate": lambda text: base64.b64encode(
        zlib.compress(text.encode(), wbits=-15)
    ).decode(),
    "form": quote_plus,
}
FRAGMENTS = [
    "token",
    "API_key",
    "\u212aey",
    "pa\u017fswd",
    "AKIA",
    "Q7Z" * 2,
    "0af" * 6,
]
FRAGMENTS += ["=", ": ", '"', " ", "%3D", "\U0001f600"]


def scan(text: str) -> list[Secret]:
    [secrets] = secret_scan._scan(pa.array([text]))
    assert secrets == find_secrets(text)
    return secrets


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_plaintext_secrets_are_leftmost_matches_meeting_min_length(text):
    assignment_pattern = r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    expected = [
        Secret(kind, *match.span(1), ())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    assert [secret for secret in scan(text) if not secret.layers] == sorted(
        expected, key=lambda secret: secret.start
    )


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=4))
def test_decodes_nested_encodings_and_maps_spans_within_blob(encodings):
    blob = SECRET_LINE
    for encoding in encodings:
        blob = ENCODERS[encoding](blob)
    secrets = [secret for secret in scan(f"été {blob} end") if secret.kind == "assign"]
    assert secrets and all(
        4 <= secret.start < secret.end <= 4 + len(blob) for secret in secrets
    )


@pytest.mark.parametrize(
    ("before", "secret", "after", "layers"),
    [
        ("a%20b token%3D", "abc%2Bdefg%68", "%26x", ("url",)),
        ("q=token+%3D+%22", "abc%2Bdefgh", "%22", ("url", "form")),
        ("see /files/dG9rZW49", "YWJjZGVmZ2hp", "IG1vcmU=", ("base64",)),
        ("ｔｏｋｅｎ＝", "abcd\u200befgh", " ", ("unicode",)),
        ("%64G9rZW49", "%59WJjZGVmZ2hp", "IG1vcmU%3D", ("url", "base64")),
    ],
)
def test_spans_map_to_exact_source_offsets(before, secret, after, layers):
    assert scan(before + secret + after) == [
        Secret("assign", len(before), len(before + secret), layers)
    ]


def test_decoding_terminates_on_cyclic_layer(monkeypatch):
    monkeypatch.setattr(
        secret_scan,
        "inner_layers",
        lambda text: iter([DecodedLayer("loop", SECRET_LINE, lambda *span: (0, 4))]),
    )
    assert find_secrets("seed") == [Secret("assign", 0, 4, ("loop",))]


@pytest.mark.parametrize("kind", ["gzip", "zstd", "zip", "deflate"])
def test_detects_secret_after_large_compressed_padding(kind):
    [secret] = scan(ENCODERS[kind]("." * ((8 << 20) - 15) + SECRET_LINE))
    assert secret.layers == ("base64", kind)


@pytest.mark.parametrize("encode", [bytes, base64.encodebytes])
def test_fully_decodes_nested_stream_crossing_4_mib_boundary(encode):
    member = io.BytesIO()
    with gzip.GzipFile("long name " * 150_000, "wb", fileobj=member, mtime=0) as file:
        file.write(b"." * 99 + SECRET_LINE.encode())
    outer = gzip.compress(
        b"." * ((4 << 20) - 100_000) + encode(member.getvalue()), 1, mtime=0
    )
    [secret] = find_secrets(f"see {base64.b64encode(outer).decode()} end")
    assert (secret.start, secret.end, secret.layers.count("gzip")) == (
        4,
        4 + (4 * len(outer) + 2) // 3,
        2,
    )


@settings(deadline=None, max_examples=200, derandomize=True)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), max_size=3), st.integers(0, 300))
def test_results_are_independent_of_window_size(encodings, padding):
    blob = "".join(random.Random(padding).choices("xyz .,", k=900)) + SECRET_LINE
    for encoding in encodings:
        blob = ENCODERS[encoding](blob)
    text = ENCODERS["gzip"]("." * padding + blob)
    expected = find_secrets(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tickerhouse.llm.long_text._WINDOW_BYTES", 257)
        patch.setattr("tickerhouse.llm.long_text._OVERLAP_BYTES", 64)
        assert expected and find_secrets(text) == expected


def test_detects_padded_assignment_spanning_windows():
    [secret] = find_secrets(ENCODERS["gzip"]("token =" + " " * (4 << 20) + "abcdefgh"))
    assert secret.layers == ("base64", "gzip")


def test_repeated_unicode_escaping_decodes_as_single_layer():
    [secret] = scan("\\" + "u005c" * 3000 + "u0074oken=abcdefgh")
    assert secret.layers == ("unicode",)


def test_augmented_assignment_is_not_treated_as_form_encoded():
    assert scan("token+=next_character") == []


def test_decodes_truncated_streams_and_ignores_formulas():
    noise = bytes(random.Random(0).choices(b"xyz .,", k=50_000))
    truncated = gzip.compress(SECRET_LINE.encode() + noise)[:-500]
    assert [secret.layers for secret in scan(base64.b64encode(truncated).decode())] == [
        ("base64", "gzip")
    ]
    assert scan("x^2 + " * 100_000) == []


def test_scans_and_redacts_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "word " * 200_000 + SECRET_LINE,
        f"token={'ab' * 16}!",
        f"token={'ab' * 16}!",
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    secrets = collect_column_by_id(with_secrets(with_secrets(docs)), "secrets")
    assert [[secret["kind"] for secret in row] for row in secrets] == [[]] * 6 + [
        ["assign"]
    ] + [["assign", "hex"]] * 2
    redacted = collect_column_by_id(redact_secrets(docs, "*"), "text")
    assert redacted == [
        *EDGE_CASE_TEXTS,
        "word " * 200_000 + 'password = "*"',
        "token=*!",
        "token=*!",
    ]
    assert with_secrets(documents(spark, [])).count() == 0
