"""Process arbitrarily long text in bounded memory, so that even a decompression bomb can be read in full."""

from __future__ import annotations

import io
import re
import tempfile
import weakref
from collections.abc import Iterable, Iterator
from itertools import chain

import zstandard

_WINDOW_BYTES = 4 << 20
_OVERLAP_BYTES = 64 << 10
_MAX_CACHED_BLOCKS = 3


class DiskBackedText:
    """Sliceable text stored as compressed blocks in an anonymous temp file that is deleted on garbage collection."""

    def __init__(self, blocks: Iterable[str]):
        self._file = tempfile.SpooledTemporaryFile(_WINDOW_BYTES)
        weakref.finalize(self, self._file.close)
        self._bounds, self._length = [0], 0
        self._open: dict[int, str] = {}
        for block in blocks:
            self._file.write(
                zstandard.compress(block.encode("utf-8", "surrogatepass"), 1)
            )
            self._bounds.append(self._file.tell())
            self._length += len(block)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, key: slice) -> str:
        start, end, _ = key.indices(self._length)
        block_offsets = range(start - start % _WINDOW_BYTES, end, _WINDOW_BYTES)
        return "".join(
            [
                self._block(offset // _WINDOW_BYTES)[
                    max(start - offset, 0) : end - offset
                ]
                for offset in block_offsets
            ]
        )

    def _block(self, index: int) -> str:
        if index not in self._open:
            if len(self._open) == _MAX_CACHED_BLOCKS:
                del self._open[next(iter(self._open))]
            self._file.seek(self._bounds[index])
            compressed = self._file.read(self._bounds[index + 1] - self._bounds[index])
            self._open[index] = zstandard.decompress(compressed).decode(
                "utf-8", "surrogatepass"
            )
        return self._open[index]


Text = str | DiskBackedText


def _iter_blocks(pieces: Iterable[str]) -> Iterator[str]:
    """Rechunk the input into window-sized blocks, followed by a shorter final block."""
    buffer = io.StringIO()
    for piece in pieces:
        while len(piece) >= (remaining := _WINDOW_BYTES - buffer.tell()):
            yield buffer.getvalue() + piece[:remaining]
            buffer, piece = io.StringIO(), piece[remaining:]
        buffer.write(piece)
    yield buffer.getvalue()


def concat_pieces(pieces: Iterable[str]) -> Text:
    """Concatenate pieces into a ``str`` if the result is shorter than one window, otherwise a ``DiskBackedText``."""
    blocks = _iter_blocks(pieces)
    first_block = next(blocks)
    return (
        first_block
        if len(first_block) < _WINDOW_BYTES
        else DiskBackedText(chain([first_block], blocks))
    )


def iter_chunks(text: Text, start: int = 0, end: int | None = None) -> Iterator[str]:
    """Yield ``text[start:end]`` in chunks of at most one window."""
    end = len(text) if end is None else end
    for pos in range(start, end, _WINDOW_BYTES):
        yield text[pos : min(pos + _WINDOW_BYTES, end)]


def matches(pattern: re.Pattern, text: Text) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(offset, match)`` once per match, with match positions relative to ``offset``.

    In disk-backed text, a match extending past the window overlap may be truncated; ``extend_match_end`` finds its end.
    """
    if isinstance(text, str):
        yield from ((0, match) for match in pattern.finditer(text))
        return
    pos = 0
    while pos < len(text):
        offset = max(pos - _OVERLAP_BYTES, 0)
        window_end = pos + _WINDOW_BYTES
        for match in pattern.finditer(
            text[offset : window_end + _OVERLAP_BYTES], pos - offset
        ):
            if offset + match.start() >= window_end:
                break
            yield offset, match
            pos = offset + match.end()
        pos = max(pos, window_end)


def extend_match_end(continuation_pattern: re.Pattern, text: Text, end: int) -> int:
    """Return the actual end of a possibly truncated match. ``continuation_pattern`` must allow an empty match."""
    while isinstance(text, DiskBackedText):
        offset = max(end - _OVERLAP_BYTES, 0)
        continuation = continuation_pattern.match(
            text[offset : end + _OVERLAP_BYTES], end - offset
        )[0]
        if not continuation:
            break
        end += len(continuation)
    return end
