"""Buffered reading and searching of byte sources that do not fit in memory."""

import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

CHUNK_BYTES = 8 << 20


class ByteWindow:
    """A sliding window over ``size`` bytes that buffers about ``buffer_size`` of them, or more for a larger read.

    ``chunks_from`` streams the source from a given offset. It is only called again to seek outside
    the buffer, so sequential reads scan the source once.
    """

    def __init__(
        self,
        size: int,
        chunks_from: Callable[[int], Iterator[bytes]],
        buffer_size: int = CHUNK_BYTES,
    ):
        self.size = size
        self.stretch = buffer_size
        self._chunks_from = chunks_from
        self._start = 0
        self._held = b""
        self._chunks = chunks_from(0)

    @classmethod
    def of(
        cls, source: bytes | BinaryIO, buffer_size: int = CHUNK_BYTES
    ) -> "ByteWindow":
        """Create a window over in-memory bytes or a seekable file."""
        if isinstance(source, bytes):
            return cls(len(source), lambda start: iter([source[start:]]), buffer_size)

        def read_chunks(start: int) -> Iterator[bytes]:
            source.seek(start)
            return iter(partial(source.read, buffer_size), b"")

        return cls(source.seek(0, os.SEEK_END), read_chunks, buffer_size)

    def read(self, start: int, length: int) -> bytes:
        """Read up to ``length`` bytes from offset ``start``."""
        end = min(start + length, self.size)
        if start >= end:
            return b""
        self._hold(start, end)
        return self._held[start - self._start : end - self._start]

    def find(self, pattern: re.Pattern, start: int, max_match_bytes: int) -> int:
        """Return the offset of the first match at or after ``start``, or ``size`` if there is none.

        Assumes that no match is longer than ``max_match_bytes``.
        """
        scan_end = start
        while scan_end < self.size:
            self._hold(start, min(start + max_match_bytes, self.size))
            if match := pattern.search(self._held, start - self._start):
                return self._start + match.start()
            scan_end = self._start + len(self._held)
            start = scan_end - max_match_bytes + 1
        return self.size

    def _hold(self, start: int, end: int) -> None:
        chunks = []
        buffer_end = self._start + len(self._held)
        if not self._start <= start <= buffer_end:
            buffer_end, self._chunks = start, self._chunks_from(start)
        elif end <= buffer_end:
            return
        elif start < buffer_end:
            chunks.append(self._held[start - self._start :])
        while buffer_end < min(max(end, start + self.stretch), self.size):
            chunks.append(next(self._chunks))
            buffer_end += len(chunks[-1])
        self._start, self._held = start, b"".join(chunks)
