"""Read gzip members of any size in bounded memory. Corrupt members are read until decompression fails."""

import zlib
from collections.abc import Iterator

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"

# Maximum decompressed bytes buffered at a time, unless a single read requests more.
WINDOW_BYTES = 64 * 2**20

_READ_BYTES = 2**12


class GzipMember:
    """A file-like view of the decompressed content of the gzip member at `start`.

    The member is decompressed once to determine its `end` or, on failure, its `problem`. A member larger than
    the window is decompressed again on demand, so sequential reads are fastest.
    """

    def __init__(self, source: pa.NativeFile, start: int):
        self.end = start
        self.problem: str | None = None
        self._source = source
        self._start = start
        self._size = 0
        self._rewind()
        for chunk in self._rest:
            self._size += len(chunk)
            self._hold(chunk, needed_from=self._size)

    def size(self) -> int:
        """Return the number of bytes that were successfully decompressed."""
        return self._size

    def read_at(self, count: int, position: int) -> bytes:
        """Return up to `count` decompressed bytes starting at `position`."""
        if position < self._held_from:
            self._rewind()
        end = min(position + count, self._size)
        while self._held_from + len(self._held) < end:
            self._hold(next(self._rest), needed_from=position)
        return bytes(
            memoryview(self._held)[position - self._held_from : end - self._held_from]
        )

    def _rewind(self) -> None:
        self._held, self._held_from, self._rest = bytearray(), 0, self._chunks()

    def _hold(self, chunk: bytes, needed_from: int) -> None:
        self._held += chunk
        if (
            bytes_to_evict := min(
                len(self._held) - WINDOW_BYTES, needed_from - self._held_from
            )
        ) > 0:
            del self._held[:bytes_to_evict]
            self._held_from += bytes_to_evict

    def _chunks(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(wbits=31)
        position = self._start
        while not decompressor.eof:
            if position == self._source.size():
                self.problem = "truncated gzip member"
                return
            compressed = self._source.read_at(_READ_BYTES, position)
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error:
                self.problem = "corrupt gzip member"
                return
            position += len(compressed) - len(decompressor.unused_data)
            self.end = max(self.end, position)
            yield chunk
