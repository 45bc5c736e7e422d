"""Serialisation, parsing and validation of WARC records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa

from reviewlake.llm.warc.members import GzipMember
from reviewlake.llm.warc.messages import extract_http_body

Source = pa.NativeFile | GzipMember

VERSION_LINE = rb"WARC/1\.[01]\r\n"

_BLANK_LINE = b"\r\n\r\n"
# Header read sizes, tried in order. A header that does not end within the larger read is treated as corrupt.
_HEADER_BYTES = (2**11, 2**20)
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):[ \t]*(.*)", re.DOTALL)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptDataError(Exception):
    """Raised when data fails validation. The message identifies the failed check."""


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def id(self) -> str:
        """The value of the WARC-Record-ID header."""
        return self.fields["warc-record-id"]

    @property
    def is_verified(self) -> bool:
        """Whether the block was verified against a digest during parsing."""
        return (
            self.fields.get("warc-block-digest", "").lower().partition(":")[0]
            in _DIGEST_ALGORITHMS
        )

    @property
    def payload(self) -> bytes:
        """The HTTP body if the block is an HTTP message, otherwise the whole block."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return extract_http_body(self.block) if is_http else self.block


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as `sha1:<base32>`, the usual form in WARC headers."""
    return "sha1:" + base64.b32encode(digest).decode()


def serialise_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a record, adding the content length and block digest headers."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse(source: Source, start: int, max_bytes: int) -> tuple[Record, int]:
    """Return the uncompressed record at `start` and its end offset, or raise `CorruptDataError`."""
    header = _read_header(source, start)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    matches = [_FIELD_PATTERN.fullmatch(line) for line in unfolded.split("\r\n")[1:]]
    if not all(matches):
        raise CorruptDataError("malformed header")
    names = [match[1].lower() for match in matches]
    if any(
        names.count(name) != 1
        for name in ("warc-type", "warc-record-id", "warc-date", "content-length")
    ):
        raise CorruptDataError("missing or repeated header field")
    fields = {
        name: match[2].rstrip() for name, match in zip(names, matches, strict=True)
    }
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptDataError("malformed length")

    block_start = start + len(header) + len(_BLANK_LINE)
    length = int(fields["content-length"])
    end = block_start + length + len(_BLANK_LINE)
    if end > source.size():
        raise CorruptDataError("truncated record")
    if end - start > max_bytes:
        raise CorruptDataError("oversized record")
    if source.read_at(len(_BLANK_LINE), block_start + length) != _BLANK_LINE:
        raise CorruptDataError("wrong length")
    block = source.read_at(length, block_start)
    if not _verify_digest(block, fields.get("warc-block-digest", "")):
        raise CorruptDataError("wrong block digest")
    return Record(fields, block), end


def _read_header(source: Source, start: int) -> bytes:
    for size in _HEADER_BYTES:
        prefix = source.read_at(size, start)
        if not re.match(VERSION_LINE, prefix):
            raise CorruptDataError("no version line")
        if (end := prefix.find(_BLANK_LINE)) >= 0:
            return prefix[:end]
    raise CorruptDataError("unterminated header")


def _verify_digest(content: bytes, labelled_digest: str) -> bool:
    """Verify a base32 or hex digest. Return True if the digest is missing or its algorithm is unknown."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
