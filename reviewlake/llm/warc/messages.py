"""Extract the body of an archived HTTP message, which crawlers store in raw wire format."""

import re

# Some servers end their lines with a bare line feed.
_HEADER_END = re.compile(rb"\n\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[ \t]*chunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")


def extract_http_body(message: bytes) -> bytes:
    """Return the message body, decoding chunked transfer encoding but not any content encoding.

    A body whose framing does not match its header is returned unchanged, since some crawlers store it already dechunked.
    """
    header_end = _HEADER_END.search(message)
    if not header_end:
        return b""
    body = message[header_end.end() :]
    return (
        _decode_chunked(body)
        if _CHUNKED.search(message, 0, header_end.start())
        else body
    )


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while chunk_header := _CHUNK_SIZE.match(body, position):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        terminator = _LINE_END.match(body, chunk_header.end() + size)
        if not terminator:
            break
        chunks.append(body[chunk_header.end() : terminator.start()])
        position = terminator.end()
    return body
