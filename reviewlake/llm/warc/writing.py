"""Write web pages to WARC archives, with one gzip member per record and deduplicated payloads."""

import hashlib
import uuid
import zlib
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    length,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)

from reviewlake.llm.frames import column, text_or_empty
from reviewlake.llm.warc.records import format_sha1_digest, serialise_record
from reviewlake.operators.skew import skew_join
from reviewlake.session import materialize

# WARC header field that stores the source page ID.
PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_COMPRESSION_LEVEL = 4
_MEMBER_END = b"\0"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    *,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 5000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row to a new `output_dir`, with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID gets a
    response record, and the others get revisit records that refer to it. Null HTML becomes an empty payload,
    a null URL becomes `about:blank`, and a null ID sorts lowest. Duplicate rows produce duplicate records.

    Files are committed by Spark's writer, so task retries do not duplicate output. Spark names them
    `part-*.txt`, but each is a standard `.warc.gz`.
    """
    payload = text_or_empty(html_col).cast("binary")
    # WARC records carry a SHA-1 digest, but SHA-1 is not collision-resistant enough for deduplication.
    content_hash = unhex(sha2(payload, 256))
    page = struct(
        column(id_col).alias("id"),
        make_valid_utf8(column(url_col).cast("string")).alias("url"),
    )
    hashed_df = pages.select(
        page.alias("page"), payload.alias("payload"), content_hash.alias("content")
    )

    large_pages = hashed_df.filter(length("payload") >= min_revisit_bytes)
    originals = large_pages.groupBy("content").agg(
        F.max("page").alias("original"), count("*").alias("pages")
    )
    originals = materialize(originals.filter("pages > 1").drop("pages"))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    @arrow_udf("binary")
    def build_gzip_members(captures: pa.Array) -> pa.Array:
        return pa.array(
            (
                _compress_unterminated_member(_build_record(date, **capture.as_py()))
                for capture in captures
            ),
            pa.binary(),
        )

    captures = skew_join(hashed_df, originals, "content", "left")
    lines = captures.select(
        build_gzip_members(struct("page", "payload", "content", "original")).cast(
            "string"
        )
    )
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep=_MEMBER_END.decode()
    )


def _build_record(
    date: str, page: dict, payload: bytes, content: bytes, original: dict | None
) -> bytes:
    is_revisit = original not in (None, page)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page, content, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": format_sha1_digest(hashlib.sha1(payload).digest()),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        fields[PAGE_ID_FIELD] = quote(str(page["id"]))
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, content, date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return serialise_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _make_record_id(page: dict, content: bytes, date: str) -> str:
    name = f"{page['id']} {_encode_target_uri(page)} {content.hex()} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", _URI_PUNCTUATION)


def _compress_unterminated_member(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which Spark's text writer restores as the line separator.

    A gzip member ends with the high byte of its uncompressed size. If that is non-zero, an empty member is appended.
    """
    member = zlib.compress(record, _COMPRESSION_LEVEL, wbits=31)
    if not member.endswith(_MEMBER_END):
        member += zlib.compress(b"", wbits=31)
    return member.removesuffix(_MEMBER_END)
