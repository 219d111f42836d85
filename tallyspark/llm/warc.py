"""WARC archives: a writer that stores equal payloads once, and a salvage reader.

Every record is a gzip member of its own, so damage to one leaves the others
readable.  The reader checks each record; where a check fails it looks for the
next place at which a valid record starts, goes on from there, and reports
the bytes it had to leave out.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspark.llm.common import table
from tallyspark.session import new_work_dir, ship_package

MEMBER_START = b"\x1f\x8b\x08"
record_start = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
blank_line = re.compile(rb"\r\n\r\n")

#: Responses shorter than this are stored whole each time; a reference would save nothing.
LEAST_SHARED_BYTES = 100

RECORDS_PER_FILE = 5_000


class Damaged(ValueError):
    """What stands at this place is not a whole, valid record."""


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte.

    That byte is zero and comes from the line separator.  It is the highest
    byte of the member's length; a record of 16 MB or more, where it is not
    zero, is followed by an empty member.
    """
    for batch in batches:
        members = []
        for record in batch.column(0).to_pylist():
            gz = zlib.compressobj(5, zlib.DEFLATED, 31)
            member = gz.compress(record) + gz.flush()
            if member[-1]:
                empty = zlib.compressobj(5, zlib.DEFLATED, 31)
                member += empty.flush()
            members.append(member[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])


def _header(name: str, value: Column) -> Column:
    """One header line; nothing for a null value.  Control characters and spaces are escaped."""
    clean = F.regexp_replace(value, r"[\x00-\x20\x7F]", "%20")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def with_references(pages: DataFrame, page_id: str, payload: str) -> DataFrame:
    """``pages`` as id, url and content, with digest, and in ``refers_to`` the smallest id with an equal payload.

    ``refers_to`` is null for that page itself and for short payloads.
    """
    digest = F.sha2(F.col("content").cast("binary"), 256)
    rows = pages.withColumn("content", F.coalesce(F.col(payload), F.lit(""))).withColumn("digest", digest)
    shared = rows.where(F.octet_length("content") >= LEAST_SHARED_BYTES).groupBy(F.col("digest").alias("of")).agg(
        F.min(page_id).alias("first"), F.count("*").alias("n")).where("n > 1")
    return (rows.join(shared, F.col("digest") == F.col("of"), "left")
            .withColumn("refers_to", F.when(F.col("first") < F.col(page_id), F.col("first"))))


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` to compressed WARC files in the new folder ``path``.

    The row with the smallest id among equal payloads is a response, the others
    revisit it.  Null payloads are empty.  A null url leaves out its header.
    """
    ship_package(pages.sparkSession)
    rows = with_references(pages.select(F.col(page_id).alias("id"), F.col(url).cast("string").alias("url"),
                                        F.col(html).cast("string").alias("html")), "id", "html")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("content").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("content")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")), F.lit("\r\n"),
        _header("WARC-Record-ID", _urn(F.col("id"))), _header("WARC-Date", F.lit(captured_at)),
        _header("WARC-Target-URI", F.col("url")), _header("WARC-Refers-To", _urn(F.col("refers_to"))),
        _header("WARC-Profile", F.when(revisit, F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(F.col("block").cast("binary"), 256))),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit("\r\n\r\n"))
    records = rows.withColumn("block", block).select(
        F.concat(head, F.col("block"), F.lit("\r\n\r\n")).cast("binary").alias("record"))
    members = records.mapInArrow(_compressed, "member binary").select(F.col("member").cast("string"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _digest_holds(stated: str, block: bytes) -> bool:
    """Whether ``block`` has the ``stated`` digest; unknown algorithms are not judged."""
    kind, _, value = stated.partition(":")
    if kind.lower() not in ("sha1", "sha256", "md5"):
        return True
    found = hashlib.new(kind.lower(), block)
    return value.lower() in (found.hexdigest(), base64.b32encode(found.digest()).decode().lower())


def read_record(data: memoryview, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers (names in lower case), block and end of the plain record at ``at``; raises Damaged."""
    blank = blank_line.search(data, at) if bytes(data[at:at + 7]) == b"WARC/1." else None
    if not blank:
        raise Damaged("no version line or no end of headers")
    lines = bytes(data[at:blank.start()]).decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        raise Damaged("no content length")
    start, stop = blank.end(), blank.end() + int(length)
    if bytes(data[stop:stop + 4]) != b"\r\n\r\n":
        raise Damaged("the block does not end where its length says")
    block = bytes(data[start:stop])
    if not _digest_holds(headers.get("warc-block-digest", ""), block):
        raise Damaged("the block differs from its digest")
    return headers, block, stop + 4


def read_member(data: memoryview, at: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``at``; raises Damaged."""
    unzip, parts, fed = zlib.decompressobj(31), [], at
    try:
        while not unzip.eof:
            piece = data[fed:fed + 65536]
            if not len(piece):
                raise Damaged("the member is cut short")
            parts.append(unzip.decompress(piece))
            fed += len(piece)
    except zlib.error as e:
        raise Damaged(str(e)) from e
    return b"".join(parts), fed - len(unzip.unused_data)


def salvage(data: bytes | memoryview) -> Iterator[tuple[int, int, dict[str, str] | None, bytes, str]]:
    """Records and gaps of an archive: offset, length, headers (None for a gap), block, and a gap's reason.

    Offsets in a compressed archive are those of the members.  Every byte of the
    archive belongs to one record or one gap.
    """
    data = memoryview(data)
    at = gap = 0
    reason = ""
    while at < len(data):
        try:
            if bytes(data[at:at + 3]) == MEMBER_START:
                content, end = read_member(data, at)
                found = [(at, end - at, *rest) for _, _, *rest in salvage(content)]
            else:
                headers, block, end = read_record(data, at)
                found = [(at, end - at, headers, block, "")]
        except Damaged as e:
            reason = reason or str(e)
            following = record_start.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap < at:
            yield gap, at - gap, None, b"", reason
        yield from found
        at = gap = end
        reason = ""
    if gap < at:
        yield gap, at - gap, None, b"", reason


RECORD = ("file string, offset long, length long, record_type string, record_id string, target_uri string, "
          "refers_to string, payload_digest string, http_length long, payload binary, gap_reason string")

http_length = re.compile(rb"(?i)\r\ncontent-length: *(\d+)").search


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, and every gap that had to be left out.

    A gap has a null ``record_type`` and says why in ``gap_reason``.
    ``http_length`` is the length that the stored HTTP header gives, which a
    revisit has without the payload itself.
    """
    ship_package(spark)
    schema = to_arrow_schema(T._parse_datatype_string(RECORD))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for offset, length, headers, block, reason in salvage(memoryview(content.as_buffer())):
                    h = headers or {}
                    http, _, payload = block.partition(b"\r\n\r\n") if "http" in h.get("content-type", "") else (b"", b"", block)
                    stated = http_length(http)
                    rows.append((file, offset, length, h.get("warc-type"), h.get("warc-record-id"),
                                 h.get("warc-target-uri"), h.get("warc-refers-to"), h.get("warc-payload-digest"),
                                 int(stated[1]) if stated else None, payload if headers else None, reason or None))
                    size += len(payload)
                    if size > 8_000_000:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, RECORD)


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and describe each page's record."""
    path = new_work_dir(spark, "warc")
    write_archives(table(spark, root, "pages"), path)
    response = F.col("record_type") == "response"
    page = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, path).where("record_type is not null").select(
        page("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("http_length")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(
            F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
