"""Web archives: a writer for pages and a reader that salvages damaged files.

The writer makes WARC 1.1 files with one record a page.  A payload that a
later page repeats is stored once: the page with the largest id keeps it, the
others point there.

The reader checks every record (header, length, end mark, payload digest).
After a failed check it searches for the next gzip member or version line that
holds a valid record, goes on from there and logs the bytes passed over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm.stored import stored

#: Compressed bytes unpacked at a time.
PIECE = 1 << 16
CUT_OFF = "member without end"
#: Shorter payloads are stored again instead of referred to.
SHARED_BYTES = 1000
#: Files hold so many pages of up to ``LARGE`` bytes, so a gigabyte at most, or one larger page.
RECORDS_PER_FILE, LARGE = 2000, 500_000
PAGE_URN = "urn:x-page:"

_MARK = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")


def shared_payloads(pages: DataFrame) -> DataFrame:
    """(page_id, refers_to) of the pages whose payload a later page has too."""
    payload = F.coalesce("html", F.lit(""))
    slim = pages.where(F.octet_length(payload) >= SHARED_BYTES) \
        .select("page_id", F.sha1(payload.cast("binary")).alias("digest"))
    keeper = slim.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")) \
        .where("least < refers_to").drop("least")
    return slim.join(keeper, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write page_id, url and html of every page as WARC files in a new folder.

    A null html counts as empty, a null url is left out, line breaks in a url
    become spaces, and repeated rows are written repeatedly.
    """
    refers = stored(shared_payloads(pages), "shared-payloads").withColumnRenamed("page_id", "_page")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")) \
        .join(refers, F.col("page_id") == F.col("_page"), "left")
    again = F.col("refers_to").isNotNull()
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.octet_length("html")), F.lit("\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    urn = lambda page: F.concat(F.lit(f"<{PAGE_URN}"), page, F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        line("WARC-Target-URI", F.translate("url", "\r\n", "  ")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(F.col("html").cast("binary")))),
        line("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Refers-To", urn(F.col("refers_to"))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)
    # Two line breaks end a record, so Spark's text writer can write the files.
    large = F.octet_length("html") > LARGE
    for part, most, mode in ((rows.where(~large), RECORDS_PER_FILE, "errorifexists"), (rows.where(large), 1, "append")):
        (part.select(record.alias("value")).write.mode(mode).option("lineSep", "\r\n\r\n")
         .option("maxRecordsPerFile", most).text(folder))


def _digest_fits(stated: str, payload: bytes) -> bool:
    """Whether a payload has the SHA-1 stated in hex or base 32; digests of
    another kind are not checked."""
    kind, _, value = stated.partition(":")
    digest = hashlib.sha1(payload)
    return kind.lower() != "sha1" or value.lower() == digest.hexdigest() \
        or value.upper() == base64.b32encode(digest.digest()).decode()


def parse_record(data: bytes, at: int, proven: bool = False) -> tuple[dict[str, str], bytes, int]:
    """Headers (lower-case names), payload and end of the record at ``at``.

    Raises ValueError if any check fails, with ``proven`` also if the record
    states no digest that its payload can be checked by.  The payload is what follows the
    HTTP header, or the whole block if there is none.
    """
    if not _VERSION.match(data, at):
        raise ValueError("no version line")
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        raise ValueError("header without end")
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no length")
    start, stop = end + 4, end + 4 + int(headers["content-length"])
    if data[stop:stop + 4] != b"\r\n\r\n":
        raise ValueError("record of another length")
    block = data[start:stop]
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        headers["http-content-length"] = length[1].decode() if length else str(len(payload))
    else:
        payload = block
    revisit = headers.get("warc-type") == "revisit"
    if proven and (revisit or not headers.get("warc-payload-digest", "").lower().startswith("sha1:")):
        raise ValueError("record without a digest in a damaged member")
    if not revisit and not _digest_fits(headers.get("warc-payload-digest", ""), payload):
        raise ValueError("payload of another digest")
    return headers, payload, stop + 4


def _inflate(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """What the gzip member at ``at`` unpacks to, where it ends, and the reason
    if it is damaged; then all that precedes the damage is unpacked."""
    unpack, plain, fed = zlib.decompressobj(31), [], at
    while fed < len(data) and not unpack.eof:
        before, piece = unpack.copy(), data[fed:fed + PIECE]
        try:
            plain.append(unpack.decompress(piece))
        except zlib.error as e:
            try:
                for k in range(len(piece)):
                    plain.append(before.decompress(piece[k:k + 1]))
            except zlib.error:
                pass
            return b"".join(plain), fed, str(e)
        fed += len(piece)
    return b"".join(plain), fed - len(unpack.unused_data), None if unpack.eof else CUT_OFF


def _next_mark(data: bytes, at: int) -> int:
    mark = _MARK.search(data, at + 1)
    return mark.start() if mark else len(data)


def _member(data: bytes, at: int) -> tuple[list[tuple[dict, bytes]], int, str | None]:
    """The valid records of the gzip member, or the one plain record, at ``at``,
    where to go on, and the first reason if anything was lost.

    What a damaged member unpacks to may be wrong, so there a record counts
    only if its digest proves it.  A member that was cut off is right so far.
    """
    if data[at:at + 2] != b"\x1f\x8b":
        headers, payload, end = parse_record(data, at)
        return [(headers, payload)], end, None
    plain, end, reason = _inflate(data, at)
    damaged = reason not in (None, CUT_OFF)
    if reason:
        end = _next_mark(data, at)
    records, inner = [], 0
    while inner < len(plain):
        try:
            headers, payload, inner = parse_record(plain, inner, proven=damaged)
            records.append((headers, payload))
        except ValueError as e:
            reason = reason or str(e)
            mark = _VERSION.search(plain, inner + 1)
            inner = mark.start() if mark else len(plain)
    if reason and not records:
        raise ValueError(reason)
    return records, end, reason


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | None, bytes | str]]:
    """(offset, length, headers, payload) of every valid record in order, and
    (offset, length, None, reason) of every gap between them.

    Records of one gzip member share its offset and length.  If only some of
    them are valid, the member follows them as a gap too.
    """
    at, gap, reason = 0, None, ""
    while at < len(data):
        try:
            records, end, lost = _member(data, at)
        except ValueError as e:
            if gap is None:
                gap, reason = at, str(e)
            at = _next_mark(data, at)
            continue
        if gap is not None:
            yield gap, at - gap, None, reason
        for headers, payload in records:
            yield at, end - at, headers, payload
        gap, reason = (at, lost) if lost else (None, "")
        at = end
    if gap is not None:
        yield gap, len(data) - gap, None, reason


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all WARC files in a folder, plain or gzip.

    file, offset, length (in the file), headers (null for a gap), payload
    (null for a gap or without ``payloads``), payload_bytes, payload_digest
    (SHA-1 in hex; both of the full payload, for a revisit too) and reason
    (null for a record).  An empty file gives no rows.  A file is read by one
    task and held there whole, so archives should be split at about a gigabyte,
    as is usual.
    """
    def parse(frames):
        for frame in frames:
            for path, content in zip(frame["path"], frame["content"]):
                rows, size = [], 0
                for offset, length, headers, found in salvage(content):
                    if headers is None:
                        rows.append((path, offset, length, None, None, None, None, found))
                    else:
                        own = headers.get("warc-type") != "revisit"
                        stated = headers.get("warc-payload-digest", "").rpartition(":")[2].lower()
                        rows.append((path, offset, length, headers, found if payloads else None,
                                     len(found) if own else int(headers.get("http-content-length", 0)),
                                     hashlib.sha1(found).hexdigest() if own else stated, None))
                        size += len(found) if payloads else 0
                    if size > 16 << 20:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    schema = ("file string, offset long, length long, headers map<string,string>, payload binary, "
              "payload_bytes long, payload_digest string, reason string")
    columns = [c.split()[0] for c in schema.split(", ")]
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInPandas(parse, schema)


def page_records(archive: DataFrame) -> DataFrame:
    """The pages of archives that ``write_archives`` made."""
    page = lambda name: F.regexp_extract(F.col("headers")[name], f"^<{PAGE_URN}(-?[0-9]+)>$", 1).try_cast("long")
    return archive.where("headers IS NOT NULL").select(
        page("warc-record-id").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("headers")["warc-type"].alias("record_type"), page("warc-refers-to").alias("refers_to"))
