"""Web captures written as WARC archives and assembled again from their records."""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.hot_keys import join_facts
from trailmark.llm.text import text_of, written

EOL = "\r\n"
RECORD_END = EOL * 2
VERSION = "WARC/1.1" + EOL
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("concurrent_to", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)
RECORD_DDL = (
    "record_id string, record_type string, concurrent_to string, headers map<string, string>, "
    "payload_bytes long, payload_digest string, payload binary"
)


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32, the form of WARC digests."""
    digits = F.sha1(data.cast("binary"))
    letters = []
    for at in range(1, 41, 5):  # five hex digits are four letters
        bits = F.conv(F.substring(digits, at, 5), 16, 10).cast("int")
        letters += [F.substr(F.lit(BASE32), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def _record(kind: Column, headers: dict[str, Column], content_type: str, block: Column) -> Column:
    """A WARC record without its final line ends; headers whose value is null are left out."""
    fields = {"WARC-Type": kind, **headers, "Content-Type": F.lit(content_type)}
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(EOL)) for name, value in fields.items()]
    size = F.octet_length(block).cast("string")
    return F.concat_ws("", F.lit(VERSION), *lines, F.lit("Content-Length: "), size, F.lit(RECORD_END), block)


def write_archive(spark: SparkSession, pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Write a request, a response and a metadata record for each page (page_id, url, html) to `path`.

    Of pages with equal payloads of at least `least_revisit_bytes`, the one with
    the largest page_id is written as a response and the others as revisits
    that refer to it, without the payload. Record ids are made from page and
    payload, so a repeated write gives the same records. A missing html is an
    empty payload; a page without a page_id is always a response; rows repeated
    with one id and payload are one capture.

    The archive is a folder of gzip files, each a plain sequence of records.
    """
    keys = written(
        spark,
        pages.select("page_id", sha1_base32(text_of("html")).alias("digest"), F.octet_length(text_of("html")).alias("size")),
        "page-digests",
    ).where("page_id IS NOT NULL")
    facts = keys.groupBy("digest").agg(F.max("page_id").alias("kept_id"), F.count("*").alias("copies"))
    alike = keys.where(F.col("size") >= least_revisit_bytes)
    revisits = (
        join_facts(alike, facts, "digest", "copies")
        .where("page_id < kept_id")
        .select(F.col("page_id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "kept_id")
        .distinct()
    )
    body = text_of("html")
    page = pages.select("page_id", "url", body.alias("html"), sha1_base32(body).alias("digest"))
    same = (F.col("page_id") == F.col("revisit_id")) & (F.col("digest") == F.col("revisit_digest"))
    page = page.join(revisits, same, "left")

    def record_id(key: Column, part: str) -> Column:
        return F.concat(F.lit("<tag:trailmark,2024:"), key, F.lit("."), F.col("digest"), F.lit(f"/{part}>"))

    key = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    again = F.col("kept_id").isNotNull()
    common = {
        "WARC-Target-URI": F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\r\n]+", "%0A"),
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
    }
    linked = {"WARC-Concurrent-To": record_id(key, "response"), **common}
    request = _record(
        F.lit("request"),
        {"WARC-Record-ID": record_id(key, "request"), **linked},
        "application/http;msgtype=request",
        F.lit("GET / HTTP/1.1" + EOL * 2),
    )
    response = _record(
        F.when(again, "revisit").otherwise("response"),
        {
            "WARC-Record-ID": record_id(key, "response"),
            **common,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(again, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(again, record_id(F.col("kept_id").cast("string"), "response")),
        },
        "application/http;msgtype=response",
        F.concat(F.lit("HTTP/1.1 200 OK" + EOL + "Content-Type: text/html; charset=utf-8" + EOL * 2), F.when(again, "").otherwise(F.col("html"))),
    )
    notes = {"page-id": F.col("page_id"), "payload-length": F.octet_length("html"), "refers-to-page": F.col("kept_id")}
    metadata = _record(
        F.lit("metadata"),
        {"WARC-Record-ID": record_id(key, "metadata"), **linked},
        "application/warc-fields",
        F.concat_ws("", *(F.concat(F.lit(f"{k}: "), v.cast("string"), F.lit(EOL)) for k, v in notes.items())),
    )
    records = page.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.split(b"\r\n") if b":" in line)
    return {name.decode("latin-1").strip().lower(): value.decode("utf-8", "replace").strip() for name, _, value in lines}


def _parse(headers: dict[str, str], block: bytes) -> tuple:
    """A record's row: of HTTP messages the payload is what follows their headers."""
    kind = headers.get("warc-type")
    payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
    if kind == "metadata":
        headers |= _fields(block)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if kind == "revisit":
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    return (
        headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"), list(headers.items()), len(payload), digest, payload,
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per WARC record of gzip-compressed archives, read as streams.

    Files are cut where a record may begin. Where a payload itself holds such a
    place, Content-Length says that the record goes on, and the pieces are put
    together again. So memory holds one record at a time, not an archive.
    Records of all versions of the format are read, also side by side in one file.
    """
    cut = RECORD_END + "WARC/"
    pieces = spark.read.option("lineSep", cut).text(path).select(F.col("value").cast("binary"), F.input_file_name().alias("file"))

    def records(batches):
        file, headers, block, size = None, {}, b"", 0
        for batch in batches:
            rows = []
            for piece, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if source == file and len(block) < size:
                    block += cut.encode() + piece
                else:
                    head, _, block = piece.partition(RECORD_END.encode())
                    # The first line is the version.
                    headers, file = _fields(head.partition(EOL.encode())[2]), source
                    size = int(headers.get("content-length", 0))
                if len(block) >= size:
                    rows.append(_parse(headers, block[:size]))
            columns = zip(*rows) if rows else [()] * len(RECORD)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RECORD)], schema=RECORD)

    return pieces.mapInArrow(records, RECORD_DDL)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id and the nested request, response and metadata records.

    Requests and metadata name their response in WARC-Concurrent-To. All
    records are matched in one pass by that identifier, of which a capture has
    one of each kind; a record that is repeated counts once. What an archive
    lacks is null. Drop columns that are not needed, above all the payload,
    before calling this, as records are shuffled whole.
    """
    row = F.struct(*records.columns)
    kinds = {"request": ["request"], "response": ["response", "revisit"], "metadata": ["metadata"]}
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        *(F.first(F.when(F.col("record_type").isin(types), row), ignorenulls=True).alias(k) for k, types in kinds.items())
    )
