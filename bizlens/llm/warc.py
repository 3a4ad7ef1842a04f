"""Web archives: WARC files written from page tables and read back as tables.

Large responses are split into segments: a first record and continuation
records that name it. Reading groups segments by that record, orders them by
number, verifies their total length, and removes the chunked transfer framing
of the HTTP body. Archives are gzip files, which Spark reads whole and in
order, one task each; the size of a file is set by the number of its records.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ends a block of headers, and every record.
BLANK = "\r\n\r\n"
RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, stated_digest string, "
    "segment int, origin_id string, total_length bigint, block binary"
)
PAYLOAD = "payload_bytes bigint, payload_digest string, payload binary"


def _record_id(key: Column, digest: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(":"), digest, F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing if its value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _pieces(data: Column, size: int, make) -> Column:
    """``make(number, piece)`` for each ``size``-byte piece of binary ``data``, from 0."""
    last = F.greatest(F.lit(0), F.ceil(F.octet_length(data) / size).cast("int") - 1)
    return F.transform(F.sequence(F.lit(0), last), lambda n: make(n, F.substring(data, n * size + 1, F.lit(size))))


def write_archives(
    pages: DataFrame,
    folder: str,
    least_revisit: int = 1000,
    chunk_bytes: int = 8 << 10,
    segment_bytes: int = 32 << 10,
    records_per_file: int = 50_000,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` into a new ``folder``.

    Of equal payloads with at least ``least_revisit`` bytes, the one with the
    largest ``page_id`` is written as response; the others are revisits that
    refer to it. NULL html is an empty payload, a NULL url leaves out its header.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    long = hashed.where(F.octet_length("payload") >= least_revisit).select("page_id", "digest")
    responses = long.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("copies")).where("copies > 1")
    revisits = long.join(responses, "digest").where("page_id < response").select("page_id", "digest", "response").distinct()
    joined = hashed.join(revisits, ["page_id", "digest"], "left")

    framed = F.array_join(
        _pieces(F.col("payload"), chunk_bytes, lambda n, piece: F.when(
            F.octet_length(piece) > 0,
            F.concat(F.lower(F.hex(F.octet_length(piece))), F.lit("\r\n"), piece.cast("string"), F.lit("\r\n")),
        ).otherwise("")),
        "",
    )
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    whole = F.concat(F.lit(http + "Transfer-Encoding: chunked" + BLANK), framed, F.lit("0" + BLANK))
    seen = F.concat(F.lit(http + "Content-Length: "), F.octet_length("payload").cast("string"), F.lit(BLANK))
    block = F.when(F.col("response").isNull(), whole).otherwise(seen).cast("binary")

    segments = joined.select("page_id", "url", "digest", "response", block.alias("block")).select(
        "page_id", "url", "digest", "response", F.octet_length("block").alias("total"),
        F.explode(_pieces(F.col("block"), segment_bytes, lambda n, piece: F.struct((n + 1).alias("number"), piece.alias("data")))).alias("s"),
    )
    first, split = F.col("s.number") == 1, F.col("total") > segment_bytes
    own = _record_id(F.col("page_id"), F.col("digest"))
    kind = F.when(~first, "continuation").when(F.col("response").isNull(), "response").otherwise("revisit")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", F.when(first, own).otherwise(F.concat(F.rtrim(own, F.lit(">")), F.lit(":"), F.col("s.number"), F.lit(">")))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.translate("url", "\r\n", "")),
        _header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "digest"))),
        _header("WARC-Refers-To", F.when(F.col("response").isNotNull(), _record_id(F.col("response"), F.col("digest")))),
        _header("WARC-Segment-Number", F.when(split, F.col("s.number"))),
        _header("WARC-Segment-Origin-ID", F.when(~first, own)),
        _header("WARC-Segment-Total-Length", F.when(split & (F.col("s.number") * segment_bytes >= F.col("total")), F.col("total"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        F.lit("Content-Length: "), F.octet_length("s.data").cast("string"), F.lit(BLANK),
        F.col("s.data").cast("string"),
    )
    writer = segments.select(record.alias("value")).write.option("lineSep", BLANK).option("compression", "gzip")
    writer.option("maxRecordsPerFile", records_per_file).text(folder)


def _headers(block: bytes) -> dict[str, str]:
    """Header names (lower case) and values; the first line has no name."""
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _records(parts):
    """Cut a stream of (file, bytes between blank lines) into records.

    A payload may hold blank lines itself, or end in half of one, so records are
    cut by their stated length and the rest starts the next one.
    """
    blank, file, held, size, head, need = BLANK.encode(), None, [], 0, None, 0
    for path, part in parts:
        if path != file:
            file, held, size, head = path, [], 0, None
        held += [part, blank]
        size += len(part) + len(blank)
        while size:
            if head is None:
                lines, found, rest = b"".join(held).lstrip(b"\r\n").partition(blank)
                if not found:
                    held, size = [lines], len(lines)
                    break
                head, held, size = _headers(lines), [rest], len(rest)
                need = int(head.get("content-length", 0)) + len(blank)
            if size < need:
                break
            data = b"".join(held)
            yield head, data[: need - len(blank)]
            head, held, size = None, [data[need:]], len(data) - need


def dechunk(body: bytes) -> bytes:
    """The content of a body in chunked transfer framing."""
    pieces, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(pieces)
        pieces.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the ``.gz`` archives in ``folder``, segments still apart."""
    parts = spark.read.option("lineSep", BLANK).option("pathGlobFilter", "*.gz").text(folder)
    parts = parts.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    names = [field.split()[0] for field in RECORD.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int32(), pa.string(), pa.int64(), pa.binary()]

    def parse(batches):
        pieces = (pair for batch in batches for pair in zip(*(batch.column(c).to_pylist() for c in ("file", "value"))))
        rows, size = [], 0

        def packed():
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names=names)

        for head, block in _records(pieces):
            number, total = head.get("warc-segment-number"), head.get("warc-segment-total-length")
            rows.append((
                head.get("warc-record-id"), head.get("warc-type"), head.get("warc-target-uri"), head.get("warc-refers-to"),
                head.get("warc-payload-digest"), number and int(number), head.get("warc-segment-origin-id"), total and int(total), block,
            ))
            size += len(block)
            if size > 8 << 20:
                yield packed()
                rows, size = [], 0
        if rows:
            yield packed()

    return parts.mapInArrow(parse, RECORD)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived response or revisit, with its decoded payload.

    Segments are put together by origin and number; if their lengths don't add
    up to the stated total, the read fails. A revisit has no payload of its own:
    its size and digest are the stated ones. A record archived several times is
    returned as often.
    """
    records = read_records(spark, folder)
    shown = ["record_id", "record_type", "target_uri", "refers_to", "stated_digest"]
    head = F.min(F.when(F.col("segment") == 1, F.struct(*shown))).alias("head")
    found = F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("found")
    grouped = records.where("segment IS NOT NULL").groupBy(F.coalesce("origin_id", "record_id").alias("origin"))
    grouped = grouped.agg(head, found, F.max("total_length").alias("total"), F.count_if(F.col("segment") == 1).alias("copies"))
    each = F.filter("found", lambda part, at: at % F.col("copies") == 0)
    block = F.array_join(F.transform(each, lambda part: part["block"].cast("string")), "").cast("binary")
    whole = grouped.select("head", "copies", "total", block.alias("block"), "origin")
    checked = F.when(F.octet_length("block") == F.col("total"), F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("segments missing from record "), "origin")).cast("binary")
    )
    copies = F.explode(F.array_repeat(checked, F.col("copies").cast("int"))).alias("block")
    joined = records.where("segment IS NULL").select(*shown, "block").union(whole.select("head.*", copies))

    def decode(batches):
        for batch in batches:
            rows = []
            for kind, stated, block in zip(*(batch.column(c).to_pylist() for c in ("record_type", "stated_digest", "block"))):
                http, _, body = block.partition(BLANK.encode())
                headers = _headers(http)
                if kind == "revisit":
                    rows.append((int(headers.get("content-length", 0)), (stated or "").partition(":")[2], None))
                    continue
                if headers.get("transfer-encoding", "").lower() == "chunked":
                    body = dechunk(body)
                rows.append((len(body), hashlib.sha1(body).hexdigest(), body))
            if rows:
                columns = [pa.array(v, k) for v, k in zip(zip(*rows), (pa.int64(), pa.string(), pa.binary()))]
                names = [*shown, *(field.split()[0] for field in PAYLOAD.split(", "))]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in shown), *columns], names=names)

    return joined.mapInArrow(decode, ", ".join(f"{name} string" for name in shown) + ", " + PAYLOAD)
