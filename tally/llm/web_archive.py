"""Web archives: pages written as WARC records and read back without trusting
any byte inside a payload.

Each page becomes a record of a WARC/1.0 file.  A payload that occurs more than
once is written once; the other pages refer to it as ``revisit`` records, whose
HTTP header still states the payload's length.

A record starts with a magic word, but a payload may hold that word too.  The
files are cut at every magic word, and each piece that reads like a record
header names the offset where the next record would start.  From the start of a
file, pointer jumping then marks the pieces that real records begin with: each
round doubles the distance, so a file of n records takes log2(n) rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.storage import stored

MAGIC = "WARC/1."
BREAK = "\r\n\r\n"
CELL = 1 << 20
RECORDS_PER_FILE = 50_000


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload as upper-case base32 (RFC 4648), as archives write it."""
    digits = F.sha1(payload)
    # Five hexadecimal digits are four of base32.
    fives = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_text(kind: str, page: Column, url: Column, digest: Column, size: Column, payload: Column, original: Column | None = None) -> Column:
    """One record without the line ends behind it."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(BREAK))
    lines = [
        F.lit(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:"), F.coalesce(page.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]+", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), digest,
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), (F.octet_length(http) + F.octet_length(payload)).cast("string"),
    ]
    if original is not None:
        lines += [F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"), original.cast("string"), F.lit(">")]
    return F.concat(*lines, F.lit(BREAK), http, payload)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", min_bytes: int = 0) -> None:
    """Write one record a row into new archives in ``folder``, which must not exist.

    Of the pages with one payload of at least ``min_bytes`` bytes, that with the
    largest id holds it and the others revisit it.  A null payload is empty.  A
    page without an id always holds its payload.  Rows that repeat the largest id
    all hold it.  Only ids, lengths and digests are compared; payloads are
    neither grouped nor sorted.  An empty table gives an archive without records."""
    rows = pages.select(F.col(id_column).cast("bigint").alias("page"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(F.col(payload_column).cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload")))
    keys = stored(rows.select("page", "url", "digest", F.octet_length("payload").alias("size")), "payload-keys")
    shared = keys.filter(F.col("size") >= min_bytes).groupBy("digest").agg(F.max("page").alias("original"), F.count("*").alias("n")).filter("n > 1")
    revisits = stored(keys.join(stored(shared.drop("n"), "shared-payloads"), "digest").filter("page < original"), "revisits")
    held = rows.join(revisits.select("page", "digest").distinct(), ["page", "digest"], "left_anti")
    size = F.octet_length("payload")
    full = held.select(record_text("response", F.col("page"), F.col("url"), F.col("digest"), size, F.col("payload")).alias("value"))
    short = revisits.select(record_text("revisit", F.col("page"), F.col("url"), F.col("digest"), F.col("size"), F.lit(""), F.col("original")).alias("value"))
    full.union(short).write.options(lineSep=BREAK, maxRecordsPerFile=RECORDS_PER_FILE).text(folder)


def archive_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at each magic word: ``piece`` (a number that rises within
    each part of a file that a task reads), ``file``, ``block`` (where that part
    begins), ``bytes`` (with the magic word) and ``content`` (behind it)."""
    raw = spark.read.option("lineSep", MAGIC).text(path)
    return stored(raw.select(
        F.monotonically_increasing_id().alias("piece"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        (F.octet_length("value") + len(MAGIC)).cast("bigint").alias("bytes"), F.col("value").alias("content")), "pieces", codec="zstd")


def candidates(pieces: DataFrame) -> DataFrame:
    """Where each piece starts and, if it reads like a record, where the next
    record would: ``piece``, ``file``, ``start``, ``bytes``, ``next``."""
    length = F.regexp_extract(F.substring_index("content", BREAK, 1), r"(?im)^Content-Length:[ \t]*([0-9]+)[ \t]*\r?$", 1).try_cast("bigint")
    head = F.octet_length(F.substring_index("content", BREAK, 1)) + len(BREAK)
    ends = stored(pieces.select("piece", "file", "block", "bytes", (len(MAGIC) + head + length + len(BREAK)).alias("record")), "piece-ends")
    earlier = (Window.unboundedPreceding, -1)
    # A part of a file begins where the pieces of the parts before it end.
    bases = ends.groupBy("file", "block").agg(F.sum("bytes").alias("total")).withColumn(
        "base", F.coalesce(F.sum("total").over(Window.partitionBy("file").orderBy("block").rowsBetween(*earlier)), F.lit(0)))
    at = F.coalesce(F.sum("bytes").over(Window.partitionBy("file", "block").orderBy("piece").rowsBetween(*earlier)), F.lit(0))
    placed = ends.withColumn("at", at).join(bases, ["file", "block"]).withColumn("start", F.col("base") + F.col("at") - len(MAGIC))
    # What stands before the first magic word of a file is no record.
    return stored(placed.select("piece", "file", "start", "bytes", F.when(F.col("start") >= 0, F.col("start") + F.col("record")).alias("next")), "candidates")


def reachable(marks: DataFrame) -> DataFrame:
    """The records that the chain from offset 0 of each file visits: ``file``, ``start``.

    ``marks`` holds ``file``, ``start`` and ``next``, each start once.  Every round
    marks what the marked ones point at and then doubles all pointers, so the
    rounds grow with the logarithm of the records in a file."""
    nodes = marks.filter("next IS NOT NULL").select("file", "start", "next", (F.col("start") == 0).alias("live"))
    longest = nodes.groupBy("file").count().agg(F.max("count")).first()[0] or 0
    for _ in range(longest.bit_length()):
        ahead = nodes.select("file", F.col("start").alias("next"), F.col("next").alias("later"), F.lit(True).alias("found"))
        own = F.struct("file", "start", F.col("later").alias("next"), "live")
        hit = F.when(F.col("live") & F.col("found"), F.struct("file", F.col("next").alias("start"), F.lit(None).cast("bigint").alias("next"), F.lit(True).alias("live")))
        both = nodes.join(ahead, ["file", "next"], "left").select(F.explode(F.array(own, hit)).alias("n")).select("n.*").filter("start IS NOT NULL")
        nodes = stored(both.groupBy("file", "start").agg(F.max("next").alias("next"), F.max("live").alias("live")), "chain")
    return nodes.filter("live").select("file", "start")


def whole_records(pieces: DataFrame) -> DataFrame:
    """``file`` and ``content`` of every record, whatever its payload holds.

    A payload with magic words lies in several pieces, which are joined again.
    Only such pieces are shuffled."""
    marks = candidates(pieces)
    live = reachable(marks).withColumn("live", F.lit(True))
    known = stored(marks.join(live, ["file", "start"], "left").select("*", (F.col("next") - F.col("start") - F.col("bytes")).alias("missing")), "known")
    torn = known.filter("live AND missing > 0").select("file", F.col("start").alias("first"), "next")
    others = stored(known.filter("live IS NULL OR missing > 0").select("piece"), "other-pieces")
    cells = torn.withColumn("cell", F.explode(F.sequence(F.floor(F.col("first") / CELL), F.floor((F.col("next") - 1) / CELL))))
    inside = known.withColumn("cell", F.floor(F.col("start") / CELL)).join(cells.select("file", "cell", "first", F.col("next").alias("end")), ["file", "cell"])
    inside = stored(inside.filter("start >= first AND start < end").select("piece", "file", "first", "start"), "torn-pieces")
    parts = pieces.select("piece", "content").join(inside, "piece").groupBy("file", "first").agg(F.sort_array(F.collect_list(F.struct("start", "content"))).alias("parts"))
    joined = parts.select("file", F.array_join(F.col("parts.content"), MAGIC).alias("content"))
    return pieces.join(others, "piece", "left_anti").select("file", "content").union(joined)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path`` (uncompressed, WARC/1.0 or 1.1).

    Returns ``file``, ``record_type``, ``record_id``, ``url``, ``refers_to``,
    ``payload_digest`` (as stated), ``payload_bytes`` and ``payload`` (binary,
    without the HTTP header).  A revisit has no payload; its length is the one
    that its HTTP header states, or null.  Fields that a record lacks are null.
    Bytes behind a broken record are not read as records, as nothing tells where
    the next one starts."""
    head = F.substring_index("content", BREAK, 1)

    def field(text: str, name: str) -> Column:
        return F.nullif(F.regexp_extract(F.col(text), rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1), F.lit(""))

    records = whole_records(archive_pieces(spark, path)).select("file", head.alias("head"), F.col("content").cast("binary").alias("content"))
    size = field("head", "Content-Length").try_cast("int")
    block = F.substring(F.col("content"), F.octet_length("head") + len(BREAK) + 1, size)
    records = records.select("file", "head", block.alias("block"), F.coalesce(field("head", "Content-Type").startswith("application/http"), F.lit(False)).alias("is_http"))
    http = F.when(F.col("is_http"), F.substring_index(F.col("block").cast("string"), BREAK, 1)).otherwise("")
    records = records.withColumn("http", http)
    payload = F.when(F.col("is_http"), F.substring(F.col("block"), F.octet_length("http") + len(BREAK) + 1, F.octet_length("block"))).otherwise(F.col("block"))
    kind = field("head", "WARC-Type")
    return records.select(
        "file", kind.alias("record_type"), field("head", "WARC-Record-ID").alias("record_id"), field("head", "WARC-Target-URI").alias("url"),
        field("head", "WARC-Refers-To").alias("refers_to"), F.regexp_replace(field("head", "WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        F.when(kind == "revisit", field("http", "Content-Length").try_cast("bigint")).otherwise(F.octet_length(payload)).cast("bigint").alias("payload_bytes"),
        payload.alias("payload"))


def page_of(record_id: Column) -> Column:
    """The page id in a record id that ``write_archives`` gave."""
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")
