"""A content-addressed web archive: every payload stored once, record headers kept exactly.

``write_archive`` writes two tables under a folder.  ``payloads`` holds each
distinct payload under its SHA-256; ``records`` holds the header block of each
WARC record as it would stand in a WARC file, and the digest of its payload.
``read_archive`` joins them back into whole records and checks every payload
against its digest.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EOL = "\r\n"
MIN_REVISIT_BYTES = 100
NO_ID = 2 ** 63 - 1
#: How WARC 1.1 marks a revisit whose payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(name: str, value) -> list:
    return [F.lit(f"{name}: "), value, F.lit(EOL)]


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record for each row of ``pages`` to the new folder ``folder``.

    The payload is the text in UTF-8, a null counts as empty.  Of records with
    the same payload of at least ``min_revisit_bytes`` bytes, the one with the
    smallest id is a ``response`` and the others ``revisit`` it; shorter ones are
    all responses.  Rows that repeat the smallest id are responses as well, and
    so is a row without id.  A line break in a URL is written as ``%0D`` or
    ``%0A``, so that it can't end the header.  All records bear the time of this call as their date.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("long")})
    rows = rows.withColumn("first", F.coalesce("id", F.lit(NO_ID)))
    heads = rows.select("id", "url", "digest", "size")
    # min() is combined before the shuffle: a payload shared by a third of all pages is one row from each task.
    firsts = rows.groupBy("digest").agg(F.min("first").alias("first"))
    # Keyed by digest and id, copies of one payload spread over all tasks, and no second shuffle is needed.
    (rows.select("digest", "first", "payload").join(firsts, ["digest", "first"]).groupBy("digest", "first")
     .agg(F.first("payload").alias("payload")).select("digest", "payload")
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))

    revisit = (F.col("size") >= min_revisit_bytes) & (F.col("id") > F.col("first"))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    header = F.concat(
        F.lit(f"WARC/1.1{EOL}"),
        *_header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        *_header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
                                            F.lit(">"))),
        *_header("WARC-Date", F.lit(now)),
        *_header("WARC-Target-URI", url),
        *_header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(*_header("WARC-Refers-To", F.concat(
            F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))), *_header("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        *_header("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("size").cast("string"))),
        F.lit(EOL))
    (heads.join(firsts, "digest").select(header.alias("header"), "digest")
     .write.option("compression", "zstd").parquet(f"{folder}/records"))


def header_field(header, name: str):
    """The value of a header line, null if it is missing."""
    value = F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(F.contains(header, F.lit(f"{EOL}{name}: ")), value)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as page_id, url, record_type, refers_to, header, payload, payload_bytes,
    payload_digest and record, the record's bytes as they stand in a WARC file.

    A revisit gets the payload that it refers to, though its record has none.
    A payload that doesn't match its digest fails the job.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"))
    payloads = payloads.withColumn("payload_digest", F.when(
        F.col("digest") == F.col("payload_digest"), F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))))
    header = F.col("header")
    page = lambda name: F.regexp_extract(F.coalesce(header_field(header, name), F.lit("")), r"^<urn:page:(.*)>$", 1)
    rows = spark.read.parquet(f"{folder}/records").join(payloads, "digest", "left")
    kind = header_field(header, "WARC-Type")
    body = F.when(kind == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    return rows.select(
        page("WARC-Record-ID").try_cast("long").alias("page_id"),
        header_field(header, "WARC-Target-URI").alias("url"), kind.alias("record_type"),
        page("WARC-Refers-To").try_cast("long").alias("refers_to"), "header", "payload",
        F.when(F.col("payload_digest").isNull(), F.raise_error(F.lit("missing payload"))).otherwise(
            F.col("payload_bytes")).cast("long").alias("payload_bytes"), "payload_digest",
        F.concat(header.cast("binary"), body, F.lit(EOL * 2).cast("binary")).alias("record"))
