"""A web archive that stores each payload once.

Record headers and payloads lie in two tables; joining them by digest gives the
original WARC records back, byte for byte.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import work_folder

#: Smaller payloads are not worth a reference to another record.
LEAST_REVISIT_BYTES = 100
#: Says of a revisit record that its payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(pages: DataFrame, folder: str, captured: dt.datetime | None = None) -> None:
    """Archive ``pages`` (page_id, url, html) under ``folder``; null html is empty.

    Of pages with equal payloads of at least LEAST_REVISIT_BYTES, that with the
    smallest page_id becomes a response record and the others revisit it; smaller
    payloads are all responses.  ``payloads`` gets each digest's bytes once,
    ``records`` the exact header block of each page.  Rows with equal page_id are
    records of their own; a null page_id or url gives an empty field.  All records
    are dated ``captured``, in UTC, by default the time of this call.
    """
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.length("payload").cast("long").alias("size")
    )
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    # A digest held by many rows meets one row here, and skewed joins are split.
    known = rows.select("page_id", "url", "digest", "size").join(firsts, "digest", "left")
    revisit = (F.col("size") >= LEAST_REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), F.coalesce(value.cast("string"), F.lit("")), F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">"))), line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit("\r\n"),
    )
    known.select("page_id", "digest", header.alias("header")).write.parquet(f"{folder}/records")
    # Copies meet within each task first, so a digest held by many rows sends few payloads.
    rows.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")


def read_archive(spark, folder: str) -> DataFrame:
    """Every record of an archive: page_id, header, payload and record, its original WARC bytes.

    A revisit gets the payload it refers to; its own record holds none.  Reading
    fails where a payload doesn't have its digest.
    """
    records = spark.read.schema("page_id BIGINT, digest STRING, header STRING").parquet(f"{folder}/records")
    payloads = spark.read.schema("digest STRING, payload BINARY").parquet(f"{folder}/payloads")
    wrong = F.concat(F.lit("payload doesn't match its digest "), "digest")
    verified = payloads.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(F.raise_error(wrong).cast("binary")).alias("payload"))
    own = F.when(F.col("header").contains("\r\nWARC-Type: response\r\n") | F.col("header").startswith("WARC/1.1\r\nWARC-Type: response\r\n"), F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.encode("header", "UTF-8"), own, F.lit(b"\r\n\r\n"))
    return records.join(verified, "digest").select("page_id", "header", "payload", record.alias("record"))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared folder and describe each record read back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to, the
    page_id that a revisit refers to.
    """
    folder = work_folder(pages.sparkSession)
    write_archive(pages, folder)
    field = lambda pattern: F.regexp_extract("header", pattern, 1)
    return read_archive(pages.sparkSession, folder).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"),
        field("(?m)^WARC-Payload-Digest: sha256:(\\w+)").alias("payload_digest"),
        field("(?m)^WARC-Type: (\\w+)").alias("record_type"),
        F.nullif(field("(?m)^WARC-Refers-To: <urn:page:(-?\\d+)>"), F.lit("")).cast("long").alias("refers_to"),
    )
