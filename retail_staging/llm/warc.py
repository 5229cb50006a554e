"""Content-addressed web archive: each payload is stored once, each record keeps its exact header.

An archive is a folder with two Parquet tables.  ``payloads`` maps a SHA-256 digest to the bytes, stored
once however many pages share them.  ``records`` holds one WARC header per page, exactly as it stands
in a WARC file, and the digest of its payload.  Reading joins the two and checks what was stored.

Among pages with equal payloads the one with the largest page_id is a ``response``; the others are
``revisit`` records that refer to it.

Defined results: a null html is an empty payload; a null page_id never refers to another page's record
unless that record has an id; repeated rows give repeated records; no pages give empty tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_staging.llm.common import stored

#: Digits of Spark's number conversion in base 32, and those of the base32 encoding.
DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_ID = "urn:page:"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in base32, as WARC headers give it: each 5 hex digits are 4 of base32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def _field(name: str, value: Column) -> Column:
    """A header line, left out when the value is null; line breaks in a value are percent-encoded."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Archive ``pages`` (page_id, url, html) under ``path``.  Payloads below ``min_bytes`` are always responses."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    held = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    once = held.groupBy("sha256").agg(
        F.first("payload").alias("payload"), F.min(F.xxhash64("payload")).alias("least"), F.max(F.xxhash64("payload")).alias("most"))
    once.select("sha256", F.when(F.col("least") == F.col("most"), F.col("payload")).otherwise(
        F.raise_error(F.lit("different payloads have one digest"))).alias("payload")).write.parquet(f"{path}/payloads")

    facts = stored(held.select("page_id", "url", "sha256", F.octet_length("payload").alias("size"),
                               base32_sha1(F.col("payload")).alias("sha1")), "warc-facts")
    newest = facts.where(F.col("size") >= min_bytes).groupBy("sha256").agg(F.max("page_id").alias("response_id"))
    revisit = F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))

    def name(page: str) -> Column:
        return F.concat(F.lit(f"<{RECORD_ID}"), F.col(page).cast("string"), F.lit(">"))

    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", name("page_id")),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        _field("WARC-Refers-To", F.when(revisit, name("response_id"))),
        _field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"))
    facts.join(newest, "sha256", "left").select(header.alias("header"), "sha256").write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: its header and fields, and its payload with size and digest as computed from the bytes.

    The digest is compared with the header's; a difference is an error.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "sha256", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("found"))

    def field(name: str, value: str = "[^\r]*") -> Column:
        text = F.regexp_extract("header", f"\r\n{name}: ({value})\r\n", 1)
        return F.when(text != "", text)

    def page(name: str) -> Column:
        return F.regexp_extract(field(name), f"<{RECORD_ID}(.*)>", 1).try_cast("long")

    records = spark.read.parquet(f"{path}/records").select(
        "sha256", "header", page("WARC-Record-ID").alias("page_id"), field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("stated"))
    checked = F.when(F.col("stated") == F.col("found"), F.col("found")).otherwise(
        F.raise_error(F.concat(F.lit("payload differs from its record: "), F.col("header"))))
    return records.join(payloads, "sha256", "left").select(
        "page_id", "url", "payload_bytes", checked.alias("payload_digest"), "record_type", "refers_to", "header", "payload")
