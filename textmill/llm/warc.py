"""A web archive that stores each payload once.

An archive is a folder of two Parquet tables. ``payloads`` holds every distinct
payload under its SHA-256; ``records`` holds each record's exact WARC/1.1 header
and the key of its payload. Of the pages with equal payloads the one with the
smallest id is a ``response``, the others are ``revisit`` records that refer to
it. A join gives back each record, and reading fails if stored bytes do not
match their key.

Defined results: a NULL payload is an empty one; a NULL id comes last in the
choice of the response; repeated rows give repeated records; a NULL URL leaves
its header out; an empty table gives an empty archive; other columns are not kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.session import splittable

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
END = "\r\n"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC digests are written.

    The 40 hexadecimal digits are converted five at a time, which is four
    digits of base 32.
    """
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), DIGITS, BASE32)


def record_id(page_id: Column) -> Column:
    """A record id that depends on the page id alone."""
    digest = F.md5(F.concat(F.lit("record "), F.coalesce(page_id.cast("string"), F.lit("none"))).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def record_header(date: str) -> Column:
    """The header block of a row of ``page_id, url, n_bytes, digest, is_response, first_id``."""
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(END))

    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.concat(
        line("WARC-Refers-To", record_id(F.col("first_id"))),
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
    return F.concat(
        F.lit("WARC/1.1" + END),
        line("WARC-Type", F.when(F.col("is_response"), "response").otherwise("revisit")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(F.col("is_response"), "").otherwise(revisit),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(F.col("is_response"), F.col("n_bytes")).otherwise(0).cast("string")),
        F.lit(END),
    )


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                  url_col: str = "url", payload_col: str = "html") -> None:
    """Write ``pages`` as a new archive at ``path``, which must not exist.

    Each task sends a payload on at most once, however many pages share it, and
    payloads are shuffled only once. The choice of the response needs ids and
    digests alone.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    keyed = rows.withColumn("sha256", F.sha2("payload", 256))
    keyed.select("sha256", "payload").dropDuplicates(["sha256"]).write.parquet(f"{path}/payloads")

    rank = F.struct(F.col("page_id").isNull().alias("missing"), F.col("page_id").alias("id"))
    firsts = keyed.groupBy("sha256").agg(F.min(rank)["id"].alias("first_id"))
    slim = keyed.select("page_id", "url", "sha256", F.octet_length("payload").alias("n_bytes"), sha1_base32(F.col("payload")).alias("digest"))
    records = slim.join(splittable(firsts), "sha256").withColumn("is_response", F.col("page_id").eqNullSafe(F.col("first_id")))
    records.select("page_id", record_header(date).alias("header"), "sha256", F.when(~F.col("is_response"), F.col("first_id")).alias("refers_to")).write.parquet(f"{path}/records")


def verified_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The stored payloads; a payload that does not match its key fails the job."""
    stored = spark.read.parquet(f"{path}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256"))).cast("binary"))
    return stored.select("sha256", intact.alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its payload, that of a revisit included.

    ``page_id, header, refers_to, payload, record``; ``record`` has the bytes of
    the record as a WARC file holds them.
    """
    full = spark.read.parquet(f"{path}/records").join(verified_payloads(spark, path), "sha256")
    block = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit("").cast("binary"))
    record = F.concat(F.col("header").cast("binary"), block, F.lit(END + END).cast("binary"))
    return full.select("page_id", "header", "refers_to", "payload", record.alias("record"))


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """Size and digest of the payload of every rebuilt record, and what its header says it is."""
    return read_records(spark, path).select(
        "page_id", F.octet_length("payload").cast("bigint").alias("payload_bytes"), sha1_base32(F.col("payload")).alias("payload_digest"),
        F.regexp_extract("header", r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"), "refers_to")
