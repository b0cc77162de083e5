"""A content-addressed WARC archive: payloads once by digest, exact record headers beside them.

An archive is a folder with two tables:

* ``payloads`` - one row per distinct payload: its SHA-256 digest and its bytes;
* ``headers``  - one row per record: the exact header bytes and the digest they name.

The original records come back by joining the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.llm.storage import saved
from lineflow.session import run_dir

EOL = "\r\n"
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(EOL))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _header(date: str) -> Column:
    """The WARC/1.1 header of one record; a URL's line breaks are percent-encoded."""
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    revisit = F.col("revisit")
    return F.concat(
        F.lit(f"WARC/1.1{EOL}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", url),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(_field("WARC-Refers-To", _record_id(F.col("holder"))),
                                 _field("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        _field("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
        F.lit(EOL),
    )


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) below ``path``, one record per row.

    Among records with equal payloads of at least 100 bytes, the one with the
    smallest page_id is a response and the others revisit it; rows that
    repeat that smallest page_id are responses too.  Shorter payloads are
    always responses.  A null html is an empty payload, a null url an empty
    field, and a null page_id an empty record id that ranks last.  Other
    columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size"))
    # Rows with equal digests have equal payloads, so any one will do; each task keeps one of its own first.
    rows.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")
    # Headers need no payload.  Saved, so that a payload with very many
    # copies meets a plain join, which splits hot keys.
    records = rows.drop("payload")
    holders = saved(records.groupBy("digest").agg(F.min("page_id").alias("holder")), "archive-holders")
    revisit = (F.col("size") >= MIN_REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("holder"))
    (records.join(holders, "digest").withColumn("revisit", revisit)
     .select("digest", _header(date).cast("binary").alias("header")).write.parquet(f"{path}/headers"))


def _read_field(name: str) -> Column:
    return F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: ([^\r\n]*)\r\n", 1)


def _read_page(name: str) -> Column:
    return F.regexp_extract(_read_field(name), "<urn:page:(-?[0-9]+)>", 1).try_cast("long")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive at ``path`` with its fields and full content.

    Columns: page_id, url, record_type, refers_to (null for responses),
    payload_digest and payload_bytes (both taken from the stored bytes),
    payload, and record: the exact bytes of the WARC record, whose block is
    empty for a revisit.  A payload that no longer has its digest ends the
    read with an error.
    """
    headers = spark.read.parquet(f"{path}/headers")
    actual = F.sha2("payload", 256)
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(actual == F.col("digest"), actual).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("payload_digest"))
    end = F.lit(EOL * 2).cast("binary")
    block = F.when(_read_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return headers.join(payloads, "digest").select(
        _read_page("WARC-Record-ID").alias("page_id"), _read_field("WARC-Target-URI").alias("url"),
        "payload_bytes", "payload_digest", _read_field("WARC-Type").alias("record_type"),
        _read_page("WARC-Refers-To").alias("refers_to"), "payload", F.concat("header", block, end).alias("record"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the pages table, read the archive back and list its records without their content."""
    path = run_dir(spark, "web-archive")
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
