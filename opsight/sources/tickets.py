"""Ticket ingest: request defaults, text source, validation and screenshot text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.functions.text import has_text, strip_unicode

EMPTY_REASON = "empty ticket text"
OCR_UNAVAILABLE = "[OCR_UNAVAILABLE]"
OCR_EMPTY = "[OCR_EMPTY]"


def text_source(description: Column, text: Column) -> Column:
    """The description unless null or '', else the second text, else ''."""
    return (F.when(description.isNotNull() & (description != ""), description)
            .otherwise(F.coalesce(text, F.lit(""))))


def ingest_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets with request defaults, source text and the accept/reject split."""
    src = text_source(F.col("description"), F.col("text"))
    accepted = has_text(src)
    return tickets.select(
        "request_seq",
        F.coalesce(F.col("ticket_id"), F.lit("unknown")).alias("ticket_id"),
        "submitted_at", "client_id",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.coalesce(F.col("has_screenshot"), F.lit(False)).alias("has_screenshot"),
        "screenshot_path", "category",
        src.alias("source_text"),
        accepted.alias("accepted"),
        F.when(~accepted, F.lit(EMPTY_REASON)).alias("rejected_reason"),
    )


def accepted_tickets(ingested: DataFrame) -> DataFrame:
    return ingested.where(F.col("accepted"))


def write_ingested(ingested: DataFrame, out_dir: str) -> None:
    """Accepted tickets to ``accepted/``, rejected ones with their reason to ``quarantine/`` (``out_dir`` must be new)."""
    ingested.where(F.col("accepted")).drop("rejected_reason").write.parquet(f"{out_dir}/accepted")
    ingested.where(~F.col("accepted")).write.parquet(f"{out_dir}/quarantine")


def latest_extractions(screenshot_text: DataFrame) -> DataFrame:
    """Latest extraction per path; on equal times a row with text wins."""
    pick = F.max_by(F.struct("ocr_text", "error"),
                    F.struct("extracted_at", F.col("ocr_text").isNotNull()))
    return (screenshot_text.groupBy("screenshot_path").agg(pick.alias("x"))
            .select("screenshot_path", F.col("x.ocr_text").alias("ocr_text"), F.col("x.error").alias("error")))


def merge_screenshot_text(tickets: DataFrame, screenshot_text: DataFrame,
                          source_col: str = "source_text") -> DataFrame:
    """Adds ``merged_text``: source text plus the screenshot's text or a marker.

    ``tickets`` needs ``has_screenshot``, ``screenshot_path`` and the source
    text; the extraction table is reduced to one row per path first, so the
    join is many-to-one.
    """
    ext = latest_extractions(screenshot_text).withColumnRenamed("screenshot_path", "_path")
    wants = F.coalesce(F.col("has_screenshot"), F.lit(False)) & F.col("screenshot_path").isNotNull() & (
        F.col("screenshot_path") != "")
    stripped = strip_unicode(F.col("ocr_text"))
    ocr = (F.when(F.col("_path").isNull(), F.lit(OCR_UNAVAILABLE))
           .when(F.col("error").isNotNull(), F.concat(F.lit("[OCR_ERROR: "), F.col("error"), F.lit("]")))
           .when(F.coalesce(stripped, F.lit("")) == "", F.lit(OCR_EMPTY))
           .otherwise(stripped))
    merged = F.when(wants, strip_unicode(F.concat_ws(" ", F.col(source_col), ocr))).otherwise(F.col(source_col))
    joined = tickets.join(ext, tickets["screenshot_path"] == ext["_path"], "left")
    return joined.withColumn("merged_text", merged).drop("_path", "ocr_text", "error")
