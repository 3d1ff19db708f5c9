"""Flattening of the nested inputs: receipt lines, sack contents and weight checks.

Sack lines are identified by (sack id, 1-based position in ``contents``) and
receipt lines by (receipt id, position in ``lines``). Flattening is a
per-row generator (``posexplode``), so it never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECEIPT_LINE_COLUMNS = ("receipt_id", "line_no", "retail", "invoice_date", "type_id",
                        "issue_id", "qty_in", "qty_err", "weight_grams")


def receipt_lines(receipts: DataFrame, carry=()) -> DataFrame:
    """One row per element of ``receipts.lines`` with the header fields attached."""
    r = receipts.select(F.col("id").alias("receipt_id"), "retail", "invoice_date", "type_id", *carry,
                        F.posexplode("lines").alias("_pos", "_line"))
    return r.select("receipt_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "retail",
                    "invoice_date", "type_id", *carry,
                    F.col("_line.issue_id").alias("issue_id"), F.col("_line.qty_in").alias("qty_in"),
                    F.col("_line.qty_err").alias("qty_err"), F.col("_line.weight_grams").alias("weight_grams"))


def sack_lines(sacks: DataFrame, carry=()) -> DataFrame:
    """One row per element of ``sacks.contents``; ``carry`` names sack-level columns to keep."""
    s = sacks.select(F.col("id").alias("sack_id"), "dispatch_id", *carry,
                     F.posexplode("contents").alias("_pos", "_line"))
    return s.select("sack_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "dispatch_id", *carry,
                    F.col("_line.issue_id").alias("issue_id"), F.col("_line.qty").alias("qty"))


def check_lines(sacks: DataFrame) -> DataFrame:
    """One row per line of every weight check of every sack."""
    c = sacks.select(F.col("id").alias("sack_id"), F.explode("checks").alias("_check"))
    c = c.select("sack_id", F.col("_check.check_id").alias("check_id"),
                 F.col("_check.checked_at").alias("checked_at"), F.explode("_check.lines").alias("_line"))
    return c.select("sack_id", "check_id", "checked_at", F.col("_line.line_id").alias("line_id"),
                    F.col("_line.issue_id").alias("issue_id"), F.col("_line.qty").alias("qty"))
