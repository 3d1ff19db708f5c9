"""Data-quality counts: input rows the jobs would silently drop or double.

Each check is a flag per row; all flags of one table are summed in a single
aggregation, and the counts come out as one row per check, in a fixed order,
0 when nothing matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirage.operators.forecast import SALES_KEYS
from tirage.sources.nested import receipt_lines, sack_lines

SALES_CHECKS = ("null_key", "unknown_outlet", "unknown_title", "unknown_issue", "repeated_row", "not_final",
                "null_measure")
DISPATCH_CHECKS = ("sack_unknown_dispatch", "line_unknown_issue", "null_number", "null_sent_at", "unknown_point",
                   "receipt_line_unknown_issue", "check_line_not_in_sack")


def _ids(df: DataFrame, as_col: str, marker: str) -> DataFrame:
    return df.select(F.col("id").alias(as_col), F.lit(True).alias(marker))


def _stack(wide: DataFrame, names) -> DataFrame:
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return wide.select(F.expr(f"stack({len(names)}, {pairs}) AS (check_name, n_rows)"))


def _count(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def sales_quality(sales: DataFrame, outlets: DataFrame, titles: DataFrame, issues: DataFrame) -> DataFrame:
    """Counts of sales rows by reason; a row can count under several reasons.

    Identical rows are first collapsed to one row with a multiplicity, which
    also yields the repeated-row count, so the catalogue lookups run on
    distinct rows only.
    """
    distinct = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("_n"))
    flagged = (distinct
               .join(_ids(outlets, "outlet_id", "_o"), "outlet_id", "left")
               .join(_ids(titles, "title_id", "_t"), "title_id", "left")
               .join(_ids(issues, "issue_id", "_i"), "issue_id", "left"))
    null_key = None
    for c in SALES_KEYS:
        null_key = F.col(c).isNull() if null_key is None else null_key | F.col(c).isNull()
    wide = flagged.agg(
        _count(null_key).alias("null_key"),
        _count(F.col("outlet_id").isNotNull() & F.col("_o").isNull()).alias("unknown_outlet"),
        _count(F.col("title_id").isNotNull() & F.col("_t").isNull()).alias("unknown_title"),
        _count(F.col("issue_id").isNotNull() & F.col("_i").isNull()).alias("unknown_issue"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row"),
        _count(F.col("ready").isNull() | (F.col("ready") != 1)).alias("not_final"),
        _count(F.col("received").isNull() | F.col("sold").isNull()).alias("null_measure"),
    )
    return _stack(wide, SALES_CHECKS)


def _not_in_contents(contents, checks) -> F.Column:
    lines = F.flatten(F.transform(F.coalesce(checks, F.array()), lambda c: F.coalesce(c["lines"], F.array())))
    return F.aggregate(
        lines, F.lit(0).cast("bigint"),
        lambda acc, l: acc + F.when(
            F.coalesce(F.exists(contents, lambda x: x["issue_id"] == l["issue_id"]), F.lit(False)), 0).otherwise(1))


def dispatch_quality(dispatches: DataFrame, sacks: DataFrame, receipts: DataFrame, issues: DataFrame,
                     points: DataFrame) -> DataFrame:
    """Counts of dispatch, sack and receipt records the workload report would drop."""
    s = (sacks.select("id", "dispatch_id", "contents", "checks")
         .join(_ids(dispatches, "dispatch_id", "_d"), "dispatch_id", "left"))
    sack_part = s.agg(
        F.sum(F.when(F.col("_d").isNull(), 1).otherwise(0)).alias("sack_unknown_dispatch"),
        F.sum(_not_in_contents(F.col("contents"), F.col("checks"))).alias("check_line_not_in_sack"))
    lines = sack_lines(sacks).join(_ids(issues, "issue_id", "_i"), "issue_id", "left")
    line_part = lines.agg(F.sum(F.when(F.col("_i").isNull(), 1).otherwise(0)).alias("line_unknown_issue"))
    d = dispatches.join(_ids(points, "point_id", "_p"), "point_id", "left")
    disp_part = d.agg(
        F.sum(F.when(F.col("number").isNull(), 1).otherwise(0)).alias("null_number"),
        F.sum(F.when(F.col("sent_at").isNull(), 1).otherwise(0)).alias("null_sent_at"),
        F.sum(F.when(F.col("_p").isNull(), 1).otherwise(0)).alias("unknown_point"))
    rl = receipt_lines(receipts).join(_ids(issues, "issue_id", "_i"), "issue_id", "left")
    receipt_part = rl.agg(F.sum(F.when(F.col("_i").isNull(), 1).otherwise(0)).alias("receipt_line_unknown_issue"))
    parts = [
        _stack(sack_part, ["sack_unknown_dispatch"]),
        _stack(line_part, ["line_unknown_issue"]),
        _stack(disp_part, ["null_number", "null_sent_at", "unknown_point"]),
        _stack(receipt_part, ["receipt_line_unknown_issue"]),
        _stack(sack_part, ["check_line_not_in_sack"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
