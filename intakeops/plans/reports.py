"""Reports as text: how their lines read, in which order they stand, and writing them.

A report is one headerless text file.  Rendering happens in Spark; a line break
inside a value becomes a space, and a null is printed empty.  The lines of all
reports of a run are put in order and numbered together, in sorted ranges over
many tasks, so a long report is never sorted or counted by one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intakeops.session import checkpoint_dir


def text_of(c: str) -> Column:
    return F.translate(F.coalesce(F.col(c).cast("string"), F.lit("")), "\r\n", "  ")


def time_of(c: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.coalesce(F.date_format(c, pattern), F.lit(""))


def joined(separator: str, *parts: Column) -> Column:
    return F.concat_ws(separator, *parts)


#: What lines are sorted by within their report, in this order, nulls last.
ORDER = {"part": "int", "rank": "int", "at": "timestamp_ntz", "id": "bigint", "text": "string"}


def lines(report: str, rows: DataFrame, line: Column, part: int = 0, **order: Column) -> DataFrame:
    """A line per row, with the values of ``ORDER`` that put it in its place; by default lines sort by their text."""
    by = {"part": F.lit(part), "text": line, **order} if not order else {"part": F.lit(part), **order}
    return rows.select(F.lit(report).alias("report"), line.alias("line"),
                       *[by.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in ORDER.items()])


def activity_lines(report: str, rows: DataFrame) -> DataFrame:
    """The lines of an activity report, unnumbered."""
    if report == "scan_report_cardiff":
        return lines(report, rows, text_of("batch_name"), text=F.col("batch_name"))
    if report.startswith("scan_report_"):
        return lines(report, rows, joined(" ", text_of("batch_id"), time_of("batch_scanned"), text_of("batch_name"), text_of("batch_scan_person")))
    if report == "status_snapshot_report":
        return lines(report, rows, joined(",", text_of("form_barcode"), time_of("form_barcode_date", "yyyy-MM-dd"), text_of("batch_name")),
                     at=F.col("form_barcode_date"), id=F.col("form_id"))
    return lines(report, rows, joined(" " if report.startswith("qa_report_") else " = ", text_of("account_username"), text_of("event_count")))


def numbered(parts: list[DataFrame]) -> DataFrame:
    """(report, line_no, line) of these lines, numbered from 1 within each report."""
    every = reduce(DataFrame.unionByName, parts)
    order = [F.col("report"), *[F.col(name).asc_nulls_last() for name in ORDER]]
    checkpoint_dir(every.sparkSession)
    placed = (
        every.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("report", "line", F.monotonically_increasing_id().alias("place"), F.spark_partition_id().alias("range"))
        .checkpoint(eager=True)  # numbers stay as they are, whichever task is run again
    )
    # At most one row per report and range, whatever their length.
    ranges = placed.groupBy("report", "range").agg(F.min("place").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("report").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("report", "range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(F.broadcast(ranges), ["report", "range"]).select("report", (F.col("place") + F.col("_shift")).alias("line_no"), "line")


def write_report(lines: DataFrame, path: str) -> None:
    """Replace the report at ``path`` with these lines, as one file; without lines the file is empty."""
    lines.coalesce(1).sortWithinPartitions("line_no").select("line").write.mode("overwrite").text(path)
