"""Incremental forms of three jobs, with Structured Streaming.

Each stream keeps its progress in a *state folder* (by default a fresh one
under ``spark.checkpoint.dir``): the stream checkpoint, and the sink table it
writes.  Sinks are written per micro-batch with ``foreachBatch`` into a
folder named by the batch id, in overwrite mode, so a micro-batch replayed
after a failure replaces its own output instead of adding to it.  Reading the
sink back resolves each key to its latest (or first) value, which gives the
final result once the source has been consumed.

* ``identification_counts_stream``: identification counts per day and user
  name, as stateful aggregation with no watermark, so late events weeks
  behind still count on their own day.
* ``review_key_stream``: each review key once, from its smallest line; a key
  that the sink holds is never written again, as seen keys do not expire.
* ``intake_routing_stream``: each ready batch routed once, when its marker
  arrives, judged on the folder listing as it then is.

A stream stays on the files that it began with, also after a purge has published
the table anew elsewhere: new rows still arrive there, and the purge's copies of
old rows must not count twice.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Iterator
from dataclasses import asdict

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from intakeops import config as C
from intakeops.config import RoutingFlags
from intakeops.functions import paths
from intakeops.functions.joins import bounded_broadcast
from intakeops.operators import routing as RO
from intakeops.operators.reports import _identified
from intakeops.plans import file_plan, versions
from intakeops.schemas import TABLE_SCHEMAS
from intakeops.session import checkpoint_dir
from intakeops.sources.feed import KEY, parse_review_feed, review_ledger
from intakeops.sources.tables import Tables

# The keyed function runs inside Python workers; shipping it by value lets
# executors run it without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stream_table(spark: SparkSession, source: str, name: str, state: str) -> DataFrame:
    """A table of ``source`` as a stream of its Parquet files; ``state`` remembers where these lie."""
    note = f"{state}/arrivals.json"
    if not versions.exists(spark, note):
        versions.write_text(spark, note, json.dumps(asdict(versions.table_files(spark, source, name))))
    files = versions.TableFiles(**json.loads(versions.read_text(spark, note)))
    out = None
    for path in files.folders:
        reader = spark.readStream.schema(TABLE_SCHEMAS[name])
        fs, p = versions._fs(spark, path)
        if fs.getFileStatus(p).isDirectory():
            rows = reader.parquet(path)
        else:
            parent, base = path.rstrip("/").rsplit("/", 1)
            rows = reader.option("pathGlobFilter", base).parquet(parent)
        if files.replaced:
            rows = rows.filter(~F.col("_metadata.file_path").isin(*files.replaced))
        out = rows if out is None else out.unionByName(rows)
    return out


def state_folder(spark: SparkSession, name: str, state_dir: str | None = None) -> str:
    return state_dir or f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def _epoch_writer(sink: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")
    return write


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    if not versions.exists(spark, sink):
        return spark.createDataFrame([], schema + ", epoch bigint")
    return spark.read.parquet(sink)


def identification_counts_stream(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    """Identification counts per (event_date, account_username), kept up to date from a stream of events."""
    state = state_folder(spark, "identification_counts", state_dir)
    account = bounded_broadcast(Tables(spark, source).account.select(
        F.col("account_id").alias("form_event_creator_id"), "account_username"))
    events = _identified(stream_table(spark, source, "form_event", state))
    counts = (
        events.join(account, "form_event_creator_id", "inner")
        .groupBy(F.to_date("form_event_occurred").alias("event_date"), "account_username")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    sink = f"{state}/counts"
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_epoch_writer(sink))
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    out = _read_sink(spark, sink, "event_date date, account_username string, event_count bigint")
    latest = F.max_by(F.col("event_count"), F.col("epoch"))
    return out.groupBy("event_date", "account_username").agg(latest.alias("event_count"))


KEYS_SCHEMA = "batch_barcode string, form_barcode string, line_no bigint, company_number string, doc_type string"


def _before(spark: SparkSession, sink: str, schema: str, epoch_id: int) -> DataFrame:
    """What earlier micro-batches wrote."""
    return _read_sink(spark, sink, schema).filter(F.col("epoch") < epoch_id)


def _first_line(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The smallest line of a key that was never seen; for any other key nothing."""
    best = None
    for frame in frames:
        row = frame.nsmallest(1, "line_no")
        if best is None or row["line_no"].iloc[0] < best["line_no"].iloc[0]:
            best = row
    if best is not None and not state.exists:
        state.update((True,))
        yield best


def review_key_stream(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    """Each review key not yet in the ledger, once, from its line with the smallest line number.

    Keys that were seen are kept as the stream's own state, so a micro-batch
    looks up its keys only, however many came before.
    """
    state = state_folder(spark, "review_keys", state_dir)
    ledger = review_ledger(Tables(spark, source).file_inventory)
    sink = f"{state}/keys"
    lines = parse_review_feed(stream_table(spark, source, "review_feed", state)).filter("valid").join(ledger, KEY, "left_anti")
    names = [column.split()[0] for column in KEYS_SCHEMA.split(", ")]
    query = (
        lines.select(*names).groupBy(*KEY)
        .applyInPandasWithState(_first_line, KEYS_SCHEMA, "seen boolean", "append", GroupStateTimeout.NoTimeout)
        .writeStream.foreachBatch(_epoch_writer(sink))
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    return _read_sink(spark, sink, KEYS_SCHEMA).select(
        "line_no", *KEY, "company_number", "doc_type",
        F.concat_ws("_", "batch_barcode", "form_barcode", "company_number", "doc_type").alias("work_folder"),
    )


ROUTED_SCHEMA = ("batch_path string, batch_name string, documents bigint, to_post_ocr bigint, "
                 "folder_action string, folder_dest string")


def _latest_row_per_entry(rows: DataFrame) -> DataFrame:
    """One row per ``(area, rel_path)``: the one listed with the latest time (ties: largest)."""
    newest = F.max(F.struct("mtime", "is_dir", "size_bytes")).alias("_r")
    return rows.groupBy("area", "rel_path").agg(newest).select("area", "rel_path", "_r.is_dir", "_r.size_bytes",
                                                                "_r.mtime")


def intake_routing_stream(spark: SparkSession, source: str, state_dir: str | None = None,
                          flags: RoutingFlags = RoutingFlags(), roots: dict[str, str] | None = None,
                          dry_run: bool = True) -> DataFrame:
    """Route each ready batch exactly once as folder-listing rows stream in.

    The stream only finds the markers.  Each micro-batch judges the batches whose
    markers it brings, less those routed before, on the listing as it stands, so
    it does not matter in which order or in how many files the rows arrived.  A
    batch is listed completely before its marker is, as the marker is written last.

    With ``roots``, each micro-batch also carries out the file plan of the
    batches it routed (``dry_run=False`` to touch files).  Plan actions are
    repeatable, so a replayed micro-batch completes rather than repeats them.
    """
    state = state_folder(spark, "intake_routing", state_dir)
    routed = f"{state}/routed"
    columns = [c.split()[0] for c in ROUTED_SCHEMA.split(", ")]

    def route(batch: DataFrame, epoch_id: int) -> None:
        now = Tables(spark, source)
        markers = RO.ready_batches(batch).dropDuplicates(["batch_path"])
        ready = markers.join(_before(spark, routed, ROUTED_SCHEMA, epoch_id).select("batch_path"), "batch_path", "left_anti")
        listed = now.file_inventory.filter(F.col("area").isin(C.PRE_OCR, *C.OCR_QUEUES))
        run = RO.RoutingRun(_latest_row_per_entry(listed), now.docinfo_line, flags, ready=ready)
        if roots is not None:
            file_plan.apply_file_plan(spark, file_plan.routing_plan(run), roots, dry_run=dry_run,
                                      state_dir=f"{state}/plans/epoch={epoch_id}")
        run.summary().select(*columns).write.mode("overwrite").parquet(f"{routed}/epoch={epoch_id}")

    query = (
        stream_table(spark, source, "file_inventory", state)
        .filter((F.col("area") == C.PRE_OCR) & (paths.name_of() == C.SCANNED_MARKER)).writeStream
        .foreachBatch(route)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    return _read_sink(spark, routed, ROUTED_SCHEMA).select(*columns)
