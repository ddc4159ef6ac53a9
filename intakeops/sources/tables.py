"""Reading the intake tables with their declared schemas.

A *source* is a directory holding one Parquet dataset per table,
``<source>/<table>.parquet``.  A source that has been through a published
purge also holds committed versions; tables are then read from the files that
the newest committed manifest leaves (see ``intakeops.plans.versions``).

Reading never casts: a dataset that lacks a declared column, or stores one
with another type, fails with ``SchemaMismatch``.  Columns the declaration
does not know are kept, so wider production tables pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intakeops.plans import versions
from intakeops.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry a declared column with its declared type."""


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is present with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name} {f.dataType.simpleString()}")
        elif found[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def footer_schemas(spark: SparkSession, path: str) -> list[T.StructType]:
    """The different schemas that the files of a Parquet dataset are stored with.

    Read from the footers: on the driver for a single file, by a Spark job for a
    folder of files.  Empty for a partitioned folder (whose partition columns are
    in no footer) and for a path that only Spark can open; Spark then infers the
    schema itself.
    """
    import pyarrow as pa
    from pyarrow import fs as pafs
    from pyspark.sql.pandas.types import from_arrow_schema

    try:
        filesystem, base = pafs.FileSystem.from_uri(path)
        info = filesystem.get_file_info(base)
    except (pa.ArrowException, OSError):
        return []
    if info.type == pafs.FileType.NotFound:
        return []
    files = [base]
    if info.type == pafs.FileType.Directory:
        entries = [e for e in filesystem.get_file_info(pafs.FileSelector(base)) if not e.base_name.startswith(("_", "."))]
        if any(e.type != pafs.FileType.File for e in entries):
            return []
        files = [e.path for e in entries]

    def stored(batches):
        import pyarrow.parquet as pq

        for batch in batches:
            found = []
            for name in batch.column(0).to_pylist():
                with filesystem.open_input_file(name) as f:
                    found.append(pq.read_schema(f).remove_metadata().serialize().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["schema"])

    one = [pa.RecordBatch.from_arrays([pa.array(files, pa.string())], ["file"])]
    if len(files) == 1:
        found = {s for batch in stored(one) for s in batch.column(0).to_pylist()}
    elif files:
        listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 2 * spark.sparkContext.defaultParallelism))
        found = {bytes(r.schema) for r in listed.mapInArrow(stored, "schema binary").distinct().collect()}
    else:
        found = set()
    return [from_arrow_schema(pa.ipc.read_schema(pa.py_buffer(s)), prefer_timestamp_ntz=True) for s in sorted(found)]


def read_table(spark: SparkSession, source: str, name: str, file_column: str | None = None) -> DataFrame:
    """Scan one intake table, checking every file of it against the declared schema.

    Columns that only some of the files have are kept, null in the others.
    ``file_column`` adds the file that each row lies in.  Catalyst then prunes
    columns and pushes filters into the scan as usual.
    """
    files = versions.table_files(spark, source, name)
    declared = TABLE_SCHEMAS.get(name)
    stored = [footer_schemas(spark, folder) for folder in files.folders]
    columns: dict[str, T.StructField] = {}
    for schema in [schema for of_folder in stored for schema in of_folder]:
        if declared is not None:
            check_schema(name, schema, declared)
        for field in schema.fields:
            columns.setdefault(field.name, field)
    # One scan reads all folders; partitioned ones, whose columns are in no footer, are read each on its own.
    scans = [spark.read.schema(T.StructType(list(columns.values()))).parquet(*files.folders)] if all(stored) else [
        spark.read.parquet(folder) for folder in files.folders]
    whole = None
    for df in scans:
        if declared is not None and not all(stored):
            check_schema(name, df.schema, declared)
        file = F.col("_metadata.file_path")
        if files.replaced:  # settled when the files are listed, so replaced ones are never opened
            df = df.filter(~file.isin(*files.replaced))
        if file_column:
            df = df.select("*", file.alias(file_column))
        whole = df if whole is None else whole.unionByName(df, allowMissingColumns=True)
    return whole


class Tables:
    """Lazy access to the tables of one source: ``Tables(spark, src).form``."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source, name)
        return self._cache[name]
