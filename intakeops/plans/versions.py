"""Table versions of a source, switched by one commit marker.

Parquet has no multi-table transactions, so a purge of seven tables publishes
them as one new *version*:

1. the new files are written under ``<source>/_versions/<n>/``;
2. a manifest ``_versions/manifest-<n>.json`` says of every table which folders
   hold it and which files in them have been replaced;
3. the empty marker ``_versions/COMMITTED-<n>`` is created.

Readers take the highest committed version, so they see either the old
version or the new one, never a mix.  A failure before step 3 leaves the old
version live and readable; a rerun writes the same version again.  Nothing
is ever renamed over or deleted, and one writer at a time is assumed.  Files
of superseded versions stay until the storage's own retention removes them.

File operations use the Hadoop FileSystem API of the session, so the same
code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession

VERSIONS_DIR = "_versions"
COMMIT_PREFIX = "COMMITTED-"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def committed_versions(spark: SparkSession, source: str) -> list[int]:
    root = f"{source.rstrip('/')}/{VERSIONS_DIR}"
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(COMMIT_PREFIX) and name[len(COMMIT_PREFIX):].isdigit():
            out.append(int(name[len(COMMIT_PREFIX):]))
    return sorted(out)


def current_manifest(spark: SparkSession, source: str) -> dict | None:
    """The manifest of the newest committed version, or None for a plain source."""
    done = committed_versions(spark, source)
    if not done:
        return None
    return json.loads(read_text(spark, f"{source.rstrip('/')}/{VERSIONS_DIR}/manifest-{done[-1]}.json"))


def next_version(spark: SparkSession, source: str) -> int:
    done = committed_versions(spark, source)
    return (done[-1] if done else 0) + 1


def version_dir(source: str, version: int) -> str:
    return f"{source.rstrip('/')}/{VERSIONS_DIR}/{version}"


@dataclass(frozen=True)
class TableFiles:
    """A table in one version: all files in its folders but the replaced ones, which are named as Spark names them."""

    folders: tuple[str, ...]
    replaced: tuple[str, ...] = ()


def table_files(spark: SparkSession, source: str, name: str) -> TableFiles:
    """The files of table ``name`` in the live version of ``source``."""
    listed = (current_manifest(spark, source) or {"tables": {}})["tables"].get(name)
    if listed is None:
        return TableFiles((f"{source.rstrip('/')}/{name}.parquet",))
    if isinstance(listed, str):
        return TableFiles((listed,))
    return TableFiles(tuple(listed["folders"]), tuple(listed["replaced"]))


def live_files(spark: SparkSession, files: TableFiles) -> TableFiles:
    """The same table without folders in which every file has been replaced; the first folder stays, as new rows arrive there."""
    def names(path: str) -> set[str]:
        fs, p = _fs(spark, path)
        found = [quote(status.getPath().getName()) for status in fs.listStatus(p)]
        return {name for name in found if not name.startswith(("_", "."))}

    gone = {name.rsplit("/", 1)[1] for name in files.replaced}
    folders, dropped = [], set()
    for i, path in enumerate(files.folders):
        fs, p = _fs(spark, path)
        if names(path) <= gone and (i or fs.getFileStatus(p).isFile()):
            dropped |= names(path)
        else:
            folders.append(path)
    return TableFiles(tuple(folders), tuple(name for name in files.replaced if name.rsplit("/", 1)[1] not in dropped))


def publish(spark: SparkSession, source: str, version: int, tables: dict[str, TableFiles]) -> dict:
    """Write the manifest of ``version``, which says where each of ``tables`` lies, and commit it."""
    root = f"{source.rstrip('/')}/{VERSIONS_DIR}"
    manifest = {"version": version, "tables": {name: asdict(files) for name, files in tables.items()}}
    write_text(spark, f"{root}/manifest-{version}.json", json.dumps(manifest, sort_keys=True))
    write_text(spark, f"{root}/{COMMIT_PREFIX}{version}", "")
    return manifest
