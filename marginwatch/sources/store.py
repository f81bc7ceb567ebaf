"""Layered table storage (bronze, silver, gold) with whole-table replacement.

A table lives in ``<root>/<layer>/<name>/``. Every write goes to a fresh version
folder and becomes current only after Spark's job commit succeeded, by adding an
empty marker file ``_commits/<sequence>-<version>``. Readers take the newest
marker, so

* a table is replaced whole, never appended to;
* a write that dies half-way leaves a version nobody points at, and a rerun simply
  writes a new one;
* a reader never sees a table while it is being replaced.

Superseded versions are left in place for audits and time travel, except where
personal data is erased; the library never deletes data it did not create in the
same run.

The root must be a folder every executor can reach (HDFS, object store or a
shared mount). ``warehouse_root`` derives it from the cluster's
``spark.checkpoint.dir`` unless ``spark.marginwatch.warehouse`` names one.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.marginwatch.warehouse"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("set spark.checkpoint.dir (a folder shared by all executors) or " + WAREHOUSE_CONF)
    return value.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    value = spark.conf.get(WAREHOUSE_CONF, None)
    if value:
        return value.rstrip("/")
    return f"{shared_dir(spark)}/marginwatch"


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """A warehouse folder of its own for each source folder, so runs over
    different inputs never share tables."""
    tail = data_dir.rstrip("/").rsplit("/", 1)[-1] or "data"
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in tail)
    return f"{warehouse_root(spark)}/{safe}-{tag}"


class _Fs:
    """The few Hadoop file-system calls the store needs."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def touch(self, path: str) -> None:
        p, fs = self._path(path)
        fs.create(p, False).close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file that appears under its name only when complete."""
        folder, name = path.rsplit("/", 1)
        unfinished, fs = self._path(f"{folder}/.{name}")
        out = fs.create(unfinished, False)
        out.write(bytearray(text, "utf-8"))
        out.close()
        if not fs.rename(unfinished, self._path(path)[0]):
            raise OSError(f"cannot publish {path}")

    def read_text(self, path: str) -> str:
        p, fs = self._path(path)
        source = fs.open(p)
        text = self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        source.close()
        return text

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def delete_folder(self, path: str) -> None:
        p, fs = self._path(path)
        fs.delete(p, True)

    def list_names(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]


class TableStore:
    """Bronze, silver and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark)
        self._written: set[str] = set()  # version folders that this object made

    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _commit_dir(self, layer: str, name: str) -> str:
        return f"{self.table_path(layer, name)}/_commits"

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace table ``layer.name`` whole with ``df``; returns the stored rows."""
        version = f"v-{uuid.uuid4().hex}"
        path = f"{self.table_path(layer, name)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._written.add(path)
        writer.parquet(path)
        self._make_current(layer, name, version)
        return self.spark.read.schema(df.schema).parquet(path)

    def _make_current(self, layer: str, name: str, version: str) -> None:
        self._fs.touch(f"{self._commit_dir(layer, name)}/{time.time_ns():020d}-{version}")

    def current_version(self, layer: str, name: str) -> str | None:
        markers = sorted(self._fs.list_names(self._commit_dir(layer, name)))
        if not markers:
            return None
        return markers[-1].split("-", 1)[1]

    def folders(self, layer: str, name: str) -> list[str]:
        """Folders, relative to the table's own, that hold its current rows."""
        version = self.current_version(layer, name)
        return [] if version is None else [version]

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.folders(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        folders = self.folders(layer, name)
        if not folders:
            raise FileNotFoundError(f"table {layer}.{name} has never been written under {self.root}")
        return self.spark.read.parquet(*[f"{self.table_path(layer, name)}/{folder}" for folder in folders])

    def superseded(self, layer: str, name: str) -> list[str]:
        """Folders of older versions, finished or not, that are still stored."""
        path, current = self.table_path(layer, name), {f.split("/")[0] for f in self.folders(layer, name)}
        return [f"{path}/{v}" for v in self._fs.list_names(path) if v.startswith("v-") and v not in current]

    def drop_superseded(self, layer: str, name: str) -> None:
        """Remove the older versions that this object wrote itself; those of other runs stay."""
        for path in self.superseded(layer, name):
            if path in self._written:
                self._fs.delete_folder(path)

    def tables(self) -> list[tuple[str, str]]:
        found = []
        for layer in sorted(self._fs.list_names(self.root)):
            for name in sorted(self._fs.list_names(f"{self.root}/{layer}")):
                if self.exists(layer, name):
                    found.append((layer, name))
        return found


class ReleaseStore(TableStore):
    """Tables that change over together and may grow by whole folders.

    Whoever opens the store reads the newest release, and keeps reading it however many follow.
    Tables written through it are seen by its holder alone until :meth:`publish` names all of their
    folders in one marker file. What a stopped run has written is never read by anybody.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        markers = sorted(name for name in self._fs.list_names(f"{self.root}/_releases") if not name.startswith("."))
        lines = self._fs.read_text(f"{self.root}/_releases/{markers[-1]}").splitlines() if markers else []
        self._folders: dict[tuple[str, str], list[str]] = {}
        for line in lines:
            layer, name, folder = line.split("\t")
            self._folders.setdefault((layer, name), []).append(folder)

    def _make_current(self, layer: str, name: str, version: str) -> None:
        self.set_folders(layer, name, [version])

    def folders(self, layer: str, name: str) -> list[str]:
        return list(self._folders.get((layer, name), []))

    def set_folders(self, layer: str, name: str, folders: list[str]) -> None:
        """Let the table consist of these folders, in which rows are stored already."""
        self._folders[layer, name] = list(folders)

    def current_version(self, layer: str, name: str) -> str | None:
        """The folder that the table began with when it was last written whole."""
        return next(iter(self.folders(layer, name)), None)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Add rows to a table without touching those it has; returns the new rows as stored.

        They need the table's columns, in any order, and take its types.
        """
        before = self.folders(layer, name)
        if before:
            fields = self.read(layer, name).schema
            if set(df.columns) != set(fields.names):
                raise ValueError(f"{layer}.{name} has other columns: {sorted(set(df.columns) ^ set(fields.names))}")
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in fields])
        stored = self.write(df, layer, name)
        self.set_folders(layer, name, before + self.folders(layer, name))
        return stored

    def write_parts(self, df: DataFrame, layer: str, name: str, part: str) -> list[str]:
        """Store rows in one folder per value of the column ``part``, which the files leave out.

        The folders returned belong to the table once :meth:`set_folders` names them.
        """
        version = f"v-{uuid.uuid4().hex}"
        path = f"{self.table_path(layer, name)}/{version}"
        self._written.add(path)
        df.hint("rebalance", part).write.partitionBy(part).parquet(path)
        return [f"{version}/{folder}" for folder in self._fs.list_names(path) if folder.startswith(f"{part}=")]

    def publish(self) -> None:
        """Make the tables as this object sees them the newest release."""
        lines = ["\t".join((*table, folder)) for table, folders in sorted(self._folders.items()) for folder in folders]
        self._fs.write_text(f"{self.root}/_releases/{time.time_ns():020d}-{uuid.uuid4().hex}", "\n".join(lines))
