"""Versioned Parquet storage of the warehouse tables.

Parquet cannot be updated in place, and Spark refuses to overwrite a table
it is reading. Each write therefore goes to a new version folder
``<root>/<table>/v<NNNNNN>``; a ``_COMMITTED`` marker is added only after
the written rows pass the table's key checks, and readers take the newest
committed version. A failed load leaves the previous version current.

A large table can be kept in parts, such as the years of its rows. Its marker
then lists the folders that make up the version. Appending writes the new rows
alone, and changing some parts rewrites those parts; all other folders are
shared with earlier versions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_MARKER = "_COMMITTED"
# Column and folder name of a table's parts.
PART = "part"
# A part that consists of this many folders is written anew when rows are added to it.
MOST_FOLDERS = 16


class Warehouse:
    """Tables under one root folder, written as immutable committed versions."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas or {})

    # Hadoop FileSystem access, so the same code works on HDFS, object stores and local disks.
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return self._path(path).getFileSystem(conf)

    def table_root(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str, committed: bool = True) -> list[int]:
        base = self.table_root(table)
        fs = self._fs(base)
        if not fs.exists(self._path(base)):
            return []
        found = []
        for status in fs.listStatus(self._path(base)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
                marker = f"{base}/{name}/{COMMIT_MARKER}"
                if not committed or fs.exists(self._path(marker)):
                    found.append(int(name[1:]))
        return sorted(found)

    def version_path(self, table: str, version: int) -> str:
        return f"{self.table_root(table)}/v{version:06d}"

    def exists(self, table: str) -> bool:
        return bool(self.versions(table))

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """The newest committed version of ``table`` (or the given version)."""
        versions = self.versions(table)
        if not versions:
            raise FileNotFoundError(f"no committed version of {table} under {self.root}")
        v = versions[-1] if version is None else version
        folders = self.folders(table, v)
        return self._read_path(table, self.version_path(table, v)) if folders is None else self._read_folders(table, folders)

    def folders(self, table: str, version: int | None = None) -> list[str] | None:
        """The folders of a version kept in parts, relative to the table's; None if the version is one folder."""
        v = (self.versions(table) or [0])[-1] if version is None else version
        marker = self._path(f"{self.version_path(table, v)}/{COMMIT_MARKER}")
        fs = self._fs(marker.toString())
        size = fs.getFileStatus(marker).getLen() if fs.exists(marker) else 0
        if not size:
            return None
        stream = fs.open(marker)
        try:
            lines = bytes(stream.readNBytes(size)).decode().split("\n")
        finally:
            stream.close()
        return [line for line in lines[1:] if line]

    def read_parts(self, table: str, parts: Iterable[str], version: int | None = None) -> DataFrame:
        """The rows of some parts of the newest version, or of ``version``."""
        wanted = set(parts)
        return self._read_folders(table, [f for f in self.folders(table, version) or [] if part_of(f) in wanted])

    def _read_folders(self, table: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*[f"{self.table_root(table)}/{f}" for f in folders])

    def conform(self, table: str, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table's declared columns; narrowing decimals round half up."""
        schema = self.schemas.get(table)
        if schema is None:
            return df
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def write(self, table: str, df: DataFrame, check=None):
        """Write ``df`` as the next version and commit it once ``check`` passes.

        ``check`` receives the written rows read back and raises on a
        violation; the version is then left uncommitted and never read.
        Returns what ``check`` returns (the version number without a check).
        """
        wrapped = None if check is None else (lambda written: check(written[table]))
        result = self.write_many({table: df}, wrapped)
        return result[table] if check is None else result

    def write_many(self, frames: dict[str, DataFrame], check=None, parts: dict[str, Column] | None = None):
        """Write each frame as the next version of its table; commit them all once ``check`` passes.

        ``check`` receives ``{table: written rows read back}`` and raises on
        a violation, in which case no table is committed. Returns what
        ``check`` returns (without a check, each table's new version number).
        Tables in ``parts`` are kept in parts, named by that text column.
        """
        written = {table: self._write_version(table, df, (parts or {}).get(table)) for table, df in frames.items()}
        result = {table: version for table, (version, _) in written.items()}
        if check is not None:
            result = check({table: self._read_path(table, self.version_path(table, version)) if folders is None
                            else self._read_folders(table, folders) for table, (version, folders) in written.items()})
        for table, (version, folders) in written.items():
            self._commit(table, version, folders)
        return result

    def change_parts(self, table: str, rows: DataFrame, part: Column, replaced: Iterable[str] = (),
                     check: Callable[[DataFrame], object] | None = None) -> int:
        """Commit a version with ``rows`` added and the earlier rows of the ``replaced`` parts left out.

        Only ``rows`` are written; ``check`` receives them as read back. The
        other parts' folders stay as they are, unless rows come to a part that
        has MOST_FOLDERS of them: it is then written anew as one. A version
        that is not kept in parts yet is written anew in parts.
        """
        replaced, old = set(replaced), self.folders(table)
        if old is None:
            kept = self.read(table).filter(~part.isin(*replaced)) if replaced else self.read(table)
            rows, replaced, old = kept.unionByName(self.conform(table, rows)), set(), []
        version, folders = self._change_version(table, rows, part, replaced, old, None, check)
        self._commit(table, version, folders)
        return version

    def common_version(self, tables: Iterable[str]) -> int:
        """The newest version that all ``tables`` have committed (0 if none)."""
        return max(set.intersection(*[set(self.versions(table)) for table in tables]), default=0)

    def change_together(self, changes: dict[str, tuple[DataFrame, Column, Iterable[str]]]) -> int:
        """``change_parts`` of several tables (rows, part, replaced parts) that always change together.

        They build on ``common_version`` and get the same new number. A change
        that stops before all tables have committed is as if it never was.
        """
        base = self.common_version(changes)
        version = max(max(self.versions(table, committed=False), default=0) for table in changes) + 1
        written = {table: self._change_version(table, rows, part, set(replaced), (self.folders(table, base) or []) if base else [], version)
                   for table, (rows, part, replaced) in changes.items()}
        for table, (_, folders) in written.items():
            self._commit(table, version, folders)
        return version

    def _change_version(self, table: str, rows: DataFrame, part: Column, replaced: set[str], old: list[str], version: int | None,
                        check: Callable[[DataFrame], object] | None = None) -> tuple[int, list[str]]:
        """Write the next version as ``old`` folders without ``replaced`` parts, plus ``rows``; don't commit it."""
        version, new = self._write_version(table, rows, part, version)
        if check is not None:
            check(self._read_folders(table, new))
        gained = set(map(part_of, new)) - replaced
        full = {name for name, n in Counter(map(part_of, old)).items() if n >= MOST_FOLDERS and name in gained}
        if full:
            merged = self._read_folders(table, [f for f in [*old, *new] if part_of(f) in full])
            new = [f for f in new if part_of(f) not in full] + self._write_version(table, merged, part, version, "/merged")[1]
        return version, [f for f in old if part_of(f) not in replaced | full] + new

    def _write_version(self, table: str, df: DataFrame, part: Column | None, version: int | None = None,
                       inside: str = "") -> tuple[int, list[str] | None]:
        """Write ``df`` as the next version without committing it; its number, and its folders if kept in parts."""
        version = version or (self.versions(table, committed=False) or [0])[-1] + 1
        path, rows = self.version_path(table, version) + inside, self.conform(table, df)
        if part is None:
            rows.write.mode("errorifexists").option("compression", "zstd").parquet(path)
            return version, None
        rows.withColumn(PART, part).write.mode("errorifexists").option("compression", "zstd").partitionBy(PART).parquet(path)
        found = [status.getPath().getName() for status in self._fs(path).listStatus(self._path(path))]
        return version, sorted(f"v{version:06d}{inside}/{name}" for name in found if name.startswith(f"{PART}="))

    def _commit(self, table: str, version: int, folders: list[str] | None) -> None:
        """Add the marker, in one step, that makes a version current; it names the folders of a table kept in parts."""
        marker = f"{self.version_path(table, version)}/{COMMIT_MARKER}"
        if folders is None:
            self._fs(marker).create(self._path(marker)).close()
            return
        draft = f"{marker}.draft"
        stream = self._fs(marker).create(self._path(draft))
        stream.write(bytearray("\n".join(["parts", *folders, ""]).encode()))
        stream.close()
        self._fs(marker).rename(self._path(draft), self._path(marker))

    def _read_path(self, table: str, path: str) -> DataFrame:
        reader = self.spark.read.schema(self.schemas[table]) if table in self.schemas else self.spark.read
        return reader.parquet(path)

    def create_empty(self, table: str) -> int:
        """Commit an empty version with the declared schema (drop and recreate)."""
        schema = self.schemas[table]
        return self.write(table, self.spark.createDataFrame([], schema))


def part_of(folder: str) -> str:
    """The part that a folder of ``Warehouse.folders`` belongs to."""
    return folder.rsplit(f"{PART}=", 1)[1]
