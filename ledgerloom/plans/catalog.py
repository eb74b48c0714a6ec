"""A warehouse as versioned snapshots: a manifest maps each table to the files that hold it.

Tables are written as parquet into fresh folders and never modified afterwards. A commit
writes the next manifest version with Spark's own job commit, so a version becomes visible
only once it is complete; readers resolve the newest version once and read exactly the files it
lists. An interrupted commit therefore leaves the previous snapshot current, an append only
adds a folder to a table's list, and replacing one partition of a table swaps that partition's
folder while the others stay untouched. Where the rows to replace share a file with others, the file
stays as it is and the manifest notes which of its rows no longer count.

The manifest also keeps each part's number of rows and largest id, read from the parquet footers when
the part is added, so that neither a summary nor the next free id needs a scan.
"""

from __future__ import annotations

import uuid
from dataclasses import astuple, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schema import TABLE_IDS, TABLE_SCHEMAS
from ledgerloom.sources.tables import conform

MANIFEST = "_manifest"
DRAFTS = "_drafts"
_ENTRY = "table string, path string, base string, without array<string>, rows bigint, last_id bigint"


@dataclass(frozen=True)
class Part:
    """One folder or file of a table; ``base`` is the table root when ``path`` is a partition.

    Rows that meet one of the SQL conditions ``without`` are no longer in the table. ``rows`` and
    ``last_id`` are the number of rows and the largest id, where known.
    """

    path: str
    base: str | None = None
    without: tuple[str, ...] = ()
    rows: int | None = None
    last_id: int | None = None

    def hide(self, condition: str) -> Part:
        if condition in self.without:
            return self
        return replace(self, without=(*self.without, condition), rows=None, last_id=None)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._snapshot: tuple[int, dict[str, list[Part]]] | None = None

    # --- reading -----------------------------------------------------------------------
    def _files(self, path: str):
        """Hadoop's path and file system for a path of this warehouse."""
        fs = self.spark._jvm.org.apache.hadoop.fs
        target = fs.Path(path)
        return target, fs.FileContext.getFileContext(target.toUri(), self.spark._jsc.hadoopConfiguration())

    def _latest_version(self) -> int:
        """The newest version. Versions have no gaps, so a few look-ups find the last without listing them."""
        def exists(version: int) -> bool:
            path, files = self._files(f"{self.root}/{MANIFEST}/version={version}")
            return files.util().exists(path)

        missing = 1
        while exists(missing):
            missing *= 2
        last = missing // 2
        while missing - last > 1:
            middle = (last + missing) // 2
            last, missing = (middle, missing) if exists(middle) else (last, middle)
        return last

    def snapshot(self, refresh: bool = False) -> tuple[int, dict[str, list[Part]]]:
        """The version this handle reads and its table -> parts map (metadata only).

        The manifest is resolved once and reused until this handle commits or ``refresh`` is
        asked for, so one load reads one consistent snapshot throughout.
        """
        if self._snapshot is None or refresh:
            self._snapshot = self._resolve()
        version, tables = self._snapshot
        return version, {k: list(v) for k, v in tables.items()}

    def _resolve(self) -> tuple[int, dict[str, list[Part]]]:
        version = self._latest_version()
        tables: dict[str, list[Part]] = {}
        if version:
            for r in self.spark.read.schema(_ENTRY).json(f"{self.root}/{MANIFEST}/version={version}").collect():
                parts = tables.setdefault(r["table"], [])
                if r["path"] is not None:
                    parts.append(Part(r["path"], r["base"], tuple(r["without"] or ()), r["rows"], r["last_id"]))
        return version, tables

    def tables(self) -> list[str]:
        return sorted(self.snapshot()[1])

    def read(self, name: str, parts: list[Part] | None = None) -> DataFrame:
        """A table of the current snapshot (or of the given parts), conformed to its schema."""
        if parts is None:
            parts = self.snapshot()[1].get(name)
            if parts is None:
                raise KeyError(f"table {name!r} is not in the warehouse at {self.root}")
        return read_parts(self.spark, name, parts)

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL over the current snapshot. Tables are named in braces, as in ``{fact_payroll}``;
        they are handed to this query alone, so the session's own views are neither seen nor replaced."""
        _, tables = self.snapshot()
        named = {n: read_parts(self.spark, n, parts) for n, parts in tables.items() if f"{{{n}}}" in query}
        return self.spark.sql(query, **named)

    def row_count(self, name: str) -> int:
        """Rows of a table, from the manifest; only parts of which some rows are gone are counted."""
        parts = self.snapshot()[1][name]
        return sum(read_parts(self.spark, name, [p]).count() if p.rows is None else p.rows for p in parts)

    def last_id(self, name: str) -> int:
        """The largest id of a table, 0 if it has none, from the manifest like ``row_count``."""
        def of(part: Part) -> int:
            if part.rows is not None:
                return part.last_id or 0
            return read_parts(self.spark, name, [part]).agg(F.max(TABLE_IDS[name])).first()[0] or 0

        return max((of(p) for p in self.snapshot()[1][name]), default=0)

    # --- writing -----------------------------------------------------------------------
    def create_tables(self, schemas: dict[str, "object"]) -> list[str]:
        """Add each named table that the warehouse lacks as an empty table of its declared
        schema (existing tables are left alone); returns the names created."""
        _, tables = self.snapshot()
        missing = [n for n in schemas if n not in tables]
        if missing:
            self.commit({n: [] for n in missing})
        return missing

    def new_location(self, name: str) -> str:
        """A fresh folder for a new version of ``name``."""
        return f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"

    def commit(self, changes: dict[str, list[Part]], appends: dict[str, list[Part]] | None = None,
               base_version: int | None = None) -> int:
        """Write the next manifest: ``changes`` replace a table's parts, ``appends`` add parts.

        Tables not mentioned keep their parts. The manifest is written as a draft and then renamed,
        so a commit that stops midway leaves nothing in the way of the next one. Fails if another
        commit took the next version.
        """
        version, current = self.snapshot(refresh=True)
        if base_version is not None and base_version != version:
            raise RuntimeError(f"warehouse moved from version {base_version} to {version}")
        merged = dict(current)
        merged.update(changes)
        for name, parts in (appends or {}).items():
            merged[name] = list(merged.get(name, [])) + list(parts)
        nxt = version + 1
        rows = []
        for name, parts in merged.items():
            if parts:
                rows.extend((name, *astuple(p)) for p in parts)
            else:
                rows.append((name, None, None, None, None, None))
        manifest = self.spark.createDataFrame(rows, _ENTRY)
        draft = f"{self.root}/{DRAFTS}/{uuid.uuid4().hex}"
        manifest.coalesce(1).write.json(draft)
        self._rename(draft, f"{self.root}/{MANIFEST}/version={nxt}")
        self._snapshot = (nxt, merged)
        return nxt

    def _rename(self, source: str, target: str) -> None:
        """Move a folder; an existing target is an error and stays as it is."""
        fs = self.spark._jvm.org.apache.hadoop.fs
        new, files = self._files(target)
        files.mkdir(new.getParent(), fs.permission.FsPermission.getDirDefault(), True)
        no_options = self.spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
        files.rename(fs.Path(source), new, no_options)

    def write_table(self, name: str, df: DataFrame) -> list[Part]:
        """Write ``df`` as a new version folder of ``name``; the caller commits the parts."""
        location = self.new_location(name)
        df.write.mode("errorifexists").parquet(location)
        return measure_parts(self.spark, name, [Part(location)])

    def write_partitioned(self, name: str, df: DataFrame, column: str) -> list[Part]:
        """Write ``df`` split by ``column``; returns one part per partition written.

        The partition folders come from the file listing of the new folder (no Spark job).
        """
        location = self.new_location(name)
        df.write.mode("errorifexists").partitionBy(column).parquet(location)
        listed = self.spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else self.spark.read
        folders = set()
        for f in listed.parquet(location).inputFiles():
            for piece in f.split("/"):
                if piece.startswith(f"{column}="):
                    folders.add(piece)
        return measure_parts(self.spark, name, [Part(f"{location}/{piece}", location) for piece in sorted(folders)])


def measure_parts(spark: SparkSession, name: str, parts: list[Part]) -> list[Part]:
    """The parts with their number of rows and, for tables with an id, the largest one.

    A session of its own lets Spark answer from the parquet footers; no column is read.
    """
    id_column = TABLE_IDS.get(name)
    if id_column is None or not parts:
        return parts
    footers = spark.newSession()
    footers.conf.set("spark.sql.sources.useV1SourceList", "")
    footers.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    frames = [
        footers.read.schema(f"{id_column} bigint").parquet(p.path)
        .agg(F.coalesce(F.count(F.lit(1)), F.lit(0)).alias("rows"), F.max(id_column).alias("last_id"))
        .select(F.lit(i).alias("part"), "rows", "last_id")
        for i, p in enumerate(parts)]
    found = {r["part"]: r for r in reduce(DataFrame.unionByName, frames).collect()}
    return [replace(p, rows=found[i]["rows"], last_id=found[i]["last_id"]) for i, p in enumerate(parts)]


def read_parts(spark: SparkSession, name: str, parts: list[Part]) -> DataFrame:
    """Read a table's parts; partitions of one base folder are read in a single scan.

    Tables with a declared schema are read with it, so folders written from empty results
    (no data files) read as empty tables instead of failing schema inference.
    """
    schema = TABLE_SCHEMAS.get(name)
    if not parts:
        if schema is None:
            raise KeyError(f"table {name!r} has no data")
        return spark.createDataFrame([], schema)
    groups: dict[tuple, list[str]] = {}
    for p in parts:
        groups.setdefault((p.base, p.without), []).append(p.path)
    frames = []
    for (base, without), paths in groups.items():
        reader = spark.read if schema is None else spark.read.schema(schema)
        frame = conform((reader if base is None else reader.option("basePath", base)).parquet(*paths), name)
        for condition in without:
            frame = frame.where(f"NOT coalesce({condition}, false)")
        frames.append(frame)
    return reduce(lambda a, b: a.unionByName(b), frames)


def partition_value(part: Part, column: str) -> str | None:
    """The partition value a part holds (text), or None when the part is not a partition."""
    if part.base is None:
        return None
    tail = part.path.rstrip("/").rsplit("/", 1)[-1]
    key, _, value = tail.partition("=")
    return value if key == column else None


def seed_warehouse(spark: SparkSession, root: str, tables: dict[str, str]) -> Warehouse:
    """Start a warehouse whose first snapshot points at existing parquet files (no copy)."""
    wh = Warehouse(spark, root)
    wh.commit({name: measure_parts(spark, name, [Part(path)]) for name, path in tables.items()})
    return wh
