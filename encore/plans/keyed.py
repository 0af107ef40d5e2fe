"""Tables kept by key range, so that a merge costs what it changes.

Every file of such a table holds a range of keys, and a list of the files with their ranges
and row counts says which of them count.  A merge finds the files that its keys fall into,
writes those anew and leaves all others in place.  A file that would grow beyond a set
number of rows is split, so the cost of a merge does not grow with the table.

Each change adds a new version of the list, a single small JSON file for all tables of a
location, which takes no Spark job to write.  So the changes of a merge become visible together, readers see a whole version,
and a merge that fails leaves nothing but files that are in no list.  Two merges at a time
cannot both add the same version; the later one fails and can be repeated.

Where a load brings all keys of a range, the range is cut out of the files it lies in: their
other rows stay where they are and are read past the gap.

A run that commits many such ranges in order can write the rows of all of them first
(``prepare``).  Each commit then only lists what it takes of them, and a few rows for a log fit
into the list itself, so it writes one small file.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a file; merges touch whole files, and a scan opens each one.  A task sorts the rows of a
#: file, so they must fit in its memory: text rows take up many times what they do in the file.
FILE_ROWS = 500_000
LOWEST = -(1 << 63)
LIST_SCHEMA = "table string, path string, low bigint, high bigint, row_count bigint, partly boolean, listed string"
#: So many rows are kept in the list itself before they go to a file.
LISTED_ROWS = 200


@dataclass(frozen=True)
class Part:
    """The rows of a file whose keys lie between ``low`` and ``high``; ``partly`` if it holds others, too.

    A part without a file has its rows in ``listed``: their schema, then one JSON object per line.
    """

    table: str
    path: str
    low: int
    high: int
    row_count: int
    partly: bool = False
    listed: str | None = None

    def without(self, low: int, high: int) -> list[Part]:
        """What is left of this part when a range of keys is cut out."""
        if high < self.low or low > self.high:
            return [self]
        rest = [replace(self, high=low - 1, partly=True), replace(self, low=high + 1, partly=True)]
        return [p for p in rest if p.low <= p.high]


@dataclass
class Change:
    """Rows to merge into a table: ``combine(current, batch)`` gives the new rows of the keys in ``batch``.

    ``spread`` names a column by which the rows of one crowded key are split over files.
    ``settle`` is applied to what ``combine`` gives once the rows of each key lie together in
    one partition, so that it needs no shuffle of its own; it keeps the rows in order of the key.
    ``keys`` has the keys whose rows may change, if those are not all keys of the batch.
    ``within`` is a range that all keys of the batch lie in and outside which nothing changes;
    without it, ``batch`` is read several times.  ``rows`` is about how many rows the range will
    have, to choose the number of files; if it is not known, their bytes decide.
    """

    batch: DataFrame
    key: str
    combine: Callable[[DataFrame, DataFrame], DataFrame]
    spread: str | None = None
    settle: Callable[[DataFrame], DataFrame] | None = None
    keys: DataFrame | None = None
    within: tuple[int, int] | None = None
    rows: int | None = None


@dataclass
class Prepared:
    """New rows of a range of keys, written but in no list yet.

    They replace what ``version`` has in that range, and hold good as long as only they are added.
    """

    version: int
    parts: dict[str, list[Part]]


@dataclass
class Take:
    """Replace a table's rows between two keys by prepared ones."""

    prepared: Prepared
    low: int
    high: int

    def parts(self, table: str, current: list[Part]) -> list[Part]:
        kept = [rest for p in current for rest in p.without(self.low, self.high)]
        for whole in self.prepared.parts[table]:
            low, high = max(whole.low, self.low), min(whole.high, self.high)
            if low > high:
                continue
            for p in [p for p in kept if p.path == whole.path and p.high == low - 1]:  # what the range before took of this file
                kept.remove(p)
                low = p.low
            kept.append(replace(whole, low=low, high=high, partly=(low, high) != (whole.low, whole.high)))
        return kept


@dataclass
class Note:
    """Add one row, given as a JSON object, to a small table under ``key``."""

    schema: str
    row: str
    key: int
    column: str


def number(key: str) -> Column:
    """A key as a number; text that is none comes before all numbers."""
    return F.coalesce(F.col(key).try_cast("bigint"), F.lit(LOWEST))


def touched(parts: list[Part], keys: DataFrame) -> set[int]:
    """Indexes of the parts (in order of keys) that hold one of the ``keys`` or would take it up.

    A key between two parts, or after the last, belongs to the one before it.
    """
    lows, highs = (np.array([getattr(p, side) for p in parts], np.int64) for side in ("low", "high"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column(0).to_numpy()
            last = np.maximum(np.searchsorted(lows, key, "right") - 1, 0)
            first = np.minimum(np.searchsorted(highs, key, "left"), last)
            found = np.unique(np.stack([first, last]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in found], names=["first", "last"])

    spans = keys.mapInArrow(find, "first bigint, last bigint").distinct().collect()  # at most two rows for each part
    return {i for s in spans for i in range(s["first"], s["last"] + 1)}


class KeyedTables:
    """The tables of one location, which is a folder that all executors share."""

    def __init__(self, spark: SparkSession, location: str, file_rows: int = FILE_ROWS):
        self.spark, self.location, self.file_rows = spark, location.rstrip("/"), file_rows
        self._own: tuple[int, list[Part]] = (0, [])  # as of this object's last commit

    def _lists(self) -> dict[int, str]:
        try:
            files = self.spark.read.schema(LIST_SCHEMA).json(f"{self.location}/_versions").inputFiles()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {int(re.search(r"/version=(\d+)\.json$", f)[1]): f for f in files}

    def current(self) -> tuple[int, list[Part]]:
        """The newest version and its parts, in order of keys."""
        lists = self._lists()
        if not lists:
            return 0, []
        version = max(lists)
        rows = self.spark.read.schema(LIST_SCHEMA).json(lists[version]).collect()  # one row per file
        return version, sorted((Part(**r.asDict()) for r in rows), key=lambda p: (p.table, p.low, p.high))

    def _commit(self, version: int, parts: list[Part]) -> None:
        """Add a version of the list: written under a hidden name, then renamed, so that readers see all of it or nothing."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        target = path(f"{self.location}/_versions/version={version}.json")
        hidden = path(f"{self.location}/_versions/.{uuid.uuid4().hex}")
        files = target.getFileSystem(self.spark._jsc.hadoopConfiguration())
        out = files.create(hidden, False)
        try:
            out.write(bytearray("\n".join(json.dumps(asdict(p)) for p in parts), "utf-8"))
        finally:
            out.close()
        if files.exists(target) or not files.rename(hidden, target):
            files.delete(hidden, False)
            raise RuntimeError(f"another merge has added {target.toString()}")
        self._own = version, parts

    def _scan(self, parts: list[Part], key: str | None, like: DataFrame | None = None) -> DataFrame:
        """The rows of ``parts``; without any, no rows with the columns of ``like``."""
        whole = [p.path for p in parts if not p.partly and p.listed is None]
        scans = [self.spark.read.parquet(*whole)] if whole else []
        for schema, *rows in (p.listed.split("\n") for p in parts if p.listed is not None):
            lines = self.spark.createDataFrame([(r,) for r in rows], "row string")
            scans.append(lines.select(F.from_json("row", schema).alias("row")).select("row.*"))
        for p in (p for p in parts if p.partly):
            scan = self.spark.read.parquet(p.path)
            place = F.col(key) if dict(scan.dtypes)[key] == "bigint" and p.low > LOWEST else number(key)  # the plain column prunes the scan
            scans.append(scan.where(place.between(p.low, p.high)))
        if not scans:
            return like.limit(0)
        out = scans[0]
        for scan in scans[1:]:
            out = out.unionByName(scan)
        return out

    def exists(self, table: str) -> bool:
        return any(p.table == table for p in self.current()[1])

    def read(self, table: str, key: str = "uid") -> DataFrame:
        """The table as of its newest version; later merges do not change what the result reads."""
        parts = [p for p in self.current()[1] if p.table == table]
        if not parts:
            raise ValueError(f"no table {table} in {self.location}")
        return self._scan(parts, key)

    def _write(self, table: str, rows: DataFrame, key: str, spread: str | None, files: int | None,
               settle: Callable[[DataFrame], DataFrame] | None = None) -> list[Part]:
        """Write ``rows`` to so many files, or as many as their bytes need, and list them."""
        folder = f"{self.location}/{table}/{uuid.uuid4().hex}"
        if settle:  # by the plain column, which the partitions of a window by key match
            rows = settle(rows.repartitionByRange(*([files] if files else []), F.col(key)))
        else:
            order = [number(key), *([F.col(spread)] if spread else [])]
            rows = rows.repartitionByRange(*([files] if files else []), *order).sortWithinPartitions(*order)
        rows.write.option("maxRecordsPerFile", 2 * self.file_rows).parquet(folder)
        place = number(key)
        found = self.spark.read.schema(rows.schema).parquet(folder).groupBy(F.col("_metadata.file_path").alias("path")).agg(
            F.min(place).alias("low"), F.max(place).alias("high"), F.count(F.lit(1)).alias("row_count")).collect()
        return [Part(table, **r.asDict()) for r in found]

    def _files(self, rows: int) -> int:
        return max(1, -(-rows // self.file_rows))

    def _changed(self, table: str, parts: list[Part], change: Change) -> list[Part]:
        """The parts of ``table`` after a change."""
        if change.within:
            files = None if change.rows is None else self._files(change.rows)
            low, high = change.within
            kept = [rest for p in parts for rest in p.without(low, high)]
            inside = [replace(p, low=max(low, p.low), high=min(high, p.high), partly=True) for p in parts if p.low <= high and p.high >= low]
        else:
            keys = (change.batch if change.keys is None else change.keys).select(number(change.key).alias("key"))
            hit = touched(parts, keys) if parts else set()
            kept, inside = [p for i, p in enumerate(parts) if i not in hit], [parts[i] for i in sorted(hit)]
            files = self._files(change.batch.count() + sum(p.row_count for p in inside))
        current = self._scan(inside, change.key, like=change.batch)
        return kept + self._write(table, change.combine(current, change.batch), change.key, change.spread, files, change.settle)

    def prepare(self, changes: dict[str, Change]) -> Prepared:
        """Write the rows that changes ``within`` a range give, for ``merge`` to take range by range."""
        version, parts = self.current()
        self._own = version, parts
        before = {p.path for p in parts}
        new = {table: self._changed(table, [p for p in parts if p.table == table], change) for table, change in changes.items()}
        return Prepared(version, {table: [p for p in found if p.path not in before] for table, found in new.items()})

    def _noted(self, table: str, parts: list[Part], note: Note) -> list[Part]:
        """The parts of ``table`` with one more row in the list; when these are many, they go to a file."""
        mine = [p for p in parts if p.listed is not None and p.low == note.key]
        lines = [line for p in mine for line in p.listed.split("\n")[1:]] + [note.row]
        new = [Part(table, "", note.key, note.key, len(lines), listed="\n".join([note.schema, *lines]))]
        if len(lines) >= LISTED_ROWS:
            new = self._write(table, self._scan(new, note.column), note.column, None, 1)
        return [p for p in parts if p not in mine] + new

    def merge(self, changes: dict[str, Change | Take | Note]) -> None:
        """Apply a change to each of the named tables; all become visible at once."""
        taken = [c.prepared for c in changes.values() if isinstance(c, Take)]
        # Prepared rows fit one version only; if another was added since, the commit fails.
        version, parts = self._own if taken and all(t.version == self._own[0] for t in taken) else self.current()
        if any(t.version != version for t in taken):
            raise RuntimeError(f"the tables in {self.location} changed after rows were prepared for them")
        for table, change in changes.items():
            mine = [p for p in parts if p.table == table]
            apply = {Take: lambda: change.parts(table, mine), Note: lambda: self._noted(table, mine, change)}
            parts = [p for p in parts if p.table != table] + apply.get(type(change), lambda: self._changed(table, mine, change))()
        self._commit(version + 1, parts)
        for t in taken:
            t.version = version + 1

    def compact(self, tables: dict[str, tuple[str, str | None]]) -> None:
        """Write neighbouring parts with few rows, and those read only partly, into full files.

        ``tables`` gives the key of each table and the column that splits crowded keys, or None.
        """
        version, parts = self.current()
        before = parts
        for table, (key, spread) in tables.items():
            groups: list[list[Part]] = [[]]
            for p in (p for p in parts if p.table == table):
                if p.partly or p.listed is not None or 2 * p.row_count < self.file_rows:
                    groups[-1].append(p)
                elif groups[-1]:
                    groups.append([])
            for small in groups:
                if len(small) > 1 or any(p.partly or p.listed is not None for p in small):
                    new = self._write(table, self._scan(small, key), key, spread, self._files(sum(p.row_count for p in small)))
                    parts = [p for p in parts if p not in small] + new
        if parts is not before:
            self._commit(version + 1, parts)
