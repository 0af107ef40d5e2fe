"""Token ids in binary files that a training job can read in any order.

A file is a row of records, and a record is one document's sequence in a frame::

    length of the sequence    8 bytes, unsigned
    checksum of the length    4 bytes
    sequence                  1 or 0 (2 bytes; whether the document has an id), bytes per
                              token id (2 bytes), the document's id (8 bytes, signed), then
                              the token ids, unsigned
    checksum of the sequence  4 bytes

All numbers are little-endian.  Token ids take two bytes each where all of a document's fit.  Checksums are CRC-32 values, rotated and shifted by a constant
so that data that holds checksums itself is not mistaken for a frame.

Where each record begins stands in an index apart from the files.  It is a Parquet table, so
a reader can shuffle, filter or split it and then fetch just those records.  The index also
says which files count: a task that is run again writes a new file, and one left by a lost
attempt is in no index.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.encoders import encoder

HEAD, CHECK, DOCUMENT = struct.Struct("<QI"), struct.Struct("<I"), struct.Struct("<HHq")
#: Neighbouring records are fetched together up to about this many bytes.
READ_BYTES = 8 << 20
#: Rows per Arrow batch that a task gives back.
BATCH_ROWS = 10_000

INDEX = pa.schema([("id", pa.int64()), ("file_number", pa.int32()), ("file", pa.string()), ("offset", pa.int64()), ("bytes", pa.int64()),
                   ("n_tokens", pa.int64()), ("before", pa.int64())])
INDEX_SQL = "id bigint, file_number int, file string, offset bigint, bytes bigint, n_tokens bigint, before bigint"


def checksum(data: bytes) -> int:
    """The masked CRC-32 of ``data``."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(doc: int | None, ids: bytes) -> bytes:
    """The record of one document, with its token ids given in four bytes each."""
    numbers = np.frombuffer(ids, "<u4")
    if not len(numbers) or numbers.max() < 1 << 16:
        numbers = numbers.astype("<u2")
    sequence = DOCUMENT.pack(doc is not None, numbers.itemsize, doc or 0) + numbers.tobytes()
    length = struct.pack("<Q", len(sequence))
    return b"".join([length, CHECK.pack(checksum(length)), sequence, CHECK.pack(checksum(sequence))])


def unframed(record: bytes) -> tuple[int | None, bytes]:
    """Document id and token ids (four bytes each) of a record; raises ``ValueError`` if it is damaged."""
    length, length_check = HEAD.unpack_from(record)
    sequence = record[HEAD.size : -CHECK.size]
    if length_check != checksum(record[:8]) or length != len(sequence) or CHECK.unpack(record[-CHECK.size :])[0] != checksum(sequence):
        raise ValueError("damaged record: lengths or checksums do not agree")
    known, width, doc = DOCUMENT.unpack_from(sequence)
    ids = np.frombuffer(sequence, f"<u{width}", offset=DOCUMENT.size).astype("<u4")
    return doc if known else None, ids.tobytes()


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of all documents, each with ``end_id`` after them, to files in ``folder`` in ascending order of ids.

    Each task sorts and writes one range of ids to one file, so files are about as large as
    Spark's shuffle partitions.  ``folder`` is new, and is one that pyarrow can open from every
    executor, such as a shared mount, HDFS or an object store.

    Null texts count as empty, so they are ``end_id`` alone.  Rows without an id come first;
    repeated ids lie next to each other.  An empty table gives an index without rows.  Other
    columns of ``docs`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = encoder(tokenizer).ids, struct.pack("<I", end_id)
        number = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        name, offset, before, rows = f"{number:06}-{uuid.uuid4().hex}.tokens", 0, 0, []
        store.create_dir(base, recursive=True)
        with store.open_output_stream(f"{base}/{name}") as out:
            for batch in batches:
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    found = ids(text.as_py()) + end
                    record = framed(doc, found)
                    out.write(record)
                    rows.append({"id": doc, "file_number": number, "file": name, "offset": offset, "bytes": len(record), "n_tokens": len(found) // 4, "before": before})
                    offset, before = offset + len(record), before + len(found) // 4
                    if len(rows) == BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, INDEX)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, INDEX)

    text = F.coalesce(F.col(text_col), F.lit(""))
    order = ["id", F.xxhash64("text")]  # the hash spreads ids that very many rows share
    dealt = docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.mapInArrow(run, INDEX_SQL).write.parquet(f"{folder}/index")


def index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the files in ``folder``: ``id``, ``start`` (token ids in all records before it), ``n_tokens`` and its place."""
    found = spark.read.schema(INDEX_SQL).parquet(f"{folder}/index")
    files = found.groupBy("file_number").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file_number", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return found.join(files, "file_number").select("id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "file_number", "file", "offset", "bytes")


def read(records: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """The sequences of the given rows of ``index``: ``id_col``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    Rows are dealt to tasks by their place in the files, so that a file is read in large
    pieces, and a large file by several tasks.  A damaged record fails the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            starts, files, offsets, sizes = (c.to_pylist() for c in batch.columns)
            at = 0
            while at < len(files):
                last = at + 1
                while last < len(files) and files[last] == files[at] and offsets[last] + sizes[last] - offsets[at] <= READ_BYTES:
                    last += 1
                if files[at] != name:
                    if source:
                        source.close()
                    name, source = files[at], store.open_input_file(f"{base}/{files[at]}")
                data = source.read_at(offsets[last - 1] + sizes[last - 1] - offsets[at], offsets[at])
                found = [unframed(data[o - offsets[at] : o - offsets[at] + n]) for o, n in zip(offsets[at:last], sizes[at:last])]
                yield pa.RecordBatch.from_arrays([pa.array([doc for doc, _ in found], pa.int64()), pa.array(starts[at:last], pa.int64()),
                                                  pa.array([len(ids) // 4 for _, ids in found], pa.int64()), pa.array([ids for _, ids in found], pa.binary())],
                                                 names=["id", "start", "n_tokens", "ids"])
                at = last
        if source:
            source.close()

    placed = records.select("start", "file", "offset", "bytes", "file_number").repartitionByRange("file_number", "offset").sortWithinPartitions("file_number", "offset")
    found = placed.drop("file_number").mapInArrow(run, "id bigint, start bigint, n_tokens bigint, ids binary")
    return found.withColumnRenamed("id", id_col)
