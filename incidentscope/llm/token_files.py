"""Token ids on disk as Arrow files of equal-length sequences, for random access without copying.

An output folder holds ``shard-<number>.arrow`` files and an ``index`` table. Each file is an
Arrow IPC file whose record batches have two columns of fixed-size lists: ``ids`` (``length``
token ids) and ``mask`` (whether a position holds a token). Documents follow each other in
ascending id order, each closed by the end id, and run on from one sequence to the next; only
the last sequence of a file is padded. Because every sequence has the same size, sequence ``i``
of a memory-mapped file is found by arithmetic and read in place.

``index`` has a row for each document: its shard, where its ids begin in the shard, how many
there are, and ``start``, how many ids all documents before it have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.taskcontext import TaskContext

from incidentscope.llm.encoding import load_tokenizer, pack_ids, shared_encoder
from incidentscope.llm.texts import byte_groups

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256

INDEX = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("position", T.LongType()),
    T.StructField("n_tokens", T.LongType()),
])


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder path or URI, and the folder's path on it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def shard_name(number: int) -> str:
    return f"shard-{number:06d}.arrow"


def sequence_schema(kind: pa.DataType, length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Cuts a stream of token ids into fixed-size sequences and writes them in batches."""

    def __init__(self, sink: pa.NativeFile, kind: pa.DataType, length: int):
        self.schema = sequence_schema(kind, length)
        self.length = length
        self.file = pa.ipc.new_file(sink, self.schema)
        self.rest = np.empty(0, kind.to_pandas_dtype())

    def add(self, ids: np.ndarray) -> None:
        self.rest = np.concatenate([self.rest, ids.astype(self.rest.dtype)])
        block = self.length * BATCH_SEQUENCES
        full = len(self.rest) // block * block
        for i in range(0, full, block):
            self._write(self.rest[i : i + block], block)
        self.rest = self.rest[full:]

    def _write(self, ids: np.ndarray, held: int) -> None:
        mask = pa.array(np.arange(len(ids)) < held)
        columns = [pa.FixedSizeListArray.from_arrays(x, self.length) for x in (pa.array(ids), mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if held := len(self.rest):
            padding = np.zeros(-held % self.length, self.rest.dtype)
            self._write(np.concatenate([self.rest, padding]), held)
        self.file.close()


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int, length: int = SEQUENCE_LENGTH, text: str = "text"
) -> DataFrame:
    """Encode ``docs`` (``doc_id`` and a text column) into ``folder`` and return its index.

    Documents are dealt to shards by ranges of ``doc_id``, so no task sees more than its share.
    A null or empty text holds only the end id. Rows with equal ``doc_id`` follow each other in
    the order of their texts. Ids take 16 bits when the vocabulary and end id allow it, else 32.
    A task writes its file under a name of its own and renames it when it is complete, so a
    repeated or speculative attempt replaces a shard by the same content.
    """
    spark = docs.sparkSession
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        shard = task.partitionId()
        encoder = shared_encoder(load_tokenizer, tokenizer, pack_ids)
        small = max(end_id + 1, load_tokenizer(tokenizer).get_vocab_size()) <= 1 << 16
        end = pack_ids([end_id])
        system, root = open_folder(folder)
        own = f"{root}/.{shard_name(shard)}.{task.taskAttemptId()}"
        writer, position = None, 0
        for batch in batches:
            texts = batch.column(1)
            for first, last in byte_groups(texts):
                if writer is None:
                    sink = system.open_output_stream(own)
                    writer = SequenceWriter(sink, pa.uint16() if small else pa.uint32(), length)
                packed = [b"".join([*v, end]) for v in encoder.values(texts.slice(first, last - first).to_pylist())]
                sizes = np.array([len(x) // 4 for x in packed], np.int64)
                writer.add(np.frombuffer(b"".join(packed), "<u4"))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(np.full(len(sizes), shard, np.int32)),
                        pa.array(position + np.cumsum(sizes) - sizes),
                        pa.array(sizes),
                    ],
                    INDEX.names,
                )
                position += int(sizes.sum())
        if writer:
            writer.close()
            sink.close()
            system.move(own, f"{root}/{shard_name(shard)}")

    system, root = open_folder(folder)
    system.create_dir(root, recursive=True)
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index with ``start``: the number of ids in all documents before each one.

    Only one row a shard is ordered globally; documents are placed by their shard's offset.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    return index.join(F.broadcast(shards), "shard").withColumn("start", F.col("offset") + F.col("position")).drop("offset")


def open_shard(folder: str, shard: int) -> pa.ipc.RecordBatchFileReader:
    """A shard's file, memory-mapped where the folder is on a local or mounted file system."""
    system, root = open_folder(folder)
    path = f"{root}/{shard_name(shard)}"
    source = pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
    return pa.ipc.open_file(source)


def read_ids(shard: pa.ipc.RecordBatchFileReader, position: int, n: int, length: int = SEQUENCE_LENGTH) -> np.ndarray:
    """``n`` ids of a shard from ``position`` on, read in place unless they span record batches."""
    block = length * BATCH_SEQUENCES
    parts = []
    while n:
        number, skip = divmod(position, block)
        values = shard.get_batch(number).column(0).flatten()
        part = values.slice(skip, n).to_numpy()
        parts.append(part)
        position, n = position + len(part), n - len(part)
    return parts[0] if len(parts) == 1 else np.concatenate([*parts, np.empty(0, np.uint16)])


def read_documents(index: DataFrame, folder: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``index`` rows with ``ids`` (binary, little-endian unsigned 32-bit integers) read from the files."""
    schema = T.StructType([*index.schema.fields, T.StructField("ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = None, None
        for batch in batches:
            sizes = pc.multiply(batch.column("n_tokens"), 4)
            ends = np.cumsum(sizes.to_numpy())
            first = 0
            while first < batch.num_rows:
                limit = (ends[first - 1] if first else 0) + (8 << 20)
                last = max(first + 1, int(np.searchsorted(ends, limit, "right")))
                part = batch.slice(first, last - first)
                found = []
                for s, position, n in zip(*(part.column(c).to_pylist() for c in ("shard", "position", "n_tokens")), strict=True):
                    if s != number:
                        shard, number = open_shard(folder, s), s
                    found.append(read_ids(shard, position, n, length).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], schema.names)
                first = last

    return index.mapInArrow(read, schema)
