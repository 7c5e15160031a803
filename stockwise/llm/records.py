"""Writing token ids as length-delimited binary records, and reading them.

A data file is a run of frames, the layout that record readers for training
expect: the payload's length (8 bytes), the masked CRC-32C of that length,
the payload, and the payload's masked CRC-32C. All numbers are little-endian.
A payload is the document's id (8 bytes), the number of its token ids
(4 bytes) and the ids, two bytes each where the vocabulary allows it, padded
with zeros to a multiple of four bytes. A separate Parquet index holds every
record's file, byte position and length, so that readers can fetch records in
any order.

Results for odd input: a NULL or empty text is a record of just the end id;
documents with equal ids get a record each; a NULL id is stored as the
smallest 64-bit integer and read back as NULL; no documents give an empty
index.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.llm.crc32c import crc32c_words, masked
from stockwise.llm.tokens import encoder, read_vocabulary, returning_memory, slices
from stockwise.sources.store import new_run_dir

_NO_ID = -(2**63)
_HEAD = struct.Struct("<QI")
_INDEX = "doc_id long, file string, file_number int, position long, payload_bytes long, n_tokens long"
_READ = "doc_id long, file_number int, position long, before_in_file long, n_tokens long, ids_crc32 long"
#: Bytes read from a data file at a time.
_CHUNK = 8 << 20


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """A shared folder's file system (local, HDFS, S3, ...) and path there."""
    return fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")


def _frames(ids: np.ndarray, ends: np.ndarray, docs: list, end_id: int, width: int) -> Iterator[bytes]:
    """The frame of every document of a slice."""
    counts = np.diff(ends, prepend=0)
    payloads = []
    for doc, end, count in zip(docs, ends.tolist(), counts.tolist()):
        own = np.append(ids[end - count : end], np.uint32(end_id)).astype(f"<u{width}").tobytes()
        head = struct.pack("<qI", _NO_ID if doc is None else doc, count + 1)
        payloads.append(head + own + b"\0" * (-len(own) % 4))
    sizes = np.array([len(p) for p in payloads], "<u8")
    data_sums = masked(crc32c_words(np.frombuffer(b"".join(payloads), "<u4"), sizes.astype(np.int64) // 4))
    size_sums = masked(crc32c_words(sizes.view("<u4"), np.full(len(sizes), 2)))
    for payload, size, of_size, of_data in zip(
        payloads, sizes.tolist(), size_sums.tolist(), data_sums.tolist()
    ):
        yield _HEAD.pack(size, of_size) + payload + struct.pack("<I", of_data)


def write_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, partitions: int | None = None
) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``), each followed by ``end_id``, and
    write them in ascending ``doc_id`` order as record files below ``folder``.

    Returns the index, stored as Parquet beside the data. Each task writes a
    file of its own name and only finished tasks enter the index, so repeated
    tasks leave no record twice.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(tokenizer_path)
    data = f"{folder.rstrip('/')}/data"

    @returning_memory
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        code = encoder(vocabulary)
        width = 2 if code.size <= 1 << 16 else 4
        number = TaskContext.get().partitionId()
        files, root = _open_folder(data)
        name = f"records-{number:06d}-{uuid.uuid4().hex[:12]}.bin"
        files.create_dir(root, recursive=True)
        at = 0
        with files.open_output_stream(f"{root}/{name}") as out:
            for batch in (part for whole in batches for part in slices(whole, "text")):
                ids, ends = code.encode(batch.column("text"))
                ids_of = batch.column("doc_id").to_pylist()
                places, sizes = [], []
                for frame in _frames(ids, ends, ids_of, end_id, width):
                    places.append(at)
                    sizes.append(len(frame) - 16)
                    out.write(frame)
                    at += len(frame)
                n = len(places)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array([name] * n),
                        pa.array([number] * n, pa.int32()),
                        pa.array(places, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.diff(ends, prepend=0) + 1, pa.int64()),
                    ],
                    [c.split()[0] for c in _INDEX.split(", ")],
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(write, _INDEX).write.parquet(f"{folder.rstrip('/')}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of a folder of record files: one row per record."""
    return spark.read.schema(_INDEX).parquet(f"{folder.rstrip('/')}/index")


def iter_records(stream, width: int) -> Iterator[tuple[int, int | None, np.ndarray]]:
    """Position, document id and token ids of the records in an open file, in
    order. A frame whose length or checksum is wrong raises ``ValueError``."""
    rest, at = b"", 0
    while True:
        block = stream.read(_CHUNK)
        data = rest + block
        frames, here = [], 0
        while len(data) - here >= _HEAD.size:
            size, _ = _HEAD.unpack_from(data, here)
            if size % 4 or size < 12 or size > 1 << 40:
                raise ValueError(f"a record at byte {at + here} has an impossible length")
            if len(data) - here < size + 16:
                break
            frames.append((here, size))
            here += size + 16
        if frames:
            sizes = np.array([s for _, s in frames], np.int64)
            payloads = [data[p + 12 : p + 12 + s] for p, s in frames]
            found = np.array([int.from_bytes(data[p + 12 + s : p + 16 + s], "little") for p, s in frames])
            of_size = np.array([_HEAD.unpack_from(data, p)[1] for p, _ in frames])
            sums = masked(crc32c_words(np.frombuffer(b"".join(payloads), "<u4"), sizes // 4))
            size_sums = masked(crc32c_words(sizes.astype("<u8").view("<u4"), np.full(len(sizes), 2)))
            if (sums != found).any() or (size_sums != of_size).any():
                raise ValueError(f"a checksum is wrong between bytes {at} and {at + here}")
            for (place, _), payload in zip(frames, payloads):
                doc, count = struct.unpack_from("<qI", payload)
                yield at + place, None if doc == _NO_ID else doc, np.frombuffer(payload, f"<u{width}", count, 12)
        rest, at = data[here:], at + here
        if not block:
            if rest:
                raise ValueError(f"the file ends inside the record at byte {at}")
            return


def read_records(spark: SparkSession, folder: str, width: int) -> DataFrame:
    """Read every indexed file back, one after the other within a task, and
    describe each record: its ids' number and checksum, and the ids before it
    in the file."""
    data = f"{folder.rstrip('/')}/data"
    index = read_index(spark, folder)
    # A fixed number of partitions: by size, all these names would fit in one.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = index.select("file", "file_number").distinct().repartition(parts, "file_number")

    @returning_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(data)
        for batch in batches:
            for name, number in zip(*(c.to_pylist() for c in batch.columns)):
                before, rows = 0, []
                with files.open_input_stream(f"{root}/{name}") as stream:
                    for place, doc, ids in iter_records(stream, width):
                        rows.append((doc, number, place, before, len(ids), crc32(ids.astype("<u4").tobytes())))
                        before += len(ids)
                        if len(rows) == 10_000:
                            yield _described(rows)
                            rows = []
                if rows:
                    yield _described(rows)

    return names.mapInArrow(read, _READ)


def _described(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [c.split()[0] for c in _READ.split(", ")]
    )


def token_record_index(docs: DataFrame, tokenizer_path: str, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Write ``docs`` as record files and read them back: one row per document
    with ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``."""
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "token-records")
    index = write_records(docs, folder, tokenizer_path, end_id)
    width = 2 if encoder(read_vocabulary(tokenizer_path)).size <= 1 << 16 else 4
    # One row per file, as many as there were tasks: a total over files, not
    # over documents.
    earlier = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file_number").agg(F.sum("n_tokens").alias("n"))
    files = files.select("file_number", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (
        read_records(spark, folder, width)
        .join(F.broadcast(files), "file_number")
        .select("doc_id", (F.col("before") + F.col("before_in_file")).alias("start"), "n_tokens", "ids_crc32")
    )
