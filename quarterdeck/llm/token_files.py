"""Write a corpus as compressed token ids, in document order, and read it back.

Documents are sorted by ``doc_id`` over the cluster, encoded, and kept as plain ids in blocks of
whole documents. The ids of all blocks are counted; the counts fix one canonical Huffman code, by
which each block is then packed. A block is one Parquet row, so files are written and committed
as any table and lie in any store:

- ``part``, ``first``: the file's place in the order, and ids before the block in that part
- ``doc_ids``, ``lengths``: the block's documents and their numbers of ids, end id included
- ``bits``, ``checkpoints``: the packed ids, and the bits taken by each run of 128 ids

``<path>/code`` holds the code lengths and ``<path>/blocks`` the blocks; the plain ids are removed. Null texts count as
empty and hold the end id alone. Documents that share a ``doc_id`` are ordered by their text's
hash; a null ``doc_id`` comes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterdeck.llm.chunk_cache import ChunkEncoder
from quarterdeck.llm.common import text_or_empty
from quarterdeck.llm.huffman import Code, code_lengths
from quarterdeck.sources.storage import remove_own_folder

END_ID = 0
BLOCK_IDS = 1 << 17
PLACE = "part int, first long, doc_ids array<long>, lengths array<long>"
PLAIN_SCHEMA = f"{PLACE}, ids binary"
BLOCK_SCHEMA = f"{PLACE}, bits binary, checkpoints binary"
DOCUMENT_SCHEMA = "doc_id long, part int, first long, n_tokens long, ids_crc32 long"


def plain_blocks(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Documents in order, encoded, in blocks of about ``BLOCK_IDS`` ids of 16 bits (32 if the
    vocabulary needs them)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.shared(tokenizer_path)
        part, first, end = TaskContext.get().partitionId(), 0, np.array([END_ID], "<u4").tobytes()

        def block(doc_ids: list, coded: list[bytes]) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), "<u4").astype(encoder.id_type).tobytes()
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([first], pa.int64()),
                    pa.array([doc_ids], pa.list_(pa.int64())),
                    pa.array([[len(c) // 4 for c in coded]], pa.list_(pa.int64())), pa.array([ids], pa.binary()),
                ],
                ["part", "first", "doc_ids", "lengths", "ids"],
            )

        doc_ids, coded, size = [], [], 0
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for doc_id, data in zip(ids, encoder.encode(batch.column(1))):
                doc_ids.append(doc_id)
                coded.append(data + end)
                size += len(data) // 4 + 1
                if size >= BLOCK_IDS:
                    yield block(doc_ids, coded)
                    first, doc_ids, coded, size = first + size, [], [], 0
        if doc_ids:
            yield block(doc_ids, coded)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return ordered.mapInArrow(encode, PLAIN_SCHEMA)


def block_ids(row: dict) -> np.ndarray:
    """Plain ids of a block; their width follows from their number."""
    return np.frombuffer(row["ids"], f"<u{len(row['ids']) // sum(row['lengths'])}")


def id_counts(blocks: DataFrame) -> DataFrame:
    """How often each id occurs: ``id``, ``n``. At most one row per vocabulary entry."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                found = np.bincount(block_ids(row), minlength=len(totals))
                found[: len(totals)] += totals
                totals = found
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["id", "n"])

    counted = blocks.select("lengths", "ids").mapInArrow(count, "id long, n long")
    return counted.groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str) -> None:
    """Write ``code`` and ``blocks`` under a new folder ``path``."""
    spark = documents.sparkSession
    plain_blocks(documents, tokenizer_path).write.option("compression", "zstd").parquet(f"{path}/plain")
    plain = spark.read.schema(PLAIN_SCHEMA).parquet(f"{path}/plain")
    rows = id_counts(plain).collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    lengths = code_lengths(counts)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            packed = [code.pack(block_ids(row)) for row in batch.select(["lengths", "ids"]).to_pylist()]
            columns = [pa.array(c, pa.binary()) for c in zip(*packed)] or [pa.array([], pa.binary())] * 2
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], *columns], ["part", "first", "doc_ids", "lengths", "bits", "checkpoints"]
            )

    plain.mapInArrow(pack, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")
    remove_own_folder(spark, f"{path}/plain")


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (end id included) and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers)."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first().lengths, np.uint8)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"])
                ids = code.unpack(row["bits"], row["checkpoints"], int(ends[-1])).astype("<u4")
                starts = ends - row["lengths"]
                sums = [crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(sums), pa.int32()),
                        pa.array(starts + row["first"]), pa.array(row["lengths"], pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "part", "first", "n_tokens", "ids_crc32"],
                )

    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", F.explode("lengths").alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    shifts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    return (
        blocks.mapInArrow(unpack, DOCUMENT_SCHEMA)
        .join(shifts, "part")
        .select("doc_id", (F.col("shift") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
    )
