"""Token ids in files of fixed-width packed bits.

Every id takes as many bits as the largest id of the vocabulary needs.  Eight
ids fill a whole number of bytes, so packing and unpacking are a few numpy
operations on columns.  A file is::

    blocks of 65,536 packed ids | doc_ids int64 | null flags uint8 |
    document starts int64 | block offsets int64 | trailer

The trailer says how many bits, ids, documents and blocks there are; block
offsets let a reader fetch any range of ids without the rest of the file.

Each task writes one file under a name of its own; a file counts once its row
is in the ``manifest`` table, which Spark commits as a whole.  A task that is
repeated after a lost executor leaves a file that no reader looks at.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamelake.llm.storage import file_system
from gamelake.llm.tokens import WordEncoder, encode_documents, text_column

BLOCK = 1 << 16
TRAILER = "<4sIQQQ"  # mark, bits, ids, documents, blocks
MARK = b"PID1"
MANIFEST = "path string, first_doc long, n_docs long, n_ids long"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids at ``bits`` bits each (1 to 32), low bits first, padded to eight ids."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(groups), bits), np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = groups[:, k] << np.uint64(shift)
        for j in range(-(-(shift + bits) // 8)):
            out[:, byte + j] |= (value >> np.uint64(8 * j)).astype(np.uint8)
    return out.tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of what ``pack`` returned."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    out = np.empty((len(packed), 8), np.uint32)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = np.zeros(len(packed), np.uint64)
        for j in range(-(-(shift + bits) // 8)):
            value |= packed[:, byte + j].astype(np.uint64) << np.uint64(8 * j)
        out[:, k] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:count]


class PackedFile:
    """One file of packed ids, opened for random access."""

    def __init__(self, uri: str):
        fs, path = file_system(uri)
        self.file = fs.open_input_file(path)
        size = self.file.size()
        mark, self.bits, self.n_ids, n_docs, n_blocks = struct.unpack(
            TRAILER, self.file.read_at(struct.calcsize(TRAILER), size - struct.calcsize(TRAILER)))
        if mark != MARK:
            raise ValueError(f"{uri} holds no packed ids")
        index = 17 * n_docs + 8 + 8 * (n_blocks + 1)
        tail = self.file.read_at(index, size - struct.calcsize(TRAILER) - index)
        self.doc_ids = np.frombuffer(tail, np.int64, n_docs)
        self.null_ids = np.frombuffer(tail, np.uint8, n_docs, 8 * n_docs).astype(bool)
        self.starts = np.frombuffer(tail, np.int64, n_docs + 1, 9 * n_docs)
        self.blocks = np.frombuffer(tail, np.int64, n_blocks + 1, 17 * n_docs + 8)

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids ``first`` to ``last`` (exclusive); reads only the blocks that hold them."""
        if last <= first:
            return np.zeros(0, np.uint32)
        a, b = first // BLOCK, -(-last // BLOCK)
        data = self.file.read_at(int(self.blocks[b] - self.blocks[a]), int(self.blocks[a]))
        return unpack(data, self.bits, last - a * BLOCK)[first - a * BLOCK:]


def write_packed_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text and write the ids under ``path`` in ascending doc_id order.

    A null text counts as empty (its end id only), a null doc_id comes first,
    repeated rows are all written, and columns besides doc_id and text are
    not looked at.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = max(end_id, WordEncoder.of(tokenizer).vocabulary - 1).bit_length()
        fs, folder = file_system(path)
        name = f"{folder}/ids-{uuid.uuid4().hex}.bin"
        out, doc_ids, nulls, sizes, blocks, rest = None, [], [], [], [0], np.zeros(0, np.uint32)
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                fs.create_dir(folder, recursive=True)
                out = fs.open_output_stream(name)
            keys = batch.column(batch.schema.get_field_index("doc_id"))
            nulls.append(np.asarray(keys.is_null()))
            doc_ids.append(np.asarray(keys.fill_null(0)))
            for _, ids, offsets in encode_documents(text_column(batch), tokenizer, end_id):
                sizes.append(np.diff(offsets))
                rest = np.concatenate([rest, ids])
                while len(rest) >= BLOCK:
                    blocks.append(blocks[-1] + out.write(pack(rest[:BLOCK], bits)))
                    rest = rest[BLOCK:]
        if out is None:
            return
        if len(rest):
            blocks.append(blocks[-1] + out.write(pack(rest, bits)))
        doc_ids, nulls = np.concatenate(doc_ids).astype(np.int64), np.concatenate(nulls)
        starts = np.append(0, np.cumsum(np.concatenate(sizes))).astype(np.int64)
        for part in (doc_ids, nulls.astype(np.uint8), starts, np.array(blocks, np.int64)):
            out.write(part.tobytes())
        out.write(struct.pack(TRAILER, MARK, bits, int(starts[-1]), len(doc_ids), len(blocks) - 1))
        out.close()
        yield pa.RecordBatch.from_pydict({
            "path": pa.array([f"{path}/{name.rpartition('/')[2]}"]),
            "first_doc": pa.array([None if nulls[0] else int(doc_ids[0])], pa.int64()),
            "n_docs": pa.array([len(doc_ids)], pa.int64()), "n_ids": pa.array([int(starts[-1])], pa.int64())})

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, MANIFEST).write.mode("errorifexists").parquet(f"{path}/manifest"))


def read_packed_ids(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read documents back: doc_id, start (ids of all documents before it),
    n_tokens, ids_crc32 (of the ids as little-endian 32-bit integers) and, if
    asked for, the ids themselves."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                source = PackedFile(row["path"])
                starts, n = source.starts, len(source.doc_ids)
                first = 0
                while first < n:  # whole documents of about 16 blocks at a time
                    last = max(first + 1, int(np.searchsorted(starts, starts[first] + 16 * BLOCK, "right")) - 1)
                    ids = source.ids(int(starts[first]), int(starts[last]))
                    at = starts[first:last + 1] - starts[first]
                    data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
                    columns = {
                        "doc_id": pa.array(source.doc_ids[first:last], mask=source.null_ids[first:last]),
                        "start": pa.array(starts[first:last] + row["base"]), "n_tokens": pa.array(np.diff(at)),
                        "ids_crc32": pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(at[:-1], at[1:])], pa.int64())}
                    if with_ids:
                        columns["ids"] = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int64)))
                    yield pa.RecordBatch.from_pydict(columns)
                    first = last

    files = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")
    before = Window.orderBy(F.col("first_doc").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    based = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    return based.repartition(max(1, files.count())).mapInArrow(read, schema)
