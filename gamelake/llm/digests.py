"""Digests over the ordered values of a key, whatever their number."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.tokens import text_bytes


def joined_sha256(rows: DataFrame, keys: list[str], order: list[str], value: str, separator: str) -> DataFrame:
    """The keys and ``sha256``: of the strings ``value`` in ``order``, joined by ``separator``.

    Spark sorts the rows of a key, spilling where needed, and the digest takes
    them in batch by batch, so a key with any number of rows needs no memory.
    Keys are whole numbers, not null.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, None

        def finished(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found))
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1])], [*keys, "sha256"])

        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = np.stack([batch.column(i).to_numpy() for i in range(len(keys))], 1)
            starts = np.append(0, 1 + np.flatnonzero((numbers[1:] != numbers[:-1]).any(1)))
            data, offsets = text_bytes(pc.binary_join_element_wise(separator, batch.column(len(keys)), "").cast(pa.string()))
            view, found = memoryview(np.ascontiguousarray(data)), []
            for first, last in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows]):
                own, begin = tuple(numbers[first].tolist()), int(offsets[first])
                if own != key:
                    if sha:
                        found.append((*key, sha.hexdigest()))
                    key, sha, begin = own, hashlib.sha256(), begin + len(separator.encode())
                sha.update(view[begin:int(offsets[last])])
            if found:
                yield finished(found)
        if sha:
            yield finished([(*key, sha.hexdigest())])

    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return (ordered.select(*(F.col(k).cast("long") for k in keys), F.col(value).cast("string"))
            .mapInArrow(digest, ", ".join(f"{k} long" for k in keys) + ", sha256 string"))
