"""De-duplication of topic records whose state does not grow with every record.

Offsets of a partition are dense, so what was seen of them is kept as one bit
each, compressed, per block of neighbouring offsets: a block that was seen
whole takes some twenty bytes, and only gaps add to it.  Copies are recognised
however late they arrive, and a busy partition's blocks are dealt over tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from gamelake.streaming.player_state import use_keyed_state

BLOCK = 8192  # neighbouring offsets that share an entry of the state


class FirstSeen(StatefulProcessor):
    """Passes on the first row at each offset of a block."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "bits BINARY")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = self.seen.get()
        seen = np.unpackbits(np.frombuffer(zlib.decompress(held[0]), np.uint8)).astype(bool) if held else np.zeros(BLOCK, bool)
        changed = False
        for pdf in rows:
            at = pdf["at"].to_numpy()
            new = ~seen[at] & ~pdf["at"].duplicated().to_numpy()
            if new.any():
                changed, seen[at] = True, True
                yield pdf.loc[new][[c for c in pdf.columns if c.startswith("value")]]
        if changed:
            self.seen.update((zlib.compress(np.packbits(seen).tobytes()),))

    def close(self) -> None:
        pass


def _as_text(field: T.StructField) -> Column:
    """A value as pandas carries it unchanged: numbers with nulls, and times, as text."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampType):
        column = F.unix_micros(column)
    return column if isinstance(field.dataType, T.BinaryType) else column.cast("string")


def _from_text(column: Column, field: T.StructField) -> Column:
    if isinstance(field.dataType, T.TimestampType):
        column = F.timestamp_micros(column.cast("long"))
    return column.cast(field.dataType).alias(field.name)


def first_by_position(records: DataFrame) -> DataFrame:
    """A stream of topic records, or of rows taken from them, without those whose
    (topic, partition, offset) came before.

    The position is never null.  Other columns have any names, and hold numbers,
    text, bytes, booleans, dates or times; nulls in them are kept.
    """
    use_keyed_state(records.sparkSession)
    fields = {f"value{n}": field for n, field in enumerate(records.schema.fields)}
    schema = ", ".join(f"{name} {'binary' if isinstance(field.dataType, T.BinaryType) else 'string'}" for name, field in fields.items())
    rows = records.select(*[_as_text(field).alias(name) for name, field in fields.items()], F.col("topic").alias("of_topic"),
                          F.col("partition").alias("of_partition"), F.expr(f"offset div {BLOCK}").alias("block"),
                          F.expr(f"int(offset % {BLOCK})").alias("at"))
    fresh = rows.groupBy("of_topic", "of_partition", "block").transformWithStateInPandas(FirstSeen(), schema, "append", "none")
    return fresh.select(*[_from_text(F.col(name), field) for name, field in fields.items()])
