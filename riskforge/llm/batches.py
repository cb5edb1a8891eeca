"""Columns computed by numpy from whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskforge.llm.words import CHUNK_BYTES, text_chunks

# Takes the UTF-8 bytes of some texts and where each begins (ending with their
# number of bytes); returns one array a new column.
Compute = Callable[[np.ndarray, np.ndarray], list[pa.Array]]


# What this Python worker keeps from one task to the next, by the stage that made it.
_kept: dict[int, object] = {}


def kept_for_stage(make: Callable[[], object]) -> object:
    """What ``make`` gives; later tasks of the same stage get it again, and those of others let it go."""
    stage = TaskContext.get().stageId()
    _let_go(stage)
    if stage not in _kept:
        _kept[stage] = make()
    return _kept[stage]


def _let_go(stage: int) -> None:
    for other in [s for s in _kept if s != stage]:
        del _kept[other]


def _joined(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Batches put together until they have ``size`` bytes."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def with_text_columns(df: DataFrame, text: str, fields: T.StructType, prepare: Callable[[], Compute], chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``df`` with the columns ``fields``, which ``compute`` makes from the column ``text``.

    ``prepare`` runs once in each task and returns ``compute``.  Texts are
    handed over whole, about ``chunk_bytes`` of them at a time, so memory follows the
    longest text and not the size of a partition.  Null texts count as empty.
    Columns of ``df`` that bear a new column's name are replaced; all others stay.
    """
    old = [c for c in df.columns if c not in fields.names]
    # A name longer than all others is nobody else's.
    source = df.select(*[df[c] for c in old], df[text].cast("string").alias(max(df.columns, key=len) + "_"))
    kept = T.StructType([df.schema[c] for c in old])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _let_go(TaskContext.get().stageId())
        compute = prepare()
        for batch in batches if chunk_bytes <= CHUNK_BYTES else _joined(batches, chunk_bytes):
            texts = batch.column(batch.num_columns - 1)
            for row, end, data, starts in text_chunks(texts, chunk_bytes):
                old = [c.slice(row, end - row) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays(old + compute(data, starts), names=kept.names + fields.names)

    return source.mapInArrow(run, T.StructType(kept.fields + fields.fields))
