"""Utilities for running NumPy code in Spark's Python workers on size-bounded chunks."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from kennelworks.llm.arrays import run_start_mask, lengths_to_offsets
from kennelworks.storage import Location, scratch_path

Value = TypeVar("Value")

# Target size of a text chunk. Processing a chunk takes roughly 30 times this much memory.
CHUNK_BYTES = 3 * 1024**2

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable in the Python workers, whether or not it is installed there.

    Also sets a small Arrow batch size unless one is configured, since each batch is buffered several times in transit.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(CHUNK_BYTES))
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        zip_location = Location(spark, f"{scratch_path(spark)}.zip")
        zip_location.create(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.path)
    _prepared_contexts.add(spark.sparkContext)


class WorkerLocal(Generic[Value]):
    """An expensive object that each Python worker builds lazily and caches across the tasks of one job."""

    _latest: dict[str, object] = {}

    def __init__(self, build: Callable[[], Value]):
        self._build, self._name = build, uuid.uuid4().hex

    def get(self) -> Value:
        if self._name not in self._latest:
            self._latest.clear()
            self._latest[self._name] = self._build()
        return self._latest[self._name]


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that split ``texts`` into chunks of about ``chunk_bytes``. A single text is never split."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = [
        *np.flatnonzero(run_start_mask(offsets[:-1] // chunk_bytes)),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of its input columns, the first of which must be text."""
    prepare_workers(spark)
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[rows] for column in columns))
            for rows in chunk_slices(columns[0], chunk_bytes)
        )
        return pa.chunked_array(
            [result.cast(arrow_type) for result in results], arrow_type
        ).combine_chunks()

    return F.arrow_udf(evaluate, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    return_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield dicts of columns matching ``return_ddl``."""
    prepare_workers(df.sparkSession)
    schema = DataType.fromDDL(return_ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], return_ddl: str
) -> DataFrame:
    """Like `map_batches`, but apply ``func`` to chunks sized by the ``text`` column."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for rows in chunk_slices(batch["text"]):
                yield from func(batch[rows])

    return map_batches(df, process_chunks, return_ddl)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so no key spans batches, targeting ``size`` bytes of ``text`` if present."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for rows in (
            chunk_slices(batch["text"], size)
            if "text" in batch.column_names
            else [slice(None)]
        ):
            chunk = batch[rows]
            last_key_start = np.flatnonzero(run_start_mask(chunk[key].to_numpy()))[-1]
            if last_key_start or (pending and pending[0][key][0] != chunk[key][0]):
                yield pa.concat_batches([*pending, chunk[:last_key_start]])
                pending = []
            pending.append(chunk[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)
