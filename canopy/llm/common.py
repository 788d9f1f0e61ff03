"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.shipping import ship_by_value
from canopy.session import table_path

ship_by_value(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def fold_of(key: str, folds: int) -> Column:
    """Reproducible fold of a row: CRC-32 of the key's text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def file_bytes(path: str) -> bytes:
    """A small model file's content, read where the job starts and sent with its tasks."""
    with open(path, "rb") as f:
        return f.read()


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def map_arrow(df: DataFrame, work: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch | pa.Table]],
              schema: str, prepare: Callable | None = None) -> DataFrame:
    """Apply ``work`` to every Arrow batch; with ``prepare``, to (its result, batch).

    ``prepare`` runs once per task, for example to load a tokenizer.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = prepare() if prepare else None
        for batch in batches:
            if batch.num_rows:
                for out in (work(state, batch) if prepare else work(batch)):
                    yield from out.to_batches() if isinstance(out, pa.Table) else [out]
    return df.mapInArrow(run, schema)


def text_slices(batch: pa.RecordBatch, column: str, chars: int = 1_000_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch into runs of whole rows holding about ``chars`` characters of text.

    Yields each run with its texts, null texts as empty ones, so that memory
    follows ``chars`` or the longest single text instead of the batch.
    """
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        held += size
        if held >= chars or i == len(sizes) - 1:
            part = batch.slice(start, i + 1 - start)
            yield part, [t or "" for t in part.column(column).to_pylist()]
            start, held = i + 1, 0
