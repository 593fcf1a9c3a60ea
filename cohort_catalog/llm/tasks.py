"""Shared helpers for operators that run Python on executors: code distribution, batch slicing and file I/O."""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohort_catalog.session import n_compute_tasks
from cohort_catalog.storage import new_workspace

SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 4096

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence[Any]]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. `func` must yield lists of columns in `schema` order."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(batches: Batches) -> Batches:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence[Any]],
    schema: str,
) -> DataFrame:
    """Apply `func`, which returns a list of columns, to each group. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)
    groups = df.repartition(n_compute_tasks(df.sparkSession), *keys).groupBy(*keys)
    return groups.applyInArrow(
        lambda group: pa.table(list(func(group)), schema=arrow_schema), schema
    )


def slice_batches(batches: Batches, column: str) -> Batches:
    """Slice batches to about `SLICE_BYTES` of `column`, so that working memory is independent of batch size."""
    for batch in batches:
        _, offsets = text_bytes(batch[column])
        start = 0
        while start < batch.num_rows:
            end = min(
                int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES)),
                start + SLICE_ROWS,
                batch.num_rows,
            )
            yield batch.slice(start, end - start)
            start = end
        # Executors keep idle Python workers alive, and each would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's bytes and value offsets, including the end offset. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def new_file(
    folder_uri: str, number: int, suffix: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield the name and output stream of a task's `number`-th file, which stays hidden until fully written.

    File names are unique per task attempt. The caller lists them in a manifest that Spark commits,
    so files from failed, lost or speculative attempts are never read.
    """
    file_system, folder = _resolve_filesystem(folder_uri)
    name = f"part-{TaskContext.get().partitionId():06}-{number:04}-{uuid.uuid4().hex[:12]}{suffix}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        f"{folder}/_{name}", compression=None, buffer_size=2**20
    ) as stream:
        yield name, stream
    file_system.move(f"{folder}/_{name}", f"{folder}/{name}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _prepare_arrow_task(spark: SparkSession, schema: str | StructType) -> pa.Schema:
    _ship_library(spark)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


@cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors, so that it does not have to be installed on them."""
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.write(module, module.relative_to(package_dir.parent))
    folder = new_workspace(spark, "library")
    (folder / f"{folder.name}.zip").write_bytes(archive.getvalue())
    spark.sparkContext.addPyFile((folder / f"{folder.name}.zip").uri)
