"""Shared table steps: intermediate tables on shared storage, and work on slices of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.session import new_work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Used where several later steps read one result, so it is neither computed
    twice nor lost with an executor.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keeping_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(docs)`` with the columns of ``docs`` alone, as they were.

    Columns other than a document's own pass through under other names, so they
    can't clash with those that ``step`` adds.
    """
    own = ("doc_id", "text", "lang", "source")
    names = {name: name if name in own else f"passed_{at}" for at, name in enumerate(docs.columns)}
    return step(docs.withColumnsRenamed(names)).select(*[F.col(new).alias(name) for name, new in names.items()])


def map_slices(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType,
               text: str = "text", slice_bytes: int = 1_000_000) -> DataFrame:
    """Apply ``work`` to slices of rows that hold about ``slice_bytes`` of text each.

    Arrow hands over thousands of rows at once; slicing them by size keeps the
    arrays that ``work`` builds small.  A longer single text is one slice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at = batch.schema.get_field_index(text)
            sizes = pa.compute.binary_length(batch.column(at)).fill_null(0).to_numpy(zero_copy_only=False)
            first = total = 0
            for row, size in enumerate(sizes.tolist()):
                if total and total + size > slice_bytes:
                    yield work(batch.slice(first, row - first))
                    first, total = row, 0
                total += size
            yield work(batch.slice(first))

    return df.mapInArrow(run, schema)
