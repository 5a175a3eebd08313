"""Helpers for the few steps that run Python code on executors."""

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES = 8 << 20


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so this package need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def flat_map_rows(
    df: DataFrame, map_fn: Callable[[dict], Iterable[tuple]], schema: str
) -> DataFrame:
    """Map each row to zero or more rows, streaming the output in small Arrow batches.

    One input row may refer to a file far larger than memory, so its output is never fully buffered.
    """
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for output_row in (
            output_row
            for batch in batches
            for row in batch.to_pylist()
            for output_row in map_fn(row)
        ):
            buffer.append(output_row)
            buffer_bytes += sum(map(sys.getsizeof, output_row))
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(process_batches, schema)


def repartition_to_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan or checkpoint that has fewer partitions than cores, ahead of expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= n_cores else df.repartition(n_cores, *keys)
    )
