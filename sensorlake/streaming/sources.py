"""Streaming file sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.sources.tables import SCHEMAS, table_path


def _as_pattern(path: str) -> str:
    """A single landed file is read through a one-file glob, which the file
    stream source accepts; folders are read as they are."""
    if path.endswith(".parquet") and len(path) > 1:
        return f"{path[:-1]}[{path[-1]}]"
    return path


#: Input of one micro-batch. Each batch also costs a fixed time for every partition of the
#: state, so many small files are taken together.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, root: str, name: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream table ``name`` below ``root`` in file (arrival) order, about ``max_bytes`` a batch."""
    return (spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", max_bytes)
            .parquet(_as_pattern(table_path(root, name))))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)
