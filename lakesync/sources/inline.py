"""Create small DataFrames from driver-side data, such as reports or model weights."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_inline_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from ``rows``, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
