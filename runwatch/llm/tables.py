"""Steps that operators share: intermediate tables, size-checked broadcasts, Arrow functions on executors."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from runwatch.sources.state_store import fresh_folder

BROADCAST_BYTES = 64 << 20
SALTS = 16
_PACKAGE = Path(__file__).resolve().parents[1]
_shipped: set[str] = set()


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` for a function of this package, which executors then need not have installed."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        archive = f"{tempfile.mkdtemp(prefix='package-')}/{_PACKAGE.name}.zip"
        with zipfile.ZipFile(archive, "w") as packed:
            for file in sorted(_PACKAGE.rglob("*.py")):
                packed.write(file, file.relative_to(_PACKAGE.parent))
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
    return df.mapInArrow(function, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read again.

    The steps that follow neither repeat its work nor depend on executors
    that may be gone by then.
    """
    spark = df.sparkSession
    path = f"{fresh_folder(spark, 'llm')}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _bytes(field: StructField) -> Column:
    """About how many bytes a value takes in memory."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        return F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(field.dataType, ArrayType):
        texts = F.octet_length(F.array_join(value, "")) if isinstance(field.dataType.elementType, StringType) else F.lit(0)
        return F.coalesce(F.greatest(F.size(value), F.lit(0)) * 8 + texts, F.lit(0))
    return F.lit(8)


def is_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Whether the rows of ``df`` are measured to take at most ``limit`` bytes; read it from a written table."""
    size = df.select(sum((_bytes(f) for f in df.schema), F.lit(16)).cast("long").alias("size")).agg(F.sum("size")).first()[0]
    return (size or 0) <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if it ``is_small``.

    Beyond that Spark joins it by a shuffle.
    """
    return F.broadcast(df) if is_small(df, limit) else df


def join_frequent(df: DataFrame, other: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``df`` joined to ``other``, which has each key once, where one key may hold most rows of ``df``.

    ``other`` is broadcast if it is small.  Otherwise the rows of each key are dealt to
    SALTS tasks, each with its copy of the key's row in ``other``.
    """
    if is_small(other):
        return df.join(F.broadcast(other), key, how)
    salted = df.withColumn("_salt", F.monotonically_increasing_id() % SALTS)
    copies = other.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")
