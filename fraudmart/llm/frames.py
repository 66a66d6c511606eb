"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, forall, xxhash64

from fraudmart.llm.arrays import CHUNK_BYTES, split_batches, coalesce_batches
from fraudmart.schemas import quoted
from fraudmart.session import materialize

# Documents are keyed by ID and text hash, to distinguish rows with null or duplicate IDs.
KEY_COLUMNS = ["id", "version"]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, treating dots literally."""
    return col(quoted(name))


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` to the shared directory, letting Spark clean up the job's shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB, unless the session already sets a size.

    The JVM and the Python worker each hold several times the batch size in memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "1m")


def select_keyed_text(
    docs_df: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select :data:`KEY_COLUMNS`, ``text`` and any ``extra_cols``."""
    limit_arrow_batch_size(docs_df.sparkSession)
    key_cols = (expr.alias(name) for name, expr in _key(id_col, text_col).items())
    return docs_df.select(
        *key_cols, quoted_col(text_col).cast("string").alias("text"), *extra_cols
    )


def join_results(
    docs_df: DataFrame, results_df: DataFrame, id_col: str, text_col: str
) -> tuple[DataFrame, str]:
    """Left join ``docs_df`` to ``results_df``, which must be unique on :data:`KEY_COLUMNS`.

    Returns the joined DataFrame and the name of the new struct column, which is null for unmatched rows.
    """
    struct_col = unused_column_name(docs_df)
    join_conditions = [
        expr.eqNullSafe(col(struct_col)[name])
        for name, expr in _key(id_col, text_col).items()
    ]
    return (
        docs_df.join(
            results_df.select(F.struct("*").alias(struct_col)), join_conditions, "left"
        ),
        struct_col,
    )


def with_results(
    docs_df: DataFrame, results_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Add the non-key columns of ``results_df`` to ``docs_df``, replacing any columns of the same name."""
    joined_df, struct_col = join_results(docs_df, results_df, id_col, text_col)
    return joined_df.withColumns(
        {
            field: col(struct_col)[field]
            for field in results_df.columns
            if field not in KEY_COLUMNS
        }
    ).drop(struct_col)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as top-level columns, replacing any of the same name."""
    struct_col = unused_column_name(df)
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any in ``df``."""
    name, existing_names = "_result", {name.lower() for name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def make_text_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF over text. Each task calls ``make_transform`` once and applies the result to each chunk."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        chunks = split_batches(
            (pa.record_batch({"text": texts}) for texts in batches), chunk_bytes
        )
        for results in coalesce_batches(
            pa.record_batch({"value": transform(chunk["text"])}) for chunk in chunks
        ):
            yield results["value"]

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF as nondeterministic, or a filter on its result is pushed down and evaluates it twice.
    text_udf = arrow_udf(apply, return_type).asNondeterministic()
    return lambda texts: text_udf(texts.cast("string"))


def sum_partition_arrays(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    *shape: int,
) -> np.ndarray:
    """Sum the arrays of the given ``shape`` that ``aggregate_partition`` returns for each partition.

    The sum runs in Spark, so the driver collects only one array regardless of the partition count.
    """

    def compute_partial_sums(batches):
        values = np.ravel(aggregate_partition(batches)).astype(np.float64)
        nonzero_indices = np.flatnonzero(values)
        yield pa.record_batch(
            {"slot": nonzero_indices, "value": values[nonzero_indices]}
        )

    limit_arrow_batch_size(df.sparkSession)
    partial_sums_df = df.mapInArrow(compute_partial_sums, "slot long, value double")
    sums = partial_sums_df.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    dense = np.zeros(shape)
    dense.flat[sums["slot"].to_numpy()] = sums["value"].to_numpy()
    return dense


def is_finite_vector(vector: Column) -> Column:
    """Check that a numeric array is non-null and contains no null, NaN or infinite values."""
    return forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    ).eqNullSafe(True)


def _key(id_col: str, text_col: str) -> dict[str, Column]:
    return dict(
        zip(
            KEY_COLUMNS,
            (
                quoted_col(id_col).cast("long"),
                xxhash64(quoted_col(text_col).cast("string")),
            ),
        )
    )
