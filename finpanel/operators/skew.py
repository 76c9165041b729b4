"""Detect data skew: hot keys with more rows than one task should handle.

These estimates affect the choice of plan but not the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from finpanel.session import pin

MIN_HOT_ROWS_SETTING = "spark.finpanel.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 20

MAX_SPLITS = 10_000
_SPLITS_PER_TASK = 16

_FIELD_BYTES = 8

_SIZE_AGGREGATES = (
    "coalesce(sum(size), 0) AS total",
    "coalesce(max(size), 0) AS largest",
)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(spark: SparkSession, total_rows: float) -> int:
    """Return the row count above which a key is hot, based on the mean shuffle partition size.

    The threshold is high enough that at most ``MAX_SPLITS`` keys can be hot, which makes a
    list of hot keys safe to broadcast.
    """
    return max(
        _get_min_hot_rows(spark),
        int(total_rows / min(get_shuffle_partitions(spark), MAX_SPLITS)),
    )


def get_rows_per_split(spark: SparkSession, total_rows: float) -> int:
    """Return the target rows per hot-key split, sized to give at most ``MAX_SPLITS`` splits."""
    return max(
        get_hot_key_threshold(spark, total_rows) // _SPLITS_PER_TASK,
        int(total_rows / MAX_SPLITS) + 1,
    )


def get_sample_fraction(spark: SparkSession) -> float:
    """Return a sampling fraction just large enough to detect every hot key."""
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / _get_min_hot_rows(spark))


def estimate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the row count per key as ``size``, from a sample."""
    fraction = get_sample_fraction(df.sparkSession)
    sample = df.select(*keys).sample(fraction, seed=0)
    return sample.groupBy(*keys).agg(expr(f"count(*) / {fraction}D AS size"))


def estimate_key_bytes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate uncompressed bytes per key as ``size``, from a sample. Assumes a flat schema."""
    fraction = get_sample_fraction(df.sparkSession)
    variable_width_cols = (
        name for name, data_type in df.dtypes if data_type in ("string", "binary")
    )
    length_exprs = (
        f"coalesce(octet_length({name}), 0)" for name in variable_width_cols
    )
    row_bytes_sql = " + ".join([f"{_FIELD_BYTES * len(df.columns)}L", *length_exprs])
    sample = df.sample(fraction, seed=0)
    return sample.groupBy(*keys).agg(
        expr(f"sum({row_bytes_sql}) / {fraction}D AS size")
    )


def measure_skew(key_sizes: DataFrame) -> tuple[float, bool]:
    """Return the total ``size`` of all keys, and whether any of them is hot."""
    total, max_size = key_sizes.selectExpr(*_SIZE_AGGREGATES).first()
    return total, max_size > get_hot_key_threshold(key_sizes.sparkSession, total)


def find_hot_keys(key_sizes: DataFrame) -> DataFrame | None:
    """Return the hot keys and their split counts (``pieces``) with a broadcast hint, or None."""
    spark = key_sizes.sparkSession
    # Compute the totals and materialize the few candidate keys in a single pass.
    observation = Observation()
    observed_df = key_sizes.observe(observation, *map(expr, _SIZE_AGGREGATES))
    candidates = pin(observed_df.where(f"size > {_get_min_hot_rows(spark)}"))
    total = observation.get["total"]
    threshold = get_hot_key_threshold(spark, observation.get["total"])
    if observation.get["largest"] <= threshold:
        return None
    num_splits = expr(f"ceil(size / {get_rows_per_split(spark, total)})")
    return broadcast(
        candidates.where(f"size > {threshold}").withColumn("pieces", num_splits)
    )


def _get_min_hot_rows(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS))))
