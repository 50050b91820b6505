"""Keep partition sizes bounded as the input grows.

With a fixed partition count, each task sorts more rows as the input grows, and every sort spills
to disk once they exceed its memory. Session settings that already give smaller partitions are
preserved.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import using_settings

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Size of about 600,000 postings or daily balances as CSV, Parquet and shuffle data, respectively.
SPLIT_BYTES = 32 << 20
PARTITION_BYTES = 6 << 20
ADVISORY_PARTITION_BYTES = 16 << 20

# The size Spark reports for a source with no statistics, such as a JDBC table.
UNKNOWN_SIZE = 2**63 - 1


def _cap_size_setting(spark: SparkSession, setting: str, size: int) -> dict[str, str]:
    if current_value := spark.conf.get(setting, None):
        java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
        size = min(size, java_utils.byteStringAsBytes(current_value))
    return {setting: str(size)}


def estimate_input_bytes(df: DataFrame) -> int:
    """Sum the known sizes of the sources of `df` from plan statistics, without running a job."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < UNKNOWN_SIZE)


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size so that each task can sort its split in memory."""
    return using_settings(
        spark, _cap_size_setting(spark, MAX_PARTITION_BYTES_CONF, SPLIT_BYTES)
    )


def scale_shuffle_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily scale the shuffle partition count to the input size of `df`.

    Adaptive query execution coalesces small partitions, but only up to `ADVISORY_PARTITION_BYTES`,
    because these narrow rows take ten times their shuffle size in memory during a sort.
    """
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)),
        ceil(estimate_input_bytes(df) / PARTITION_BYTES),
    )
    advisory_conf = _cap_size_setting(
        spark, ADVISORY_PARTITION_SIZE_CONF, ADVISORY_PARTITION_BYTES
    )
    return using_settings(
        spark, {SHUFFLE_PARTITIONS_CONF: str(num_partitions), **advisory_conf}
    )
