"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from isotick.session import get_config_bytes, get_shuffle_partitions
from isotick.sources.workspace import materialize, materialize_with_total, total

# Maximum uncompressed size of a broadcast lookup table. If the session has lowered Spark's own
# threshold, that becomes the default instead, with CONSERVATIVE_BROADCAST_BYTES as the minimum.
BROADCAST_SETTING = "spark.isotick.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
CONSERVATIVE_BROADCAST_BYTES = 64 * 2**10
SPARK_BROADCAST_BYTES = 10 * 2**20

HOT_KEY_SAMPLE_FRACTION = 0.01


class Lookup:
    """A lookup table that much larger fact tables join to on ``keys``.

    The table size is estimated once, unless the caller passes the sum of ``estimate_row_bytes`` as
    ``total_bytes``. A table within ``BROADCAST_SETTING`` is broadcast, so the facts are not
    shuffled. Otherwise each hot key in the facts is salted in proportion to its frequency, and
    only the lookup rows for those keys are replicated.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], total_bytes: int | None = None
    ):
        self.rows = df
        self.keys = list(keys)
        if total_bytes is None:
            total_bytes = total(df, estimate_row_bytes(df))
        self._is_small = total_bytes <= _broadcast_limit(df.sparkSession)

    @classmethod
    def stored(cls, df: DataFrame, keys: Sequence[str], label: str) -> "Lookup":
        """Materialize ``df`` as a lookup table, estimating its size in the same pass."""
        table, total_bytes = materialize_with_total(df, label, estimate_row_bytes(df))
        return cls(table, keys, total_bytes)

    def join(
        self,
        facts: DataFrame,
        how: str = "inner",
        condition: Column | None = None,
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``facts`` (the left side) to this table on the join keys and ``condition``.

        ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Hot keys are salted by input partition
        id and, since there may be few partitions, by the ``spread_by`` columns. Those columns must
        be deterministic.
        """
        if self._is_small:
            return _join(facts, F.broadcast(self.rows), self.keys, how, condition)

        hot_keys = find_hot_keys(
            facts, self.keys, get_shuffle_partitions(facts.sparkSession)
        )
        # Salting by partition id distributes even identical rows and, unlike a random salt, is
        # stable across task retries.
        salt_seed = sum(
            (F.hash(name).cast("long") for name in spread_by), F.spark_partition_id()
        )
        salted = self._salt(facts, hot_keys, F.pmod(salt_seed, "_salts").cast("int"))
        replicated = self._salt(
            self.rows, hot_keys, F.explode(F.expr("sequence(0, _salts - 1)"))
        )
        return _join(salted, replicated, [*self.keys, "_salt"], how, condition).drop(
            "_salt"
        )

    def _salt(self, df: DataFrame, hot_keys: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_key_hash", F.xxhash64(*self.keys))
            .join(F.broadcast(hot_keys), "_key_hash", "left")
            .withColumn("_salts", F.coalesce("_salts", F.lit(1)))
            .select(*df.columns, salt.alias("_salt"))
        )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row, including nested fields.

    Counts string and binary contents, plus 8 bytes per value and null bitmap.
    """
    return sum(
        (
            _estimate_value_bytes(F.col(field.name), field.dataType)
            for field in df.schema
        ),
        F.lit(8),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    match data_type:
        case StringType() | BinaryType():
            content_bytes = F.octet_length(value)
        case StructType(fields=fields):
            content_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in fields
                ),
                F.lit(8),
            )
        case ArrayType(elementType=element_type):
            zero = F.lit(0).cast("long")
            content_bytes = F.aggregate(
                value, zero, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
            )
        case _:
            return 8
    return 8 + F.coalesce(content_bytes, F.lit(0)).cast("long")


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping keys, allowing AQE skew join optimization.

    AQE splits a skewed join only if both sides come directly from a shuffle, and an aggregate on
    the join keys needs no further shuffle. The rebalance hint adds one.
    """
    return df.join(summary_df.hint("rebalance"), list(keys), how)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(aliases), predicates, how).drop(
        *aliases.values()
    )


def find_hot_keys(facts: DataFrame, keys: list[str], num_partitions: int) -> DataFrame:
    """Return the hash and salt count of each key that exceeds a quarter of an average partition.

    Key frequencies sum to one, so the result has fewer than ``4 * num_partitions`` rows regardless
    of input size. It is materialized so that both sides of a join see the same rows. Sampling
    affects only the salting: a key missed by the sample is still joined in full.
    """
    num_slots = 4 * num_partitions
    sample = facts.select(keys).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    counts = materialize(
        sample.groupBy(F.xxhash64(*keys).alias("_key_hash")).count(), "key-sample"
    )
    sample_size = counts.agg(F.sum("count")).scalar()
    num_salts = (
        F.ceil(F.col("count") * num_slots / sample_size).cast("int").alias("_salts")
    )
    return materialize(
        counts.select("_key_hash", num_salts).filter("_salts > 1"), "hot-keys"
    )


def _broadcast_limit(spark: SparkSession) -> int:
    threshold = get_config_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
    is_lowered = threshold < SPARK_BROADCAST_BYTES
    default = (
        max(threshold, CONSERVATIVE_BROADCAST_BYTES)
        if is_lowered
        else DEFAULT_BROADCAST_BYTES
    )
    return int(spark.conf.get(BROADCAST_SETTING, str(default)))
