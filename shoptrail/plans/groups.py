"""Skew-resistant group aggregates, joins, top-N and pair generation that keep large groups out of a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from shoptrail.functions.columns import any_of
from shoptrail.plans.folds import Aggregation
from shoptrail.plans.scratch import materialize

SALT_BITS = 10
PAIR_BLOCK_SIZE = 256
MAX_BROADCAST_KEYS = 10_000
SIEVE_WORDS = 1 << 19


def salt(*columns: str) -> Column:
    """Return a small deterministic salt that distributes a group's rows by hashing the given non-key columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - SALT_BITS)


def salt_with_partition_id(*columns: str) -> Column:
    """Return :func:`salt` plus the partition ID, so that exact duplicates are distributed too.

    Unlike a random number or row counter, this is independent of row order. A task retried after executor loss
    therefore sends each row to the same shuffle partition, so no rows are lost or duplicated.
    """
    return salt(*columns) + F.spark_partition_id()


def find_hot_keys(
    df: DataFrame, keys: Sequence[Column | str], share: float = 0.05, min_rows: int = 0
) -> list[tuple]:
    """Return the null-free keys with at least ``share`` of all rows and ``min_rows`` rows (at most ``1 / share`` keys)."""
    counts = df.groupBy(*keys).count()
    threshold = F.greatest(
        share * counts.select(F.sum("count")).scalar(), F.lit(min_rows)
    )
    hot_keys = counts.filter(F.col("count") >= threshold).drop("count")
    return sorted(tuple(row) for row in hot_keys.collect() if None not in tuple(row))


def compute_salted_aggregates(
    df: DataFrame, keys: Sequence[str], part: str, **aggs: Aggregation
) -> DataFrame:
    """Return one row per key and value of the salt column ``part``, with aggregates over the entire key.

    Joining the result on key and salt adds group aggregates to each row while keeping the group distributed.
    """
    group_window = Window.partitionBy(*keys)
    partials = df.groupBy(*keys, part).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    return partials.withColumns(
        {name: agg.aggregate(name).over(group_window) for name, agg in aggs.items()}
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], part: Column, **aggs: Aggregation
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys`` but salted by ``part``. Keys must not be null."""
    salted = df.withColumn("_part", part)
    return salted.join(
        compute_salted_aggregates(salted, keys, "_part", **aggs), [*keys, "_part"]
    ).drop("_part")


def join_skewed_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    demand: str,
    folder: str | None = None,
) -> DataFrame:
    """Left-join a lookup with one row per key, whose ``demand`` column holds the number of matching rows in ``df``.

    Hot keys matching more than one in :data:`MAX_BROADCAST_KEYS` rows are broadcast, so the broadcast never exceeds
    that many keys. Rows with hot or null keys are salted in the shuffle join that handles the remaining keys. Spark's
    own skew handling uses compressed size, so it misses skew caused by duplicates. ``df`` is read once; the lookup is
    materialized in ``folder``, or in the scratch root by default.
    """
    lookup_values = F.struct(
        *(name for name in lookup.columns if name not in (*keys, demand))
    )
    lookup = materialize(lookup, folder)
    hot_lookup = lookup.filter(
        F.col(demand) * MAX_BROADCAST_KEYS > lookup.select(F.sum(demand)).scalar()
    )
    hot_joined = df.join(
        F.broadcast(hot_lookup.select(*keys, lookup_values.alias("_hot"))),
        list(keys),
        "left",
    )
    is_hot_or_null = F.isnotnull("_hot") | any_of(map(F.isnull, keys))
    hashable_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    salted = hot_joined.withColumn(
        "_route",
        F.when(is_hot_or_null, salt_with_partition_id(*hashable_cols)).otherwise(-1),
    )
    # A literal would be constant-folded out of the join keys, undoing the salting of hot and null keys.
    lookup_salt = F.when(F.col(demand) >= 0, -1).cast("long")
    joined = salted.join(
        lookup.select(*keys, lookup_salt.alias("_route"), lookup_values.alias("_cold")),
        [*keys, "_route"],
        "left",
    )
    return joined.withColumn("_found", F.coalesce("_hot", "_cold")).select(
        *df.columns, "_found.*"
    )


def split_by_candidate_keys(
    df: DataFrame, key: Column, target_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for ``target_keys``, without shuffling it.

    ``target_keys`` has one column of the same type as ``key``. Its values populate a broadcast single-hash Bloom
    filter of at most :data:`SIEVE_WORDS` words, regardless of key count. The false positive rate is about 3% per
    million target keys, so the first DataFrame still needs an exact join; the second avoids that shuffle.
    """

    def word_index(value: Column) -> Column:
        return F.pmod(F.shiftright(F.xxhash64(value), 6), F.lit(SIEVE_WORDS))

    def bit_mask(value: Column) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.pmod(F.xxhash64(value), F.lit(64)).cast("int"),
        )

    bloom_filter = target_keys.groupBy(word_index(target_keys[0]).alias("_word")).agg(
        F.bit_or(bit_mask(target_keys[0])).alias("_bits")
    )
    may_match = (bloom_filter["_word"] == word_index(key)) & (
        bloom_filter["_bits"].bitwiseAND(bit_mask(key)) != 0
    )
    return df.join(F.broadcast(bloom_filter), may_match, "left_semi"), df.join(
        F.broadcast(bloom_filter), may_match, "left_anti"
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, ranked from 1 in ``rank_no``.

    Spark applies the limit on both sides of the shuffle, so each task sends at most ``top_n`` rows per group.
    """
    rank_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= top_n)


def generate_ordered_pairs(
    df: DataFrame, keys: Sequence[str], item_col: str, group_size: Column
) -> DataFrame:
    """Generate row pairs within each group as structs ``a`` and ``b``, with ``a[item_col] < b[item_col]``.

    Intended for reports with one row per pair. Each group is split into blocks of about :data:`PAIR_BLOCK_SIZE` items,
    which are paired in parallel. ``group_size`` may be an overestimate, but must be constant within a group.
    """
    num_blocks = F.ceil(group_size / PAIR_BLOCK_SIZE)
    row = F.struct(*df.columns)
    left = df.select(
        *keys, F.pmod(F.xxhash64(item_col), num_blocks).alias("block"), row.alias("a")
    )
    right = df.select(
        *keys,
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        row.alias("b"),
    )
    # AQE sizes partitions by their input and would coalesce the blocks; an explicit partition count prevents that.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = left.repartition(num_partitions, *keys, "block").join(
        right.hint("merge"), [*keys, "block"]
    )
    return pairs.filter(F.col("a")[item_col] < F.col("b")[item_col]).select("a", "b")
