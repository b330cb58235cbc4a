"""Mix sources to target weights with proportionate-fair (Pfair) scheduling, using only Spark expressions.

Block ``i`` (zero-based) of a source with weight ``w`` is released at slot ``floor(i / w)`` and must be scheduled
before slot ``ceil((i + 1) / w)``. Each slot goes to the released block with the earliest deadline, which keeps every
source less than one block from its target at all times. See Baruah et al., "Proportionate Progress" (1996).

Sources are scheduled through queues (the ``lane`` column). A high-weight source gets a dedicated queue. Low-weight
sources of similar weight share one round-robin, which narrows each block's scheduling window but stays within it, so
the bound holds for any number of sources.

With integer shares the queue order is periodic, with a cycle length equal to the sum of the shares. Only one cycle
is computed iteratively, and each block's slot is derived from it arithmetically.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.tables import deduplicate_by_id, spill, with_exclusive_prefix_sum
from shoptrail.plans.groups import join_skewed_lookup

BLOCK_DOCS = 4
# There are at most MAX_DEDICATED_QUEUES + MAX_WEIGHT_BUCKET queues, regardless of the number of sources.
MAX_DEDICATED_QUEUES = 200
WEIGHT_BUCKETS_PER_HALVING = 16
MAX_WEIGHT_BUCKET = 40 * WEIGHT_BUCKETS_PER_HALVING
_EPSILON = 1e-9
_UNITS_PER_DOC = 10**6


@dataclass(frozen=True)
class MixTargets:
    """Relative source ``weights`` and the total document ``budget`` for the mix.

    The weights are either a mapping, where None is the null source, or a ``(source, weight)`` DataFrame of any size,
    where duplicate sources are summed. The budget is split by the unrounded weights. For scheduling, each queue's
    weight is rounded up to integer shares out of at least ``resolution``, so that it has enough slots for its quota.
    Without a budget it is rounded down, to a minimum of one, since a queue that ran ahead would end the mix early.
    """

    weights: Mapping[str | None, float] | DataFrame
    budget: int | None = None
    resolution: int = 6000

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a ``(source, weight)`` DataFrame."""
        if isinstance(self.weights, DataFrame):
            return self.weights.select(
                F.col("source").cast("string"), F.col("weight").cast("double")
            )
        sources = F.lit(list(self.weights)).cast("array<string>").alias("source")
        weights = (
            F.lit(list(map(float, self.weights.values())))
            .cast("array<double>")
            .alias("weight")
        )
        return spark.range(1).select(F.inline(F.arrays_zip(sources, weights)))

    def shares_for(self, total: float) -> float:
        """Return the share count for a total weight. A multiple of the total keeps small integer weights exact."""
        return (
            total * math.ceil(self.resolution / total - _EPSILON)
            if total < self.resolution
            else self.resolution
        )


def compute_tempered_targets(
    docs: DataFrame, keep: float | None = None, power: float = 0.5
) -> MixTargets:
    """Compute targets that downsample large sources. Each source's weight is its target document count.

    Shares of the corpus are proportional to source size raised to ``power``. Sources above their share are capped at
    it and the rest are kept in full, so a corpus already on target loses nothing. If ``keep`` is given, the shares are
    scaled so that the mix retains about that fraction of all documents.
    """
    if not ((keep is None or 0 < keep <= 1) and 0 <= power <= 1):
        raise ValueError("keep and power must lie between 0 and 1, and keep above 0")
    sizes = spill(
        _select_doc_sources(docs).groupBy("source").agg(F.count("*").alias("size"))
    )
    tempered_size = F.pow("size", power)
    total_docs, total_tempered_size = (
        sizes.agg(F.sum("size"), F.sum(tempered_size)).fillna(0).first()
    )
    if keep is None:
        target = F.round(total_docs * tempered_size / total_tempered_size)
    else:
        target = (
            _solve_quota_scale(sizes, tempered_size, keep * total_docs) * tempered_size
        )
    weights = sizes.select("source", F.least("size", target).alias("weight"))
    return MixTargets(weights, round(weights.agg(F.sum("weight")).first()[0] or 0))


def fair_schedule(
    docs: DataFrame, targets: MixTargets, block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return ``(doc_id, source, weight, block, release, deadline, slot, in_mix)`` for each document.

    Each source's documents are ordered by id hash and split into blocks of ``block_docs``. Sorting by ``slot`` gives
    the mix order; deadline ties go to the higher-weight bucket, then by name. Each source contributes its exact quota
    of the budget, and its slots stay empty once it meets the quota or is exhausted. Without a budget the mix ends at
    the first empty slot. Later documents are still assigned a slot but are not ``in_mix``.

    ``weight`` is rounded and normalised over the sources that have documents. Sources below
    1 / :data:`MAX_DEDICATED_QUEUES` of the total get the mean of their weight bucket, which spans 4.4%. Documents from
    a source without a weight get weight 0 and no slot. Texts are not read. Rows with a null id are dropped, the rest
    are deduplicated by id, other columns are ignored, and empty input returns no rows.
    """
    if block_docs < 1 or targets.resolution < 1:
        raise ValueError("the block size and the resolution must be at least 1")
    keyed_docs = _select_doc_sources(docs).withColumn("key", _source_key())
    weights = spill(_get_source_weights(keyed_docs, targets.table(docs.sparkSession)))
    total = weights.agg(F.sum("weight")).first()[0] or 1.0
    sources = spill(_with_quotas(_assign_queues(weights, total), targets.budget))
    shares = targets.shares_for(total)
    queues = spill(
        _with_cycle_slots(
            _summarize_queues(
                sources, shares, block_docs, round_up=targets.budget is not None
            )
        )
    )
    ranked_docs = with_exclusive_prefix_sum(
        keyed_docs, "place", F.lit(1), [F.xxhash64("doc_id"), "doc_id"], ["key"]
    )
    queued_docs = join_skewed_lookup(ranked_docs, sources.drop("part"), ["key"], "size")

    block = _div(F.col("place"), F.lit(block_docs))
    share = F.col("share")
    cycle = F.col("cycle")
    slot = _slot_for_turn(block * F.col("seats") + F.col("seat"))
    period = cycle * F.col("seats")
    if targets.budget is None:
        in_mix = (
            slot
            < queues.select(F.min(_slot_for_turn(F.col("first_missed_turn")))).scalar()
        )
    else:
        in_mix = F.col("place") < F.col("quota")
    return queued_docs.join(F.broadcast(queues), "lane", "left").select(
        "doc_id",
        "source",
        F.coalesce(share / period, F.lit(0.0)).alias("weight"),
        block.alias("block"),
        _release_time(block, share, period).alias("release"),
        _deadline(block, share, period).alias("deadline"),
        slot.alias("slot"),
        F.coalesce(in_mix, F.lit(False)).alias("in_mix"),
    )


def mix_sources(
    docs: DataFrame, targets: MixTargets, block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return the documents selected by :func:`fair_schedule`, in schedule order and with all columns unchanged."""
    docs = deduplicate_by_id(docs)
    slots = (
        fair_schedule(docs, targets, block_docs)
        .filter("in_mix")
        .select("doc_id", "slot")
    )
    selected_docs = docs.select("doc_id", F.struct("*").alias("row")).join(
        slots, "doc_id"
    )
    return selected_docs.orderBy("slot", "doc_id").select("row.*")


def _select_doc_sources(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string")),
        content="source",
    )


def _source_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return F.coalesce(F.concat(F.lit(":"), "source"), F.lit(""))


def _solve_quota_scale(sizes: DataFrame, tempered_size: Column, budget: float) -> float:
    """Find the scale at which the quotas ``min(size, scale * tempered_size)`` sum to the budget.

    Keeping all sources below a size cutoff in full implies a scale for the rest; the largest of these is the solution.
    The unpartitioned windows hold one row per distinct size, so fewer than ``sqrt(2 * n)`` rows for ``n`` documents.
    """
    size_groups = sizes.groupBy("size").agg(
        F.sum("size").alias("docs"), (F.count("*") * tempered_size).alias("pull")
    )
    allocated_docs = F.sum("docs").over(Window.orderBy("size")) - F.col("docs")
    scale = (budget - allocated_docs) / F.sum("pull").over(
        Window.orderBy(F.desc("size"))
    )
    return (
        size_groups.select(scale.alias("level")).agg(F.max("level")).first()[0] or 0.0
    )


def _get_source_weights(keyed_docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Return ``(key, size, weight)`` for the sources that have both documents and a positive weight."""
    if not weights.filter(
        (F.col("weight") < 0) | (F.col("weight") >= math.inf)
    ).isEmpty():
        raise ValueError("weights must be finite and not negative")
    key_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key().alias("key"))
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        keyed_docs.groupBy("key")
        .agg(F.count("*").alias("size"))
        .join(key_weights, "key")
    )


def _assign_queues(weights: DataFrame, total_weight: float) -> DataFrame:
    """Return each source's ``size``, weight fraction (``part``), queue (``lane``) and queue position (``seat``)."""
    frac = F.col("weight") / total_weight
    bucket = F.least(
        F.floor(_EPSILON - WEIGHT_BUCKETS_PER_HALVING * F.log2(frac)),
        F.lit(MAX_WEIGHT_BUCKET),
    )
    suffix = F.when(
        frac * MAX_DEDICATED_QUEUES + _EPSILON >= 1, F.col("key")
    ).otherwise("")
    sources = weights.select(
        "key",
        "size",
        frac.alias("part"),
        F.format_string("%03d%s", bucket, suffix).alias("lane"),
    )
    return with_exclusive_prefix_sum(sources, "seat", F.lit(1), ["key"], ["lane"])


def _with_quotas(sources: DataFrame, budget: int | None) -> DataFrame:
    """Add each source's ``quota`` if a budget is set. Remainders carry over, so the quotas sum to the budget."""
    if budget is None:
        return sources

    def round_to_docs(units: Column) -> Column:
        return _div(units + _UNITS_PER_DOC // 2, F.lit(_UNITS_PER_DOC))

    amount = F.round(F.col("part") * budget * _UNITS_PER_DOC).cast("long")
    offset = F.col("before")
    quota = round_to_docs(offset + amount) - round_to_docs(offset)
    return with_exclusive_prefix_sum(sources, "before", amount, ["key"]).select(
        *sources.columns, quota.alias("quota")
    )


def _summarize_queues(
    sources: DataFrame, total_shares: float, block_docs: int, round_up: bool
) -> DataFrame:
    """Return each queue's ``share``, source count (``seats``) and first round-robin turn with no block available."""
    first_exhausted = F.min(
        F.struct(_ceil_div(F.col("size"), F.lit(block_docs)).alias("blocks"), "seat")
    )
    raw_share = total_shares * F.sum("part")
    return sources.groupBy("lane").agg(
        F.greatest(
            F.ceil(raw_share - _EPSILON) if round_up else F.floor(raw_share + _EPSILON),
            F.lit(1),
        ).alias("share"),
        F.count("*").alias("seats"),
        (first_exhausted["blocks"] * F.count("*") + first_exhausted["seat"]).alias(
            "first_missed_turn"
        ),
    )


def _with_cycle_slots(queues: DataFrame) -> DataFrame:
    """Add the ``cycle`` length and each queue's slots within the cycle (``turns``)."""
    collected = queues.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("lanes"),
        F.sum("share").alias("cycle"),
    )
    cycle = F.col("cycle")

    def assign_slot(acc: Column, slot: Column) -> Column:
        def get_priority(slots: Column, idx: Column) -> Column:
            turn = F.size(slots)
            share = F.col("lanes")[idx]["share"]
            priority = F.struct(
                _deadline(turn, share, cycle).alias("deadline"), idx.alias("number")
            )
            return F.when(_release_time(turn, share, cycle) <= slot, priority)

        def append_slot(selected_idx: Column) -> Column:
            return F.transform(
                acc,
                lambda slots, idx: F.when(
                    idx == selected_idx, F.array_append(slots, slot)
                ).otherwise(slots),
            )

        # Wrap the selected index in a one-element array so it is evaluated once, not once per queue.
        return F.transform(
            F.array(F.array_min(F.transform(acc, get_priority))["number"]), append_slot
        )[0]

    initial = F.transform("lanes", lambda _: F.array()).cast("array<array<bigint>>")
    schedule = collected.withColumn(
        "turns", F.aggregate(F.sequence(F.lit(0), cycle - 1), initial, assign_slot)
    )
    return schedule.select("cycle", F.inline(F.arrays_zip("lanes", "turns"))).select(
        "lanes.*", "cycle", "turns"
    )


def _slot_for_turn(turn: Column) -> Column:
    share = F.col("share")
    return (
        _div(turn, share) * F.col("cycle") + F.col("turns")[(turn % share).cast("int")]
    )


def _release_time(block: Column, share: Column, period: Column) -> Column:
    return _div(block * period, share)


def _deadline(block: Column, share: Column, period: Column) -> Column:
    return _ceil_div((block + 1) * period, share)


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _div(dividend + divisor - 1, divisor)
