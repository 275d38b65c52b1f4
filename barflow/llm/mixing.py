"""Mix sources to target weights using pivotal sampling (dependent rounding).

At a sampling rate of 1.3, each document in a source gets one copy plus an extra copy with probability 0.3. Independent
Bernoulli sampling would have an error that grows with the square root of the document count. The pivotal method
(Deville and Tillé, 1998) instead redistributes the expected word count of two undecided documents until one is fully
selected or rejected. This preserves both the inclusion probabilities and the total, so only the last undecided
document contributes rounding error.

Sampling runs as a tree reduction. Each node reduces a hash bucket of about `FAN_IN` candidates and passes one to the
next level, which bounds the group size regardless of how large a source is.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.columns import WORD_PATTERN, pack_rows, sanitize_text, unpack_rows
from barflow.operators.offsets import with_offsets
from barflow.operators.skew import broadcast_if_small, lookup_join
from barflow.session import checkpoint

FAN_IN = 128


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning weights from `cycle` round-robin in code point order, nulls last."""
    sources = with_offsets(
        docs.select("source").distinct(), "rank", F.lit(1), F.asc_nulls_last("source")
    )
    index = (F.col("rank") % len(cycle)).cast("int")
    return sources.select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), index).alias("weight"),
    )


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its limit."""
    limit = (max_copies * F.col("source_size")).cast("double")
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = scale * weight >= limit
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(scale * weight, limit))
        scale = next_scale


def _pivotal_step(state: Column, candidate: Column, random_value: Column) -> Column:
    """Apply one pivotal sampling step to the undecided document (`holder`) and a new candidate.

    `mass` is a document's size times its inclusion probability. The combined mass goes to one of the two documents,
    capped at its size, with a probability that preserves both expected masses. Either the recipient reaches its cap
    and is added to `winners`, or the donor is left with zero mass and is rejected.
    """
    current = state.holder
    total_mass = current.mass + candidate.mass
    max_mass = F.least(current.size, total_mass)
    min_mass = total_mass - F.least(candidate.size, total_mass)

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        def build_state(
            undecided: Column, mass: Column, selected_keys: Column
        ) -> Column:
            return F.struct(
                undecided.withField("mass", mass).alias("holder"),
                selected_keys.alias("winners"),
            )

        selected_state = build_state(
            donor,
            total_mass - recipient.size,
            F.array_append(state.winners, recipient.key),
        )
        return F.when(total_mass >= recipient.size, selected_state).otherwise(
            build_state(recipient, total_mass, state.winners)
        )

    return F.when(
        random_value * (max_mass - min_mass) < current.mass - min_mass,
        transfer_mass(current, candidate),
    ).otherwise(transfer_mass(candidate, current))


def _sample_level(candidates: DataFrame, level: int, seed: int) -> DataFrame:
    """Reduce one tree level to a row per node: source, selected keys (`winners`) and undecided document (`holder`)."""

    def merge(state: Column, candidate: Column) -> Column:
        return _pivotal_step(
            state,
            candidate,
            F.shiftrightunsigned(F.xxhash64(candidate.key, F.lit([seed, level])), 11)
            / 2.0**53,
        )

    bucket = F.pmod(
        F.xxhash64("holder.key", F.lit(level)),
        F.ceil(F.col("n_documents") / FAN_IN**level),
    )
    bucket_docs = F.col("field")
    initial_state = F.struct(
        bucket_docs[0].alias("holder"), F.array().cast("array<bigint>").alias("winners")
    )
    return (
        candidates.groupBy("source_key", "n_documents", bucket)
        # Sort for deterministic results. Descending size tends to leave a small document undecided.
        .agg(F.sort_array(F.collect_list("holder"), asc=False).alias("field"))
        .withColumn(
            "end",
            F.aggregate(
                F.slice(bucket_docs, 2, F.size(bucket_docs)), initial_state, merge
            ),
        )
        .select("source_key", "n_documents", "end.*")
    )


def _sample_extra_copies(
    candidates: DataFrame, max_source_docs: int, seed: int
) -> DataFrame:
    """Return the keys selected for an extra copy.

    The last undecided document of each source is selected if its remaining probability is at least 0.5.
    """
    selected_by_level = []
    for level in count(1):
        candidates = checkpoint(_sample_level(candidates, level, seed))
        selected_by_level.append(candidates.select(F.explode("winners").alias("key")))
        if FAN_IN**level >= max_source_docs:
            rounded_up = candidates.filter(
                2 * F.col("holder.mass") >= F.col("holder.size")
            ).select("holder.key")
            return reduce(DataFrame.union, selected_by_level, rounded_up)


def _document_key() -> Column:
    return F.xxhash64("source", "doc_id")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each (doc_id, source, text) document to include in the mix.

    Returns doc_id, size, source_size, target, taken, copies and source. Sizes are in words.

    `budget` times the total word count is allocated by `weights` (source, weight), with each source capped at
    `max_copies` times its own size. If all sources are capped, the remaining budget is unused. A source's sampled word
    count is within half a document of its target and is independent of partitioning and retries.

    Null is treated as a regular source. Sources without a positive weight and null or blank texts get no copies. Rows
    with the same id and source, including nulls, count as one document of their combined size. Empty input produces
    empty output.
    """
    doc_sizes = checkpoint(
        docs.select(
            "doc_id",
            "source",
            F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).alias("size"),
        )
        .groupBy("doc_id", "source")
        .agg(F.sum("size").alias("size"))
    ).withColumns({"key": _document_key(), "source_key": F.xxhash64("source")})

    source_weights = weights.select(
        F.xxhash64("source").alias("source_key"), F.col("weight").cast("double")
    )
    sources = checkpoint(
        doc_sizes.select("source_key", "size")
        .unionByName(source_weights, allowMissingColumns=True)
        .groupBy("source_key")
        .agg(
            F.count("size").alias("n_documents"),
            F.sum("size").alias("source_size"),
            F.greatest(F.max("weight"), F.lit(0.0)).alias("weight"),
        )
        .filter(F.col("n_documents") > 0)
    )
    targets = _allocate_budget(sources, budget, max_copies)
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    doc_rates = lookup_join(
        doc_sizes, targets, "source_key", "inner", spread_by="key", size="n_documents"
    ).withColumn("rate", rate)

    mass = (F.col("rate") - F.floor("rate")) * F.col("size")
    candidates = doc_rates.filter(mass > 0).withColumn(
        "holder", F.struct("size", "key", mass.alias("mass"))
    )
    extra_keys = _sample_extra_copies(
        candidates, sources.agg(F.max("n_documents")).first()[0] or 0, seed
    )
    copies = (F.floor("rate") + F.coalesce("extra", F.lit(0))).cast("int")
    return doc_rates.join(
        extra_keys.distinct().withColumn("extra", F.lit(1)), "key", "left"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each input row, unchanged, as many times as `plan` specifies."""
    join_key = F.struct("doc_id", F.xxhash64("source"))
    copy_counts = broadcast_if_small(
        plan.filter(F.col("copies") > 0).select(join_key.alias("document"), "copies")
    )
    rows = pack_rows(docs, document=join_key).join(copy_counts, "document")
    return unpack_rows(
        rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
