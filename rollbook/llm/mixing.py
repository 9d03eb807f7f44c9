"""Resample sources to target mixture weights using entropy balancing.

Among the sampling rates that meet each source's target word count, those that minimise relative entropy to sampling
every document once have the form ``min(max_copies, exp(tilt * size))``, with one exponential tilt per source. The tilts
minimise the convex dual and are solved by Newton's method, with one Spark aggregation per gradient and Hessian. Pareto
sampling then rounds each document's rate up or down, stopping when the source's target is reached.

A source's sampling *plan* holds its target, tilt and rounding cutoff. Plans stay in a materialised table throughout, so
``source`` can have high cardinality, such as one value per web host. Only built-in Spark functions are used.

Each source ends up within half a document of its target. Rates deviate most from 1 for long documents. Documents with
no words, including null text, get zero copies. A null source is treated like any other, and sources without a weight
are excluded. Rows with the same id and text are all counted and rounded the same way. The output is deterministic.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.frames import create_literal_df, unique_column_name
from rollbook.llm.steps import IntermediateStore, save_result
from rollbook.llm.tokens import WORD_PATTERN

Weights = Mapping[str | None, float] | DataFrame | Callable[[DataFrame], DataFrame]

# Maximum number of plans to broadcast, taken from the largest sources. Only the other sources' rows are shuffled.
MAX_BROADCAST_PLANS = 100_000

_MAX_NEWTON_STEPS = 100

# The Pareto rank is a three-digit number in base 4096, and its cutoff is found one digit at a time.
_DIGIT_BITS, _DIGITS = 12, 3


def compute_mix_counts(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` for each input row.

    ``weights`` is a mapping, a DataFrame of ``source`` and ``weight``, or a function that builds one from a DataFrame
    of distinct ``source`` values. Multiple weights for a source are summed. The targets sum to ``share`` of the total
    word count, subject to the ``max_copies`` cap.
    """
    sizes = save_result(_compute_doc_sizes(docs, seed), "mix-sizes")
    with_plan = _join_plan(
        sizes, _build_sampling_plan(sizes, weights, share, max_copies), "plan"
    )
    plan, size = F.col("plan"), F.col("size")
    rate = _sampling_rate(plan, size).alias("rate")
    copies = _copy_count(plan, size, F.col("draw")).alias("copies")
    return with_plan.select(
        "doc_id", "source", "size", "plan.source_size", "plan.target", rate, copies
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each input row unchanged, repeated the number of times given by ``compute_mix_counts``."""
    with IntermediateStore(docs.sparkSession, "mix") as store:
        plans = _build_sampling_plan(
            store.save(_compute_doc_sizes(docs, seed)), weights, share, max_copies
        )
    plan_col, size_col, copy_col = (
        unique_column_name(docs, prefix) for prefix in ("plan", "size", "copy")
    )
    with_plan = _join_plan(docs.withColumn(size_col, _word_count()), plans, plan_col)
    copies = _copy_count(F.col(plan_col), F.col(size_col), _seeded_uniform(seed))
    return with_plan.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), copies))
    ).drop(plan_col, size_col, copy_col)


def _word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def _seeded_uniform(seed: int) -> Column:
    """Return a deterministic uniform value in the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / float(2**52)


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        "doc_id",
        "source",
        _word_count().alias("size"),
        _seeded_uniform(seed).alias("draw"),
    )


def _sampling_rate(plan: Column, size: Column) -> Column:
    return F.when(
        size > 0, F.least(F.exp(plan.tilt * size), plan.max_copies.cast("double"))
    ).otherwise(0.0)


def _pareto_rank(rate: Column, draw: Column) -> Column:
    """Return the Pareto sampling rank for rounding up. Rates with a larger fractional part tend to get a lower rank."""
    fraction = rate - F.floor(rate)
    numerator = draw * (1 - fraction)
    return F.floor(
        numerator
        / (numerator + fraction * (1 - draw))
        * float(1 << _DIGIT_BITS * _DIGITS)
    )


def _copy_count(plan: Column, size: Column, draw: Column) -> Column:
    rate = _sampling_rate(plan, size)
    return (F.floor(rate) + (_pareto_rank(rate, draw) < plan.cutoff).cast("int")).cast(
        "int"
    )


def _join_plan(rows: DataFrame, plans: DataFrame, name: str) -> DataFrame:
    """Join each row to its source's plan. Only sources too small to cause skew go through a shuffle join."""
    plan_structs = plans.select(F.struct("*").alias(name))
    join_condition = F.col("source").eqNullSafe(F.col(name).source)
    broadcast_plans = F.broadcast(plan_structs.where(F.col(name).is_broadcast))
    shuffle_plans = plan_structs.where(~F.col(name).is_broadcast)
    joined = rows.join(broadcast_plans, join_condition)
    if shuffle_plans.isEmpty():
        return joined
    return joined.union(
        rows.join(broadcast_plans, join_condition, "left_anti").join(
            shuffle_plans, join_condition
        )
    )


def _build_sampling_plan(
    sizes: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    if max_copies < 1 or share < 0:
        raise ValueError("max_copies must be at least 1, and share at least 0")
    with IntermediateStore(sizes.sparkSession, "mix-plan") as store:
        histogram = store.save(sizes.groupBy("source", "size").count())
        sources = store.save(
            _compute_source_weights(histogram, weights).withColumn(
                "max_copies", F.lit(max_copies)
            )
        )
        is_invalid = (F.col("weight") < 0) | (F.col("weight") >= math.inf)
        totals = sources.agg(
            F.count("*"), F.sum("n_docs"), F.sum("source_size"), F.count_if(is_invalid)
        ).first()
        n_sources, n_docs, n_words, n_invalid = (total or 0 for total in totals)
        if n_invalid:
            raise ValueError("weights must be finite and not negative")

        min_broadcast_docs = (
            n_docs / MAX_BROADCAST_PLANS if n_sources > MAX_BROADCAST_PLANS else 0
        )
        is_broadcast = (F.col("n_docs") >= min_broadcast_docs).alias("is_broadcast")
        target = _capped_target(sources, share * n_words).alias("target")
        plans = sources.select(
            "source", "source_size", "max_copies", target, is_broadcast
        )
        return save_result(
            _compute_cutoffs(sizes, _solve_tilts(histogram, plans, store), store),
            "mix-plans",
        )


def _compute_source_weights(histogram: DataFrame, weights: Weights) -> DataFrame:
    """Return ``n_docs``, ``source_size`` and ``weight`` for each ``source`` that has documents."""
    if isinstance(weights, Mapping):
        rows = (
            {"source": source, "weight": weight} for source, weight in weights.items()
        )
        weights = create_literal_df(
            histogram.sparkSession, rows, "source string, weight double"
        )
    elif callable(weights):
        weights = weights(histogram.select("source").distinct())
    combined = histogram.unionByName(
        weights.select("source", F.col("weight").cast("double")),
        allowMissingColumns=True,
    )
    sources = combined.groupBy("source").agg(
        F.sum("count").alias("n_docs"),
        F.sum(F.col("size") * F.col("count")).alias("source_size"),
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight"),
    )
    return sources.where(F.col("n_docs") > 0)


def _capped_target(sources: DataFrame, word_budget: float) -> Column:
    """Allocate ``word_budget`` across sources by weight, capping each at ``max_copies`` times its size.

    The excess is redistributed by water-filling: words per unit of weight increase until no more sources hit their cap.
    """
    capacity = (F.col("max_copies") * F.col("source_size")).cast("double")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (required_per_weight := (word_budget - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return F.least(words_per_weight * weight, capacity)
        words_per_weight = required_per_weight


def _solve_tilts(
    histogram: DataFrame, plans: DataFrame, store: IntermediateStore
) -> DataFrame:
    """Add to each plan the ``tilt`` at which the source's expected word count meets its target."""
    mean_rate = F.try_divide("target", "source_size")
    # At these tilts the rate saturates at 0 or max_copies, even for a one-word document.
    min_tilt = F.lit(-1000.0)
    max_tilt = F.log("max_copies") + 1
    boundary_tilt = F.when(F.col("target") == 0, min_tilt).when(
        mean_rate >= F.col("max_copies"), max_tilt
    )
    initial_state = {
        "tilt": F.coalesce(boundary_tilt, F.lit(0.0)),
        "solved": boundary_tilt.isNotNull(),
    }
    plans = plans.withColumns(
        initial_state
        | {"low": F.least(F.lit(0.0), F.log(mean_rate)) - 1, "high": max_tilt}
    )
    for _ in range(_MAX_NEWTON_STEPS):
        plans = store.save(_newton_step(histogram, plans))
        if plans.where(~F.col("solved")).isEmpty():
            return plans.drop("solved", "low", "high")
    raise ArithmeticError(f"the tilts did not converge in {_MAX_NEWTON_STEPS} steps")


def _newton_step(histogram: DataFrame, plans: DataFrame) -> DataFrame:
    """Update each tilt that is not yet ``solved``, and narrow the ``low`` to ``high`` bracket around its root.

    Sources share no documents, so the Hessian is diagonal. Steps use the log of the expected word count, which is
    nearly linear in the tilt. A step that would leave the bracket falls back to bisection.
    """
    plan, size = F.col("plan"), F.col("size")
    bin_words = _sampling_rate(plan, size) * size * F.col("count")
    derivative = F.when(
        plan.tilt * size <= F.log(plan.max_copies), bin_words * size
    ).otherwise(0)
    # The histogram has one row per source and distinct size, regardless of the source's document count.
    with_plan = histogram.join(
        plans.select(F.struct("*").alias("plan")),
        F.col("source").eqNullSafe(plan.source),
    )
    totals = with_plan.groupBy("plan").agg(
        F.sum(bin_words).alias("expected"), F.sum(derivative).alias("hessian")
    )

    expected = F.col("expected")
    converged = plan.solved | (
        F.abs(expected - plan.target) <= F.greatest(F.lit(0.25), 1e-6 * plan.target)
    )
    low = F.when(expected < plan.target, plan.tilt).otherwise(plan.low)
    high = F.when(expected < plan.target, plan.high).otherwise(plan.tilt)
    newton_tilt = plan.tilt + F.try_divide(
        (F.log(plan.target) - F.log(expected)) * expected, "hessian"
    )
    tilt = (
        F.when(converged, plan.tilt)
        .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    updates = {"tilt": tilt, "solved": converged, "low": low, "high": high}
    return totals.select(
        *(updates.get(name, plan[name]).alias(name) for name in plans.columns)
    )


def _compute_cutoffs(
    sizes: DataFrame, plans: DataFrame, store: IntermediateStore
) -> DataFrame:
    """Add to each plan the ``cutoff`` such that rounding up the documents ranked below it comes closest to the target.

    The cutoff is a weighted quantile, found by radix selection with one histogram per digit to avoid sorting a source.
    """
    plans = plans.withColumn("cutoff", F.lit(0).cast("long"))
    for shift in range(_DIGIT_BITS * (_DIGITS - 1), 0, -_DIGIT_BITS):
        plans = store.save(_refine_cutoffs(sizes, plans, shift))
    return _refine_cutoffs(sizes, plans, 0)


def _refine_cutoffs(sizes: DataFrame, plans: DataFrame, shift: int) -> DataFrame:
    plan = F.col("plan")
    size = F.col("size")
    base = 1 << _DIGIT_BITS
    rate = _sampling_rate(plan, size)
    # Ranks below and above the current search range are clamped to the digits -1 and 4096.
    digit = F.shiftright(_pareto_rank(rate, F.col("draw")) - plan.cutoff, shift)
    digit = F.greatest(F.lit(-1), F.least(digit, F.lit(base))).alias("digit")
    bins = _join_plan(sizes, plans, "plan").groupBy("plan", digit)
    bins = bins.agg(
        F.sum(size).alias("extra"), F.sum(size * F.floor(rate)).alias("certain")
    )

    source_window = Window.partitionBy(plan.source)
    cumulative_words = F.sum("certain").over(source_window) + F.sum("extra").over(
        source_window.orderBy("digit")
    )
    exceeds_target = (
        cumulative_words - F.col("extra") / 2 if shift == 0 else cumulative_words
    ) > plan.target
    candidate_digits = bins.select(
        "plan",
        F.when(exceeds_target, F.greatest("digit", F.lit(0)))
        .otherwise(base)
        .alias("digit"),
    )
    cutoff_digits = (
        candidate_digits.groupBy("plan")
        .agg(F.min("digit").alias("digit"))
        .select("plan.*", "digit")
    )
    cutoff = F.least(
        F.col("cutoff") + F.shiftleft("digit", shift), F.lit(base**_DIGITS)
    )
    return cutoff_digits.withColumn("cutoff", cutoff).drop("digit")
