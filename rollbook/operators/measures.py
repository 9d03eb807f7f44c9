"""Named measures over a star schema, evaluated for multiple groupings and selections at once.

Measures are built from sums, so fact rows can be pre-aggregated by dimension key before each dimension join, and by
attribute combination before they are exploded into slices.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.compare import all_of, any_of
from rollbook.operators.frames import create_small_df, union_all
from rollbook.operators.star import StarSchema

# A filter mapping column names to allowed values. A row must match on every column, and null never matches.
Selection = Mapping[str, Sequence]


def matches_selection(selection: Selection) -> Column:
    """Return the filter predicate for a selection. It evaluates to null if the result depends on a null value."""
    return all_of(
        F.col(column).isin(list(values)) for column, values in selection.items()
    )


@dataclass(frozen=True)
class Sum:
    """The sum of a fact column, or null if it has no non-null values."""

    name: str
    column: str

    def terms(self) -> dict[str, Column]:
        return {f"_{self.name}": F.col(self.column)}

    def result(self) -> Column:
        return F.sum(f"_{self.name}")


@dataclass(frozen=True)
class Count:
    """The number of fact rows, or of non-null values if a column is given."""

    name: str
    column: str | None = None

    def terms(self) -> dict[str, Column]:
        return {
            f"_{self.name}": (
                F.isnotnull(self.column).cast("int") if self.column else F.lit(1)
            )
        }

    def result(self) -> Column:
        return F.coalesce(F.sum(f"_{self.name}"), F.lit(0))


@dataclass(frozen=True)
class Mean:
    """The mean of a column's non-null values across fact rows, or null if there are none."""

    name: str
    column: str

    def terms(self) -> dict[str, Column]:
        return {
            f"_{self.name}": F.col(self.column),
            f"_{self.name}_count": F.isnotnull(self.column).cast("int"),
        }

    def result(self) -> Column:
        return F.try_divide(F.sum(f"_{self.name}"), F.sum(f"_{self.name}_count"))


@dataclass(frozen=True)
class DistinctCount:
    """The exact number of distinct values in a fact column."""

    name: str
    column: str

    def terms(self) -> dict[str, Column]:
        return {}

    def result(self) -> Column:
        return F.count_distinct(self.column)


# ``terms`` returns a measure's additive per-row expressions, and ``result`` computes its value from their partial sums.
Measure = Sum | Count | Mean | DistinctCount

# The partial aggregates from one pass over the fact table, paired with the measures computed from them.
AggregationPass = tuple[DataFrame, Sequence[Measure]]


@dataclass(frozen=True)
class Slice:
    """A named grouping set: fact rows filtered by a selection and grouped by fact or dimension columns."""

    name: str
    by: Sequence[str] = ()
    where: Selection = field(default_factory=dict)


def cube_slices(columns: Sequence[str]) -> list[Slice]:
    """Return one slice per subset of the columns, named by its comma-separated columns, or ``all`` if empty."""
    subsets = (
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    )
    return [Slice(",".join(subset) or "all", subset) for subset in subsets]


def summarise(
    star: StarSchema, measures: Sequence[Measure], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the measures by the given columns, or into a single row if there are none."""
    return (
        partial_aggregate(star, measures, by)
        .groupBy(*by)
        .agg(*final_aggregates(measures))
    )


def evaluate_measures(
    star: StarSchema, measures: Sequence[Measure], slices: Sequence[Slice]
) -> DataFrame:
    """Return one row per slice and non-empty group, with ``slice_name``, the grouping columns and the measures.

    Columns that a slice does not group by are null in its rows; otherwise null is treated as a regular group.
    A slice without grouping columns always produces exactly one row.
    """
    columns = _unique(
        column
        for slice_spec in slices
        for column in (*slice_spec.by, *slice_spec.where)
    )
    if grouping_columns(slices):
        agg_passes = passes(star, measures, columns)
    else:
        agg_passes = [(partial_aggregate(star, measures, columns), measures)]
    measure_dfs = [
        explode_grouping_sets(df, slices)
        .groupBy(*grouping_set_keys(slices))
        .agg(*final_aggregates(pass_measures))
        for df, pass_measures in agg_passes
    ]
    if ungrouped_slice_rows := [
        (slice_spec.name,) for slice_spec in slices if not slice_spec.by
    ]:
        zero_counts = {
            measure.name: F.lit(0)
            for measure in measures
            if isinstance(measure, Count | DistinctCount)
        }
        measure_dfs.append(
            create_small_df(
                star.fact.sparkSession, ungrouped_slice_rows, "slice_name string"
            ).withColumns(zero_counts)
        )
    return combine_measures(
        measure_dfs, ["slice_name", *grouping_columns(slices)], measures
    )


def passes(
    star: StarSchema, measures: Sequence[Measure], columns: Sequence[str]
) -> list[AggregationPass]:
    """Build one aggregation pass per distinct count, since grouping by two IDs at once defeats pre-aggregation.

    The other measures share the last pass, so list the distinct count with the lowest cardinality last.
    """
    distinct_counts = [
        measure for measure in measures if isinstance(measure, DistinctCount)
    ]
    other_measures = [measure for measure in measures if measure not in distinct_counts]
    if not distinct_counts:
        return [(partial_aggregate(star, other_measures, columns), other_measures)]
    return [
        _distinct_count_pass(
            star,
            measure,
            other_measures if measure is distinct_counts[-1] else [],
            columns,
        )
        for measure in distinct_counts
    ]


def _distinct_count_pass(
    star: StarSchema,
    distinct_count: DistinctCount,
    other_measures: Sequence[Measure],
    columns: Sequence[str],
) -> AggregationPass:
    per_id_df = partial_aggregate(star, [distinct_count, *other_measures], columns)
    if not star.are_attributes_of(distinct_count.column, columns):
        # Each ID has one row per column combination regardless of its fact count, so no ID can overload a task.
        return per_id_df.repartition(distinct_count.column), [
            distinct_count,
            *other_measures,
        ]
    # Each ID belongs to exactly one column combination, so the distinct count is additive.
    id_count = Count(distinct_count.name)
    return _aggregate_measures(
        per_id_df.withColumns(id_count.terms()), [id_count, *other_measures], columns
    ), [id_count, *other_measures]


def final_aggregates(measures: Sequence[Measure]) -> list[Column]:
    """Return the aggregate expressions that compute the measures from the output of ``partial_aggregate``."""
    return [measure.result().alias(measure.name) for measure in measures]


def combine_measures(
    measure_dfs: Sequence[DataFrame],
    group_keys: Sequence[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Combine DataFrames that each hold a subset of the measures into one row per group."""
    measure_names = [measure.name for measure in measures]
    if len(measure_dfs) == 1:
        return measure_dfs[0].select(*group_keys, *measure_names)
    return (
        union_all(measure_dfs)
        .groupBy(*group_keys)
        .agg(*(F.max(name).alias(name) for name in measure_names))
    )


def get_slicer_values(
    star: StarSchema, slicers: Sequence[str], selection: Selection
) -> DataFrame:
    """Return each slicer value found in the facts, and whether any of its rows match the filters on other columns."""
    slicer_structs = [
        F.struct(
            F.lit(slicer).alias("slicer_name"),
            F.col(slicer).cast("string").alias("slicer_value"),
            matches_selection(
                {
                    column: values
                    for column, values in selection.items()
                    if column != slicer
                }
            ).alias("_meets_rest"),
        )
        for slicer in slicers
    ]
    return (
        partial_aggregate(star, [], [*slicers, *selection])
        .select(F.inline(F.array(*slicer_structs)))
        .groupBy("slicer_name", "slicer_value")
        .agg((F.count_if("_meets_rest") > 0).alias("is_available"))
    )


def partial_aggregate(
    star: StarSchema, measures: Sequence[Measure], columns: Sequence[str]
) -> DataFrame:
    """Pre-aggregate the fact table to the coarsest grain that supports evaluating the measures by any of the columns.

    Only dimensions that contain a requested column are joined, smallest first. Rows are aggregated before each join,
    so a skewed key is reduced to a few rows by the time it is joined.
    """
    required_columns = [
        *columns,
        *(measure.column for measure in measures if isinstance(measure, DistinctCount)),
    ]

    def aggregate_to_grain(df: DataFrame, target_grain: Sequence[str]) -> DataFrame:
        by = [name for name in target_grain if name in df.columns]
        return (
            df if set(star.grain) <= set(by) else _aggregate_measures(df, measures, by)
        )

    fact_df = star.fact.withColumns(_collect_measure_terms(measures))
    join_keys = star.keys_for(columns)
    while join_keys:
        fact_df = aggregate_to_grain(fact_df, [*join_keys, *required_columns])
        fact_df = star.attach(fact_df, [join_keys.pop()])
    return aggregate_to_grain(fact_df, required_columns)


def explode_grouping_sets(df: DataFrame, slices: Sequence[Slice]) -> DataFrame:
    """Explode each row into one row per matching slice, ready to be grouped by ``grouping_set_keys``.

    Unlike native grouping sets, this preserves the input partitioning, so data already partitioned by an ID needs no
    further shuffle to count the distinct IDs in each group.
    """
    columns = grouping_columns(slices)
    grouping_structs = [
        F.struct(
            F.when(matches_selection(slice_spec.where), slice_spec.name).alias(
                "_cell_slice_name"
            ),
            *(
                (F.col(name) if name in slice_spec.by else F.lit(None)).alias(
                    f"_cell_{name}"
                )
                for name in columns
            ),
        )
        for slice_spec in slices
    ]
    filtered_df = df.where(
        any_of(matches_selection(slice_spec.where) for slice_spec in slices)
    )
    return filtered_df.select("*", F.inline(F.array(*grouping_structs))).where(
        F.isnotnull("_cell_slice_name")
    )


def grouping_set_keys(slices: Sequence[Slice]) -> list[Column]:
    """Return the grouping keys for the output of ``explode_grouping_sets``."""
    return [
        F.col(f"_cell_{name}").alias(name)
        for name in ("slice_name", *grouping_columns(slices))
    ]


def grouping_columns(slices: Sequence[Slice]) -> list[str]:
    """Return the distinct grouping columns across all slices, in order of first appearance."""
    return _unique(column for slice_spec in slices for column in slice_spec.by)


def _collect_measure_terms(measures: Sequence[Measure]) -> dict[str, Column]:
    return {
        name: term for measure in measures for name, term in measure.terms().items()
    }


def _aggregate_measures(
    df: DataFrame, measures: Sequence[Measure], by: Sequence[str]
) -> DataFrame:
    sum_aggs = [F.sum(name).alias(name) for name in _collect_measure_terms(measures)]
    return (
        df.groupBy(*_unique(by)).agg(*sum_aggs)
        if sum_aggs
        else df.select(*_unique(by)).distinct()
    )


def _unique(names: Iterable[str]) -> list[str]:
    return list(dict.fromkeys(names))
