"""Breakdown trees: drill down into a measure one attribute at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.frames import create_small_df
from rollbook.operators.measures import (
    Count,
    Measure,
    Selection,
    Slice,
    combine_measures,
    evaluate_measures,
    matches_selection,
    passes,
    final_aggregates,
    partial_aggregate,
)
from rollbook.operators.ranking import top_per_group
from rollbook.operators.star import StarSchema
from rollbook.sources.scratch import Scratch

_ATTRIBUTE_COLUMNS = ("attribute_name", "attribute_value")


def drilldown(
    star: StarSchema, measures: Sequence[Measure], levels: Sequence[str]
) -> DataFrame:
    """Evaluate the measures over each node's own fact rows, from the root (``tree_level`` 0) to the leaves."""
    slices = [Slice(str(depth), levels[:depth]) for depth in range(len(levels) + 1)]
    nodes_df = evaluate_measures(star, measures, slices)
    return nodes_df.select(
        F.col("slice_name").cast("int").alias("tree_level"), *nodes_df.columns[1:]
    )


def get_top_k_children(
    nodes_df: DataFrame, levels: Sequence[str], measure_name: str, k: int
) -> DataFrame:
    """Return the top ``k`` children of each drilldown node by measure, breaking ties by ascending attribute value."""
    parent_keys = [
        F.when(F.col("tree_level") > depth, F.col(name))
        for depth, name in enumerate(levels, start=1)
    ]
    sort_order = [
        F.desc_nulls_last(measure_name),
        *(F.asc_nulls_last(name) for name in levels),
    ]
    return top_per_group(
        nodes_df.where("tree_level > 0"), ["tree_level", *parent_keys], sort_order, k
    )


def aggregate_by_attribute(
    star: StarSchema,
    measures: Sequence[Measure],
    attributes: Sequence[str],
    selection: Selection | None = None,
) -> DataFrame:
    """Aggregate the measures within a selection by ``attribute_name`` and ``attribute_value`` (cast to string)."""
    selection = selection or {}
    agg_passes = passes(star, measures, [*attributes, *selection])
    return combine_measures(
        [
            _aggregate_splits(df, pass_measures, attributes, selection)
            for df, pass_measures in agg_passes
        ],
        _ATTRIBUTE_COLUMNS,
        measures,
    )


def find_lowest_split(
    star: StarSchema,
    measure: Measure,
    size_measure: Count,
    selection: Selection,
    attributes: Sequence[str],
) -> DataFrame:
    """Return the attribute value with the lowest measure in a selection, or no rows if the measure is always null."""
    return _select_lowest_split(
        aggregate_by_attribute(star, [measure, size_measure], attributes, selection),
        measure,
    )


def find_lowest_split_path(
    star: StarSchema,
    measure: Measure,
    size_measure: Count,
    attributes: Sequence[str],
    min_size: int,
) -> DataFrame:
    """Greedily follow the lowest split with at least ``min_size`` fact rows from the root, using each attribute once.

    The fact table is scanned once and pre-aggregated by attribute combination. Each step is a small job over those
    partial aggregates that returns a single row. Null attribute values are not eligible as splits.
    """
    measures = [size_measure, measure]
    string_casts = {name: F.col(name).cast("string") for name in attributes}
    selection, steps = {}, []
    with Scratch(star.fact.sparkSession, "split-path") as scratch:
        partial_agg_df = scratch.materialise(
            partial_aggregate(star, measures, attributes).withColumns(string_casts)
        )
        while remaining_attributes := [
            name for name in attributes if name not in selection
        ]:
            splits_df = _aggregate_splits(
                partial_agg_df, measures, remaining_attributes, selection
            )
            eligible_df = splits_df.where(
                F.isnotnull("attribute_value") & (F.col(size_measure.name) >= min_size)
            )
            lowest_split = _select_lowest_split(eligible_df, measure).first()
            if lowest_split is None:
                break
            selection[lowest_split.attribute_name] = [lowest_split.attribute_value]
            steps.append((len(selection), *lowest_split))
    schema = f"step_no int, attribute_name string, attribute_value string, {size_measure.name} bigint, {measure.name} double"
    return create_small_df(star.fact.sparkSession, steps, schema)


def _aggregate_splits(
    df: DataFrame,
    measures: Sequence[Measure],
    attributes: Sequence[str],
    selection: Selection,
) -> DataFrame:
    """Roll up partial aggregates by attribute and value. Unlike ``unpivot``, ``stack`` preserves their partitioning."""
    stack_args = ", ".join(f"'{name}', CAST(`{name}` AS STRING)" for name in attributes)
    stacked_df = df.where(matches_selection(selection)).selectExpr(
        "*",
        f"stack({len(attributes)}, {stack_args}) AS ({', '.join(_ATTRIBUTE_COLUMNS)})",
    )
    return stacked_df.groupBy(*_ATTRIBUTE_COLUMNS).agg(*final_aggregates(measures))


def _select_lowest_split(splits_df: DataFrame, measure: Measure) -> DataFrame:
    sort_order = [measure.name, "attribute_name", F.asc_nulls_last("attribute_value")]
    return splits_df.where(F.isnotnull(measure.name)).orderBy(*sort_order).limit(1)
