"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing the Parquet tables. All but the
last return rows of ``docs`` with their columns unchanged. The first stage drops documents with null text or no words,
and empty input gives empty output at every stage. The operators in ``rollbook.llm`` define all other edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm import decontamination, mixing, near_dedup, quality_rules
from rollbook.llm.frames import read_table
from rollbook.llm.queries import rotating_weights, shard_manifest
from rollbook.llm.steps import IntermediateStore, save_result
from rollbook.session import get_session
from rollbook.sources.scratch import job_scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the standard quality policy."""
    return quality_rules.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or approximate match of a ``benchmark`` item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, as repeated rows, so that word counts match the source weights."""
    return mixing.mix(docs, rotating_weights)


def assign_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign every row, including repeats, a unique position in one of 16 shards of nearly equal byte size."""
    return shard_manifest(docs, output_dir)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materialising the output of each, and return the shard manifest.

    If ``output_dir`` is set, also write the shards and their slot map there.
    """
    docs = read_table(spark, sf_dir, "documents")
    with IntermediateStore(spark, "corpus-pipeline") as store:
        for stage_index, (_, stage) in enumerate(STAGES[:-1]):
            docs, previous_docs = store.save(stage(spark, docs, sf_dir)), docs
            if stage_index:
                store.discard(previous_docs)
        name, last_stage = STAGES[-1]
        return save_result(last_stage(spark, docs, sf_dir, output_dir), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the shards, their slot map and their manifest"
    )
    options = parser.parse_args(argv)
    spark = get_session("corpus pipeline")
    with job_scratch(spark):
        run(spark, options.tables, options.output).write.parquet(
            f"{options.output}/manifest"
        )


if __name__ == "__main__":
    main()
