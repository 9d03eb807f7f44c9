"""Star schema joins between a fact table and its dimensions."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StarSchema:
    """A fact table with one row per ``grain``, and its dimensions indexed by join key, each with one row per key.

    List the dimensions from largest to smallest. The joins use no broadcast hints, because a dimension may grow with
    the fact table. Spark broadcasts a dimension only while it is below the session's broadcast threshold, and
    otherwise shuffles and splits skewed partitions.
    """

    fact: DataFrame
    grain: Collection[str]
    dimensions: Mapping[str, DataFrame]

    def keys_for(self, columns: Collection[str]) -> list[str]:
        """Return the join keys of the dimensions needed to provide the given columns."""
        missing_columns = set(columns) - set(self.fact.columns)
        return [
            key
            for key, dimension in self.dimensions.items()
            if missing_columns & set(dimension.columns)
        ]

    def are_attributes_of(self, key: str, columns: Collection[str]) -> bool:
        """Return whether all the columns belong to the dimension with this key."""
        return key in self.dimensions and set(columns) <= set(
            self.dimensions[key].columns
        )

    def attach(self, df: DataFrame, keys: Collection[str]) -> DataFrame:
        """Left join the dimensions with these keys. Unmatched rows get null attributes."""
        columns = list(df.columns)
        for key in keys:
            df = df.join(self.dimensions[key], key, "left")
            columns += [name for name in self.dimensions[key].columns if name != key]
        return df.select(*columns)

    def joined(self) -> DataFrame:
        """Return the fact table left joined to all dimensions."""
        return self.attach(self.fact, self.dimensions)

    def unmatched_ids(self, key: str) -> DataFrame:
        """Return the ids found only in the fact table or only in the dimension, with their ``fact_rows`` count."""
        fact_counts = self.fact.groupBy(key).agg(F.count("*").alias("fact_rows"))
        dimension_keys = self.dimensions[key].select(key, F.lit(True).alias("_known"))
        unmatched_df = fact_counts.join(dimension_keys, key, "full").where(
            "fact_rows IS NULL OR _known IS NULL"
        )
        return unmatched_df.select(
            key, F.coalesce("fact_rows", F.lit(0)).alias("fact_rows")
        )
