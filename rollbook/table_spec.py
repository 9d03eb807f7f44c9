"""Specification of a stored table's schema, merge key and bucketing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and merge key. Non-nullable fields are validated before every publish.

    As in SQL, null keys never match, unless ``null_keys_match`` enables null-safe equality. Tables that grow with the
    data and receive upserts are ``bucketed`` by their key, or by the subset of it given in ``bucketed_on``.
    ``sorted_by`` sorts rows within each bucket, so filters on those columns can skip most of each file.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    null_keys_match: bool = False
    bucketed: bool = False
    sorted_by: tuple[str, ...] = ()
    bucketed_on: tuple[str, ...] = ()

    @property
    def bucket_key(self) -> tuple[str, ...]:
        return self.bucketed_on or self.key

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def attributes(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name not in self.key]

    @property
    def not_null(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` in schema order and cast them to the declared types."""
        return df.selectExpr(*(f"`{name}`" for name in self.columns)).to(
            self.schema.toNullable()
        )
