"""Base class for output tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


@dataclass
class Table:
    """A folder of Parquet data with a declared DDL schema. Supports only one writer at a time.

    `key` lists the columns that an upsert matches on. A key is never null but need not be unique: for example,
    all lots of a portfolio can share one key.
    """

    spark: SparkSession
    path: str
    columns: str
    key: tuple[str, ...]

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from the `columns` DDL."""
        return StructType.fromDDL(self.columns)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema)

    def _empty(self) -> DataFrame:
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(1).select(*null_columns).limit(0)
