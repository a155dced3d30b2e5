"""A log of the rows added by each micro-batch, partitioned by period so a batch reads only the periods it needs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.schemas import STRING, build_schema
from starloom.storage.folders import Folder, child_path, literal_path


class BatchLog:
    """A Parquet table partitioned by its first column (the period number) and then by `batch`."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._period = schema.names[0]
        self._schema = StructType([*schema, *build_schema(batch=STRING)])

    def write(self, rows: DataFrame, batch_name: str) -> None:
        """Write a batch idempotently: a replayed batch overwrites its own partitions."""
        writer = rows.withColumn("batch", F.lit(batch_name)).write.partitionBy(
            self._period, "batch"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._folder.path, mode="overwrite"
        )

    def read(self, periods: Iterable[int]) -> DataFrame:
        """Read the rows for the given periods, including the `batch` column."""
        partition_dirs = {
            f"{self._period}={period}" for period in periods
        }.intersection(self._folder.names())
        reader = self._spark.read.schema(self._schema).options(
            **({"basePath": self._folder.path} if partition_dirs else {})
        )
        return reader.parquet(
            *(
                literal_path(child_path(self._folder.path, name))
                for name in sorted(partition_dirs)
            )
        )
