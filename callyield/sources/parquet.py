"""Parquet tables that pass data between stages, always read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from callyield.sources.filesystem import HadoopPath

FILE_STREAM_OPTIONS = {
    # Process a backlog in micro-batches of about this size, so a failure replays only one batch.
    "maxBytesPerTrigger": 256 * 1024**3,
    # By default Spark ignores a moved-in file whose timestamp is a week older than the newest file.
    "maxFileAge": "36500d",
}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory or file."""
    return spark.read.schema(schema).parquet(path)


def read_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory or file as a stream."""
    if HadoopPath(spark, path).is_file():
        # The file stream source accepts a single file only as a glob pattern.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and can prune from query plans."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if it does not exist yet."""
    if HadoopPath(spark, path).exists():
        return read_table(spark, path, schema)
    return create_empty_df(spark, schema)


def overwrite_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the entire table at `path` with `df`, then read it back and return it."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return read_table(df.sparkSession, path, df.schema)
