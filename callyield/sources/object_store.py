"""A directory with one file per stored object, as written by a per-request webhook handler.

Spark's built-in file source would list every file on the driver, and skip empty files and names
that start with `_` or `.`. Here the listing runs on the executors and includes every file.
"""

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from callyield.functions.text import EVENT_PREFIX, is_event_key
from callyield.session import materialize_table, distribute_package
from callyield.sources.filesystem import HadoopPath, resolve_arrow_path

# Directories are repartitioned down to this depth. Below it, a task lists its subtree recursively.
_PARALLEL_LISTING_DEPTH = 3
_FILES_PER_TASK = 10_000
_PARALLEL_READS = 16
_LISTING_SCHEMA = (
    "object_key string, n_bytes bigint, last_modified timestamp, is_folder boolean"
)


def _list_entries(
    root: str, recursive: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    fs, base = resolve_arrow_path(root)
    for folder in (key for batch in batches for key in batch["object_key"].to_pylist()):
        entries = fs.get_file_info(
            FileSelector(f"{base}/{folder}".rstrip("/"), False, recursive)
        )
        valid_entries = (
            info for info in entries if info.is_file or info.type == FileType.Directory
        )
        for infos in batched(valid_entries, _FILES_PER_TASK):
            yield pa.record_batch(
                {
                    "object_key": [info.path[len(base) + 1 :] for info in infos],
                    "n_bytes": [info.size or 0 for info in infos],
                    "last_modified": [info.mtime for info in infos],
                    "is_folder": [not info.is_file for info in infos],
                }
            )


def list_objects(
    spark: SparkSession, store_path: str, subfolder: str = ""
) -> DataFrame:
    """List (object_key, n_bytes, last_modified) for all files recursively, without opening them.

    Keys are relative to `store_path`, even when only `subfolder` is listed.
    """
    distribute_package(spark)
    root = str(HadoopPath(spark, store_path)).rstrip("/")
    folders = spark.range(1, numPartitions=1).select(lit(subfolder).alias("object_key"))
    levels = []
    while len(levels) <= _PARALLEL_LISTING_DEPTH and not folders.isEmpty():
        list_folders = partial(
            _list_entries, root, len(levels) == _PARALLEL_LISTING_DEPTH
        )
        levels.append(
            materialize_table(folders.mapInArrow(list_folders, _LISTING_SCHEMA))
        )
        folders = (
            levels[-1]
            .filter("is_folder")
            .repartition(spark.sparkContext.defaultParallelism)
        )
    return reduce(DataFrame.union, levels).filter("NOT is_folder").drop("is_folder")


def read_event_folder(spark: SparkSession, store_path: str) -> DataFrame:
    """Read `*.json` files under `<store_path>/events/` as (object_key, last_modified, object_text).

    Each file is read in full as UTF-8, so pretty-printed documents are not split. Reads are lazy:
    a file is opened only when a query evaluates its text.
    """
    root = str(HadoopPath(spark, store_path)).rstrip("/")
    files = list_objects(spark, store_path, EVENT_PREFIX).filter(
        is_event_key(col("object_key"))
    )

    def read_object(key: str) -> str:
        fs, base = resolve_arrow_path(root)
        with fs.open_input_file(f"{base}/{key}") as file:
            return file.read().decode(errors="replace")

    @arrow_udf("string")
    def read_objects(keys: pa.Array) -> pa.Array:
        with ThreadPoolExecutor(_PARALLEL_READS) as pool:
            return pa.array(pool.map(read_object, keys.to_pylist()), pa.string())

    num_partitions = max(
        files.count() // _FILES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return files.repartition(num_partitions, "object_key").select(
        "object_key", "last_modified", read_objects("object_key").alias("object_text")
    )
