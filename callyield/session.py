"""Spark session helpers and shared storage for intermediate results."""

import io
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from callyield.sources.filesystem import HadoopPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These only affect performance, disk usage and display. No result depends on them.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}

_contexts_with_package = WeakSet()
_distribution_lock = Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Master and sizing come from spark-submit."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session that runs on one machine falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="callyield-"))
    return context.getCheckpointDir()


def new_work_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to executors, once per SparkContext, so Python tasks can import it."""
    package_dir = Path(__file__).parent
    with _distribution_lock:
        # A package that is not a directory was already distributed as a --py-files archive.
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        archive_path = HadoopPath(
            spark, f"{new_work_folder(spark, package_dir.name)}.zip"
        )
        archive_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.uri())
        _contexts_with_package.add(spark.sparkContext)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared folder so that it survives executor loss."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


def materialize_table(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as a Parquet table so that the planner sees its actual size.

    A checkpoint from `materialize` inherits its plan's size estimate, so a small result of a large
    input would exceed the broadcast threshold. In a loop, every join also multiplies the estimates,
    and after a dozen iterations planning stalls on numbers with millions of digits.
    """
    path = new_work_folder(frame.sparkSession, "step")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent Spark actions concurrently so that small jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
