"""Merge overlapping daily spend snapshots into a single history table."""

import math
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by
from pyspark.sql.types import DateType

from callyield.functions.times import month_start
from callyield.operators.spend import daily_spend
from callyield.schemas import SPEND_SNAPSHOTS_SCHEMA, TEXT, TOTAL_AMOUNT, struct_type
from callyield.sources.commits import Progress
from callyield.sources.parquet import read_if_exists
from callyield.sources.partitions import in_partitions, get_partition_values
from callyield.sources.upsert_table import UpsertTable

_SCHEMA = struct_type(
    channel=TEXT,
    spend_date=DateType(),
    spend=TOTAL_AMOUNT,
    last_snapshot=DateType(),
    first_spend=TOTAL_AMOUNT,
    first_snapshot=DateType(),
    spend_month=DateType(),
)


def history_table(spark: SparkSession, base_dir: str) -> UpsertTable:
    """Open the `<base_dir>/history` table, which has one row per channel and day."""
    return UpsertTable(spark, f"{base_dir}/history", _SCHEMA, "spend_month")


def read_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the snapshot rows with a null channel or spend date from `<base_dir>/rejected`."""
    return read_if_exists(spark, f"{base_dir}/rejected", SPEND_SNAPSHOTS_SCHEMA)


def merge_snapshots(
    snapshots: DataFrame, base_dir: str, progress: Progress | None = None
) -> None:
    """Upsert complete snapshots into the history table, keeping each key's first and latest amount.

    Amounts are ordered by snapshot date, so the merge is order-independent and idempotent.
    """
    spark = snapshots.sparkSession
    has_null_key = col("channel").isNull() | col("spend_date").isNull()
    rejected = snapshots.filter(has_null_key).select(*SPEND_SNAPSHOTS_SCHEMA.names)
    rejected.exceptAll(read_rejected_rows(spark, base_dir)).write.parquet(
        f"{base_dir}/rejected", "append"
    )

    updates = daily_spend(snapshots.filter(~has_null_key), "snapshot_date").withColumns(
        {
            "last_snapshot": col("snapshot_date"),
            "first_spend": col("spend"),
            "first_snapshot": col("snapshot_date"),
            "spend_month": month_start("spend_date"),
        }
    )
    merge_exprs = {
        "spend": max_by("spend", "last_snapshot"),
        "last_snapshot": F.max("last_snapshot"),
        "first_spend": min_by("first_spend", "first_snapshot"),
        "first_snapshot": F.min("first_snapshot"),
    }
    merge_keys = ["spend_month", "channel", "spend_date"]
    history_table(spark, base_dir).upsert(updates, merge_keys, merge_exprs, progress)


def update_spend_history(
    snapshots: DataFrame, output: str, batches: int = 1
) -> DataFrame:
    """Merge pending snapshots, including late arrivals, into the spend history and return it."""
    table = history_table(snapshots.sparkSession, output)
    merged_dates = list(table.progress().get("merged", []))
    pending_dates = [
        day
        for day in get_partition_values(snapshots, "snapshot_date")
        if day not in merged_dates
    ]
    for batch_dates in batched(
        pending_dates, max(1, math.ceil(len(pending_dates) / batches))
    ):
        merged_dates += batch_dates
        batch = snapshots.filter(in_partitions("snapshot_date", batch_dates))
        merge_snapshots(batch, output, {"merged": merged_dates})
    return table.read().drop("spend_month")
