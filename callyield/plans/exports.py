"""Jobs that write and import the daily CSV export and publish the Parquet fact table."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from callyield.operators.documents import event_files
from callyield.operators.enrich import FACT_COLUMNS, booking_facts
from callyield.operators.exports import build_export_facts, build_export_rows
from callyield.operators.fields import last_key_wins
from callyield.operators.spend import get_snapshot_date_for_run, get_snapshot
from callyield.sources.csv_files import read_csv, write_csv
from callyield.sources.parquet import overwrite_table

log = logging.getLogger(__name__)


def export_bookings(
    objects: DataFrame,
    channel_map: DataFrame,
    snapshots: DataFrame,
    run_time: datetime,
    output: str,
) -> DataFrame:
    """Overwrite the CSV export with all stored events and return it as read back from storage.

    Spend comes from the snapshot for the day before `run_time`. If that snapshot is missing, a
    warning is logged and events are exported without spend.
    """
    snapshot_date = get_snapshot_date_for_run(run_time)
    spend = get_snapshot(snapshots, snapshot_date)
    if spend.isEmpty():
        log.warning(
            "The spend snapshot of %s is missing; exporting without spend",
            snapshot_date,
        )
    with last_key_wins(objects.sparkSession):
        write_csv(build_export_rows(event_files(objects), channel_map, spend), output)
    return read_csv(objects.sparkSession, output)


@dataclass(frozen=True)
class ImportResult:
    """Typed facts imported from an export, and the number of malformed records dropped."""

    facts: DataFrame
    malformed: int


def import_export(export: DataFrame, output: str, *carried: str) -> ImportResult:
    """Write the well-formed records of an export as a typed fact table, parsing each only once.

    `export` comes from `read_csv` or `parse_export_records`. The `carried` columns are passed
    through unchanged.
    """
    well_formed = col("well_formed")
    observation = Observation()
    observed = export.observe(observation, count_if(~well_formed).alias("malformed"))
    facts = overwrite_table(
        build_export_facts(observed.filter(well_formed), *carried), output
    )
    result = ImportResult(facts, **observation.get)
    if result.malformed:
        log.warning("Left out %d malformed export records", result.malformed)
    return result


def publish_facts(
    events: DataFrame, channel_map: DataFrame, spend: DataFrame, output: str
) -> DataFrame:
    """Overwrite and return the fact table from which every dashboard report can be derived."""
    facts = booking_facts(events, channel_map, spend)
    return overwrite_table(facts.select("delivery_id", *FACT_COLUMNS), output)
