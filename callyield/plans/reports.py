"""Write the report tables for all dashboard tabs, from stored event files or the CSV export.

Facts are parsed and stored once, so all reports are based on the same rows. A few base aggregates
read the facts, and the remaining reports are derived from those aggregates.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit

from callyield.operators import channels, hosts, timeslots
from callyield.operators.documents import event_files, parse_documents
from callyield.operators.enrich import FACT_COLUMNS, booking_facts
from callyield.operators.selection import Selection, filter_options, filter_selected
from callyield.operators.series import build_time_series
from callyield.plans.exports import import_export
from callyield.schemas import TOTAL_AMOUNT
from callyield.session import run_concurrently
from callyield.sources.parquet import overwrite_table

Reports = dict[str, DataFrame]

# Maps each `build_headline_metrics` section to (source report, group keys, amount expression).
_HEADLINE_METRICS = {
    "daily": ("daily_bookings", ["booking_date", "source"], "bookings"),
    "channel_bookings": ("cost_per_booking", ["channel"], "total_bookings"),
    "channel_spend": ("cost_per_booking", ["channel"], "total_spend"),
    "slots": ("time_slots", ["day_of_week", "format_string('%02d', hour)"], "bookings"),
    "weekdays": ("weekday_share", ["day_of_week"], "nullif(n, 0)"),
    "host_weeks": ("host_weekly_meetings", ["user_name", "week"], "meetings"),
    "host_rows": ("host_row_counts", ["user_name"], "n"),
}


def _write_concurrently(
    spark: SparkSession, output: str, **builders: Callable[[], DataFrame]
) -> Reports:
    def write_report(name: str) -> DataFrame:
        return overwrite_table(builders[name](), f"{output}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(spark, (partial(write_report, name) for name in builders)),
        )
    )


def write_dashboard(
    facts: DataFrame,
    output: str,
    selected_channels: Selection = None,
    selected_hosts: Selection = None,
    observed_hours: bool = False,
) -> Reports:
    """Write each dashboard report to `<output>/<name>` and return the written tables.

    `selected_channels` filters only `daily_bookings`, and `selected_hosts` only the host reports.
    The heatmap covers all 24 hours, or only hours in which calls start if `observed_hours` is set.
    """
    hours = None if observed_hours else timeslots.HOURS
    base_reports = _write_concurrently(
        facts.sparkSession,
        output,
        filter_options=lambda: filter_options(facts),
        booking_trend=lambda: channels.daily_bookings(facts),
        cost_per_booking=lambda: channels.cost_per_booking(facts),
        time_slots=lambda: timeslots.time_slots(facts),
        host_weekly_meetings=lambda: hosts.host_weekly_meetings(facts, selected_hosts),
    )
    return base_reports | _write_concurrently(
        facts.sparkSession,
        output,
        daily_bookings=lambda: filter_selected(
            base_reports["booking_trend"], "source", selected_channels
        ),
        cumulative_bookings=lambda: channels.cumulative_bookings(
            base_reports["booking_trend"]
        ),
        channel_leaderboard=lambda: channels.channel_leaderboard(
            base_reports["cost_per_booking"]
        ),
        overall_kpis=lambda: channels.overall_kpis(base_reports["cost_per_booking"]),
        weekday_hour_heatmap=lambda: timeslots.weekday_hour_heatmap(
            base_reports["time_slots"], hours
        ),
        hour_histogram=lambda: timeslots.hour_histogram(base_reports["time_slots"]),
        weekday_share=lambda: timeslots.compute_weekday_share(
            base_reports["time_slots"]
        ),
        host_load_kpis=lambda: hosts.host_load_kpis(
            base_reports["host_weekly_meetings"]
        ),
    )


def refresh_dashboard(
    export: DataFrame,
    output: str,
    selected_channels: Selection = None,
    selected_hosts: Selection = None,
    observed_hours: bool = False,
) -> Reports:
    """Parse a CSV export into `<output>/facts`, and write the dashboard reports from that table."""
    facts = import_export(export, f"{output}/facts").facts
    return write_dashboard(
        facts, output, selected_channels, selected_hosts, observed_hours
    )


def report_event_files(
    objects: DataFrame, channel_map: DataFrame, spend: DataFrame, output: str
) -> Reports:
    """Parse the event files into `<output>/facts`, and write the dashboard and host row counts."""
    events = parse_documents(event_files(objects), "object_text")
    enriched = booking_facts(events, channel_map, spend)
    facts = overwrite_table(
        enriched.select("object_key", *FACT_COLUMNS), f"{output}/facts"
    )
    dashboard, row_counts = run_concurrently(
        facts.sparkSession,
        [
            lambda: write_dashboard(facts, output),
            lambda: overwrite_table(
                hosts.host_row_counts(facts), f"{output}/host_row_counts"
            ),
        ],
    )
    return {**dashboard, "host_row_counts": row_counts}


def write_series(
    facts: DataFrame, series_kind: str, series_name: str, output: str
) -> DataFrame:
    """Write a single time series: one channel's daily bookings or one host's weekly meetings."""
    return overwrite_table(build_time_series(facts, series_kind, series_name), output)


def build_headline_metrics(reports: Reports) -> DataFrame:
    """Union the non-null report metrics into one (report, label, amount) table to compare runs."""
    sections = (
        reports[source].select(
            lit(section).alias("report"),
            concat_ws("|", *map(expr, group_keys)).alias("label"),
            expr(amount_expr).cast(TOTAL_AMOUNT).alias("amount"),
        )
        for section, (source, group_keys, amount_expr) in _HEADLINE_METRICS.items()
        if source in reports
    )
    return reduce(DataFrame.union, sections).filter(col("amount").isNotNull())
