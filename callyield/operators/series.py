"""On-demand time series for the dashboard's trend charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from callyield.operators.channels import daily_bookings
from callyield.operators.hosts import host_weekly_meetings
from callyield.operators.selection import filter_series

SERIES_KINDS = ("channel", "host")


def build_time_series(facts: DataFrame, kind: str, name: str) -> DataFrame:
    """Return daily channel or weekly host counts as (series_kind, name, period_start, place, n).

    `place` numbers the non-empty periods. An unknown name returns no rows. The optimizer pushes the
    name filter below the aggregate, so only the requested series is computed.
    """
    match kind:
        case "channel":
            report = daily_bookings(facts).select("source", "booking_date", "bookings")
        case "host":
            report = host_weekly_meetings(facts).select("user_name", "week", "meetings")
        case _:
            raise ValueError(f"A series is one of {SERIES_KINDS}, not {kind!r}")
    row_number = F.row_number().over(Window.partitionBy("name").orderBy("period_start"))
    return filter_series(report.toDF("name", "period_start", "n"), "name", name).select(
        lit(kind).alias("series_kind"),
        "name",
        "period_start",
        row_number.alias("place"),
        "n",
    )
