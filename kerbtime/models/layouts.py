"""Storage layouts for the models: partitioned by month and clustered by dashboard filter columns."""

from kerbtime.sources.layout import TableLayout, WriteDistribution

DASHBOARD_ORDER = ("bus_line_id", "bus_stop_id", "day_of_week")
RECORD_MONTH = "trunc(record_date_time, 'month')"
RECORD_DATE = "to_date(record_date_time)"

DELAYS_LAYOUT = TableLayout("date_month", RECORD_MONTH, DASHBOARD_ORDER)
# For appends that skip the shuffle and sort, and leave clustering to a later compaction.
UNCLUSTERED_DELAYS_LAYOUT = TableLayout(
    "date_month", RECORD_MONTH, spread=WriteDistribution.AS_THEY_COME
)

MODEL_LAYOUTS = {
    "stop_locations": TableLayout(),
    "arrival_delays": DELAYS_LAYOUT,
    "city_weather_hourly": TableLayout(
        "record_date", RECORD_DATE, spread=WriteDistribution.FILE_PER_PARTITION
    ),
    "delay_facts": DELAYS_LAYOUT,
    "mart_line_stop_weekday": TableLayout("date_month", cluster_by=DASHBOARD_ORDER),
    "mart_line_weather": TableLayout("date_month", cluster_by=("bus_line_id",)),
}
