"""Build the earnings calendar and flag dates near an announcement."""

from pyspark.sql import DataFrame

from panelcast.functions.dates import local_event_date
from panelcast.operators.bars import BAR_KEY
from panelcast.operators.relational import add_columns, aggregate, select
from panelcast.session import known_time_zones
from panelcast.settings import EVENT_LIMIT, EVENT_RADIUS_DAYS


def get_recent_events(earnings: DataFrame, limit: int = EVENT_LIMIT) -> DataFrame:
    """Return each series' latest ``limit`` event dates in venue time, ranked by ``recency``."""
    time_zones = known_time_zones(earnings.sparkSession)
    event_dates = select(
        earnings.filter("event_ts IS NOT NULL"),
        "series_id",
        event_date=local_event_date("event_ts", "event_zone", time_zones),
    )
    # collect_set deduplicates before the shuffle, and its size is bounded by the number of dates.
    latest_dates_expr = f"slice(sort_array(collect_set(event_date), false), 1, {limit})"
    calendars = aggregate(event_dates, ["series_id"], days=latest_dates_expr)
    ranked = select(calendars, "series_id", "posexplode(days) AS (newer, event_date)")
    return select(ranked, "series_id", "event_date", recency="newer + 1")


def with_event_proximity_flag(
    df: DataFrame, events: DataFrame, radius_days: int = EVENT_RADIUS_DAYS
) -> DataFrame:
    """Add ``er_flag`` (1 within ``radius_days`` calendar days of an event) and ``event_date``.

    ``event_date`` is the nearest event in range; ties go to the earlier event. Each event is
    exploded to one row per day in range, turning the range join into an equi-join on the bar key.
    """
    offsets = add_columns(
        events, offset=f"explode(sequence({-radius_days}, {radius_days}))"
    )
    nearest_events = aggregate(
        add_columns(offsets, date="date_add(event_date, offset)"),
        BAR_KEY,
        event_date="min_by(event_date, 2 * abs(offset) + IF(offset < 0, 1, 0))",
    )
    # Spark's size estimate ignores the explode, so it would broadcast a table that grows with the
    # panel. Bars are already partitioned by the join key, so only the event dates are shuffled.
    return select(
        df.join(nearest_events.hint("shuffle_hash"), BAR_KEY, "left"),
        "* EXCEPT (event_date)",
        er_flag="INT(event_date IS NOT NULL)",
        event_date="event_date",
    )


def flag_event_days(
    bars: DataFrame, events: DataFrame, radius_days: int = EVENT_RADIUS_DAYS
) -> DataFrame:
    """Add only ``er_flag`` to ``bars``, which must be unique by series and date.

    Each series' flagged dates are collected into one small array. Joining on the series alone
    shares the partitioning of the downstream windows, or that of a bucketed table.
    """
    nearby_dates = f"sequence(date_sub(event_date, {radius_days}), date_add(event_date, {radius_days}))"
    # Hide that the arrays are already partitioned by series, or Spark prefers to shuffle the bars.
    agg_exprs = {
        "series_id": "first(series)",
        "_flagged": f"flatten(collect_list({nearby_dates}))",
    }
    flagged_dates = aggregate(
        events.withColumnRenamed("series_id", "series"), ["series"], **agg_exprs
    )
    return select(
        bars.join(
            flagged_dates.drop("series").hint("shuffle_hash"), "series_id", "left"
        ),
        "* EXCEPT (_flagged)",
        er_flag="INT(array_contains(_flagged, date) IS TRUE)",
    )
