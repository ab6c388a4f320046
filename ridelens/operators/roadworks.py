"""Service metrics for the weeks before and after a road change."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, when

from ridelens import standards
from ridelens.functions.clock import MINUTE, is_duration_in_range
from ridelens.operators import spread
from ridelens.operators.headway import with_headways
from ridelens.operators.network import has_role
from ridelens.operators.pairing import RUN_ORDER, merge_stop_pairs
from ridelens.operators.sequences import with_neighbouring_visits
from ridelens.operators.travel_time import leg_run_times, travel_time_report
from ridelens.schemas import RUN_DAY_KEY, VISIT_KEY

PER_PERIOD = ("route", "period")
PER_LEG_PERIOD = ("route", "leg", "period")


@dataclass(frozen=True)
class RoadChange:
    """The date range of a before/after study. The change date is excluded from both periods."""

    start: date
    change: date
    end: date

    def __post_init__(self) -> None:
        if not self.start < self.change < self.end:
            raise ValueError(
                "the change must lie after the start and before the end of the study"
            )

    def split(self, df: DataFrame) -> DataFrame:
        """Filter to the study's dates and add a ``period`` column set to ``before`` or ``after``."""
        event_date = col("event_date")
        period = when(event_date < self.change, "before").otherwise("after")
        return df.filter(
            event_date.between(self.start, self.end) & (event_date != self.change)
        ).withColumn("period", period)


@dataclass(frozen=True)
class Segment:
    """A route segment between two stop roles. If ``must_arrive`` is false, a return to the origin also counts."""

    leg: str
    origin: str
    destination: str
    plausible: range
    must_arrive: bool = True


SEGMENTS = (
    Segment("outbound", "hub_b", "terminal", standards.OUTBOUND_SEGMENT_TIMES),
    Segment(
        "inbound",
        "terminal",
        "hub_a",
        standards.INBOUND_SEGMENT_TIMES,
        must_arrive=False,
    ),
)


def segment_run_times(
    visits: DataFrame, study: RoadChange, segments: Sequence[Segment] = SEGMENTS
) -> DataFrame:
    """Compute the run time of each segment traversal, keyed by its ending visit, in one pass for all segments."""
    legs = array(
        *(
            when(has_role(segment.origin, segment.destination), segment.leg)
            for segment in segments
        )
    )
    endpoint_visits = with_neighbouring_visits(
        study.split(visits).withColumn("leg", explode(legs)).dropna(subset="leg"),
        (*RUN_DAY_KEY, "leg"),
        RUN_ORDER,
        piece=col("hour"),
        previous=["stop_role", "bus_id", "departure"],
    )
    run_sec = col("arrival") - col("previous.departure")
    is_valid_traversal = lit(False)
    for segment in segments:
        is_valid_traversal |= (
            (col("leg") == segment.leg)
            & (col("previous.stop_role") == segment.origin)
            & (has_role(segment.destination) | (not segment.must_arrive))
            & is_duration_in_range(run_sec, segment.plausible)
        )
    return endpoint_visits.filter(
        is_valid_traversal & (col("previous.bus_id") == col("bus_id"))
    ).select("leg", *VISIT_KEY, "period", "stop_id", "hour", run_sec.alias("run_sec"))


def minutes_histogram(
    df: DataFrame, seconds_col: str, by: Sequence[str], count_as: str, bins: int = 30
) -> DataFrame:
    """Compute a histogram of a duration column, such as run times or headways, with bin edges in minutes."""
    return spread.histogram(df, seconds_col, by, bins, padding=MINUTE // 2).select(
        *by,
        "bin",
        (col("from_value") / MINUTE).alias("from_min"),
        (col("to_value") / MINUTE).alias("to_min"),
        col("n").alias(count_as),
    )


def travel_time_before_after(visits: DataFrame, study: RoadChange) -> DataFrame:
    """Build the travel time report for each period, including the period's visit count."""
    period_visit_counts = (
        study.split(visits).groupBy(*PER_PERIOD).agg(count("*").alias("period_visits"))
    )
    legs = study.split(leg_run_times(merge_stop_pairs(visits)))
    return travel_time_report(legs, by=PER_PERIOD).join(
        period_visit_counts, list(PER_PERIOD)
    )


def hub_headways(visits: DataFrame, study: RoadChange) -> DataFrame:
    """Return visits at the first hub stop that have a valid headway, computed within each period."""
    arrivals = study.split(visits).filter(has_role("hub_a"))
    headways_df = with_headways(
        arrivals, PER_PERIOD, ["hub_a"], standards.BUNCHING_HEADWAYS
    )
    return headways_df.dropna(subset="headway_sec")
