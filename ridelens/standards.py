"""Service standards that reports are measured against, and data quality thresholds.

Route-specific settings (run numbers, stop ids, the faulty counter) are stored in the
``route_profiles`` table. The values here apply to every route; operators use them as defaults.
"""

from ridelens.functions.bands import Band
from ridelens.functions.clock import MINUTE, TimeWindow, at

# The role of each stop in a loop, in driving order. Riders board at the inbound stops to travel
# to the hub, and at the hub stops to travel back.
INBOUND_ROLES = ("terminal", "lot", "annex_a", "annex_b")
HUB_ROLES = ("hub_a", "hub_b")
STOP_ROLES = (*INBOUND_ROLES, *HUB_ROLES)
ANNEX_ROLES = ("annex_a", "annex_b")
HEADWAY_REPORT_ROLES = ("terminal", "lot", "hub_a", "hub_b")
INBOUND = "Inbound"
OUTBOUND = "Outbound"
ANNEX_OPENING_HOUR = 6

# Ingest: extra days of files to read before and after a month, and the first diagnostic event type.
OVERLAP_DAYS = 2
FIRST_DIAGNOSTIC_EVENT = 17

# Visits: the stop radius in degrees, the inactivity gap that ends a visit, and settings for merging hub stops.
STOP_RADIUS = 0.0005
VISIT_GAP_SEC = 60 * MINUTE
HUB_PAIR_GAP_SEC = 10 * MINUTE
SHEET_PAIR_GAP_SEC = 5 * MINUTE
COMBINED_HUB_STOP = 999

# Valid duration ranges in seconds. Values outside them indicate a service gap or a clock error.
REPORT_HEADWAYS = range(0, 22 * MINUTE)
PLANNING_HEADWAYS = range(0, 25 * MINUTE + 1)
BUNCHING_HEADWAYS = range(1, 60 * MINUTE + 1)
LEG_RUN_TIMES = range(0, 20 * MINUTE)
OUTBOUND_SEGMENT_TIMES = range(3 * MINUTE, 20 * MINUTE + 1)
INBOUND_SEGMENT_TIMES = range(3 * MINUTE, 30 * MINUTE + 1)

# Time bands of the monthly report. Headway bands exclude the transition periods between
# timetable targets.
HEADWAY_BANDS = (
    Band("5-6a", at(5), at(6), target_min=10),
    Band("6-7a", at(6, 10), at(6, 51), target_min=3),
    Band("7-8a", at(7, 10), at(7, 51), target_min=3),
    Band("8a-2p", at(8, 10), at(13, 51), target_min=10),
    Band("2-8p", at(14, 10), at(19, 50), target_min=5),
    Band("8-10p", at(20, 10), at(21, 50), target_min=10),
    Band("10p-12a", at(22, 10), at(23, 51), target_min=5),
)
CAPACITY_BANDS = (
    Band("5-6a", at(5), at(6)),
    Band("6-7a", at(6), at(7)),
    Band("7-8a", at(7), at(8)),
    Band("8a-2p", at(8), at(14)),
    Band("2-8p", at(14), at(20)),
    Band("8-10p", at(20), at(22)),
    Band("10p-12a", at(22), at(24)),
)
TRAVEL_TIME_BANDS = (
    Band("5:30-7a", at(5, 30), at(7)),
    Band("7-10a", at(7), at(10)),
    Band("10a-4p", at(10), at(16)),
    Band("4-7p", at(16), at(19)),
    Band("7p-12a", at(19), at(24)),
    Band("12-5a", at(0), at(5)),
)

# The timetable's headway targets for the whole day.
TIMETABLE_TARGETS = (
    Band("night", at(0), at(5), target_min=20),
    Band("early", at(5), at(6), target_min=10),
    Band("morning peak", at(6), at(8), target_min=3),
    Band("midday", at(8), at(14), target_min=10),
    Band("afternoon peak", at(14), at(20), target_min=5),
    Band("evening", at(20), at(22), target_min=10),
    Band("late peak", at(22), at(24), target_min=5),
)

# Bus capacity thresholds, and the count above which a route's faulty counter is considered unreliable.
SEATS = 35
COMFORT_LOAD = 50
CRUSH_LOAD = 65
SUSPECT_COUNT = 60
REPORT_LOAD_CLASSES = (
    Band("p0_30", None, 31),
    Band("p31_50", 31, 51),
    Band("p51_65", 51, 66),
    Band("p66_plus", 66, None),
)
COMFORT_CLASSES = (
    Band("seated", 0, SEATS + 1),
    Band("standing", SEATS + 1, COMFORT_LOAD),
    Band("crowded", COMFORT_LOAD, None),
)

# Fleet sizing: loop duration, capacity per bus and target load factor.
LOOP_MINUTES = 20
PLANNING_CAPACITY = 60
PLANNING_LOAD_PERCENT = 85

# Crowding studies: time windows, and per-visit passenger count thresholds for each stop.
AFTERNOON_PEAK = TimeWindow(at(14), at(16), closed="both")
AFTERNOON_BOARDING_LIMITS = {"hub_a": 38, "hub_b": 32}
MORNING_PEAK = TimeWindow(at(8), at(10), closed="both")
MORNING_ALIGHTING_LIMITS = {"hub_a": 30, "hub_b": 30}
MORNING_RUNS = TimeWindow(at(8), at(10))
ANNEX_MORNING = TimeWindow(at(7), at(12, 30))
