"""Storm event taxonomy: the four event groups and the exact event types in each.

Matching is exact and case-sensitive; any other text, including NULL, belongs to
the group ``None``. Some memberships look odd but are part of the taxonomy:
drought is Water and thunderstorm tree damage is Earth.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types of each group, as they are spelled in storm deliveries.
EVENT_GROUPS: dict[str, list[str]] = {
    "Air": [
        "Cold/Wind Chill",
        "Dense Fog",
        "Dust Devil",
        "Dust Storm",
        "Funnel Cloud",
        "High Wind",
        "Hurricane (Typhoon)",
        "Lightning",
        "Marine High Wind",
        "Strong Wind",
        "Thunderstorm Wind",
        "THUNDERSTORM WINDS FUNNEL CLOU",
        "Tornado",
        "TORNADO/WATERSPOUT",
        "TORNADOES, TSTM WIND, HAIL",
    ],
    "Earth": [
        "Debris Flow",
        "THUNDERSTORM WIND/ TREE",
        "THUNDERSTORM WIND/ TREES",
    ],
    "Fire": [
        "Excessive Heat",
        "Heat",
        "Volcanic Ash",
        "Wildfire",
    ],
    "Water": [
        "Coastal Flood",
        "Drought",
        "Flash Flood",
        "Flood",
        "Frost/Freeze",
        "Hail",
        "HAIL FLOODING",
        "HAIL/ICY ROADS",
        "Heavy Rain",
        "Heavy Snow",
        "High Surf",
        "Rip Current",
        "Seiche",
        "Storm Surge/Tide",
        "THUNDERSTORM WINDS HEAVY RAIN",
        "THUNDERSTORM WINDS LIGHTNING",
        "THUNDERSTORM WINDS/ FLOOD",
        "THUNDERSTORM WINDS/FLASH FLOOD",
        "THUNDERSTORM WINDS/FLOODING",
        "THUNDERSTORM WINDS/HEAVY RAIN",
        "Tropical Storm",
        "Waterspout",
        "Winter Weather",
    ],
}

# The group of event types outside the taxonomy.
UNMAPPED_GROUP = "None"

GROUPS = list(EVENT_GROUPS)


def event_group(c: Column | str, groups: dict[str, list[str]] | None = None) -> Column:
    """The group of an event type: an exact member lookup (hash-set ``IN``), else ``'None'``."""
    groups = EVENT_GROUPS if groups is None else groups
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for name, types in groups.items():
        out = (F.when if out is None else out.when)(c.isin(types), F.lit(name))
    return out.otherwise(F.lit(UNMAPPED_GROUP))


def is_mapped(c: Column | str, groups: dict[str, list[str]] | None = None) -> Column:
    """True when the event type is an exact member of some group (NULL gives false)."""
    groups = EVENT_GROUPS if groups is None else groups
    c = F.col(c) if isinstance(c, str) else c
    members = [t for types in groups.values() for t in types]
    return F.coalesce(c.isin(members), F.lit(False))


def taxonomy_sql_case(column: str) -> str:
    """The same lookup as a SQL ``CASE`` expression, for SQL checks of the jobs."""
    arms = []
    for name, types in EVENT_GROUPS.items():
        quoted = ", ".join("'" + t.replace("'", "''") + "'" for t in types)
        arms.append(f"WHEN {column} IN ({quoted}) THEN '{name}'")
    return "CASE " + " ".join(arms) + f" ELSE '{UNMAPPED_GROUP}' END"
