"""Column expressions for classifying parsed events and deriving their aggregation keys and weights.

Each ``*_keys`` function returns an array of grouping keys; an event is counted once per element.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitide.functions.values import contains_any

# Event classes (root codes): all twenty, protest, and coercion through mass violence.
EVENT_CLASSES = tuple(f"{number:02d}" for number in range(1, 21))
PROTEST_CLASSES = ("14",)
VIOLENT_CLASSES = ("17", "18", "19", "20")
# Actor roles: government, judiciary and unidentified state actor; rebel, separatist and insurgent.
STATE_ROLES = ("gov", "jud", "uis")
VIOLENT_ROLES = ("reb", "sep", "ins")

ACTOR_CODES = ("actor1_code", "actor2_code")
ACTOR_NAMES = ("actor1_name", "actor2_name")


def in_classes(classes: Sequence[str]) -> Column:
    """Check whether the event's root code is in ``classes``, comparing as strings."""
    return F.col("root_code").isin(*classes)


def has_state_actor(roles: Sequence[str] = STATE_ROLES) -> Column:
    """Check whether either actor's code contains a state role."""
    actor1_is_state, actor2_is_state = (
        contains_any(F.col(code), roles) for code in ACTOR_CODES
    )
    return actor1_is_state | actor2_is_state


def mention_weight(default: int | None = None) -> Column:
    """Return the event's mention count, or ``default`` if it could not be parsed as an integer."""
    return F.coalesce("mentions", F.lit(default)).cast("long")


def state_actor_keys(roles: Sequence[str] = STATE_ROLES) -> Column:
    """Label each actor ``STATE`` if its code contains a state role, else ``NO-STATE`` (including empty codes)."""
    return F.array(
        *(
            F.when(contains_any(F.col(code), roles), "STATE").otherwise("NO-STATE")
            for code in ACTOR_CODES
        )
    )


def violent_actor_keys(roles: Sequence[str] = VIOLENT_ROLES) -> Column:
    """Label each actor ``VIOLENT`` if its code exactly matches a violent role, else ``NO-VIOLENT``."""
    return F.array(
        *(
            F.when(F.col(code).isin(*roles), "VIOLENT").otherwise("NO-VIOLENT")
            for code in ACTOR_CODES
        )
    )


def country_keys() -> Column:
    """Return the raw, non-empty country codes of both actors and the location, keeping duplicates."""
    return F.array_remove(
        F.array("actor1_country", "actor2_country", "location_country"), ""
    )


def event_code_keys() -> Column:
    """Return the event code as the only key. An empty code is a valid key."""
    return F.array("event_code")


def class_keys(classes: Sequence[str], label: str) -> Column:
    """Return ``[label]`` for events in the given classes, otherwise null."""
    return F.when(in_classes(classes), F.array(F.lit(label)))


def place_keys(classes: Sequence[str]) -> Column:
    """Return ``[location]`` for events in the given classes with a non-empty location, otherwise null."""
    return F.when(in_classes(classes) & (F.col("location") != ""), F.array("location"))
