"""The two result profiles of the windowed sensor job.

``lookup`` (the default) reads payloads strictly, zero-defaults missing
numbers, waits 5 s of event time before closing a window, rounds half up,
inner-joins type names read when a window is emitted and labels results with
``time``.

``snapshot`` reads payloads leniently, skips missing values (a metric with no
value is 0.0), allows no disorder, rounds half to even on the binary value,
left-joins a copy of the type table read once at start and labels results
with ``window_time``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column

from sensorlake.functions.payload import LENIENT, STRICT, PayloadRules
from sensorlake.functions.rounding import half_even_2, half_up_2


@dataclass(frozen=True)
class Profile:
    name: str
    rules: PayloadRules
    delay_seconds: int
    window_seconds: int
    join: str
    label: str
    zero_defaults: bool
    frozen_dimension: bool
    round2: Callable[[Column], Column]


LOOKUP = Profile(
    name="lookup",
    rules=STRICT,
    delay_seconds=5,
    window_seconds=60,
    join="inner",
    label="time",
    zero_defaults=True,
    frozen_dimension=False,
    round2=half_up_2,
)

SNAPSHOT = Profile(
    name="snapshot",
    rules=LENIENT,
    delay_seconds=0,
    window_seconds=60,
    join="left",
    label="window_time",
    zero_defaults=False,
    frozen_dimension=True,
    round2=half_even_2,
)

PROFILES = {"lookup": LOOKUP, "snapshot": SNAPSHOT}


def profile(name_or_profile: str | Profile) -> Profile:
    if isinstance(name_or_profile, Profile):
        return name_or_profile
    return PROFILES[name_or_profile]
