"""Burst detection parameters and the two configuration profiles."""

from __future__ import annotations

from dataclasses import dataclass, replace

# A burst is a window of WINDOW_S seconds with more than THRESHOLD counted requests.
# Windows slide every SLOT_S seconds, so each one consists of whole slots of that length.
WINDOW_S = 10
SLOT_S = 2
THRESHOLD = 300

# Number of windows in the rolling peak shown alongside a time series.
PEAK_LOOKBACK = 3

# Rate limit: counted requests allowed per IP address and window before the address is blocked.
CLIENT_LIMIT = 50

# An event time more than this many seconds ahead of the message's arrival indicates clock skew.
CLOCK_LEAD_S = 30


@dataclass(frozen=True)
class Profile:
    """Configuration of the streaming pipeline, including the drill burst and the alert rule.

    An alert is raised when the count of any of the latest ``alert_lookback`` windows exceeds
    ``threshold``. A drill injects ``burst_size`` requests, ``burst_step_us`` microseconds apart.
    """

    name: str
    watermark_s: int
    trigger_s: int
    threshold: int
    alert_lookback: int
    served_windows: int
    burst_size: int
    burst_step_us: int

    def __post_init__(self):
        if min(self.watermark_s, self.trigger_s, self.threshold) < 0:
            raise ValueError(
                "the watermark delay, trigger and threshold must not be negative"
            )
        if not 1 <= self.alert_lookback <= self.served_windows:
            raise ValueError(
                "the look-back must be between 1 and the number of served windows"
            )

    def tuned(self, **settings: int | None) -> Profile:
        """Return a copy of this profile with the given overrides, ignoring ``None`` values.

        Unless set explicitly, ``served_windows`` is increased as needed to cover the lookback.
        """
        overrides = {
            name: value for name, value in settings.items() if value is not None
        }
        served_windows = max(self.served_windows, overrides.get("alert_lookback", 0))
        return replace(self, **{"served_windows": served_windows} | overrides)


CURRENT = Profile(
    name="current",
    watermark_s=30,
    trigger_s=5,
    threshold=THRESHOLD,
    alert_lookback=PEAK_LOOKBACK,
    served_windows=40,
    burst_size=500,
    burst_step_us=0,
)

INITIAL = Profile(
    name="initial",
    watermark_s=5,
    trigger_s=2,
    threshold=500,
    alert_lookback=1,
    served_windows=60,
    burst_size=1000,
    burst_step_us=100,
)

PROFILES = {profile.name: profile for profile in (CURRENT, INITIAL)}


def get_profile(name: str) -> Profile:
    """Look up a profile by name."""
    if name not in PROFILES:
        raise ValueError(f"unknown profile {name!r}; choose one of {sorted(PROFILES)}")
    return PROFILES[name]
