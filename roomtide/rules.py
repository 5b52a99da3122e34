"""Thresholds for validating readings, raising alerts and detecting jumps."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtide.schemas import MEASURES, READING_SCHEMA

# Sets of alerts are stored as a bitmask in a single integer.
MAX_ALERT_RULES = 63


@dataclass(frozen=True)
class AlertRule:
    """A rule that alerts with ``reason`` when a measure is strictly above or below a threshold."""

    reason: str
    measure: str
    side: Literal["above", "below"]
    limit: float

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise ValueError(
                f"unknown measure {self.measure!r}; expected one of {MEASURES}"
            )
        if self.side not in ("above", "below"):
            raise ValueError(f"side must be 'above' or 'below', not {self.side!r}")

    @property
    def sign(self) -> int:
        """1 if higher values are worse, -1 if lower values are worse."""
        return 1 if self.side == "above" else -1

    def fires(self) -> Column:
        """Return whether a reading triggers this alert, or null if the measure is null."""
        value = F.col(self.measure).try_cast(READING_SCHEMA[self.measure])
        return value > self.limit if self.side == "above" else value < self.limit


@dataclass(frozen=True)
class Rules:
    """Per-site configuration of valid ranges, alert rules and jump thresholds."""

    valid_ranges: Mapping[str, tuple[float, float]]
    alerts: tuple[AlertRule, ...]
    jump_limits: Mapping[str, float]

    def __post_init__(self) -> None:
        for name in ("valid_ranges", "jump_limits"):
            if set(getattr(self, name)) != set(MEASURES):
                raise ValueError(f"{name} must have exactly the measures {MEASURES}")
        reasons = [rule.reason for rule in self.alerts]
        if not 1 <= len(reasons) <= MAX_ALERT_RULES or len(set(reasons)) < len(reasons):
            raise ValueError(
                f"alerts must be 1 to {MAX_ALERT_RULES} rules with distinct reasons"
            )

    def overridden(self, overrides: Mapping[str, Any]) -> Rules:
        """Return a copy of these rules with ``overrides`` applied.

        Valid ranges and jump thresholds are overridden per measure; alerts are replaced entirely.
        """
        unknown_keys = set(overrides) - {"valid_ranges", "alerts", "jump_limits"}
        if unknown_keys:
            raise ValueError(f"unknown settings {sorted(unknown_keys)}")
        ranges = {
            name: tuple(bounds)
            for name, bounds in overrides.get("valid_ranges", {}).items()
        }
        alerts = self.alerts
        if "alerts" in overrides:
            alerts = tuple(AlertRule(**rule) for rule in overrides["alerts"])
        return Rules(
            valid_ranges={**self.valid_ranges, **ranges},
            alerts=alerts,
            jump_limits={**self.jump_limits, **overrides.get("jump_limits", {})},
        )


DEFAULT_RULES = Rules(
    # Plausible indoor values in degrees Celsius, percent and ppm; bounds are inclusive.
    valid_ranges={"temperature": (-10, 50), "humidity": (0, 100), "co2": (350, 5000)},
    # Comfort thresholds; a reading's alerts are emitted in this order.
    alerts=(
        AlertRule("temperature too high", "temperature", "above", 26),
        AlertRule("temperature too low", "temperature", "below", 17),
        AlertRule("co2 level too high", "co2", "above", 1500),
        AlertRule("humidity too low", "humidity", "below", 40),
        AlertRule("humidity too high", "humidity", "above", 60),
    ),
    # Maximum change between a sensor's consecutive readings that is not flagged as a jump.
    jump_limits={"temperature": 3, "humidity": 4, "co2": 100},
)
