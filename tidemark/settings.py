"""Feature settings: one type per kind of feature, each knowing its rules and output names.

Operators take settings as plain tuples and dictionaries and turn them into these
types, so a bad setting is rejected before any plan is built.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

SPREADS = ("std", "var")
RETURNS = ("percent", "log")

#: Per way to give a decay: lower end, whether it belongs to the range, upper end, short name, smoothing factor.
DECAYS = {
    "alpha": (0.0, False, 1.0, "alpha", float),
    "span": (1.0, True, math.inf, "span", lambda v: 2.0 / (v + 1.0)),
    "half_life": (0.0, False, math.inf, "hl", lambda v: -math.expm1(-math.log(2.0) / v)),
}


class InvalidSetting(ValueError):
    """A setting that breaks a rule; the message names the setting and the rule."""


def demand(holds: bool, setting: object, rule: str) -> None:
    if not holds:
        raise InvalidSetting(f"{setting!r}: {rule}")


def is_count(value: object) -> bool:
    return isinstance(value, int) and not isinstance(value, bool) and value >= 1


@dataclass(frozen=True)
class Frame:
    """The last ``rows`` rows, which must hold ``least`` values."""

    rows: int
    least: int = 1

    def __post_init__(self) -> None:
        demand(is_count(self.rows) and is_count(self.least) and self.least <= self.rows, self, "needs 1 <= least <= rows, both whole numbers")


@dataclass(frozen=True)
class Spread:
    """Standard deviation and/or variance over a frame."""

    frame: Frame
    stats: tuple[str, ...] = SPREADS

    @classmethod
    def read(cls, setting: Mapping) -> Spread:
        stats = setting.get("stats", SPREADS)
        demand(isinstance(stats, list | tuple) and set(stats) <= set(SPREADS), setting, f"stats are a list out of {SPREADS}")
        return cls(Frame(setting.get("window_size"), setting.get("min_samples", 1)), tuple(s for s in SPREADS if s in stats))


@dataclass(frozen=True)
class Decay:
    """An exponential average: how fast it forgets, and how it treats the start and gaps."""

    way: str
    value: float
    adjust: bool = True
    ignore_nulls: bool = False
    least: int = 1

    def __post_init__(self) -> None:
        low, closed, high, _, _ = DECAYS[self.way]
        number = isinstance(self.value, int | float) and not isinstance(self.value, bool) and math.isfinite(self.value)
        inside = number and (low < self.value <= high or closed and self.value == low)
        demand(inside, self, f"{self.way} lies in {'[' if closed else '('}{low}, {high}]")

    @classmethod
    def read(cls, setting: Mapping) -> Decay:
        ways = DECAYS.keys() & setting.keys() if isinstance(setting, Mapping) else ()
        demand(len(ways) == 1, setting, f"is a dictionary with one of {', '.join(DECAYS)}")
        (way,) = ways
        return cls(way, setting[way], bool(setting.get("adjust", True)), bool(setting.get("ignore_nulls", False)), int(setting.get("min_samples", 1)))

    @property
    def alpha(self) -> float:
        return DECAYS[self.way][4](self.value)

    @property
    def suffix(self) -> str:
        """Name suffix; the value is written as given, so ``20`` and ``20.0`` differ."""
        return f"_ewma_{DECAYS[self.way][3]}_{self.value}"


def read_returns(types: Iterable[str] | None) -> tuple[str, ...]:
    """The requested return types in the order in which they are added."""
    asked = set(types or ())
    demand(bool(asked) and asked <= set(RETURNS), types, f"names one or more of {RETURNS}")
    return tuple(t for t in RETURNS if t in asked)
