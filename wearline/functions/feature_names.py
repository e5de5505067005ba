"""Model feature names. Each name encodes how the feature is computed, so saved models need no extra metadata."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from wearline.schema import CHANNELS

DEFAULT_WINDOW = 5
_ROLLING_NAME = re.compile(r"(.+)_roll_(mean|std)_(0|[1-9][0-9]*)")


class RollingFeature(NamedTuple):
    """The mean or population standard deviation of a channel over an engine's last `window` rows."""

    channel: str
    statistic: str
    window: int

    @classmethod
    def parse(cls, name: str) -> RollingFeature | None:
        match = _ROLLING_NAME.fullmatch(name)
        return cls(match[1], match[2], int(match[3])) if match else None

    @property
    def name(self) -> str:
        return f"{self.channel}_roll_{self.statistic}_{self.window}"


def rolling_feature_names(
    window: int = DEFAULT_WINDOW, channels: Sequence[str] = CHANNELS
) -> list[str]:
    """Return the rolling mean and standard deviation feature names, in channel order."""
    if window < 2:
        raise ValueError(f"A rolling window needs at least 2 rows, not {window}")
    return [
        RollingFeature(channel, statistic, window).name
        for channel in channels
        for statistic in ("mean", "std")
    ]


def model_feature_names(
    window: int = DEFAULT_WINDOW, channels: Sequence[str] = CHANNELS
) -> list[str]:
    """Return the remaining-life model's feature names: the channels, followed by their rolling features."""
    return [*channels, *rolling_feature_names(window, channels)]
