"""Minimum support threshold for frequent pattern mining."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SupportThreshold:
    """Minimum support as both a group count (``at_least``) and a fraction (``1 / one_in``)."""

    at_least: int
    one_in: int

    def among(self, group_count: int) -> int:
        """Return the minimum support count, using integer arithmetic to avoid rounding errors."""
        return max(self.at_least, (group_count + self.one_in - 1) // self.one_in)
