"""Map percent changes to trend labels."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from footfall.functions.exact import Fraction


@dataclass(frozen=True)
class TrendScale:
    """Five buckets around zero, defined by two percent thresholds and the labels for increases."""

    moderate: int
    strong: int
    moderate_rise: str
    strong_rise: str

    def label(self, change: Fraction) -> Column:
        """Return the label for an unrounded change, or "First Month Data" if it has no baseline."""
        return (
            when(change.above(self.strong), self.strong_rise)
            .when(change.at_least(self.moderate), self.moderate_rise)
            .when(change.at_least(-self.moderate), "Stable")
            .when(change.at_least(-self.strong), "Moderate Decline")
            .when(change.below(-self.strong), "Significant Decline")
            .otherwise("First Month Data")
        )
