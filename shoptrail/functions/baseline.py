"""Mean, standard deviation and spike detection for a series of counts, from their sum and sum of squares."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Squared per-minute counts can overflow 64 bits, and doubles would introduce rounding errors at the threshold.
_WIDE_INTEGER = "decimal(38,0)"


def square(count: Column) -> Column:
    """Return the exact square of a count."""
    return count.cast(_WIDE_INTEGER) * count


@dataclass(frozen=True)
class Baseline:
    """Summary statistics for counts over ``periods`` consecutive periods. Empty periods count as 0."""

    total: Column
    squares: Column
    periods: int

    def __post_init__(self) -> None:
        if self.periods < 2:
            raise ValueError(
                "a baseline needs at least two periods to have a deviation"
            )

    @property
    def mean(self) -> Column:
        """The mean count."""
        return self.total / self.periods

    @property
    def stddev(self) -> Column:
        """The sample standard deviation of the counts."""
        return F.sqrt(
            self._scatter.cast("double") / (self.periods * (self.periods - 1))
        )

    def is_exceeded_by(self, count: Column, num_stddevs: float) -> Column:
        """Check whether ``count > mean + num_stddevs * stddev``, using exact integer arithmetic."""
        threshold = Fraction(str(num_stddevs)) ** 2 * Fraction(
            self.periods, self.periods - 1
        )
        excess = count * self.periods - self.total
        return (excess > 0) & (
            square(excess) * threshold.denominator > self._scatter * threshold.numerator
        )

    @property
    def _scatter(self) -> Column:
        return self.squares * self.periods - square(self.total)
