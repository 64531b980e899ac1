"""Win probability to point spread.

The spread ladder is symmetric around an even game: the probability of the
likelier side is compared with a fixed list of thresholds, and each threshold
it reaches adds half a point.  The result runs from 0.5 to 16.5 points in
size and is never 0; the home team is favoured (negative spread) unless its
probability is below one half.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 thresholds of the spread ladder, ascending: the probability of the
# likelier side at which the spread grows by another half point.
SPREAD_THRESHOLDS = (
    0.513, 0.525, 0.535, 0.545, 0.594, 0.643, 0.658, 0.673,
    0.681, 0.690, 0.707, 0.724, 0.752, 0.781, 0.791, 0.802,
    0.807, 0.811, 0.836, 0.860, 0.871, 0.882, 0.885, 0.887,
    0.893, 0.900, 0.924, 0.949, 0.956, 0.963, 0.981, 0.998,
)


def prob_to_spread(p: Column, thresholds=SPREAD_THRESHOLDS, digits: int = 6) -> Column:
    """Home-win probability to a predicted home spread (NULL for NULL/NaN).

    ``p`` is rounded to ``digits`` decimals first so that results do not
    depend on the last bits of the model's arithmetic.  The threshold count
    is a sum of comparisons, which keeps the expression in generated code.
    """
    pr = F.round(F.nanvl(p, F.lit(None).cast("double")), digits)
    q = F.when(pr < 0.5, F.round(1.0 - pr, digits)).otherwise(pr)
    k = reduce(add, [(q >= F.lit(float(t))).cast("int") for t in thresholds])
    size = (k + 1) * 0.5
    return F.when(pr.isNull(), F.lit(None).cast("double")) \
        .when(pr < 0.5, size).otherwise(-size)


def least_probability(size: Column, thresholds=SPREAD_THRESHOLDS) -> Column:
    """The smallest probability from one half up that gives a spread of ``size`` points; NULL if none does."""
    step = size * 2
    place = F.when(step == F.floor(step), step.cast("int") - 1)
    return F.when(place >= 0, F.get(F.array(*[F.lit(float(t)) for t in (0.5, *thresholds)]), place))


def pick_side(predicted_spread: Column, home_line: Column) -> Column:
    """0 (away) when the predicted spread is above the line, else 1 (home).

    Equality picks home; a NULL line or prediction gives NULL.
    """
    return F.when(predicted_spread.isNull() | home_line.isNull(), F.lit(None).cast("int")) \
        .when(predicted_spread > home_line, F.lit(0)).otherwise(F.lit(1))
