"""The standard normal CDF, which Spark SQL does not provide."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Beyond 8 standard deviations the tail probability is below 1e-15. Within that range, 120 terms reach that accuracy.
_TAIL_CUTOFF = 8.0
_N_SERIES_TERMS = 120


def normal_cdf(z: Column) -> Column:
    """Evaluate the standard normal CDF at ``z``. Return null if ``z`` is null.

    Sums ``1/2 + pdf(z) (z + z^3/3 + z^5/(3*5) + ...)`` using Horner's method. See Marsaglia,
    "Evaluating the Normal Distribution", Journal of Statistical Software 11(4), 2004.
    """
    series = F.aggregate(
        F.sequence(F.lit(_N_SERIES_TERMS), F.lit(1)),
        F.lit(1.0),
        lambda acc, k: 1 + acc * z * z / (2 * k + 1),
    )
    probability = 0.5 + z * F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return (
        F.when(z <= -_TAIL_CUTOFF, 0.0)
        .when(z >= _TAIL_CUTOFF, 1.0)
        .when(z.isNotNull(), F.least(F.greatest(probability, F.lit(0.0)), F.lit(1.0)))
    )
