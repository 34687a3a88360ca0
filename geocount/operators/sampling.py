"""Random samples of raw lines, drawn with replacement."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _poisson_steps(mean: float) -> list[float]:
    """Cumulative Poisson probabilities until only a negligible tail is left."""
    k, log_p, total, steps = 0, -mean, 0.0, []
    while total < 1 - 1e-12 and k < mean + 20 * math.sqrt(mean) + 40:
        total += math.exp(log_p)
        steps.append(total)
        k += 1
        log_p += math.log(mean / k)
    return steps


def sample_lines(lines: DataFrame, n: int, seed: int, id_column: str = "line_id") -> DataFrame:
    """About ``n`` rows drawn with replacement: each row is drawn a Poisson number of times with mean n / count.

    A row's number of draws comes from a hash of the seed and its id, so the same
    seed and lines give the same rows however the input is split.  The mean may
    exceed 1.  Empty input gives no rows.  One count, then one narrow pass: no
    shuffle.
    """
    total = lines.count()
    if total == 0 or n <= 0:
        return lines.limit(0)
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 11) / float(1 << 53)
    steps = F.array(*map(F.lit, _poisson_steps(n / total)))
    draws = F.size(F.filter(steps, lambda step: step <= chance))
    return lines.withColumn("__draw", F.explode(F.array_repeat(F.lit(0), draws))).drop("__draw")
