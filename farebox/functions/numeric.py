"""Rounding and binning conventions shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, dp: int = 2) -> Column:
    """Scale, round half to even, unscale: 0.125 -> 0.12, 1.015 -> 1.01.

    This is what array libraries do, and it differs from ``bround`` on
    values whose decimal text is a tie but whose binary value is not."""
    scale = float(10**dp)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def safe_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, or NULL when whole is 0 or NULL (ANSI-safe)."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def bin_right_closed(x: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed bin (a, b] holding x; NULL outside all bins."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per pair of edges")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def quotient_half_even(num: Column, den: Column, dp: int) -> Column:
    """num / den rounded half to even at ``dp`` decimals, exactly.

    ``num`` and ``den`` must be whole numbers (counts, or values already
    scaled to integers); ``den`` > 0. Integer arithmetic on DECIMAL(38, 0)
    decides ties exactly, where double arithmetic may not."""
    n = (num * F.lit(10**dp)).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q0 = F.floor(n / d).cast("decimal(38,0)")
    r0 = n - q0 * d
    q = F.when(r0 < 0, q0 - 1).when(r0 >= d, q0 + 1).otherwise(q0)
    r = n - q * d
    up = (r * 2 > d) | ((r * 2 == d) & (q % 2 != 0))
    return F.when(up, q + 1).otherwise(q).cast("double") / F.lit(float(10**dp))


def pct_half_even(part: Column, whole: Column, dp: int) -> Column:
    """100 * part / whole for counts, rounded half to even; 0 when whole is 0."""
    return F.when(whole > 0, quotient_half_even(part * F.lit(100), whole, dp)).otherwise(F.lit(0.0))


def mean_half_even(x: Column, dp: int = 2, scale: int = 6) -> Column:
    """Aggregate: mean of the non-null ``x``, rounded half to even at ``dp``
    decimals, computed exactly.

    The values are summed as decimals with ``scale`` places, so the sum does
    not depend on partitioning or summation order, and the rounding is done
    in integers: a mean that is exactly a tie (1.225) always rounds to even
    (1.22). NULL when there are no values."""
    return mean_from_sum(F.sum(x.cast(f"decimal(38,{scale})")), F.count(x), dp, scale)


def mean_from_sum(total: Column, n: Column, dp: int = 2, scale: int = 6) -> Column:
    """The rounded mean of ``mean_half_even`` from a decimal sum with ``scale``
    places and a count; NULL when the count is 0.

    Aggregating many measures at once is cheaper as plain sums and counts
    followed by this per-row step, which keeps the generated code small."""
    scaled_total = (total * F.lit(10**scale)).cast("decimal(38,0)")
    scaled_n = (n * F.lit(10**scale)).cast("decimal(38,0)")
    return F.when(n > 0, quotient_half_even(scaled_total, scaled_n, dp))
