"""Tail probabilities, computed on the driver for a small number of aggregated test statistics."""

import math
from itertools import count

_PRECISION = 1e-17


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return P(X > ``statistic``) for a chi-square variable X with ``dof`` degrees of freedom.

    With x = statistic / 2, the lower tail is the sum of ``exp(-x) * x**a / a!`` over a = dof / 2,
    dof / 2 + 1, ... The upper tail is the sum over a = dof / 2 - 1 down to 0 or 1/2, plus
    ``erfc(sqrt(x))`` when ``dof`` is odd. Whichever series has decreasing terms is evaluated.
    """
    if dof == 0 or statistic <= 0:
        return 1.0
    x, half_dof = statistic / 2, dof / 2
    if x < half_dof:
        return 1.0 - _sum_terms(x, half_dof, step=1)
    return _sum_terms(x, half_dof - 1, step=-1) + (
        math.erfc(math.sqrt(x)) if dof % 2 else 0.0
    )


def _sum_terms(x: float, first_power: float, step: int) -> float:
    total = 0.0
    for power in count(first_power, step):
        if power < 0:
            break
        term = math.exp(power * math.log(x) - x - math.lgamma(power + 1))
        total += term
        if term <= _PRECISION * total:
            break
    return total
