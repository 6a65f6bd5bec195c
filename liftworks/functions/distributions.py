"""Normal and chi-square tail probabilities and the normal quantile, which Spark SQL lacks.

Each expression inlines its arguments many times, so pass column names rather than long expressions.
"""

from collections.abc import Sequence
from functools import reduce
from math import lgamma

from liftworks.functions.expressions import double

# Hart's rational approximation of the normal tail (Computer Approximations, 1968), as given by
# West (2005): numerator and denominator, highest power first, and the upper bound of its range.
_TAIL_COEFFICIENTS = (
    (
        3.52624965998911e-02,
        0.700383064443688,
        6.37396220353165,
        33.912866078383,
        112.079291497871,
        221.213596169931,
        220.206867912376,
    ),
    (
        8.83883476483184e-02,
        1.75566716318264,
        16.064177579207,
        86.7807322029461,
        296.564248779674,
        637.333633378831,
        793.826512519948,
        440.413735824752,
    ),
)
_TAIL_CUTOFF = 7.07106781186547

# Wichura's rational approximations of the normal quantile (algorithm AS 241, 1988) for the
# central, near-tail and far-tail regions: numerator and denominator, highest power first.
_QUANTILE_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_QUANTILE_NEAR_TAIL_COEFFICIENTS = (
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
_QUANTILE_FAR_TAIL_COEFFICIENTS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        0.0012426609473880784386,
        0.026532189526576123093,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        0.0148753612908506148525,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)


def _polynomial(coefficients: Sequence[float], x: str) -> str:
    return reduce(
        lambda acc, coeff: f"({acc} * {x} + {coeff})", map(double, coefficients)
    )


def _rational(coefficients: Sequence[Sequence[float]], x: str) -> str:
    numerator, denominator = coefficients
    return f"{_polynomial(numerator, x)} / {_polynomial(denominator, x)}"


def two_sided_p_value(z: str) -> str:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    x = f"abs({z})"
    continued_fraction = (
        f"({x} + 1 / ({x} + 2 / ({x} + 3 / ({x} + 4 / ({x} + 0.65D)))))"
    )
    return f"""(
        2 * exp(-{x} * {x} / 2) * if({x} < {double(_TAIL_CUTOFF)},
                                     {_rational(_TAIL_COEFFICIENTS, x)},
                                     1 / {continued_fraction} / sqrt(2 * pi())))"""


def normal_cdf(z: str) -> str:
    """Return the standard normal CDF at ``z``."""
    return f"(0.5D + signum({z}) * (1 - {two_sided_p_value(z)}) / 2)"


def critical_z(level: str) -> str:
    """Return the two-sided critical z-value for confidence level ``level``."""
    central_x = f"(0.180625D - {level} * {level} / 4)"
    tail_x = f"sqrt(-ln((1 - {level}) / 2))"
    return f"""
        CASE WHEN {level} <= 0.85D THEN {level} / 2 * {_rational(_QUANTILE_CENTRAL_COEFFICIENTS, central_x)}
             WHEN {tail_x} <= 5 THEN {_rational(_QUANTILE_NEAR_TAIL_COEFFICIENTS, f"({tail_x} - 1.6D)")}
             ELSE {_rational(_QUANTILE_FAR_TAIL_COEFFICIENTS, f"({tail_x} - 5)")}
        END"""


def chi_square_sf(statistic: str, dof: str) -> str:
    """Return the chi-square survival function for integer degrees of freedom.

    Uses the finite series in Abramowitz and Stegun, 26.4.4 and 26.4.5. Terms are computed in log
    space to avoid overflow.
    """
    half_stat = f"({statistic} / 2)"
    is_odd = f"({dof} % 2 = 1)"
    series = f"""
        aggregate(
            slice(sequence(1, {dof}), 1, int({dof} div 2)),
            named_struct(
                'total', if({is_odd}, {two_sided_p_value(f"sqrt({statistic})")}, 0D),
                'log_term', if({is_odd}, ln({half_stat}) / 2 - {double(lgamma(1.5))}, 0D) - {half_stat}),
            (so_far, k) -> named_struct(
                'total', so_far.total + exp(so_far.log_term),
                'log_term', so_far.log_term + ln({half_stat} / (k + if({is_odd}, 0.5D, 0D)))),
            so_far -> so_far.total)"""
    return f"if({statistic} <= 0, 1D, {series})"
