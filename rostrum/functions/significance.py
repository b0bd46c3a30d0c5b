"""P-values for test statistics, computed with the Commons Math library that ships with Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, reflect, sqrt, when

from rostrum.functions.conditions import all_of
from rostrum.functions.numbers import clamp

# Lower bound for reported p-values; below it, differences are only numerical noise.
MIN_P_VALUE = 1e-8
# Above this many degrees of freedom, the beta function is less accurate than the normal
# approximation.
_MAX_BETA_DOF = 200_000


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value of a standard normal statistic."""
    return _clamp_p_value(_special("Erf", "erfc", F.abs(z) / math.sqrt(2)))


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability of a chi-square statistic."""
    return _clamp_p_value(
        _special("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)
    )


def student_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic; ``dof`` may be fractional."""
    central_prob = _special(
        "Beta", "regularizedBeta", t * t / (dof + t * t), lit(0.5), dof / 2
    )
    # Normal approximation from Abramowitz and Stegun, formula 26.7.8; the error is O(1 / dof^2).
    z = t * (1 - 1 / (4 * dof)) / sqrt(1 + t * t / (2 * dof))
    return when(dof > _MAX_BETA_DOF, normal_p_value(z)).otherwise(
        _clamp_p_value(1 - central_prob)
    )


def _special(class_name: str, method_name: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    all_finite = all_of(F.abs(arg) < math.inf for arg in double_args)
    return when(
        all_finite, reflect(java_class, lit(method_name), *double_args).cast("double")
    )


def _clamp_p_value(probability: Column) -> Column:
    return clamp(probability, MIN_P_VALUE, 1.0)
