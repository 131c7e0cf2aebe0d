"""Spark SQL expression strings for statistics that Spark does not provide.

Feature matrices apply these to hundreds of columns. A SQL string needs one call to Spark per feature,
whereas a ``Column`` needs one call per operator. All string arguments are SQL expressions.
"""


def corrected_skewness(skewness: str, n: str, is_constant: str) -> str:
    """Return bias-corrected skewness (G1): null for fewer than 3 values, otherwise 0 if all are equal."""
    corrected = f"({skewness}) * sqrt({n} * ({n} - 1D)) / ({n} - 2)"
    return f"if({n} >= 3, if({is_constant}, 0D, {corrected}), NULL)"


def corrected_kurtosis(excess_kurtosis: str, n: str, is_constant: str) -> str:
    """Return bias-corrected excess kurtosis (G2): null for fewer than 4 values, otherwise 0 if all are equal."""
    corrected = (
        f"(({n} + 1) * ({excess_kurtosis}) + 6) * ({n} - 1) / (({n} - 2D) * ({n} - 3))"
    )
    return f"if({n} >= 4, if({is_constant}, 0D, {corrected}), NULL)"


def weighted_count(value: str, weight: str) -> str:
    """Return the count of non-null values using ``weight`` as each row's frequency, or null if there are none."""
    return f"sum(if({value} IS NULL, NULL, {weight}))"


def weighted_sum(value: str, weight: str, power: int = 1) -> str:
    """Return the weighted sum of the values, each raised to ``power``, or null if there are none."""
    return f"sum({' * '.join([weight, *[value] * power])})"


def weighted_mean(value: str, weight: str) -> str:
    """Return the weighted mean, or null if there are no values."""
    return f"({weighted_sum(value, weight)} / {weighted_count(value, weight)})"


def weighted_std(offset: str, weight: str, ddof: int = 1) -> str:
    """Return the weighted sample standard deviation (population if ``ddof`` is 0); null for ``ddof`` or fewer values.

    ``offset`` is the value minus a frequent value in its group. This shift avoids catastrophic cancellation
    in the power sums of large, similar values, and makes those sums exactly 0 for a constant group.
    """
    n = weighted_count(offset, weight)
    total = weighted_sum(offset, weight)
    sum_squares = weighted_sum(offset, weight, 2)
    return f"if({n} > {ddof}, sqrt(({sum_squares} - pow({total}, 2) / {n}) / ({n} - {ddof})), NULL)"


def weighted_skewness(offset: str, weight: str) -> str:
    """Return the :func:`corrected_skewness` of weighted values. See :func:`weighted_std` for ``offset``."""
    n = weighted_count(offset, weight)
    mean = weighted_mean(offset, weight)
    sum_squares = weighted_sum(offset, weight, 2)
    sum_cubes = weighted_sum(offset, weight, 3)
    variance = f"{sum_squares} / {n} - pow({mean}, 2)"
    third_moment = (
        f"({sum_cubes} - 3 * {mean} * {sum_squares}) / {n} + 2 * pow({mean}, 3)"
    )
    return corrected_skewness(
        f"({third_moment}) / pow({variance}, 1.5D)", n, f"{sum_squares} = 0"
    )


def weighted_slope(
    offset: str, weight: str, time_sum: str, time_sum_squares: str
) -> str:
    """Return the least-squares slope over time: null for fewer than 3 values, otherwise 0 if time or value is constant.

    Each row represents ``weight`` observations of one value. ``time_sum`` is the sum of their times and
    ``time_sum_squares`` is the sum of their squared times. See :func:`weighted_std` for ``offset``.
    """
    n, sum_t, sum_t2 = (
        weighted_count(offset, total) for total in (weight, time_sum, time_sum_squares)
    )
    covariance = f"{n} * {weighted_sum(offset, time_sum)} - {sum_t} * {weighted_sum(offset, weight)}"
    slope = (
        f"coalesce(try_divide({covariance}, {n} * {sum_t2} - {sum_t} * {sum_t}), 0D)"
    )
    observed = f"if({weight} IS NULL, NULL, {offset})"
    return f"if({n} >= 3, if(min({observed}) = max({observed}), 0D, {slope}), NULL)"
