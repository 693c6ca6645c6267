"""Model each cumulative cases series as a constant background rate plus overlapping logistic waves.

A wave adds ``final_size / (1 + exp(-growth_rate * (day - peak)))`` to the total. The model is
fitted to weekly increments, because errors in the cumulative totals accumulate and would cause
the standard errors to be severely underestimated.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import CASES, SERIES_KEYS
from epitally.functions.dates import week_start
from epitally.operators.cleaning import get_non_null_totals, filter_valid_rows
from epitally.operators.per_series import map_series
from epitally.operators.series import ordered_series_window
from epitally.session import estimate_num_partitions
from epitally.sources.inputs import Inputs, read_raw

# Bounds on a wave's daily growth rate. At the maximum, a wave lasts about three weeks.
MIN_GROWTH_RATE = 0.02
MAX_GROWTH_RATE = 0.25
# Variance is modelled as count + DISPERSION * count**2, then scaled to the actual residuals.
DISPERSION = 0.01
# Maximum number of days a peak may lie outside the reported period.
PEAK_MARGIN = 56

_INITIAL_GROWTH_RATE = 0.08
# Thresholds in standard deviations: the peak prominence needed to seed a wave from the data, the
# prominence needed to try a candidate wave from the residuals, and the residual outlier cutoff.
_STRONG_PEAK_PROMINENCE = 4.0
_WEAK_PEAK_PROMINENCE = 2.0
_OUTLIER_THRESHOLD = 2.0
_MIN_WEEKS_PER_WAVE = 6
_MAX_STEPS = 200
_SMOOTHING_KERNEL = np.array([1, 2, 3, 2, 1]) / 9
_HALF_ROOT_DISPERSION = np.sqrt(DISPERSION) / 2

_WAVE_COLUMNS = (
    "wave_no int",
    "peak_observed boolean",
    "at_limit boolean",
    "peak_date date",
    "peak_date_error double",
    "growth_rate double",
    "growth_rate_error double",
    "final_size double",
    "final_size_error double",
)
_SERIES_COLUMNS = (
    "status string, converged boolean, background_per_day double, scatter double"
)


class _FitResult(NamedTuple):
    """Fit result. ``params`` is the log background, then log size, log rate and peak per wave."""

    params: np.ndarray
    loss: float
    converged: bool


def compute_weekly_increments(totals_df: DataFrame) -> DataFrame:
    """Compute weekly increments of each cumulative total, using the last change in each week.

    A three-point median filter removes isolated outliers, leaving the endpoints as they are.
    Unchanged totals are treated as unreported, so a backlog is attributed to the whole reporting
    gap. Any remaining negative increments are treated as revisions and dropped.
    """
    window = ordered_series_window()
    week = week_start("obs_date")
    previous_total = F.lag("total").over(window)
    sorted_totals = F.sort_array(
        F.array(previous_total, "total", F.lead("total").over(window))
    )
    median = F.when(sorted_totals[0].isNull(), F.col("total")).otherwise(
        sorted_totals[1]
    )
    return (
        totals_df.withColumn("total", median)
        .withColumn("moved", ~F.col("total").eqNullSafe(previous_total))
        .where("moved")
        .withColumn("closes_week", ~week.eqNullSafe(F.lead(week).over(window)))
        .where("closes_week")
        .select(
            *SERIES_KEYS,
            F.lag("obs_date").over(window).alias("since"),
            "obs_date",
            (F.col("total") - previous_total).alias("rise"),
        )
        .where(F.col("rise") >= 0)
    )


def wave_curve_fit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit logistic waves to each cases series, estimating peak date, growth rate and final size.

    Returns one row per wave with standard errors, numbered by peak date, with ``status`` set to
    ``fitted``. Other series get a single row: ``no_wave`` if a constant background explains the
    data, or ``too_few_rises`` if there are too few weekly increments to fit.

    ``converged``, ``background_per_day`` and ``scatter`` apply to the whole series. ``scatter`` is
    about 1 when the residuals contain only the expected noise. If ``peak_observed`` is false, only
    one side of the wave lies in the reported period and its standard errors are large.
    ``at_limit`` flags waves with a parameter at its lower or upper bound.
    """
    raw_df = read_raw(spark, inputs, CASES)
    # Fitting is expensive relative to the data size, so the partitions are not coalesced.
    repartitioned_df = get_non_null_totals(raw_df).repartition(
        estimate_num_partitions(raw_df), *reversed(SERIES_KEYS)
    )
    output_schema = ", ".join([_SERIES_COLUMNS, *_WAVE_COLUMNS])
    fits_df = map_series(
        compute_weekly_increments(repartitioned_df),
        ["since", "obs_date", "rise"],
        select_waves,
        output_schema,
    )
    all_series_df = filter_valid_rows(raw_df).select(*SERIES_KEYS).distinct()
    return all_series_df.join(fits_df, list(SERIES_KEYS), "left").fillna(
        {"status": "too_few_rises"}
    )


def select_waves(since: np.ndarray, until: np.ndarray, rises: np.ndarray) -> tuple:
    """Fit a wave to each strong peak, then add waves at residual peaks while the BIC improves.

    Returns an empty tuple if there are too few increments to detect a wave or fit all strong peaks.
    """
    num_obs = len(rises)
    bounds = np.stack([since, until]).astype(float)
    observed = _stabilise_variance(rises)
    midpoints = bounds.mean(axis=0)
    daily_cases = _smooth(rises / (until - since))
    log_background = np.log(daily_cases.min() + 0.01)
    strong_peaks = _find_peaks(
        _stabilise_variance(7 * daily_cases), _STRONG_PEAK_PROMINENCE
    )
    initial_params = np.append(
        log_background,
        [
            _initial_wave_params(midpoints[week], daily_cases[week])
            for week in strong_peaks
        ],
    )
    if num_obs < max(_MIN_WEEKS_PER_WAVE, len(initial_params) + 1):
        return ()
    fit = _optimise_params(initial_params, bounds, observed)
    while len(fit.params) // 3 < num_obs // _MIN_WEEKS_PER_WAVE:
        base_params = np.append(log_background, fit.params[1:])
        smoothed_residuals = _smooth(_residuals(fit.params, bounds, observed)[0])
        candidates = (
            _optimise_params(
                np.append(
                    base_params,
                    _initial_wave_params(midpoints[week], daily_cases[week] / 2),
                ),
                bounds,
                observed,
            )
            for week in _find_peaks(smoothed_residuals, _WEAK_PEAK_PROMINENCE)
        )
        # Below this loss, three more parameters lower the Bayesian information criterion (BIC).
        loss_threshold = fit.loss / num_obs ** (3 / num_obs)
        improved_fit = next(
            (candidate for candidate in candidates if candidate.loss < loss_threshold),
            None,
        )
        if improved_fit is None:
            break
        fit = improved_fit
    return _summarise_fit(fit, bounds, observed)


def _smooth(values: np.ndarray) -> np.ndarray:
    padded = values.take(np.arange(-2, len(values) + 2), mode="clip")
    return np.convolve(padded, _SMOOTHING_KERNEL, "valid")


def _find_peaks(signal: np.ndarray, prominence: float) -> np.ndarray:
    """Return indices of local maxima (+/-4 weeks) prominent within +/-10 weeks, highest first."""
    mirrored = np.concatenate([signal, signal[-2:0:-1]])
    windows = mirrored.take(
        np.arange(len(signal))[:, None] + np.arange(-10, 11), mode="wrap"
    )
    is_local_max = windows[:, 6:15].argmax(axis=1) == 4
    peaks = np.flatnonzero(is_local_max)[
        signal[is_local_max] > windows[is_local_max].min(axis=1) + prominence
    ]
    return peaks[np.argsort(-signal[peaks])]


def _initial_wave_params(peak_day: float, peak_daily_cases: float) -> list[float]:
    return [
        np.log(1 + 4 * peak_daily_cases / _INITIAL_GROWTH_RATE),
        np.log(_INITIAL_GROWTH_RATE),
        peak_day,
    ]


def _summarise_fit(fit: _FitResult, bounds: np.ndarray, observed: np.ndarray) -> tuple:
    """Build the output columns, estimating standard errors from the curvature of the loss."""
    params = fit.params
    scatter = np.sqrt(fit.loss / (len(observed) - len(params)))
    series_stats = fit.converged, np.exp(params[0]), scatter
    if len(params) == 1:
        return tuple(
            [value]
            for value in ("no_wave", *series_stats, *[None] * len(_WAVE_COLUMNS))
        )
    _, jacobian_fn = _residuals(params, bounds, observed)
    _, singular_values, singular_vectors = np.linalg.svd(
        jacobian_fn(), full_matrices=False
    )
    is_at_bound = (params == _get_param_bounds(len(params) // 3, bounds)).any(axis=0)
    std_errors = scatter * np.sqrt(
        1 / (singular_values**2 + 1e-9) @ singular_vectors**2
    )
    peak_order = np.argsort(params[3::3])
    (log_size, log_rate, peak), (size_error, rate_error, peak_error) = (
        values[1:].reshape(-1, 3)[peak_order].T for values in (params, std_errors)
    )
    rate, size = np.exp(log_rate), np.exp(log_size)
    return (
        *([value] * len(peak) for value in ("fitted", *series_stats)),
        np.arange(1, len(peak) + 1),
        (peak >= bounds.min()) & (peak <= bounds.max()),
        is_at_bound[1:].reshape(-1, 3)[peak_order].any(axis=1),
        np.rint(peak),
        peak_error,
        rate,
        rate * rate_error,
        size,
        size * size_error,
    )


def _stabilise_variance(counts: np.ndarray) -> np.ndarray:
    """Transform counts so that their variance is roughly independent of their magnitude."""
    return np.arcsinh(np.sqrt(DISPERSION * (counts + 0.375))) / _HALF_ROOT_DISPERSION


def _residuals(
    params: np.ndarray, bounds: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, Callable[[], np.ndarray]]:
    """Return variance-stabilised residuals, with outliers down-weighted, and a Jacobian function.

    The Jacobian is computed lazily because the optimiser only needs it for accepted steps.
    """
    size = np.exp(params[1::3, None])
    rate = np.exp(params[2::3, None])
    # The axes are (bound, wave, week), since NumPy is fastest with the longest axis last.
    logits = rate * (bounds[:, None] - params[3::3, None])
    sigmoid = (1.0 + np.tanh(logits * 0.5)) * 0.5
    cumulative = size * sigmoid
    background = np.exp(params[0]) * (bounds[1] - bounds[0])
    wave_increments = cumulative[1] - cumulative[0]
    expected = background + np.add.reduce(wave_increments)
    scaled_residuals = (observed - _stabilise_variance(expected)) / _OUTLIER_THRESHOLD

    def compute_jacobian() -> np.ndarray:
        logit_grad = cumulative * (1.0 - sigmoid)
        rate_grad = logit_grad * logits
        time_grad = logit_grad * rate
        partials = np.empty((len(params), len(observed)))
        partials[0], partials[1::3] = background, wave_increments
        partials[2::3], partials[3::3] = (
            rate_grad[1] - rate_grad[0],
            time_grad[0] - time_grad[1],
        )
        count = expected + 0.375
        partials /= np.sqrt(
            count
            * (1.0 + DISPERSION * count)
            * (1.0 + scaled_residuals * scaled_residuals)
        )
        return partials.T

    return _OUTLIER_THRESHOLD * np.arcsinh(scaled_residuals), compute_jacobian


def _get_param_bounds(waves: int, bounds: np.ndarray) -> np.ndarray:
    """Return the lower and upper bound of each parameter."""
    lower = [-7.0, *[0.0, np.log(MIN_GROWTH_RATE), bounds.min() - PEAK_MARGIN] * waves]
    upper = [30.0, *[30.0, np.log(MAX_GROWTH_RATE), bounds.max() + PEAK_MARGIN] * waves]
    return np.array([lower, upper])


def _optimise_params(
    params: np.ndarray, bounds: np.ndarray, observed: np.ndarray
) -> _FitResult:
    """Minimise the loss with Levenberg-Marquardt, clipping parameters to their bounds."""
    num_waves = len(params) // 3
    lower, upper = _get_param_bounds(num_waves, bounds)
    max_step = np.array([1.0, *[1.0, 0.5, 14.0] * num_waves])
    min_step = -max_step
    max_step_squared = max_step**2
    residuals, jacobian_fn = _residuals(params, bounds, observed)
    loss = float(residuals.dot(residuals))
    damping = 3.0
    step_accepted = True
    for _ in range(_MAX_STEPS):
        if step_accepted:
            jacobian = jacobian_fn()
            hessian = jacobian.T.dot(jacobian)
            gradient = residuals.dot(jacobian)
        damped_hessian = hessian.copy()
        damped_hessian.ravel()[:: len(params) + 1] += damping / max_step_squared
        step = np.minimum(
            np.maximum(np.linalg.solve(damped_hessian, gradient), min_step), max_step
        )
        trial_params = np.minimum(np.maximum(params + step, lower), upper)
        trial_residuals, trial_jacobian_fn = _residuals(trial_params, bounds, observed)
        loss_reduction = loss - float(trial_residuals.dot(trial_residuals))
        if step_accepted := loss_reduction > 0:
            params = trial_params
            residuals = trial_residuals
            jacobian_fn = trial_jacobian_fn
            loss = loss - loss_reduction
        if converged := abs(loss_reduction) <= 1e-3 * loss:
            break
        damping *= 0.3 if step_accepted else 5
    return _FitResult(params, max(loss, 1e-9), converged)
