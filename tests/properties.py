"""Property checks for jobs that SQL cannot express, using brute-force references and holdout accuracy.

Each check takes the job's result, its input directory, and whether that input is realistic enough
to enforce model accuracy thresholds.
"""

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose

from calima.jobs import prepend_shared_ctes
from tests.comparing import connect

_EXAMPLES_SQL = """
    SELECT d.city, d.day, d.pm10, d.pm10_over_who AS over_limit, p.pm10 AS previous_pm10,
           d.day > (SELECT max(day) - 7 FROM daily) AS held_out
    FROM daily d JOIN daily p ON p.city = d.city AND p.day = d.day - 1
    WHERE d.pm10 IS NOT NULL AND p.pm10 IS NOT NULL
"""


def _query(data_dir: str, sql: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(prepend_shared_ctes(sql, ["history", "models"])).df()


def _align_with_expected(
    result: pd.DataFrame,
    expected: pd.DataFrame,
    join_keys: list[str],
    compare_columns: tuple = (),
) -> pd.DataFrame:
    """Join the result to the expected rows, asserting that their keys and ``compare_columns`` match."""
    joined = result.merge(
        expected, on=join_keys, suffixes=("", "_expected"), validate="one_to_one"
    )
    assert len(result) == len(expected) == len(joined)
    for name in compare_columns:
        assert_allclose(
            joined[name].astype(float),
            joined[f"{name}_expected"].astype(float),
            rtol=1e-7,
            atol=1e-7,
        )
    return joined


def _mean_absolute_error(predicted, actual: pd.Series) -> float:
    return (actual - predicted).abs().mean()


def quantiles_are_within_half_a_percent(
    result: pd.DataFrame, data_dir: str, _: bool
) -> None:
    expected = _query(
        data_dir,
        """SELECT source, variable, date_trunc('month', ts)::DATE AS month, count(*) AS n, list(value) AS sample
           FROM typed_rows WHERE ts IS NOT NULL AND value IS NOT NULL GROUP BY ALL""",
    )
    for group in _align_with_expected(
        result, expected, ["source", "variable", "month"], ("n",)
    ).itertuples():
        estimates = {0.01: group.p01, 0.5: group.p50, 0.9: group.p90, 0.99: group.p99}
        assert (
            min(group.sample)
            <= group.p01
            <= group.p50
            <= group.p90
            <= group.p99
            <= max(group.sample)
        )
        for p, estimate in estimates.items():
            assert (group.sample < estimate).sum() <= (p + 0.005) * group.n + 1
            assert (group.sample <= estimate).sum() >= (p - 0.005) * group.n - 1


def distinct_counts_are_within_five_percent(
    result: pd.DataFrame, data_dir: str, _: bool
) -> None:
    expected = _query(
        data_dir,
        """SELECT day, sum(copies) AS row_count, count(DISTINCT city) AS city, count(*) AS reading,
                  (SELECT count(DISTINCT city) FROM readings
                   WHERE source = 'air' AND r.day - day BETWEEN 0 AND 6) AS city_7d
           FROM readings r WHERE source = 'air' GROUP BY day""",
    )
    joined = _align_with_expected(result, expected, ["day"], ("row_count",))
    for name in ("city", "reading", "city_7d"):
        assert (
            (joined[f"{name}_estimate"] - joined[name]).abs()
            <= np.maximum(1, 0.05 * joined[name])
        ).all()


def heavy_cities_are_found(result: pd.DataFrame, data_dir: str, _: bool) -> None:
    counts = (
        _query(data_dir, "SELECT city, count(*) AS n FROM raw_air GROUP BY city")
        .set_index("city")
        .n
    )
    total = counts.sum()
    assert (
        set(counts.index[counts >= 0.02 * total])
        <= set(result.city)
        <= set(counts.index[counts >= 0.01 * total])
    )
    assert ((result.row_estimate - result.city.map(counts)).abs() <= 0.01 * total).all()
    assert (result.total_rows == total).all()


def forecast_beats_the_baselines(
    result: pd.DataFrame, data_dir: str, realistic: bool
) -> None:
    examples = _query(data_dir, _EXAMPLES_SQL)
    joined = _align_with_expected(
        result, examples[examples.held_out], ["city", "day"], ("pm10", "previous_pm10")
    )
    assert np.isfinite(joined.predicted_pm10).all()
    if realistic:
        baselines = [joined.previous_pm10, examples[~examples.held_out].pm10.mean()]
        assert _mean_absolute_error(joined.predicted_pm10, joined.pm10) < 0.8 * min(
            _mean_absolute_error(b, joined.pm10) for b in baselines
        )


def probabilities_separate_the_breaches(
    result: pd.DataFrame, data_dir: str, realistic: bool
) -> None:
    examples = _query(data_dir, _EXAMPLES_SQL)
    joined = _align_with_expected(
        result, examples[examples.held_out], ["city", "day"], ("over_limit",)
    )
    assert joined.probability.between(0, 1).all()
    if realistic:
        labels = joined.over_limit.to_numpy()
        probabilities = joined.probability.to_numpy()
        assert (
            np.greater.outer(probabilities[labels], probabilities[~labels]).mean() > 0.9
        )
        base_rate = examples[~examples.held_out].over_limit.mean()
        assert ((probabilities - labels) ** 2).mean() < 0.5 * (
            (base_rate - labels) ** 2
        ).mean()


def imputation_beats_the_mean(
    result: pd.DataFrame, data_dir: str, realistic: bool
) -> None:
    hourly = _query(
        data_dir,
        """SELECT city, ts, CASE WHEN h.pm2_5 BETWEEN 0 AND 2000 THEN h.pm2_5 END AS known, known AS pm2_5,
                  CASE WHEN known IS NULL THEN 'missing' WHEN day(ts) % 5 = 0 THEN 'held_out' ELSE 'training'
                  END AS role
           FROM hourly h WHERE pm10 BETWEEN 0 AND 2000""",
    )
    is_training = hourly.role == "training"
    joined = _align_with_expected(
        result, hourly[~is_training], ["city", "ts", "role"], ("pm2_5",)
    )
    assert joined.estimate.between(0, 2000).all()
    if realistic:
        assert _mean_absolute_error(
            joined.estimate, joined.pm2_5
        ) < 0.4 * _mean_absolute_error(hourly[is_training].pm2_5.mean(), joined.pm2_5)


def clusters_are_settled(result: pd.DataFrame, data_dir: str, realistic: bool) -> None:
    expected = _query(
        data_dir,
        """SELECT city, avg(middle) AS no2_level, list(middle ORDER BY hour) AS curve
           FROM (SELECT city, hour(ts) AS hour, median(no2) AS middle FROM hourly WHERE isodow(ts) <= 5 GROUP BY ALL)
           GROUP BY city HAVING count(middle) = 24 AND no2_level > 0""",
    )
    joined = _align_with_expected(result, expected, ["city"], ("no2_level",))
    if joined.empty:
        return
    assert set(joined.cluster) == {0, 1, 2, 3}
    profiles = np.stack(joined.curve) / joined.no2_level.to_numpy()[:, None]
    centroids = np.stack(
        [profiles[joined.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert_allclose(
        joined.distance, distances[np.arange(len(joined)), joined.cluster], atol=1e-9
    )
    assert (joined.distance <= distances.min(axis=1) + 1e-4).all()
    if realistic:
        assert (joined.distance**2).sum() < 0.25 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def components_rebuild_the_correlations(
    result: pd.DataFrame, data_dir: str, _: bool
) -> None:
    variables = ["pm2_5", "pm10", "nitrogen_dioxide", "ozone", "dust"]
    columns = ", ".join(
        f"max(mean) FILTER (name = 'air.{variable}') AS {variable}"
        for variable in variables
    )
    daily = _query(
        data_dir, f"SELECT {columns} FROM variable_days GROUP BY city, day"
    ).dropna()
    if len(daily) < 6:
        assert result.empty
        return
    eigenvectors = (
        result.pivot(index="variable", columns="component", values="loading")
        .loc[variables]
        .to_numpy()
    )
    eigenvalues = result.groupby("component").eigenvalue.first().to_numpy()
    assert_allclose(
        eigenvectors * eigenvalues @ eigenvectors.T, daily.corr(), atol=1e-9
    )
    assert_allclose(eigenvectors.T @ eigenvectors, np.eye(5), atol=1e-9)
    assert_allclose(result.explained_share, result.eigenvalue / 5)
    assert (np.diff(eigenvalues) <= 0).all()
    assert (eigenvectors.max(axis=0) >= -eigenvectors.min(axis=0)).all()
    assert (result.n == len(daily)).all()


def decomposition_is_the_least_squares_fit(
    result: pd.DataFrame, data_dir: str, _: bool
) -> None:
    daily = _query(data_dir, "SELECT city, day, pm10 FROM daily WHERE pm10 IS NOT NULL")
    joined = _align_with_expected(result, daily, ["city", "day"], ("pm10",))
    if joined.empty:
        return
    design_matrix = pd.get_dummies(joined[["city", "day"]].astype(str)).to_numpy(float)
    assert_allclose(
        joined.expected_pm10,
        design_matrix @ np.linalg.lstsq(design_matrix, joined.pm10)[0],
        atol=1e-6,
    )
    assert (
        abs((joined.expected_pm10 - joined.day_level).groupby(joined.city).mean().sum())
        < 1e-6
    )


def wind_no_longer_explains_no2(
    result: pd.DataFrame, data_dir: str, realistic: bool
) -> None:
    expected = _query(
        data_dir,
        """SELECT city, day, isodow(day) > 5 AS weekend, count(*) AS hours, avg(no2) AS no2, avg(wind_kmh) AS wind
           FROM hourly WHERE no2 >= 0 GROUP BY ALL""",
    )
    joined = _align_with_expected(result, expected, ["city", "day"], ("hours", "no2"))
    assert np.isfinite(joined.no2_normalized).all()
    if realistic:
        metrics = joined[["wind", "no2", "no2_normalized"]]
        anomalies = metrics / metrics.groupby([joined.city, joined.weekend]).transform(
            "mean"
        )
        wind_correlations = anomalies.corr().wind
        assert wind_correlations.no2 < -0.5
        assert abs(wind_correlations.no2_normalized) < 0.15


PROPERTY_CHECKS = {
    "approx_value_quantiles": quantiles_are_within_half_a_percent,
    "approx_daily_coverage": distinct_counts_are_within_five_percent,
    "approx_heavy_cities": heavy_cities_are_found,
    "pm10_next_day_forecast": forecast_beats_the_baselines,
    "exceedance_next_day_classifier": probabilities_separate_the_breaches,
    "pm2_5_imputation": imputation_beats_the_mean,
    "no2_profile_clusters": clusters_are_settled,
    "pollutant_components": components_rebuild_the_correlations,
    "regional_local_decomposition": decomposition_is_the_least_squares_fit,
    "weather_normalized_no2": wind_no_longer_explains_no2,
}
