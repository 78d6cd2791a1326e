"""Linear regression of the risk-reward ratio on setup rating, stop width and market cap."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, ln

from lotbook.functions.trades import rating, get_trades_with_risk_reward, stop_fraction
from lotbook.sources.datasets import read_trades

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


def risk_reward_regression(trades: DataFrame) -> DataFrame:
    """Return OLS coefficients and classical standard errors, or nulls if there are too few rows or no unique fit.

    Means and covariances are aggregated in one pass over the trades, and the fit is computed from them on the driver.
    """
    predictors = {
        "rating": rating().cast("double"),
        "stop_width": stop_fraction() / col("adr_percent"),
        "log_market_cap": ln("market_cap"),
    }
    df = (
        get_trades_with_risk_reward(trades)
        .where("initial_stop_loss > 0 AND adr_percent > 0 AND market_cap > 0")
        .select(*(expr.alias(name) for name, expr in predictors.items()), "risk_reward")
        .dropna(subset="rating")
    )
    count, means, covariances = df.agg(
        F.count("*"),
        array(*map(avg, df.columns)),
        array(
            *(
                array(*(covar_pop(col_a, col_b) for col_b in df.columns))
                for col_a in df.columns
            )
        ),
    ).first()
    names = ["intercept", *predictors]
    fit = (
        _fit_least_squares(count, np.array(means), np.array(covariances))
        if count > len(names)
        else None
    )
    coefficients, std_errors = (
        pa.array(values, pa.float64()) for values in fit or [[None] * len(names)] * 2
    )
    result = {
        "term": names,
        "coefficient": coefficients,
        "standard_error": std_errors,
        "trades": [count] * len(names),
    }
    return trades.sparkSession.createDataFrame(pa.table(result))


def _fit_least_squares(
    count: int, means: np.ndarray, covariances: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Regress the last variable on the others and return coefficients and standard errors, intercept first."""
    mean_x = means[:-1]
    cov_xx = covariances[:-1, :-1]
    cov_xy = covariances[:-1, -1]
    stddev_x = np.sqrt(np.diag(cov_xx))
    if (stddev_x <= _COLLINEARITY_TOLERANCE * np.abs(mean_x)).any():
        return None
    correlations = cov_xx / np.outer(stddev_x, stddev_x)
    if np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE:
        return None
    cov_xx_inv = np.linalg.inv(correlations) / np.outer(stddev_x, stddev_x)
    slopes = cov_xx_inv @ cov_xy
    scaled_residual_variance = max(covariances[-1, -1] - slopes @ cov_xy, 0.0) / (
        count - len(means)
    )
    variances = scaled_residual_variance * np.array(
        [1 + mean_x @ cov_xx_inv @ mean_x, *np.diag(cov_xx_inv)]
    )
    return np.array([means[-1] - slopes @ mean_x, *slopes]), np.sqrt(variances)


def run_risk_reward_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the risk-reward ratio on rating, stop width and market cap."""
    return risk_reward_regression(read_trades(spark, data_dir))
