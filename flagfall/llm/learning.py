"""Size-limited training samples and small linear models used by the classifiers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maps margins (positive if correctly classified) to the loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_NEWTON_STEPS = 50
_ROWS_PER_BATCH = 4096


def held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set used to measure accuracy."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return bucket.eqNullSafe(2)


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Ignore values other than 0 and 1; conflicts become 1."""
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], limit: int, seed: int
) -> DataFrame:
    """Sample up to ``limit`` rows per stratum by hashing ``doc_id``. Assumes few strata.

    Adds ``place`` (the row's rank in its stratum's sample) and ``stratum_rows`` (the stratum's
    total row count). Rows are pre-filtered before the shuffle, so a task only receives about
    ``limit`` rows per stratum. The sample is collected to the driver, which makes it cheap to
    reuse and safe to broadcast.
    """
    spark = df.sparkSession
    stratum_sizes = (
        df.groupBy(*strata_cols).agg(F.count("*").alias("stratum_rows")).toArrow()
    )
    random_key = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**52)) / 2**52
    sample = (
        df.join(F.broadcast(spark.createDataFrame(stratum_sizes)), list(strata_cols))
        .where(random_key * F.col("stratum_rows") < 1.1 * limit + 50)
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*strata_cols).orderBy(random_key)),
        )
        .where(F.col("place") <= limit)
    )
    return spark.createDataFrame(sample.toArrow())


def compute_class_weights(labels: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return sample weights, with mean 1, that restore the population's class proportions."""
    weights = class_sizes / np.bincount(labels)[labels]
    return weights / weights.mean()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(np.asarray(logits, np.float64) / 2)


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def squared_hinge_loss(
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its derivatives. Only support vectors contribute."""
    slack = np.maximum(1 - margins, 0)
    return slack * slack, -2 * slack, 2.0 * (slack > 0)


@dataclass(frozen=True)
class Linear:
    """A linear model that scores feature vectors."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        loss_fn: Loss,
    ) -> "Linear":
        """Minimise the weighted loss with L2 regularisation, using Newton's method."""
        design_matrix = np.hstack(
            [features, np.ones((len(features), 1), features.dtype)]
        )
        design_matrix *= np.where(labels, 1, -1).astype(design_matrix.dtype)[:, None]
        l2_penalty = np.append(np.ones(features.shape[1]), 1e-3)

        def evaluate_objective(
            coef: np.ndarray,
        ) -> tuple[float, np.ndarray, np.ndarray]:
            losses, loss_grad, loss_hess = loss_fn(
                design_matrix @ coef.astype(design_matrix.dtype)
            )
            return (
                sample_weights @ losses + l2_penalty @ coef**2 / 2,
                sample_weights * loss_grad,
                sample_weights * loss_hess,
            )

        coef = np.zeros(design_matrix.shape[1])
        for _ in range(_NEWTON_STEPS):
            objective, loss_grad, loss_hess = evaluate_objective(coef)
            gradient = (
                loss_grad.astype(design_matrix.dtype) @ design_matrix
                + l2_penalty * coef
            )
            hessian = np.diag(l2_penalty)
            active_rows = np.flatnonzero(loss_hess > 1e-9)
            for batch in np.array_split(
                active_rows, len(active_rows) // _ROWS_PER_BATCH + 1
            ):
                scaled = (
                    design_matrix[batch]
                    * np.sqrt(loss_hess[batch]).astype(design_matrix.dtype)[:, None]
                )
                hessian += scaled.T @ scaled
            step = np.linalg.solve(hessian, gradient)
            while (
                gradient @ step > 1e-6 * objective
                and evaluate_objective(coef - step)[0] > objective
            ):
                step /= 2
            coef -= step
            if gradient @ step <= 1e-4 * objective:
                break
        return cls(coef[:-1], float(coef[-1]))
