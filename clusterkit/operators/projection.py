"""Principal components and covariance of the scaled model inputs.

Both come from MLlib's distributed Gramian: each partition adds its rows' outer
products and only a d x d matrix reaches the driver, whatever the row count.
Components are signed so their largest-magnitude entry is positive, and rows are
projected without centring, as MLlib's PCA model does.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Components:
    """Unit-length components (one per entry, each of length d) and variance shares."""

    vectors: tuple[tuple[float, ...], ...]
    variance_share: tuple[float, ...]

    def project(self, x: Column, index: int) -> Column:
        point = F.array(*[F.lit(float(v)) for v in self.vectors[index]])
        return F.aggregate(F.zip_with(x, point, lambda a, b: a * b),
                           F.lit(0.0).cast("double"), lambda s, v: s + v)


def sign_normalize(vector: np.ndarray) -> np.ndarray:
    """Flip a component so that its largest-magnitude entry is positive."""
    idx = int(np.argmax(np.abs(vector)))
    return -vector if vector[idx] < 0 else vector


def fit_pca(train: DataFrame, k: int = 3, vector: str = "features") -> Components:
    """Top-k components of the covariance of ``vector`` over ``train``."""
    model = PCA(k=k, inputCol=vector, outputCol="_pca").fit(train.select(vector))
    pc = model.pc.toArray()
    vectors = tuple(tuple(float(v) for v in sign_normalize(pc[:, i])) for i in range(k))
    shares = tuple(float(v) for v in model.explainedVariance.toArray())
    return Components(vectors, shares)


def covariance_matrix(train: DataFrame, vector: str = "features") -> np.ndarray:
    """Sample covariance (divided by n - 1) of the vector's slots.

    Pearson correlation and sample variances are both computed by MLlib in
    distributed passes; the covariance is their product, with 0 wherever a slot
    is constant (its correlation is undefined).
    """
    corr = Correlation.corr(train.select(vector), vector, "pearson").first()[0].toArray()
    var = train.select(Summarizer.variance(F.col(vector)).alias("v")).first()["v"].toArray()
    sd = np.sqrt(np.maximum(var, 0.0))
    cov = corr * np.outer(sd, sd)
    constant = (sd == 0)
    cov[constant, :] = 0.0
    cov[:, constant] = 0.0
    return cov
