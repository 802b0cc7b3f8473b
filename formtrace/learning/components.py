"""Principal component analysis (PCA) of the twelve channels."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace.functions import double
from formtrace.operators.readings import all_not_null
from formtrace.schema import CHANNELS
from formtrace.sources.scratch import materialize

_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "channel": pa.string(),
        "eigenvalue": pa.float64(),
        "explained_share": pa.float64(),
        "loading": pa.float64(),
    }
)


def compute_principal_components(wide_df: DataFrame) -> DataFrame:
    """Compute eigenvalues and loadings of the correlation matrix over rows with no null channels.

    Spark aggregates the rows into a 12 x 12 matrix, and only that matrix is decomposed on the
    driver. The result is empty if any channel is constant.
    """
    corr_matrix = _correlation_matrix(
        materialize(wide_df.filter(all_not_null(CHANNELS)).select(*CHANNELS))
    )
    rows = []
    if corr_matrix is not None:
        eigenvalues, eigenvectors = np.linalg.eigh(corr_matrix)
        for component, (eigenvalue, eigenvector) in enumerate(
            zip(eigenvalues[::-1].tolist(), eigenvectors.T[::-1]), 1
        ):
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            rows += [
                (component, channel, eigenvalue, eigenvalue / len(CHANNELS), loading)
                for channel, loading in zip(CHANNELS, loadings.tolist())
            ]
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return wide_df.sparkSession.createDataFrame(table)


def _correlation_matrix(df: DataFrame) -> np.ndarray | None:
    stddevs = df.selectExpr(*(f"stddev_pop({name})" for name in CHANNELS)).first()
    if not all(stddev and np.isfinite(stddev) for stddev in stddevs):
        return None
    # MLlib treats a variance below 1e-12 as zero, so scale the channels to unit variance.
    scaled_exprs = ", ".join(
        f"{name} / {double(stddev)}" for name, stddev in zip(CHANNELS, stddevs)
    )
    vectors_df = df.select(
        array_to_vector(F.expr(f"array({scaled_exprs})")).alias("vector")
    )
    return Correlation.corr(vectors_df, "vector").first()[0].toArray()
