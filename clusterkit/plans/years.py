"""Year estimation job: learn release years from the training songs and estimate those of all."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clusterkit.operators.years import estimate_years, year_errors
from clusterkit.schema import KEY, SPLIT_SET
from clusterkit.sources.formats import write_report


def estimate_years_job(features: DataFrame, output: str) -> DataFrame:
    """Write every row's estimate to ``output/years`` as Parquet and the mean absolute errors on
    test rows, of the model and of always naming the mean year, to ``output/errors``.

    Returns the estimates: filename, split, ``year`` as given and ``estimated_year``.
    """
    (estimate_years(features).select(KEY, SPLIT_SET, "year", "estimated_year", "mean_year")
     .write.mode("overwrite").parquet(f"{output}/years"))
    estimated = features.sparkSession.read.parquet(f"{output}/years")
    write_report(year_errors(estimated), f"{output}/errors", ["test_rows"])
    return estimated.drop("mean_year")
