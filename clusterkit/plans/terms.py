"""Term prediction job: learn terms from the training songs' sound and name those of all songs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterkit.operators.prediction import TermModel, shares_right
from clusterkit.plans.clusters import scale_features
from clusterkit.schema import KEY, MODEL_INPUTS, SPLIT_SET, TERMS, TRAIN_SET
from clusterkit.sources.formats import write_report


def predict_terms_job(features: DataFrame, output: str, inputs: list[str] = MODEL_INPUTS) -> DataFrame:
    """Write every row's prediction to ``output/terms`` as Parquet and the shares of test rows named
    right, by the model and by always naming the most frequent term, to ``output/accuracy``.

    Returns the predictions: filename, split, ``term``, ``predicted_term``, ``p_predicted``, ``p_term``.
    """
    _, scaled = scale_features(features, inputs)
    model = TermModel.fit(scaled.where(F.col(SPLIT_SET) == TRAIN_SET))
    (model.predict(scaled.select(KEY, SPLIT_SET, TERMS, "features"))
     .select(KEY, SPLIT_SET, F.col(TERMS).alias("term"), "predicted_term", "p_predicted", "p_term")
     .write.mode("overwrite").parquet(f"{output}/terms"))
    predicted = features.sparkSession.read.parquet(f"{output}/terms")
    write_report(shares_right(predicted, "term"), f"{output}/accuracy", ["test_rows"])
    return predicted
