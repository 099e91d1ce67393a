"""Predicting a song's term from its sound, with a probability for every term.

A multinomial logistic regression starts from each term's share of the training rows and only
improves on it. Its size is the number of terms times the number of inputs; rows never leave the
executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterkit.schema import SPLIT_SET, TERMS, TEST_SET, TRAIN_SET


@dataclass(frozen=True)
class TermModel:
    """Terms by number, the most frequent first, and their regression; none for a single term."""

    terms: StringIndexerModel
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, train: DataFrame, vector: str = "features", term: str = TERMS, max_iter: int = 30,
            reg_param: float = 0.1) -> TermModel:
        terms = StringIndexer(inputCol=term, outputCol="_term", handleInvalid="keep",
                              stringOrderType="frequencyDesc").fit(train)
        if len(terms.labels) < 2:
            return cls(terms, None)
        # Unseen terms get a number of their own, which no training row has.
        indexed = terms.transform(train).select(vector, F.col("_term").cast("double").alias("_label"))
        regression = LogisticRegression(
            featuresCol=vector, labelCol="_label", predictionCol="_predicted", probabilityCol="_probabilities",
            rawPredictionCol="_raw", family="multinomial", maxIter=max_iter, regParam=reg_param).fit(indexed)
        return cls(terms, regression)

    def predict(self, df: DataFrame, term: str = TERMS) -> DataFrame:
        """Add ``predicted_term``, the most probable one, ``p_predicted``, its probability, and
        ``p_term``, that of the row's own term: 0 if the model has never seen it."""
        if self.regression is None:
            only = F.lit(self.terms.labels[0])
            return df.withColumns({"predicted_term": only, "p_predicted": F.lit(1.0),
                                   "p_term": F.when(F.col(term) == only, 1.0).otherwise(0.0)})
        scored = self.regression.transform(self.terms.transform(df)).withColumn(
            "_p", vector_to_array("_probabilities"))
        named = IndexToString(inputCol="_predicted", outputCol="predicted_term", labels=self.terms.labels)
        of = lambda index: F.coalesce(F.get("_p", F.col(index).cast("int")), F.lit(0.0))
        return (named.transform(scored).withColumns({"p_predicted": of("_predicted"), "p_term": of("_term")})
                .drop("_term", "_predicted", "_probabilities", "_raw", "_p"))


def shares_right(predicted: DataFrame, term: str = TERMS) -> DataFrame:
    """One row: the number of test rows, the share of them whose term is predicted right, and the
    share that always naming the most frequent training term gets right. Both are NULL without test
    rows."""
    counts = (predicted.groupBy(F.col(term).alias("term"))
              .agg(F.count_if(F.col(SPLIT_SET) == TRAIN_SET).alias("train"),
                   F.count_if(F.col(SPLIT_SET) == TEST_SET).alias("test"),
                   F.count_if((F.col(SPLIT_SET) == TEST_SET) & (F.col(term) == F.col("predicted_term"))).alias("right")))
    most_frequent = F.max(F.struct("train", F.col("test"))).getField("test")
    return counts.agg(F.sum("test").alias("test_rows"), F.try_divide(F.sum("right"), F.sum("test")).alias("model"),
                      F.try_divide(most_frequent, F.sum("test")).alias("most_frequent_term"))
