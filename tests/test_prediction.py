import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from hearthcast.models.evaluate import score

# Invented output entities, made up for this test.
CATALOG = [(1, "prediction", "input_boolean.cold_forecast", "pred_freezing", "binary", "output"),
           (1, "prediction_prob", "input_number.cold_confidence", "pred_freezing_prob", "numeric", "output"),
           (2, "prediction", "input_boolean.other_forecast", "pred_freezing", "binary", "output")]


class FixedProbability(PipelineModel):
    """A stand-in model whose class-1 probability is the first feature."""

    def __init__(self):
        super().__init__(stages=[])

    def _transform(self, df):
        p = F.col("features")[0]
        return df.withColumn("probability", F.when(p.isNotNull(), array_to_vector(F.array(1 - p, p))))


def test_score_uses_probability_threshold(spark):
    df = spark.createDataFrame([([0.5],), ([0.5000001],)], "features array<double>")
    rows = score(FixedProbability(), df).collect()
    assert [r.prediction for r in rows] == [0, 1]
