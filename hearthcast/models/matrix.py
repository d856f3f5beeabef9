"""Model input: the ordered feature array with nulls filled from training rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VECTOR_COL = "features_vec"


class ArrayImputer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fills nulls of an array column position by position and emits a vector, of some positions only if wanted.

    The fill values are fitted on training rows (see ``fit_fill_values``) and
    saved with the model, so scoring new rows fills them the same way.
    """

    fillValues = Param(Params._dummy(), "fillValues", "value for each array position",
                       typeConverter=TypeConverters.toListFloat)
    asVector = Param(Params._dummy(), "asVector", "emit an ML vector instead of an array",
                     typeConverter=TypeConverters.toBoolean)

    positions = Param(Params._dummy(), "positions", "array positions to keep, from 0; all if empty",
                      typeConverter=TypeConverters.toListInt)

    @keyword_only
    def __init__(self, inputCol: str = "features", outputCol: str = VECTOR_COL,
                 fillValues: list[float] | None = None, asVector: bool = True, positions: list[int] | None = None):
        super().__init__()
        self._setDefault(inputCol="features", outputCol=VECTOR_COL, fillValues=[], asVector=True, positions=[])
        self._set(**self._input_kwargs)

    def filled(self, column: str | None = None):
        fills = F.array(*[F.lit(float(v)) for v in self.getOrDefault(self.fillValues)])
        src = F.col(column or self.getInputCol())
        return F.transform(src, lambda x, i: F.coalesce(x, F.element_at(fills, i + 1)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = self.filled()
        kept = self.getOrDefault(self.positions)
        if kept:
            out = F.transform(F.lit(kept), lambda i: F.get(out, i))
        if self.getOrDefault(self.asVector):
            out = array_to_vector(out)
        return dataset.withColumn(self.getOutputCol(), out)


def kept_positions(names: Sequence[str], excluded: Sequence[str]) -> list[int]:
    """Positions of the names that no excluded name equals or begins, up to an underscore."""
    kept = [i for i, name in enumerate(names) if not any(f"{name}_".startswith(f"{e}_") for e in excluded)]
    if not kept:
        raise ValueError("no feature is left")
    return kept


def fit_fill_values(train: DataFrame, n_features: int, column: str = "features") -> list[float]:
    """Per-position training means; 0.0 for a position null in every training row.

    Tasks add up whole arrays at once; one row of sums for each comes back to the Spark driver.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = np.zeros(n_features), np.zeros(n_features)
        for batch in batches:
            rows = batch.column(0).drop_null()
            if len(rows):
                values = rows.flatten()
                total += values.fill_null(0.0).to_numpy().reshape(len(rows), -1)[:, :n_features].sum(axis=0)
                known += values.is_valid().to_numpy(zero_copy_only=False).reshape(len(rows), -1)[:, :n_features].sum(axis=0)
        yield pa.RecordBatch.from_pydict({"total": [total], "known": [known]})

    found = train.select(F.col(column).cast("array<double>")).mapInArrow(sums, "total array<double>, known array<double>").collect()
    total, known = (np.sum([r[i] for r in found], axis=0) if found else np.zeros(n_features) for i in (0, 1))
    return (total / np.maximum(known, 1)).tolist()


def feature_matrix(features: DataFrame, train: DataFrame, n_features: int) -> DataFrame:
    """site_id, day, the filled feature array and the label as a double."""
    imputer = ArrayImputer(fillValues=fit_fill_values(train, n_features), asVector=False,
                           outputCol="filled")
    return imputer.transform(features).select(
        "site_id", "day", F.col("filled").alias("features"),
        F.col("freezing_on_tomorrow").cast("double").alias("label"))
