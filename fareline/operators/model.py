"""The linear tip model: feature roles, repeatable split, MLlib pipeline, metrics.

Fitting is MLlib's: label indexing and the normal equations are aggregated on
the executors (one small Gram matrix per task, summed in a tree) and solved on
the driver, so the model's cost grows with the number of features (a few
hundred one-hot slots), not with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler, VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.schemas import ML_LABEL, SPLIT_SEED, SPLIT_WEIGHTS

# Columns that identify rows and must never become features.
NON_FEATURES = ("source_row_id",)


def feature_columns(schema: T.StructType, label: str = ML_LABEL,
                    exclude: Sequence[str] = NON_FEATURES) -> tuple[list[str], list[str]]:
    """(categorical, numeric) feature columns in table order.

    String columns are categorical; every other column except the label and
    ``exclude`` is numeric.
    """
    cols = [f for f in schema.fields if f.name != label and f.name not in exclude]
    categorical = [f.name for f in cols if isinstance(f.dataType, T.StringType)]
    numeric = [f.name for f in cols if not isinstance(f.dataType, T.StringType)]
    return categorical, numeric


def feature_roles(table: DataFrame, label: str = ML_LABEL,
                  exclude: Sequence[str] = NON_FEATURES) -> DataFrame:
    """One row per column: its role and 1-based position in the feature vector."""
    categorical, numeric = feature_columns(table.schema, label, exclude)
    rows = [(label, "label", None)]
    rows += [(c, "categorical", i + 1) for i, c in enumerate(categorical)]
    rows += [(c, "numeric", len(categorical) + i + 1) for i, c in enumerate(numeric)]
    return table.sparkSession.createDataFrame(rows, "column_name string, role string, position int")


def split_assignment(key_cols: Sequence[str], weights=SPLIT_WEIGHTS, seed: int = SPLIT_SEED):
    """'train' or 'test' drawn from a seeded hash of each row's identity.

    The draw depends on the row's source identity and the seed only, never on
    partitioning or values, so the same input and seed give the same split on
    every run and cluster layout.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    u = (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / float(1 << 53)
    train_share = weights[0] / float(sum(weights))
    return F.when(u < train_share, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(table: DataFrame, key_cols: Sequence[str], weights=SPLIT_WEIGHTS,
                     seed: int = SPLIT_SEED, method: str = "hash") -> DataFrame:
    """Tag each row 'train' or 'test'.

    ``hash`` (default) draws from the rows' identity columns and is the same
    on every run and layout.  ``random`` uses Spark's ``randomSplit``, whose
    assignment also depends on how the table is partitioned.
    """
    if method == "hash":
        return table.withColumn("split", split_assignment(key_cols, weights, seed))
    train, test = table.randomSplit(list(weights), seed)
    return (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test"))))


def category_index(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Label frequency ranks per categorical column (most frequent first, ties by label).

    The same order MLlib's ``StringIndexer`` uses with ``frequencyDesc``.
    Counting is a partial aggregate; the ranking runs per column over the
    distinct labels only.
    """
    stacked = table.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in columns
    ])).alias("_p")).select("_p.*").where(F.col("label").isNotNull())
    counts = stacked.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n_rows"), F.asc("label"))
    return counts.select("column_name", "label",
                         (F.row_number().over(w) - 1).cast("int").alias("label_index"), "n_rows")


# Labels are indexed with this prefix: MLlib names one-hot slots after the
# labels and rejects an empty name, which a zone with neither part gives.
LABEL_PREFIX = "="


def feature_stages(categorical: Sequence[str], numeric: Sequence[str]) -> list:
    """Index labels (skip null/unseen), one-hot encode (last label dropped), assemble.

    The indexer reads ``'=' || label`` so every category name is non-empty;
    the prefix keeps distinct labels distinct and their order unchanged.
    """
    text = [f"{c}_text" for c in categorical]
    indexed = [f"{c}_index" for c in categorical]
    onehot = [f"{c}_OHE" for c in categorical]
    prefixed = ", ".join(f"concat('{LABEL_PREFIX}', `{c}`) AS `{t}`" for c, t in zip(categorical, text))
    return [
        SQLTransformer(statement=f"SELECT *, {prefixed} FROM __THIS__"),
        StringIndexer(inputCols=text, outputCols=indexed, handleInvalid="skip",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, dropLast=True),
        VectorAssembler(inputCols=onehot + list(numeric), outputCol="features",
                        handleInvalid="error"),
    ]


def feature_vectors(table: DataFrame, label: str = ML_LABEL,
                    exclude: Sequence[str] = NON_FEATURES) -> DataFrame:
    """Each row's label and its dense feature vector as an array of doubles."""
    categorical, numeric = feature_columns(table.schema, label, exclude)
    model = Pipeline(stages=feature_stages(categorical, numeric)).fit(table)
    return model.transform(table).select(
        label, vector_to_array("features").alias("features"))


# Share of a column's variance that the columns before it must leave open; below
# it, the column is their linear combination up to rounding.
MIN_OWN_VARIANCE = 1e-10


def independent_columns(correlations: np.ndarray, variances: np.ndarray) -> list[int]:
    """Columns that are no linear combination of an intercept and the columns before them."""
    n = len(correlations)
    factor, chosen = np.zeros((n, n)), []
    for j in np.flatnonzero(variances > 0).tolist():
        own = 1 - factor[j] @ factor[j]
        if own > MIN_OWN_VARIANCE:
            # Constant columns have no correlation.
            column = (np.nan_to_num(correlations[:, j]) - factor @ factor[j]) / np.sqrt(own)
            factor[j:, len(chosen)] = column[j:]
            chosen.append(j)
    return chosen


def fit(table: DataFrame, label: str = ML_LABEL, exclude: Sequence[str] = NON_FEATURES) -> PipelineModel:
    """Fit exact least squares with an intercept and no regularisation.

    Columns that others determine are left out of the regression (a zone label
    that only occurs together with another, say).  They change no fitted value,
    and without them the normal equations have one solution.  The correlation
    matrix has one row per feature, so it grows with the zones and not the trips.
    """
    categorical, numeric = feature_columns(table.schema, label, exclude)
    features = Pipeline(stages=feature_stages(categorical, numeric)).fit(table)
    vectors = features.transform(table)
    variances = vectors.select(Summarizer.variance(F.col("features"))).first()[0].toArray()
    correlations = Correlation.corr(vectors, "features").first()[0].toArray()
    slicer = VectorSlicer(inputCol="features", outputCol="independent_features",
                          indices=independent_columns(correlations, variances) or [0])
    regression = LinearRegression(labelCol=label, featuresCol="independent_features", predictionCol="prediction",
                                  regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal")
    return PipelineModel([*features.stages, slicer, regression.fit(slicer.transform(vectors))])


def n_features(model: PipelineModel) -> int:
    """Length of the feature vector, columns left out of the regression included."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    labels = _indexer(model).labelsArray
    return sum(len(x) - 1 for x in labels) + len(assembler.getInputCols()) - len(labels)


def fit_metrics(predictions: DataFrame, label: str = ML_LABEL) -> DataFrame:
    """n_rows, rmse and r2 of scored rows in one aggregation pass.

    The total sum of squares is ``var_pop * n``: Spark merges the central
    moments per task, which avoids the cancellation of ``sum(y^2) - n*mean^2``.
    """
    sq = (F.col(label) - F.col("prediction")) ** 2
    agg = predictions.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(sq).alias("_sse"),
                          F.var_pop(label).alias("_var"))
    return agg.select(
        "n_rows",
        F.sqrt(F.try_divide(F.col("_sse"), F.col("n_rows"))).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("n_rows"))).alias("r2"))


def _indexer(model: PipelineModel) -> StringIndexerModel:
    return next(s for s in model.stages if isinstance(s, StringIndexerModel))


def score(model: PipelineModel, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of every row with its ``prediction``, null if the model does not know a label.

    A row with an unknown label is scored under a known one and its prediction
    dropped, so all rows are read once.  The label lists are bounded by the number
    of zones.
    """
    indexer, known, ready = _indexer(model), F.lit(True), rows.select("*", F.struct(*columns).alias("_row"))
    for text_col, labels in zip(indexer.getInputCols(), indexer.labelsArray):
        col = text_col[: -len("_text")]
        seen = F.coalesce(F.concat(F.lit(LABEL_PREFIX), F.col(f"_row.{col}")).isin(list(labels)), F.lit(False))
        known = known & seen
        ready = ready.withColumn(col, F.when(seen, F.col(col)).otherwise(labels[0][len(LABEL_PREFIX):]))
    return model.transform(ready.withColumn("_known", known)).select(
        "_row.*", F.when(F.col("_known"), F.col("prediction")).alias("prediction"))


def score_held_out(model: PipelineModel, table_with_split: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every row with ``prediction``: set for test rows whose labels the model knows."""
    scored = score(model, table_with_split, [*columns, "split"])
    return scored.withColumn("prediction", F.when(F.col("split") == "test", F.col("prediction")))


def held_out_metrics(scored: DataFrame, label: str = ML_LABEL) -> DataFrame:
    """Split sizes, scored test rows, RMSE and R² over the scored rows (one pass)."""
    has_pred = F.col("prediction").isNotNull()
    sq = F.when(has_pred, (F.col(label) - F.col("prediction")) ** 2)
    agg = scored.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"),
        F.count(F.when(has_pred, 1)).alias("n_scored"),
        F.sum(sq).alias("_sse"),
        F.var_pop(F.when(has_pred, F.col(label))).alias("_var"))
    return agg.select(
        "n_train", "n_test", "n_scored",
        F.sqrt(F.try_divide(F.col("_sse"), F.col("n_scored"))).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("n_scored"))).alias("r2"))


def residuals_by(predictions: DataFrame, key: str, label: str = ML_LABEL) -> DataFrame:
    """Mean residual and RMSE per group, largest RMSE first."""
    r = F.col(label) - F.col("prediction")
    return (predictions.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(r).alias("mean_residual"),
                 F.sqrt(F.avg(r * r)).alias("rmse"))
            .orderBy(F.desc_nulls_last("rmse"), F.asc(key)))
