"""Boosted regression trees: the labelled-point job and usage forecasts.

Models come from ``pyspark.ml`` (``VectorIndexer`` and ``GBTRegressor``);
features are built with window functions over each meter's days, so no
feature of day t looks at day t or later.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from meterflow.functions import clean_text, days_since_epoch, iso_weekday, parse_decimal
from meterflow.operators.usage import daily_temperature
from meterflow.sources.tables import use_scratch, work_dir

MAX_ITER = 10
MAX_DEPTH = 5
MAX_CATEGORIES = 4
# Candidate thresholds per continuous feature.  Usage spans four orders of
# magnitude, so the default 32 bins leave the upper range almost unsplit.
MAX_BINS = 256


# --- labelled points ---------------------------------------------------------------


def parse_libsvm_lines(lines: DataFrame, col: str = "line", num_features: int | None = None) -> DataFrame:
    """LIBSVM text lines to ``line, label, features array<double>``.

    Lines are trimmed; empty lines and ``#`` comments are skipped; absent
    features are 0.  Without ``num_features`` the width is the largest index
    seen, found with one aggregate.
    """
    text = F.trim(F.col(col))
    kept = lines.select(text.alias("line")).where((F.col("line") != "") & ~F.col("line").startswith("#"))
    tokens = F.split(F.col("line"), r"\s+")
    entries = F.transform(
        F.slice(tokens, 2, F.size(tokens) - 1),
        lambda t: F.struct(
            F.substring_index(t, ":", 1).cast("int").alias("i"),
            F.substring_index(t, ":", -1).cast("double").alias("v"),
        ),
    )
    parsed = kept.select("line", F.get(tokens, 0).cast("double").alias("label"), entries.alias("_e"))
    if num_features is None:
        num_features = parsed.select(F.max(F.array_max(F.transform("_e", lambda e: e["i"])))).first()[0] or 0
    as_map = F.map_from_entries("_e")
    dense = F.transform(
        F.sequence(F.lit(1), F.lit(int(num_features))),
        lambda i: F.coalesce(F.element_at(as_map, i), F.lit(0.0)),
    ) if num_features > 0 else F.array().cast("array<double>")
    return parsed.select("line", "label", dense.alias("features"))


def sparse_points(lines: DataFrame, col: str = "line", num_features: int | None = None) -> DataFrame:
    """LIBSVM text lines to ``line, label, features`` with a sparse vector of each line's own entries.

    Like :func:`parse_libsvm_lines`, but a line costs its entries, however many
    features there are.  The table is written once: a vector column has the
    layout of a struct, which becomes a vector when it is read back.
    """
    points, malformed = labelled_points(lines, col)
    bad = malformed.first()
    if bad:
        raise ValueError(f"{bad.reason}: {bad.line}")
    if num_features is None:
        num_features = points.select(F.max(F.try_element_at("indices", F.lit(-1)))).first()[0] or 0
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"), F.lit(int(num_features)).alias("size"),
        F.transform("indices", lambda i: (i - 1).cast("int")).alias("indices"), F.col("values"),
    )
    line = F.concat_ws(" ", F.col("label").cast("string"), F.zip_with("indices", "values", lambda i, v: F.concat(i.cast("string"), F.lit(":"), v.cast("string"))))
    use_scratch(lines.sparkSession)
    folder = work_dir(lines.sparkSession, "points")
    points.select(line.alias("line"), "label", vector.alias("features")).write.parquet(folder)
    schema = StructType([StructField("line", StringType()), StructField("label", DoubleType()), StructField("features", VectorUDT())])
    return lines.sparkSession.read.schema(schema).parquet(folder)


_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def labelled_points(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """LIBSVM text to ``(points, malformed lines)``.

    Points are ``label, indices, values`` as written, counted from 1; blank lines
    and ``#`` comments are skipped.  Malformed are lines whose label or values
    are not finite decimal numbers or whose indices do not ascend from 1 up;
    they keep their text and get a ``reason``.
    """

    def number(text):
        value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
        return F.when(F.abs(value) < float("inf"), value)

    text = lines.select(F.col(col).alias("line"), clean_text(col).alias("_text")).where("_text <> '' and _text not like '#%'")
    tokens = text.withColumn("_t", F.split("_text", r"\s+"))
    entries = F.slice("_t", F.lit(2), F.size("_t") - 1)
    index = lambda t: F.when(t.rlike("^[0-9]+:[^:]+$"), F.substring_index(t, ":", 1).try_cast("bigint"))
    parsed = tokens.select(
        "line",
        number(F.get("_t", F.lit(0))).alias("label"),
        F.transform(entries, index).alias("indices"),
        F.transform(entries, lambda t: number(F.substring_index(t, ":", -1))).alias("values"),
    )
    ascending = F.forall(F.transform("indices", lambda x, i: x > F.when(i == 0, 0).otherwise(F.get("indices", i - 1))), lambda ok: ok)
    reason = (
        F.when(F.col("label").isNull(), "bad_label")
        .when(F.exists("indices", lambda x: x.isNull()) | F.exists("values", lambda x: x.isNull()), "bad_entry")
        .when(~ascending, "indices_not_ascending")
    )
    marked = parsed.withColumn("reason", reason)
    return marked.where("reason is null").select("label", "indices", "values"), marked.where("reason is not null").select("line", "reason")


POINT_FEATURES = ("user_type", "weekend", "weekday", "day_of_month", "temp_c", "prev_usage", "mean7")


def usage_points(daily: DataFrame, types: DataFrame, weather: DataFrame) -> DataFrame:
    """``id, date, label`` and the columns of ``POINT_FEATURES`` per meter-day.

    A feature that is not known is NULL.  None looks at the day itself or later.
    """
    coded = types.select("id", parse_decimal("user_type").cast("double").alias("user_type"))
    days = forecast_features(daily).join(F.broadcast(daily_temperature(weather)), "date", "left").join(coded, "id", "left")
    days = days.withColumn("day_of_month", F.dayofmonth("date"))
    return days.select("id", "date", "label", *[F.col(c).cast("double").alias(c) for c in POINT_FEATURES])


def regression_points(points: DataFrame) -> DataFrame:
    """``id, date, label, features`` of the meter-days with all features."""
    return points.dropna(subset=list(POINT_FEATURES)).select("id", "date", "label", F.array(*POINT_FEATURES).alias("features"))


def missing_features(points: DataFrame) -> DataFrame:
    """``feature, n_days``: the meter-days that lack each feature."""
    counts = points.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in POINT_FEATURES])
    return counts.unpivot([], list(POINT_FEATURES), "feature", "n_days")


def libsvm_lines(points: DataFrame) -> DataFrame:
    """``label`` and ``features`` as LIBSVM text in one column; zeros are omitted."""
    entries = F.transform("features", lambda x, i: F.when(x != 0, F.concat((i + 1).cast("string"), F.lit(":"), x.cast("string"))))
    return points.select(F.concat_ws(" ", F.col("label").cast("string"), entries).alias("line"))


def hash_split(df: DataFrame, key_col: str, train: float = 0.7, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Deterministic random split on a hash of ``key_col`` and the seed.

    Unlike ``randomSplit`` the result does not depend on partitioning or row
    order, so a recomputed task puts every row on the same side.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key_col)), F.lit(10_000))
    cut = int(round(train * 10_000))
    return df.where(bucket < cut), df.where(bucket >= cut)


def train_test_split(df: DataFrame, train: float = 0.7, key: str | None = None, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """About ``train`` of the rows for training, the rest held out.

    With ``key`` the split is a hash of that column (stable under
    recomputation); without it, Spark's seeded ``randomSplit``.
    """
    if key is not None:
        return hash_split(df, key, train, seed)
    fit_part, hold_part = df.randomSplit([train, 1.0 - train], seed)
    return fit_part, hold_part


def index_features(df: DataFrame, max_categories: int = MAX_CATEGORIES, features_col: str = "features"):
    """Fitted ``VectorIndexerModel`` adding ``indexedFeatures``.

    Features with at most ``max_categories`` distinct values become
    categorical; unseen categories are kept at scoring time.  ``features_col``
    may be an ``array<double>`` or a vector column.
    """
    vec = _as_vector(df, features_col)
    return VectorIndexer(
        inputCol="_vec", outputCol="indexedFeatures", maxCategories=max_categories, handleInvalid="keep"
    ).fit(vec)


def _as_vector(df: DataFrame, features_col: str) -> DataFrame:
    if isinstance(df.schema[features_col].dataType, VectorUDT):
        return df.withColumn("_vec", F.col(features_col))
    return df.withColumn("_vec", array_to_vector(features_col))


def gbt_fit(train: DataFrame, indexer, max_iter: int = MAX_ITER, seed: int = 42, features_col: str = "features") -> GBTRegressionModel:
    """Boosted regression trees (depth <= 5, squared error) on indexed features."""
    gbt = GBTRegressor(
        featuresCol="indexedFeatures",
        labelCol="label",
        predictionCol="prediction",
        maxIter=max_iter,
        maxDepth=MAX_DEPTH,
        maxBins=MAX_BINS,
        seed=seed,
    )
    return gbt.fit(indexer.transform(_as_vector(train, features_col)))


def gbt_predict(model: GBTRegressionModel, indexer, df: DataFrame, features_col: str = "features") -> DataFrame:
    """``prediction, label, features`` for each row of ``df``."""
    scored = model.transform(indexer.transform(_as_vector(df, features_col)))
    return scored.select("prediction", "label", features_col)


@dataclass
class RegressionRun:
    indexer: object
    model: GBTRegressionModel
    scored: DataFrame


def train_regressor(points: DataFrame, train: float = 0.7, seed: int = 42, key_col: str = "line") -> RegressionRun:
    """Index categorical features, train 10 boosted trees of depth <= 5 on
    about ``train`` of the points and score the rest.

    Features with at most 4 distinct values over all points become
    categorical; the indexer uses no labels, so it is fitted before the split.
    Returns the scored hold-out ``prediction, label, features``.
    """
    indexer = index_features(points)
    fit_part, hold_part = train_test_split(points, train, key=key_col, seed=seed)
    model = gbt_fit(fit_part, indexer, seed=seed)
    return RegressionRun(indexer, model, gbt_predict(model, indexer, hold_part))


def regression_rmse(scored: DataFrame) -> DataFrame:
    """``rmse, n`` of ``prediction`` against ``label``."""
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("n"),
    )


TREE_NODE_SCHEMA = (
    "tree int, weight double, node int, is_leaf boolean, prediction double, feature int, "
    "threshold double, categories array<double>, left int, right int, gain double"
)


def _walk_tree(node, tree: int, weight: float, rows: list) -> int:
    """Append ``node`` and its subtree to ``rows`` (one tree's nodes) in
    preorder; return the node's number, its index in ``rows``."""
    number = len(rows)
    if node.getClass().getSimpleName() != "InternalNode":
        rows.append((tree, weight, number, True, float(node.prediction()), None, None, None, None, None, None))
        return number
    rows.append(None)
    split = node.split()
    continuous = split.getClass().getSimpleName() == "ContinuousSplit"
    left = _walk_tree(node.leftChild(), tree, weight, rows)
    right = _walk_tree(node.rightChild(), tree, weight, rows)
    rows[number] = (
        tree,
        weight,
        number,
        False,
        float(node.prediction()),
        int(split.featureIndex()),
        float(split.threshold()) if continuous else None,
        None if continuous else [float(c) for c in split.leftCategories()],
        left,
        right,
        float(node.gain()),
    )
    return number


def tree_nodes(spark, model: GBTRegressionModel, path: str | None = None) -> DataFrame:
    """One row per node of every tree: splits and leaves, numbered in preorder.

    Columns: ``tree, weight, node, is_leaf, prediction, feature, threshold,
    categories, left, right, gain``.  With ``path`` the model is saved there
    by Spark's model writer and its node table read back; without it the
    trees, which a fitted model already holds on the driver (at most
    ``MAX_ITER`` trees of depth ``MAX_DEPTH``), are walked directly.
    """
    if path is None:
        rows: list = []
        for t, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
            one_tree: list = []
            _walk_tree(tree._call_java("rootNode"), t, float(weight), one_tree)
            rows.extend(one_tree)
        return spark.createDataFrame(rows, TREE_NODE_SCHEMA)
    model.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data")
    weights = spark.createDataFrame(
        [(i, float(w)) for i, w in enumerate(model.treeWeights)], "tree int, weight double"
    )
    n = F.col("nodeData")
    is_leaf = n["leftChild"] < 0
    split = n["split"]
    continuous = split["numCategories"] < 0
    nodes = data.select(
        F.col("treeID").cast("int").alias("tree"),
        n["id"].cast("int").alias("node"),
        is_leaf.alias("is_leaf"),
        n["prediction"].alias("prediction"),
        F.when(~is_leaf, split["featureIndex"]).cast("int").alias("feature"),
        F.when(~is_leaf & continuous, F.get(split["leftCategoriesOrThreshold"], 0)).alias("threshold"),
        F.when(~is_leaf & ~continuous, split["leftCategoriesOrThreshold"]).alias("categories"),
        F.when(~is_leaf, n["leftChild"]).cast("int").alias("left"),
        F.when(~is_leaf, n["rightChild"]).cast("int").alias("right"),
        F.when(~is_leaf, n["gain"]).alias("gain"),
    )
    return nodes.join(F.broadcast(weights), "tree").select(
        "tree", "weight", "node", "is_leaf", "prediction", "feature", "threshold", "categories", "left", "right", "gain"
    )


# --- usage forecasts ---------------------------------------------------------------

FORECAST_FEATURES = ("prev_usage", "mean7_filled", "weekday", "weekend")


def forecast_features(daily: DataFrame) -> DataFrame:
    """Per meter-day with an earlier present day: ``prev_usage`` (latest
    earlier day), ``mean7`` (mean of present days t-7 .. t-1, NULL if none),
    ``weekday`` (0 Monday), ``weekend``, and ``label`` = usage.

    Also carries ``next_mean7``, the mean over t-6 .. t, which is the mean7 of
    the day after t.  Both means are range windows over day numbers.
    """
    day = days_since_epoch("date")
    by_day = Window.partitionBy("id").orderBy(day)
    rows = daily.select(
        "id",
        "date",
        "usage",
        F.lag("usage").over(Window.partitionBy("id").orderBy("date")).alias("prev_usage"),
        F.avg("usage").over(by_day.rangeBetween(-7, -1)).alias("mean7"),
        F.avg("usage").over(by_day.rangeBetween(-6, 0)).alias("next_mean7"),
        F.count(F.lit(1)).over(Window.partitionBy("id")).alias("n_days"),
        F.max("date").over(Window.partitionBy("id")).alias("last_date"),
    )
    return rows.withColumns(
        {
            "weekday": iso_weekday("date").cast("double"),
            "weekend": (iso_weekday("date") >= 5).cast("double"),
            "label": F.col("usage"),
        }
    )


def _model_input(df: DataFrame) -> DataFrame:
    filled = df.withColumn("mean7_filled", F.coalesce("mean7", "prev_usage"))
    return filled.withColumn("_vec", array_to_vector(F.array(*[F.col(c).cast("double") for c in FORECAST_FEATURES])))


def fit_forecaster(train_rows: DataFrame, seed: int = 42) -> GBTRegressionModel:
    """10 boosted trees of depth <= 5, squared error, on the forecast features."""
    gbt = GBTRegressor(
        featuresCol="_vec",
        labelCol="label",
        predictionCol="forecast",
        maxIter=MAX_ITER,
        maxDepth=MAX_DEPTH,
        maxBins=MAX_BINS,
        seed=seed,
    )
    return gbt.fit(_model_input(train_rows.where(F.col("prev_usage").isNotNull())))


def forecast_backtest(daily: DataFrame, holdout_days: int = 14, seed: int = 42) -> DataFrame:
    """``id, date, usage, forecast, naive`` for the held-out last dates.

    Meter-days within the last ``holdout_days`` calendar dates of the data are
    held out; the rest train the model.  ``naive`` is the previous day's usage.
    The features are persisted once for the last date, the fit and the scoring.
    """
    days = forecast_features(daily).persist(StorageLevel.MEMORY_AND_DISK)
    last = days.agg(F.max("date")).first()[0]
    feats = days.where(F.col("prev_usage").isNotNull())
    if last is None:
        return feats.select("id", "date", "usage", F.col("usage").alias("forecast"), F.col("prev_usage").alias("naive")).limit(0)
    cutoff = F.date_sub(F.lit(last), holdout_days - 1)
    model = fit_forecaster(feats.where(F.col("date") < cutoff), seed)
    held = _model_input(feats.where(F.col("date") >= cutoff))
    return model.transform(held).select(
        "id", "date", "usage", "forecast", F.col("prev_usage").alias("naive")
    )


def forecast_next_day(daily: DataFrame, min_days: int = 8, seed: int = 42) -> tuple[DataFrame, GBTRegressionModel]:
    """``(forecasts, model)``: each meter's usage on the day after its last.

    Trained on every meter-day with an earlier present day; meters with at
    least ``min_days`` present days get a forecast whose features are the last
    day's usage, the mean of the 7 days before the forecast date and that
    date's weekday.
    """
    feats = forecast_features(daily).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_forecaster(feats, seed)
    last_rows = feats.where((F.col("date") == F.col("last_date")) & (F.col("n_days") >= min_days))
    nxt = F.date_add("date", 1)
    upcoming = last_rows.select(
        "id",
        nxt.alias("date"),
        F.col("usage").alias("prev_usage"),
        F.col("next_mean7").alias("mean7"),
        iso_weekday(nxt).cast("double").alias("weekday"),
        (iso_weekday(nxt) >= 5).cast("double").alias("weekend"),
    )
    scored = model.transform(_model_input(upcoming)).select("id", "date", "forecast")
    return scored, model


def usage_advice(forecasts: DataFrame, daily: DataFrame, bands: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """``id, forecast, mean_usage, top_band, advice``.

    ``reduce`` when the forecast exceeds the meter's mean daily usage by more
    than ``tolerance``; else ``shift`` when evening is its top band; else
    ``keep``.  ``bands`` carries ``id, band, usage_dec`` for the four bands.
    """
    from meterflow.functions import BANDS

    means = daily.groupBy("id").agg((F.sum("usage_dec").cast("double") / F.count(F.lit(1))).alias("mean_usage"))
    order = F.array_position(F.array(*[F.lit(b) for b in BANDS]), F.col("band"))
    top = bands.groupBy("id").agg(
        F.max(F.struct(F.col("usage_dec"), (-order).alias("_o"), F.col("band"))).alias("_top")
    ).select("id", F.col("_top.band").alias("top_band"))
    joined = forecasts.join(means, "id").join(top, "id")
    advice = (
        F.when(F.col("forecast") > F.col("mean_usage") * (1 + tolerance), "reduce")
        .when(F.col("top_band") == "evening", "shift")
        .otherwise("keep")
    )
    return joined.select("id", "forecast", "mean_usage", "top_band", advice.alias("advice"))


__all__ = [
    "parse_libsvm_lines",
    "hash_split",
    "train_test_split",
    "index_features",
    "gbt_fit",
    "gbt_predict",
    "train_regressor",
    "regression_rmse",
    "tree_nodes",
    "forecast_features",
    "forecast_backtest",
    "forecast_next_day",
    "usage_advice",
    "vector_to_array",
]
