"""A learned fill for missing or junk unit prices.

Instead of one constant, a gradient-boosted regression model (Spark ML)
predicts the log of the unit price from the other columns of an order
line: product category and shop host from the URL, tags, city, status,
quantity and discount. Lines whose price fails the trusted-zone rule
(an unsigned decimal with at most two fraction digits) get the model's
prediction. Training, evaluation and prediction are Spark ML jobs, so
they scale with the cluster.

A category counts as the mean label of its training lines, drawn towards the mean
of all lines where it has few. So a line has eight numbers however many cities
there are, and a category that training never saw counts as the mean of all.
While the trees are trained, a line's own fold does not count towards its means;
otherwise a rare city would give away the price.

Train and test rows are split by a hash of ``order_ref``, so versions of
one order line never sit on both sides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import text_to_double
from ..functions.text import trim_lower
from ..operators.quantiles import exact_median

VALID_PRICE = r"^\s*\d+(\.\d{1,2})?\s*$"

CATEGORICAL = ["category", "host", "first_tag", "city_key", "status_key"]
NUMERIC = ["qty_num", "discount_num", "n_tags"]

#: Lines at the mean of all that are added to those of each category.
PRIOR_LINES = 20

FOLDS = 10
NO_FOLD = -1


def _segment(url: Column, i: int) -> Column:
    return F.get(F.split(url, "/", -1), i)


def _category(c: Column) -> Column:
    """Categorical text with NULL and empty values as one explicit level."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("(missing)"))


def features(orders: DataFrame) -> DataFrame:
    """Model inputs for every order line, with ``label`` (log1p of the
    price) where the price is valid."""
    price_ok = F.coalesce(F.col("price").rlike(VALID_PRICE), F.lit(False))
    tags = F.filter(F.split(F.col("tags"), "-", -1), lambda t: t != F.lit(""))
    return orders.select(
        "order_ref",
        "line_no",
        "price",
        price_ok.alias("price_ok"),
        F.when(price_ok, F.log1p(text_to_double(F.col("price")))).alias("label"),
        _category(F.lower(_segment(F.col("url"), 3))).alias("category"),
        _category(F.lower(_segment(F.col("url"), 2))).alias("host"),
        _category(F.get(tags, 0)).alias("first_tag"),
        _category(trim_lower(F.col("city"))).alias("city_key"),
        _category(trim_lower(F.col("status"))).alias("status_key"),
        F.coalesce(text_to_double(F.col("qty")), F.lit(0.0)).alias("qty_num"),
        F.coalesce(text_to_double(F.col("discount")), F.lit(0.0)).alias("discount_num"),
        F.coalesce(F.size(tags), F.lit(0)).cast("double").alias("n_tags"),
        (F.abs(F.xxhash64("order_ref")) % FOLDS).alias("fold"),
    )


@dataclass
class PriceModel:
    """The trees, with the mean labels of the categories that they were trained on
    (see :func:`level_means`)."""

    levels: DataFrame
    overall: float
    trees: GBTRegressionModel

    def transform(self, feats: DataFrame) -> DataFrame:
        """``feats`` with the predicted label as ``prediction``."""
        return self.trees.transform(encoded(feats, self.levels, self.overall, F.lit(NO_FOLD)))


def level_means(training: DataFrame, overall: float) -> DataFrame:
    """``(name, level, without, mean)`` for each value of each category: the mean
    label of its lines outside the fold ``without``; of all lines for ``NO_FOLD``."""
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("level")) for c in CATEGORICAL])
    by_fold = training.select(F.inline(values), "fold", "label").groupBy("name", "level", "fold")
    sums = by_fold.agg(F.sum("label").alias("total"), F.count("label").alias("n"))
    without = F.explode(F.sequence(F.lit(NO_FOLD), F.lit(FOLDS - 1))).alias("without")
    mean = (F.sum("total") + F.lit(PRIOR_LINES * overall)) / (F.sum("n") + F.lit(PRIOR_LINES))
    return sums.select("*", without).where("without <> fold").groupBy("name", "level", "without").agg(mean.alias("mean"))


def encoded(feats: DataFrame, levels: DataFrame, overall: float, without: Column) -> DataFrame:
    """``feats`` with all model inputs as the vector ``features``; the fold
    ``without`` does not count towards a line's means."""
    means = [f"{c}_mean" for c in CATEGORICAL]
    feats = feats.withColumn("without", without)
    for c, name in zip(CATEGORICAL, means, strict=True):
        level = levels.where(F.col("name") == c).select(F.col("level").alias(c), "without", F.col("mean").alias(name))
        feats = feats.join(level, [c, "without"], "left")
    return VectorAssembler(inputCols=means + NUMERIC, outputCol="features").transform(feats.fillna(overall, means)).drop("without", *means)


def fitted(training: DataFrame, seed: int = 7) -> PriceModel:
    overall = training.agg(F.avg("label")).first()[0]
    levels = level_means(training, overall).checkpoint()
    trees = GBTRegressor(featuresCol="features", labelCol="label", maxIter=10, maxDepth=3, seed=seed)
    return PriceModel(levels, overall, trees.fit(encoded(training, levels, overall, F.col("fold")).select("features", "label")))


@dataclass
class Evaluation:
    n_test: int
    mae_model: float
    mae_median: float
    mae_mean: float


def train(feats: DataFrame, holdout_folds: tuple[int, ...] = (0, 1)) -> tuple[PriceModel, Evaluation]:
    """Fit on lines with a valid price outside ``holdout_folds``; report the
    held-out mean absolute price error of the model and of constant fills
    (training median and mean)."""
    known = feats.where("price_ok")
    test_mask = F.col("fold").isin(*holdout_folds)
    training, testing = known.where(~test_mask), known.where(test_mask)
    model = fitted(training)
    # The median fill comes from the distributed exact median, which never
    # gathers the training prices in one task.
    prices = training.select(F.lit(0).alias("g"), F.expm1("label").alias("price"))
    middle = exact_median(prices, "g", "price").first()
    median = middle["median_value"] if middle else None
    mean = training.agg(F.avg(F.expm1("label")).alias("mean")).first()["mean"]
    stats = {"median": median, "mean": mean}
    scored = model.transform(testing).select(F.expm1("label").alias("price"), F.expm1("prediction").alias("guess"))
    errors = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("price") - F.col("guess"))).alias("model"),
        F.avg(F.abs(F.col("price") - F.lit(stats["median"]))).alias("median"),
        F.avg(F.abs(F.col("price") - F.lit(stats["mean"]))).alias("mean"),
    ).first()
    return model, Evaluation(errors["n"], errors["model"], errors["median"], errors["mean"])


def impute(model: PriceModel, feats: DataFrame) -> DataFrame:
    """``(order_ref, line_no, price, imputed_price)`` for every line whose
    price is missing or junk; the imputed price is rounded to cents."""
    todo = feats.where(~F.col("price_ok"))
    return model.transform(todo).select(
        "order_ref", "line_no", "price", F.round(F.greatest(F.expm1("prediction"), F.lit(0.0)), 2).alias("imputed_price")
    )
