"""The learned price fill, judged on held-out order lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from stagecraft.plans import imputation


def test_model_is_no_worse_than_constant_fills(spark, tables_dir):
    feats = imputation.features(spark.read.parquet(f"{tables_dir}/landed_orders.parquet"))
    model, ev = imputation.train(feats)
    assert ev.n_test > 0
    assert ev.mae_model <= 1.05 * ev.mae_median
    assert ev.mae_model < ev.mae_mean
    out = imputation.impute(model, feats)
    assert out.count() == feats.where(~F.col("price_ok")).count()
    assert out.where(F.col("imputed_price").isNull() | (F.col("imputed_price") < 0)).count() == 0


def test_valid_price_rule(spark):
    # Made up for the test: prices a shop might send.
    rows = [("1", "9.99"), ("2", " 12 "), ("3", "1e3"), ("4", "n/a"), ("5", None), ("6", "3.141")]
    df = spark.createDataFrame(rows, "order_ref string, price string").select(
        "order_ref", "price", *[F.lit(None).cast("string").alias(c) for c in ["line_no", "url", "tags", "city", "status", "qty", "discount"]]
    )
    ok = {r["order_ref"]: r["price_ok"] for r in imputation.features(df).collect()}
    assert ok == {"1": True, "2": True, "3": False, "4": False, "5": False, "6": False}


def test_model_inputs_do_not_grow_with_the_cities(spark):
    # Made up for the test: order lines from 300 cities.
    price, city = F.format_string("%d.50", F.col("id") % 9 + 1), F.concat(F.lit("city "), F.col("id") % 300)
    rows = spark.range(1500).select(F.col("id").cast("string").alias("order_ref"), price.alias("price"), city.alias("city"))
    rows = rows.select("*", *[F.lit(None).cast("string").alias(c) for c in ["line_no", "url", "tags", "status", "qty", "discount"]])
    feats = imputation.features(rows)
    model, _ = imputation.train(feats)
    unseen = feats.limit(1).withColumn("city_key", F.lit("elsewhere"))
    row = model.transform(unseen).first()
    assert row["features"].size == len(imputation.CATEGORICAL + imputation.NUMERIC)
    assert row["prediction"] > 0
