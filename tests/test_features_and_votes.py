"""Cleaning, feature and vote tables match their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retainlab.plans import feature_tables as ft
from retainlab.plans import feature_tables_sql as ft_sql
from retainlab.plans import votes, votes_sql
from tests.oracle import assert_same

FEATURES = [
    ("read_founders_query", "READ_FOUNDERS_SQL"), ("filter_valid_founders", "FILTER_VALID_FOUNDERS_SQL"),
    ("dedupe_founders", "DEDUPE_FOUNDERS_SQL"), ("impute_medians", "IMPUTE_MEDIANS_SQL"),
    ("impute_modes", "IMPUTE_MODES_SQL"), ("tag_train_test", "TAG_TRAIN_TEST_SQL"),
    ("load_model_predictions", "LOAD_MODEL_PREDICTIONS_SQL"), ("derived_features", "DERIVED_FEATURES_SQL"),
    ("interaction_features", "INTERACTION_FEATURES_SQL"), ("rating_scale_scores", "RATING_SCALE_SCORES_SQL"),
    ("ordinal_encode_ratings", "ORDINAL_ENCODE_RATINGS_SQL"), ("standardize_numerics", "STANDARDIZE_NUMERICS_SQL"),
    ("dummy_encode", "DUMMY_ENCODE_SQL"),
]
VOTES = [("majority_vote", "MAJORITY_VOTE_SQL"), ("align_model_predictions", "ALIGN_MODEL_PREDICTIONS_SQL"),
         ("attach_prediction_ids", "ATTACH_PREDICTION_IDS_SQL")]


@pytest.mark.parametrize("name,sql", FEATURES)
def test_feature_table_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(ft, name)(spark, sf001), sf001, getattr(ft_sql, sql))


@pytest.mark.parametrize("name,sql", VOTES)
def test_vote_table_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(votes, name)(spark, sf001), sf001, getattr(votes_sql, sql))


def test_standard_features_match_sql_on_small_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert_same(ft.standard_features(spark, folder), folder, ft_sql.STANDARD_FEATURES_SQL)
    assert_same(ft.one_hot_nominals(spark, folder), folder, ft_sql.ONE_HOT_NOMINALS_SQL)


def test_one_hot_values_sum_to_one_per_training_row_and_column(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    long = ft.one_hot_nominals(spark, folder).where(F.col("is_train") == 1) \
        .withColumn("col", F.split("feature", "=").getItem(0))
    per = long.groupBy("founder_id", "recorded_at", "col").agg(F.sum("value").alias("s"), F.count("*").alias("k"))
    # repeated rows multiply both the sum and the count, so compare the sum with the number of copies
    levels = long.groupBy("col").agg(F.countDistinct("feature").alias("levels"))
    bad = per.join(levels, "col").where(F.col("s") * F.col("levels") != F.col("k"))
    assert bad.count() == 0


def test_standardized_training_values_have_mean_zero(spark, sf001):
    long = ft.standardize_numerics(spark, sf001).where(F.col("is_train") == 1)
    for r in long.groupBy("feature").agg(F.avg("value").alias("m")).collect():
        assert abs(r["m"]) < 1e-9


def test_recipes_produce_every_row_and_feature(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    n_rows = spark.read.parquet(f"{folder}/founder_train.parquet").count() + \
        spark.read.parquet(f"{folder}/founder_test.parquet").count()
    for fn in (ft.clipped_features, ft.pruned_features, ft.log_features, ft.interaction_feature_table):
        long = fn(spark, folder)
        n_feat = long.select("feature").distinct().count()
        assert long.count() == n_rows * n_feat
        train = long.where(F.col("is_train") == 1).groupBy("feature").agg(F.avg("value").alias("m"))
        assert all(r["m"] is None or abs(r["m"]) < 1e-9 for r in train.collect())


def test_prediction_vote_job_fills_every_template_row(spark, sf001, tmp_path):
    out = votes.prediction_vote_job(spark, sf001, out=str(tmp_path / "vote"))
    template = spark.read.parquet(f"{sf001}/submission_template.parquet")
    assert out.count() == template.count()
    assert out.where(F.col("retention_status").isNull()).count() == 0
    assert_same(out, sf001, votes_sql.PREDICTION_VOTE_JOB_SQL)


def test_clean_split_holds_out_a_fifth_of_the_cleaned_rows(spark, data_dir):
    from retainlab.plans import jobs
    folder = f"{data_dir}/sf0.001"
    long = jobs.clean_split_features(spark, folder)
    n_feat = long.select("feature").distinct().count()
    per_row = long.groupBy("is_train", "founder_id", "recorded_at").count()
    # repeated rows are dropped before the split, so each row carries every feature once
    assert per_row.where(F.col("count") % n_feat != 0).count() == 0
    copies = per_row.select("is_train", (F.col("count") / n_feat).alias("k"))
    total = copies.agg(F.sum("k")).collect()[0][0]
    held = copies.where(F.col("is_train") == 0).agg(F.sum("k")).collect()[0][0]
    assert held == -(-int(total) * 2 // 10)
