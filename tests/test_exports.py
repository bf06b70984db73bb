"""Test that exports work with MLlib alone and that a retrained model is promoted only if it scores better."""

import json
import math
import os
import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from pricelens import cli
from pricelens.learning.features import FittedFeatures
from pricelens.plans.exports import export_feature_matrix
from pricelens.plans.promotion import retrain_and_promote
from pricelens.queries import inputs, models
from tests.builders import area_under_roc, collect_by_key, stop

SCHEMA = "row_id bigint, description string, rarity string, race string, atk double, price_market double, price_tier int"
SPECIAL_CHARS_TEXT = "it's \\ ${env:HOME} __THIS__ é"

STANDALONE_SCORING_SCRIPT = """
import importlib.util, json, sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

assert importlib.util.find_spec("pricelens") is None
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
scored = PipelineModel.load("export/logistic").transform(spark.read.parquet("rows")).collect()
json.dump({row.row_id: row.probability[1] for row in scored}, open("scores.json", "w"))
"""


@pytest.fixture(scope="module")
def rows(table):
    """Synthetic printings in which one word and one rarity identify the top price tier."""
    rng, records = np.random.default_rng(1), []
    for row_id in range(200):
        is_top_tier = row_id % 5 == 0
        text = (
            " ".join(
                [
                    *rng.choice(["Draw", "toll", "É²", "a"], rng.integers(4)),
                    *["banish"] * is_top_tier,
                ]
            )
            or None
        )
        rarity = (
            "gold"
            if is_top_tier
            else rng.choice([SPECIAL_CHARS_TEXT, SPECIAL_CHARS_TEXT, "", None])
        )
        atk = rng.choice([1, 900, math.inf])
        records.append(
            (row_id, text, rarity, None, atk, 1.0 + 9 * is_top_tier, int(is_top_tier))
        )
    return table(SCHEMA, records)


def test_mllib_estimator_trains_directly_on_exported_matrix(
    spark, data_dir, tmp_path, capsys
):
    export_feature_matrix(
        inputs.training_rows(spark, data_dir).where("row_id % 2 = 0"), str(tmp_path)
    )
    cli.main(
        [
            "export-features",
            f"--input={data_dir}/training_rows.parquet",
            f"--output={tmp_path}",
        ]
    )
    # A fitted MLlib model references its session, which Spark can't serialise once a job has observed metrics in it.
    matrix_df = spark.newSession().read.parquet(
        json.loads(capsys.readouterr().out)["path"]
    )
    assert matrix_df.count() == inputs.labelled_rows(spark, data_dir).count()
    assert isinstance(matrix_df.first().features, SparseVector)
    estimator = LogisticRegression(
        labelCol="price_tier", regParam=1e-3, standardization=False, maxIter=60
    )
    scored_df = estimator.fit(matrix_df.where("split = 'train'").coalesce(1)).transform(
        matrix_df.where("split = 'test'")
    )
    tiers, scores = np.array(
        scored_df.select("price_tier", vector_to_array("probability")[1]).collect()
    ).T
    assert area_under_roc(tiers, scores) >= 0.8


def test_saved_preprocessing_reproduces_vectors_without_test_set_leakage(
    rows, tmp_path
):
    folder = export_feature_matrix(rows, str(tmp_path))
    baseline = collect_by_key(folder.read("matrix"), "row_id", "split", "features")
    recomputed = collect_by_key(
        FittedFeatures.load(folder).with_vectors(rows), "row_id", "features"
    )
    assert recomputed == {row_id: vector for row_id, (_, vector) in baseline.items()}

    is_test_row = F.col("row_id").isin(
        [row_id for row_id, (split, _) in baseline.items() if split == "test"]
    )
    sentinels = {"description": "leak leak", "race": "leak", "atk": 1e9}
    perturbed_df = rows.withColumns(
        {
            name: F.when(is_test_row, value).otherwise(F.col(name))
            for name, value in sentinels.items()
        }
    )
    train_df = (
        export_feature_matrix(perturbed_df, str(tmp_path))
        .read("matrix")
        .where("split = 'train'")
    )
    assert collect_by_key(train_df, "row_id", "features") == {
        i: vector for i, (split, vector) in baseline.items() if split == "train"
    }


def test_exported_models_match_originals_on_standard_dataset(spark, data_dir):
    scores = models.export_standard_models(spark, data_dir).toPandas()
    assert (scores.score - scores.original_score).abs().max() <= 1e-6 and np.isfinite(
        scores.score
    ).all()
    assert (
        scores.prediction
        == (scores.score > scores.model.map({"logistic": 0.5, "svm": 0}))
    ).all()
    assert (
        scores.groupby("model").size().tolist()
        == [inputs.training_rows(spark, data_dir).count()] * 2
    )
    for _, model_scores in scores.groupby("model"):
        assert (
            area_under_roc(
                model_scores.price_tier.to_numpy(), model_scores.score.to_numpy()
            )
            >= 0.85
        )


def test_retrained_model_is_promoted_only_if_held_out_f1_improves(spark, data_dir):
    links = models.retrain_and_promote(spark, data_dir).toPandas()
    test, f1 = links[links.split == "test"], {}
    for name in ("old", "new"):
        predicted_positive = test[f"{name}_probability"] > 0.5
        f1[name] = (
            2
            * test.price_tier[predicted_positive].sum()
            / (predicted_positive.sum() + test.price_tier.sum())
        )
        assert set(links[f"{name}_f1"]) == {f1[name]}
    assert set(links.promoted) == {f1["new"] > f1["old"]}
    assert (
        links.probability
        == links["new_probability" if f1["new"] > f1["old"] else "old_probability"]
    ).all()
    assert (
        area_under_roc(test.price_tier.to_numpy(), test.new_probability.to_numpy())
        >= 0.75
    )
