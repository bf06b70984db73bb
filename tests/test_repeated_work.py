"""Model queries avoid redundant preprocessing. All test data is synthetic."""

from threading import Barrier

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer

from pricelens.learning.spec import FeatureSpec
from pricelens.learning.standard import get_shared_preprocessing
from pricelens.queries import inputs, models


@pytest.fixture
def folder(spark, table, tmp_path):
    text_expr = "if(id % 5 = 0, 'Banish a card', 'Draw one card') AS description"
    price_expr = "if(id % 5 = 0, 9D, 1D)"
    df = spark.range(60).selectExpr(
        "id AS row_id", "string(id) AS name", text_expr, f"{price_expr} AS price_market"
    )
    training_df = df.unionByName(table("training_rows"), allowMissingColumns=True)
    training_df.write.parquet(f"{tmp_path}/training_rows.parquet")
    return str(tmp_path)


def test_exported_and_original_models_score_in_one_pass(spark, folder):
    scores_df = models.export_standard_models(spark, folder)
    plan = scores_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == plan.count("Relation") == 1
    rows = scores_df.collect()
    assert sorted(row[:2] for row in rows) == [
        (model, i) for model in ("logistic", "svm") for i in range(60)
    ]
    assert all(
        abs(row.score - row.original_score) < 1e-9 and row.prediction == row.price_tier
        for row in rows
    )


def test_preprocessing_is_shared_only_if_vocabulary_and_idf_match(spark):
    def build_pipeline(vocabulary, idf):
        vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "counts")
        idf_scaler = ElementwiseProduct(
            scalingVec=idf, inputCol="counts", outputCol="weights"
        )
        return PipelineModel([vectorizer, idf_scaler, Normalizer()])

    baseline = build_pipeline(["draw", "toll"], [1.0, 2.0])
    assert (
        get_shared_preprocessing(
            [baseline, build_pipeline(["draw", "toll"], [1.0, 2.0])]
        )
        == baseline.stages[:2]
    )
    assert (
        get_shared_preprocessing(
            [baseline, build_pipeline(["draw", "ford"], [1.0, 2.0])]
        )
        == []
    )
    assert (
        get_shared_preprocessing(
            [baseline, build_pipeline(["draw", "toll"], [1.0, 3.0])]
        )
        == []
    )


def test_threshold_tuning_tokenizes_each_split_once(spark, folder, monkeypatch):
    already_tokenized = []
    original_words = FeatureSpec.words
    monkeypatch.setattr(
        FeatureSpec,
        "words",
        lambda spec, df: already_tokenized.append(spec.is_cut(df))
        or original_words(spec, df),
    )
    scores = models.tune_decision_threshold(spark, folder).collect()
    assert already_tokenized.count(False) == 2
    assert len(scores) == 60 and all(
        (row.probability > 0.5) == row.price_tier for row in scores
    )


def test_catalog_pricing_and_model_fitting_run_concurrently(
    spark, table, folder, monkeypatch
):
    tables = {
        "cards": [(1, "Ash", "Banish a card"), (2, "Oak", "Draw one card")],
        "card_sets": [(1, "Ember")],
        "card_set_links": [(1, 1, 1), (2, 2, 1), (3, 3, 1)],
        "slug_rules": [("ember", "Ember", False)],
        "price_listings": [
            ("ember", name, None, None, None, price)
            for name, price in (("Ash", "9"), ("Oak", "1"))
        ],
    }
    for name, rows in tables.items():
        table(name, rows).write.parquet(f"{folder}/{name}.parquet")
    barrier = Barrier(2, timeout=60)

    def patch_with_barrier(module, name):
        original = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda *args, **kwargs: (barrier.wait(), original(*args, **kwargs))[1],
        )

    patch_with_barrier(models, "save_models")
    patch_with_barrier(inputs, "priced_catalog")
    scores = sorted(
        models.score_with_saved_models(spark, folder)
        .drop("probability", "margin")
        .collect()
    )
    assert scores == [(1, 1, 1, 1), (2, 0, 0, 0)]
