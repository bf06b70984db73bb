"""Retrain the logistic price-tier model and promote it only if it outperforms the saved model."""

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from pricelens.operators import metrics
from pricelens.plans.training import (
    SavedModels,
    TrainingSettings,
    label_and_split,
    tune,
)
from pricelens.sources.outputs import OutputFolder

log = logging.getLogger(__name__)


class PromotionResult(NamedTuple):
    """Both models' top-tier F1 on the held-out names, the promotion decision, and ``scores`` for all priced rows."""

    old_f1: float
    new_f1: float
    promoted: bool
    scores: DataFrame


def retrain_and_promote(
    priced_catalog: DataFrame,
    models_path: str,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
    key: str = "row_id",
) -> PromotionResult:
    """Tune a new logistic model on a catalog, and compare it on held-out names with the one saved in ``models_path``.

    The new model atomically replaces the saved one only if its F1 is higher; any saved SVM is retained. Each model
    applies its own preprocessing. Writes to ``output`` the ``scores``, the new model's ``fold_scores``, and a
    ``report.json`` with the selected ``c``, both models' test metrics per tier and the promotion decision.
    """
    spark = priced_catalog.sparkSession
    saved_models = SavedModels.latest(spark, models_path)
    old_model, (rows, spec, _) = saved_models.classifier("logistic"), label_and_split(
        priced_catalog, settings, key
    )
    grid = [setting for setting in settings.grid if setting.model == "logistic"]
    grid_search = tune(
        rows.filter("split = 'train'"), replace(settings, spec=spec, grid=grid), key
    )
    new_model = grid_search.best["logistic"]
    for name, classifier in (("old", old_model), ("new", new_model)):
        rows = classifier.transform(rows, f"{name}_probability").withColumnRenamed(
            "prediction", name
        )

    with OutputFolder(spark, output).run() as folder:
        folder.write("scores", rows.drop(*spec.columns))
        folder.write("fold_scores", grid_search.table(spark), "csv")
        test = (
            folder.read("scores")
            .filter("split = 'test'")
            .withColumnRenamed("price_tier", "label")
        )
        counts = metrics.count_outcomes(
            test.unpivot("label", ["old", "new"], "model", "prediction"), ["model"]
        )
        entries = [
            entry.asDict()
            for entry in metrics.classification_report(counts, ["model"]).collect()
        ]
        f1 = {"old": 0.0, "new": 0.0} | {
            entry["model"]: entry["f1"] for entry in entries if entry["entry"] == "high"
        }
        decision = {
            "old_f1": f1["old"],
            "new_f1": f1["new"],
            "promoted": f1["new"] > f1["old"],
        }
        folder.write_document(
            "report.json", {**decision, "c": new_model.setting.c, "test": entries}
        )
        if decision["promoted"]:
            other_models = (
                saved_models.classifier(model)
                for model in saved_models.models()
                if model != "logistic"
            )
            SavedModels.publish(spark, models_path, [new_model, *other_models])
    log.info("Retrained with c = %s: %s", new_model.setting.c, decision)
    column_renames = {name: f"{name}_prediction" for name in f1}
    return PromotionResult(
        **decision, scores=folder.read("scores").withColumnsRenamed(column_renames)
    )
