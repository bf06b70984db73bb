"""Export feature matrices and models to fixed paths in native MLlib formats, for use without this package."""

from collections.abc import Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numbers import clamp_to_finite
from pricelens.learning.features import FittedFeatures
from pricelens.learning.standard import to_pipeline_model, get_shared_preprocessing
from pricelens.plans.training import SavedModels, TrainingSettings, label_and_split
from pricelens.sources.outputs import OutputFolder
from pricelens.workspace import run_concurrently


def export_feature_matrix(
    priced_catalog: DataFrame,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
    key: str = "row_id",
) -> OutputFolder:
    """Write each priced row's key, ``split``, ``price_tier`` and sparse ``features`` vector to ``<output>/matrix``.

    Rows are labelled and split as for training. Preprocessing is fitted on the training split only and saved to
    ``features``, which maps each index to a feature name, and ``spec.json``, which lists the input columns.
    """
    rows, spec, _ = label_and_split(priced_catalog, settings, key)
    fitted = FittedFeatures.fit(rows.filter("split = 'train'"), spec)
    matrix = fitted.with_vectors(rows).select(key, "split", "price_tier", "features")
    with OutputFolder(rows.sparkSession, output).run() as folder:
        run_concurrently(
            folder.spark,
            partial(folder.write, "matrix", matrix),
            partial(fitted.save, folder),
        )
    return folder


def export_standard_models(saved_models: SavedModels, output: str) -> dict[str, str]:
    """Write each saved model as a ``PipelineModel`` to ``<output>/<model>``, and return the paths by model name."""

    def export_model(name: str) -> str:
        pipeline = to_pipeline_model(folder.spark, saved_models.classifier(name))
        with folder.replacing(name) as path:
            pipeline.write().overwrite().save(path)
        return path

    names = saved_models.models()
    with OutputFolder(saved_models.folder.spark, output).run() as folder:
        return dict(
            zip(
                names,
                run_concurrently(
                    folder.spark, *(partial(export_model, name) for name in names)
                ),
            )
        )


def score_with_export(rows: DataFrame, model: str | PipelineModel) -> DataFrame:
    """Add an exported model's ``score`` (the tier-1 probability if available, else the margin) and ``prediction``.

    ``model`` is either the export's path or a ``PipelineModel`` of the stages not yet applied to ``rows``.
    """
    pipeline = model if isinstance(model, PipelineModel) else PipelineModel.load(model)
    score_col = (
        "probability"
        if pipeline.stages[-1].hasParam("probabilityCol")
        else "rawPrediction"
    )
    score = clamp_to_finite(vector_to_array(score_col)[1]).alias("score")
    return pipeline.transform(rows).select(
        *rows.columns, score, F.col("prediction").cast("int")
    )


def score_with_exports(rows: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add a struct of ``score`` and ``prediction`` per exported model, named by its key in ``paths``, in one pass.

    Preprocessing dominates the cost, so it is applied only once if all models share it.
    """
    pipelines = run_concurrently(
        rows.sparkSession,
        *(partial(PipelineModel.load, path) for path in paths.values())
    )
    shared_stages = get_shared_preprocessing(pipelines)
    scored = PipelineModel(shared_stages).transform(rows)
    for name, pipeline in zip(paths, pipelines):
        predictions = score_with_export(
            scored, PipelineModel(pipeline.stages[len(shared_stages) :])
        )
        scored = predictions.select(
            *scored.columns, F.struct("score", "prediction").alias(name)
        )
    return scored.select(*rows.columns, *paths)
