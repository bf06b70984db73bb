"""A restartable job that runs scanning, reconciliation and training."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.catalog import Catalog
from pricelens.plans.reconcile import Reconciliation, reconcile
from pricelens.plans.scanning import Feed, snapshot_sets
from pricelens.plans.training import SavedModels, TrainingSettings, train_price_tier
from pricelens.settings import PricingSettings
from pricelens.sources.outputs import OutputFolder, DoubleBufferedState
from pricelens.sources.snapshots import SnapshotFolder

log = logging.getLogger(__name__)


def scan_reconcile_train(
    requests: DataFrame,
    feed: Feed,
    rules: DataFrame,
    catalog: Catalog,
    output: str,
    pricing: PricingSettings = PricingSettings(),
    training: TrainingSettings | None = None,
    run_number: int = 1,
) -> DataFrame:
    """Run the three stages, each reading the previous stage's files, and return the scored, priced links.

    Each stage publishes its output under ``run_number`` on completion. Rerunning with the same number
    skips completed stages; a higher number reruns them all.
    """
    spark = requests.sparkSession
    training = training or TrainingSettings(top_fraction=pricing.top_fraction)
    scanned = OutputFolder(spark, output)
    reconciled = Reconciliation(spark, f"{output}/reconciled")
    models = DoubleBufferedState(spark, f"{output}/models")

    def should_run(stage: OutputFolder | DoubleBufferedState) -> bool:
        is_finished = stage.finished_run() >= run_number
        if is_finished:
            log.info("Run %d has already finished %s", run_number, stage.path)
        return not is_finished

    if should_run(scanned):
        with scanned.run(run_number):
            snapshot_sets(requests, feed, output)
    if should_run(reconciled):
        reconcile(
            SnapshotFolder(spark, output).files(),
            rules,
            catalog,
            reconciled.path,
            pricing,
            number=run_number,
        )
    priced_catalog = reconciled.read("priced_catalog")
    if should_run(models):
        train_price_tier(priced_catalog, models.path, training, "link_id", run_number)

    scores = SavedModels.latest(spark, models.path).scores()
    predictions = scores.groupBy("link_id", "split").agg(
        F.expr("max(if(model = 'logistic', score, NULL)) AS probability"),
        F.expr("max(if(model = 'svm', prediction, NULL)) AS svm_prediction"),
    )
    links = priced_catalog.select(
        "link_id", "name", "price_market", "match_level", "price_tier"
    )
    return links.join(predictions, "link_id")
