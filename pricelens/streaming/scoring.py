"""Score a stream of printings with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.plans.training import SavedModels
from pricelens.sources.partitioned import PartitionedTable
from pricelens.streaming.job import StreamJob


class ScoreStream(StreamJob):
    """Appends each printing's top-tier probability, predicted by the latest logistic model in ``models``."""

    def __init__(
        self, spark: SparkSession, models: str, folder: str, key: str = "row_id"
    ):
        super().__init__(folder)
        self.classifier = SavedModels.latest(spark, models).classifier("logistic")
        schema = f"{key} bigint, probability double, prediction int"
        self.table = PartitionedTable(spark, folder, "scores", schema, "batch")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.put(batch_id, self.classifier.transform(batch, "probability"))
