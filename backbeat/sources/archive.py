"""Raw archive of the plays topic, stored as uncompressed Parquet partitioned by date and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds
from pyspark.sql.types import StructType

from backbeat.definitions import EVENT_TIME
from backbeat.functions import utc
from backbeat.sources.files import Folder
from backbeat.sources.plays import PLAY_SCHEMA
from backbeat.sources.tables import Batch, AppendOnlyTable
from backbeat.sources.topic import MESSAGE_ID, MESSAGE_SCHEMA

MAX_RECORDS_PER_FILE = 10_000
ARCHIVE_SCHEMA = (
    StructType([*[MESSAGE_SCHEMA[name] for name in MESSAGE_ID], *PLAY_SCHEMA])
    .add("dt", "date")
    .add("hr", "integer")
)


class Archive:
    """Stores plays and their topic offsets in ``dt=<date>/hr=<hour>/batch=<batch>`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    def read(self) -> DataFrame:
        return AppendOnlyTable(self.spark, self.root.path, ARCHIVE_SCHEMA).read()

    def append(self, plays: DataFrame, batch: Batch) -> None:
        """Append a batch, committing each hourly partition with a single rename.

        Replaying a batch adds only its missing partitions.
        """
        partition_cols = {
            "dt": utc.utc_date(EVENT_TIME),
            "hr": utc.hour_of_day(unix_seconds(EVENT_TIME)),
        }
        df = (
            plays.withColumns(partition_cols)
            .select(*ARCHIVE_SCHEMA.names)
            .hint("rebalance", *partition_cols)
        )
        staging_dir = self.root.new_draft()
        writer = df.write.options(
            compression="none", maxRecordsPerFile=MAX_RECORDS_PER_FILE
        )
        writer.partitionBy(*partition_cols).parquet(self.root / staging_dir)
        for day in self.root.names(staging_dir):
            for hour in self.root.names(f"{staging_dir}/{day}"):
                self.root.make(f"{day}/{hour}")
                self.root.move(
                    f"{staging_dir}/{day}/{hour}", f"{day}/{hour}/{batch.folder}"
                )
