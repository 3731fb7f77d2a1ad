"""JDBC-backed offline store for consumers that query features with SQL."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import LongType

from backbeat.definitions import EVENT_TIME, FeatureView
from backbeat.functions import utc
from backbeat.schema import check_columns, conform_to_schema
from backbeat.session import is_local, stage
from backbeat.sources.tables import empty_dataframe

BATCH_SIZE = 10_000

_EPOCH_MICROS = "event_epoch_micros"
_LOAD_ATTEMPTS = 3
# Other databases may auto-commit TRUNCATE, so their tables are cleared with the slower DELETE.
_ROLLS_BACK_TRUNCATE = ("jdbc:postgresql:", "jdbc:derby:")


def create_embedded_database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory Derby database. Requires local mode."""
    if not is_local(spark):
        raise ValueError("executors cannot reach an embedded database; give a JDBC URL")
    system = spark._jvm.java.lang.System
    # Derby would otherwise leave a log file in the working directory.
    if system.getProperty("derby.stream.error.file") is None:
        system.setProperty("derby.stream.error.field", "java.lang.System.err")
    return f"jdbc:derby:memory:offline_{uuid.uuid4().hex};create=true"


class SqlOfflineStore:
    """Stores each feature view in a SQL table of the same name.

    SQL timestamps without a time zone are converted through the JVM's time zone, which is ambiguous
    for one hour a year when DST ends. Event times are therefore stored in ``event_epoch_micros`` by
    default. If the database preserves instants, as PostgreSQL does, set ``zoned_timestamps`` to
    store them in ``event_timestamp`` instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        zoned_timestamps: bool = False,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self._time_column = EVENT_TIME if zoned_timestamps else _EPOCH_MICROS
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    def replace(self, view: FeatureView, df: DataFrame) -> None:
        """Atomically overwrite the view's table with ``df``, creating the table if needed.

        Executors insert into a staging table in parallel, then a single transaction copies the rows
        to the target table. Any failure leaves the existing rows in place.
        """
        df = stage(
            conform_to_schema(df, view.schema, f"rows for SQL table {view.name}")
        )
        expected_count = df.count()
        clear_command = (
            "TRUNCATE TABLE"
            if self.url.startswith(_ROLLS_BACK_TRUNCATE)
            else "DELETE FROM"
        )
        self._insert(empty_dataframe(self.spark, view.schema), view.name)
        for _ in range(_LOAD_ATTEMPTS):
            with self._staging_table(view) as staging:
                self._insert(df, staging)
                # A task lost just after committing is retried and inserts duplicate rows.
                if (
                    self._query(f"SELECT COUNT(*) AS n_rows FROM {staging}").first()[0]
                    == expected_count
                ):
                    columns = self._column_list(view)
                    self.transact(
                        f"{clear_command} {view.name}",
                        f"INSERT INTO {view.name} ({columns}) SELECT {columns} FROM {staging}",
                    )
                    return
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {view.name}"
        )

    def append(self, view: FeatureView, df: DataFrame) -> None:
        """Append ``df`` to the view's table, creating the table if needed.

        Tasks commit independently, so retries can leave duplicates. Point-in-time reads are unaffected.
        """
        self._insert(
            conform_to_schema(df, view.schema, f"rows for SQL table {view.name}"),
            view.name,
        )

    def read(
        self,
        view: FeatureView,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read the view's table, optionally from ``start`` to ``end`` inclusive."""
        return self.read_query(
            view, f"SELECT * FROM {view.name}", self._time_column, start, end
        )

    def read_query(
        self,
        view: FeatureView,
        query: str,
        time_column: str = EVENT_TIME,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read the view's history from a SQL query in parallel, range-partitioned on ``time_column``.

        That column must hold timestamps or epoch microseconds. Only the view's columns are fetched.
        """
        quoted_col = self._dialect.quoteIdentifier(time_column)
        range_df = self._query(
            f"SELECT MIN({quoted_col}) AS low, MAX({quoted_col}) AS high FROM ({query}) history"
        )
        is_micros = isinstance(range_df.schema[0].dataType, LongType)
        time_filter = lit(True)
        low = col("low")
        high = col("high")
        if start is not None:
            bound = unix_micros(utc.instant(start)) if is_micros else utc.instant(start)
            time_filter = time_filter & (col(time_column) >= bound)
            low = greatest(low, bound)
        if end is not None:
            bound = unix_micros(utc.instant(end)) if is_micros else utc.instant(end)
            time_filter = time_filter & (col(time_column) <= bound)
            high = least(high, bound)
        partition_options = {}
        if (
            bounds := range_df.where(low < high)
            .select(low.cast("string"), high.cast("string"))
            .first()
        ):
            partition_options = {
                "partitionColumn": time_column,
                "lowerBound": bounds[0],
                "upperBound": bounds[1],
            }
        df = (
            self._query(
                query,
                numPartitions=self.connections,
                fetchsize=BATCH_SIZE,
                **partition_options,
            )
            .where(time_filter)
            .withColumn(
                EVENT_TIME,
                timestamp_micros(time_column) if is_micros else col(time_column),
            )
        )
        check_columns(
            df.schema, view.schema, f"SQL history of {view.name}", allow_extra=True
        )
        return df.select(*view.schema.names)

    def transact(self, *commands: str) -> None:
        """Execute SQL commands, such as ``CREATE INDEX``, in a single transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                for command in commands:
                    statement.executeUpdate(command)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _query(self, query: str, **options: object) -> DataFrame:
        source = {"url": self.url, "dbtable": f"({query}) queried"}
        return (
            self.spark.read.format("jdbc")
            .options(**(options | self.properties | source))
            .load()
        )

    def _insert(self, df: DataFrame, table: str) -> None:
        if self._time_column == _EPOCH_MICROS:
            df = df.withColumn(_EPOCH_MICROS, unix_micros(EVENT_TIME)).drop(EVENT_TIME)
        writer = df.write.options(batchsize=BATCH_SIZE, numPartitions=self.connections)
        writer.jdbc(self.url, table, mode="append", properties=self.properties)

    def _column_list(self, view: FeatureView) -> str:
        names = [*view.keys, self._time_column, *view.feature_names]
        return ", ".join(self._dialect.quoteIdentifier(name) for name in names)

    @contextmanager
    def _staging_table(self, view: FeatureView) -> Iterator[str]:
        name = f"{view.name}_load_{uuid.uuid4().hex[:12]}"
        self._insert(empty_dataframe(self.spark, view.schema), name)
        try:
            yield name
        finally:
            self.transact(f"DROP TABLE {name}")

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))
