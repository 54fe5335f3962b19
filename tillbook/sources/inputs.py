"""Read input tables from a source directory using their declared schemas."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.operators.relational import conform_to_schema, create_empty_df
from tillbook.schemas import DAY, INPUT_TABLES, LEDGER_TABLE, SALES_TABLE, to_ddl
from tillbook.sources.folder import Folder
from tillbook.sources.ledger import Ledger
from tillbook.sources.tables import MonthlyTable, Table

log = logging.getLogger(__name__)

# ID column of each table that holds one unparsed document per row.
_DOCUMENT_IDS = {
    "uploads": "upload_id",
    "free_form_uploads": "upload_id",
    "weather_responses": "fetch_id",
}
_BYTES_TO_OCCUPY_A_CORE = 16 * 2**20

# Disable `enforceSchema` so that mismatched headers fail the read instead of misaligning columns.
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "mode": "FAILFAST",
}


class Inputs:
    """Reader for a source directory that holds each table as a `<name>.parquet` file or directory.

    A manually maintained table may be a `<name>.csv` file with a header row instead.
    A sales table or run ledger that jobs have stored in the directory takes precedence, so the
    target of one job can be the source of the next.

    Missing tables listed in `optional` are read as empty; any other raises `FileNotFoundError`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        optional: Collection[str] = ("local_events", "run_events"),
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._optional = optional
        if not self._folder.exists(""):
            raise FileNotFoundError(path)

    def read(self, table: str) -> DataFrame:
        schema = INPUT_TABLES[table]
        parquet_name = f"{table}.parquet"
        if self._is_stored(table):
            table_cls = Ledger if table == LEDGER_TABLE else Table
            return conform_to_schema(
                table_cls(self.spark, self._stored_path(table)).read(), schema
            )
        if self._folder.exists(parquet_name):
            return self.spark.read.schema(to_ddl(schema)).parquet(
                self._folder.child(parquet_name)
            )
        if self._folder.exists(f"{table}.csv"):
            return conform_to_schema(
                self.spark.read.csv(self._folder.child(f"{table}.csv"), **_CSV_OPTIONS),
                schema,
            )
        if table not in self._optional:
            raise FileNotFoundError(self._folder.child(parquet_name))
        log.warning(
            "%s is absent and counts as empty", self._folder.child(parquet_name)
        )
        return create_empty_df(self.spark, schema)

    def read_sales_between(self, start_date: str, end_date: str) -> DataFrame:
        """Read sales between two ISO dates, inclusive. For a stored table, only partitions in range are listed."""
        if self._is_stored(SALES_TABLE):
            sales_table = MonthlyTable(self.spark, self._stored_path(SALES_TABLE))
            return conform_to_schema(
                sales_table.read_between(start_date, end_date),
                INPUT_TABLES[SALES_TABLE],
            )
        return self.read(SALES_TABLE).filter(col(DAY).between(start_date, end_date))

    def read_runs_and_events(self) -> tuple[DataFrame, DataFrame]:
        """Return the runs and the events to apply to them, ensuring that no log message is duplicated."""
        events = self.read("run_events")
        if not self._is_stored(LEDGER_TABLE):
            return self.read(LEDGER_TABLE), events
        runs, events = Ledger(self.spark, self._stored_path(LEDGER_TABLE)).replay(
            events
        )
        return conform_to_schema(runs, INPUT_TABLES[LEDGER_TABLE]), events

    def read_documents(self, table: str) -> DataFrame:
        """Read uploads or weather responses for parsing."""
        return self.spread_documents(table, self.read(table))

    def spread_documents(self, table: str, df: DataFrame) -> DataFrame:
        """Repartition a small document table across all cores.

        Documents compress so well that a few input splits can hold all the parsing work. A large
        table already has enough splits and is not shuffled.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        if self.size(table) >= parallelism * _BYTES_TO_OCCUPY_A_CORE:
            return df
        return df.repartition(parallelism, _DOCUMENT_IDS[table])

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read the table as a stream that processes each Parquet file once."""
        if not self._folder.exists(f"{table}.parquet"):
            log.warning("%s does not exist yet", self._folder.child(f"{table}.parquet"))
        reader = self.spark.readStream.schema(to_ddl(INPUT_TABLES[table]))
        # A streaming source rejects a path to a single file, but accepts a glob that matches one.
        pattern = self._folder.child(f"{{{table}}}.parquet")
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    def size(self, table: str) -> int:
        """Return the table's size on disk, in bytes."""
        return self._folder.size(
            f"tables/{table}" if self._is_stored(table) else f"{table}.parquet"
        )

    def _is_stored(self, table: str) -> bool:
        return (
            table in (SALES_TABLE, LEDGER_TABLE)
            and Table(self.spark, self._stored_path(table)).version > 0
        )

    def _stored_path(self, table: str) -> str:
        return self._folder.child(f"tables/{table}")
