"""The warehouse folder that holds all job output.

tables/<name>/        the sales table, the run ledger, results and quarantined rows
landing/              uploaded files
reports/<job>/        metrics for each job run, as JSON
checkpoints/<job>/    streaming checkpoints
"""

import json
import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.merge import with_weekday
from tillbook.schemas import LEDGER_TABLE, SALES_KEY, SALES_TABLE, STORED_SALES, Schema
from tillbook.session import new_shared_path
from tillbook.sources.folder import Folder
from tillbook.sources.inputs import Inputs
from tillbook.sources.landing import LandingZone
from tillbook.sources.ledger import Ledger
from tillbook.sources.tables import Layout, MonthlyTable, Table

log = logging.getLogger(__name__)


class Warehouse:
    """An output folder. Without a `path` it is a new one under `spark.checkpoint.dir`."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, path or new_shared_path(spark, "output"))

    @property
    def path(self) -> str:
        return self._folder.path

    def table(self, name: str, schema: Schema | None = None) -> Table:
        """Open a table by name. `schema` is optional for reads and defaults to the published schema."""
        return Table(self.spark, self._table_path(name), schema)

    def monthly_table(
        self, name: str, schema: Schema, key: list[str] | None, size_bytes: int = 0
    ) -> MonthlyTable:
        """Open a partitioned shop-day table. A new table gets a layout sized for about `size_bytes` of data."""
        return MonthlyTable(
            self.spark,
            self._table_path(name),
            schema,
            key,
            layout=Layout.for_size(size_bytes),
        )

    def open(self, name: str) -> Table:
        """Open a published table, partitioned or not, with the layout it was written with."""
        table = self.table(name)
        return (
            MonthlyTable(self.spark, self._table_path(name))
            if table.is_partitioned
            else table
        )

    def sales(self, inputs: Inputs, slice_days: int | None = None) -> MonthlyTable:
        """Open the sales table, which is seeded from the one in `inputs`.

        If the table is new or unpartitioned, its next write partitions it based on its size and `slice_days`.
        """
        path = self._table_path(SALES_TABLE)
        table = MonthlyTable(self.spark, path, STORED_SALES, SALES_KEY)
        if table.is_partitioned:
            return table
        seed_inputs = Inputs(self.spark, self.path) if table.version else inputs
        layout = Layout.for_size(seed_inputs.size(SALES_TABLE), slice_days)
        return MonthlyTable(
            self.spark,
            path,
            STORED_SALES,
            SALES_KEY,
            with_weekday(seed_inputs.read(SALES_TABLE)),
            layout,
        )

    def ledger(self, initial: DataFrame | None = None) -> Ledger:
        """Open the run ledger, which is seeded from `initial`."""
        return Ledger(self.spark, self._table_path(LEDGER_TABLE), initial)

    def landing(self) -> LandingZone:
        return LandingZone(self.spark, self._folder.child("landing"))

    def checkpoint(self, job: str) -> str:
        return self._folder.child(f"checkpoints/{job}")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result table with `df` and return the rows read back from storage."""
        table = self.table(name, dict(df.dtypes))
        table.replace(df)
        return table.read()

    def set_aside(
        self, name: str, rejected_df: DataFrame, key: str | list[str]
    ) -> None:
        """Append rejected rows to a quarantine table, skipping existing keys, and log a warning if any are added."""
        table = self.table(name, dict(rejected_df.dtypes))
        if added_count := table.append(
            rejected_df.join(table.read(), key, "left_anti")
        ):
            log.warning("%s has %d new rows", self._table_path(name), added_count)

    def report(self, job: str, **metrics: float | str | list | None) -> None:
        """Log the metrics for a job run and save them as JSON."""
        report_json = json.dumps(metrics)
        log.info("%s: %s", job, report_json)
        self._folder.create_text(
            f"reports/{job}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}.json", report_json
        )

    def last_report(self, job: str) -> dict:
        """Return the metrics from the job's latest report."""
        reports = self._folder.matches(f"reports/{job}/*.json")
        if not reports:
            raise FileNotFoundError(f"{job} has not reported to {self.path}")
        return json.loads(self._folder.read_text(reports[-1]))

    def _table_path(self, name: str) -> str:
        return self._folder.child(f"tables/{name}")
