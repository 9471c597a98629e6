"""Erasing customers from the stored ticket tables and everything derived from them.

A table can't be read and replaced at once, so the rows that stay are first staged under
``<output root>/erasure`` and then replace the table. A journal there notes when a table's
staged rows are complete and when they have replaced it: if a run stops between the two, the
next one starts by finishing that replacement, so no row gets lost. Tickets are replaced
after the tables whose rows are found through them, so that repeating a stopped run finds
the rest. Staged rows are emptied after use.

Intermediate tables of earlier jobs in the session's shared folder are not touched; that
folder's retention policy removes them. Nor are files that other jobs have copied elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.operators.states import clean_customer
from deskmetrics.plans.etl import run_etl
from deskmetrics.sources.sinks import OUTPUTS, output_path, write_parquet
from deskmetrics.sources.tables import ACCOUNTS, RAW_TICKETS, table_path

ACTIVITY = "ticket_activity"
# In the order in which they are replaced.
TABLES = (ACTIVITY, ACCOUNTS, RAW_TICKETS)
_ETL = "outputs"


class Erasure:
    """Erases customers from the tables in ``tables_dir`` and the ETL outputs under ``output_root``."""

    def __init__(self, spark: SparkSession, tables_dir: str, output_root: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.output_root = output_root.rstrip("/")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.tables_dir, name))

    def _staged(self, name: str) -> str:
        return f"{self.output_root}/erasure/staged/{name}"

    def _note(self, name: str, change: int) -> None:
        """Note that work on a dataset is due (1) or done (-1)."""
        row = self.spark.createDataFrame([(name, change)], "name string, change int")
        row.coalesce(1).write.mode("append").parquet(f"{self.output_root}/erasure/journal")

    def _due(self) -> set[str]:
        try:
            journal = self.spark.read.parquet(f"{self.output_root}/erasure/journal")
        except AnalysisException:
            return set()
        return {row.name for row in journal.groupBy("name").agg(F.sum("change").alias("due")).where("due > 0").collect()}

    def _replace(self, name: str) -> None:
        """Put the staged rows in the table's place, then empty the stage."""
        staged = self.spark.read.parquet(self._staged(name))
        write_parquet(staged, table_path(self.tables_dir, name))
        self._note(name, -1)

    def _clear(self, name: str) -> None:
        write_parquet(self._table(name).limit(0), self._staged(name))

    def _refresh(self) -> None:
        run_etl(self.spark, table_path(self.tables_dir, RAW_TICKETS), self.output_root)
        self._note(_ETL, -1)

    def finish(self) -> None:
        """Finish what a stopped run has left half done."""
        due = self._due()
        for name in TABLES:
            if name in due:
                self._replace(name)
        if _ETL in due:
            self._refresh()

    def _sizes(self) -> dict[str, int]:
        stored = {name: self._table(name) for name in (RAW_TICKETS, ACTIVITY, ACCOUNTS)}
        stored |= {name: self.spark.read.parquet(output_path(self.output_root, name)) for name in OUTPUTS}
        return {name: rows.count() for name, rows in stored.items()}

    def _remaining(self, customer_ids: Iterable[str]) -> dict[str, DataFrame]:
        """The rows of each table that stay.

        Anti-joins keep rows without a ticket id. Whether the erased ids are broadcast is
        decided by their measured size when the join runs.
        """
        given = self.spark.createDataFrame([(c,) for c in customer_ids], "id string")
        listed = given.select(clean_customer("id").alias("_id")).distinct()

        def of_listed(name: str, how: str) -> DataFrame:
            table = self._table(name)
            return table.join(listed, clean_customer("customer_id") == F.col("_id"), how)

        tickets = of_listed(RAW_TICKETS, "left_semi").select("ticket_id").distinct()
        return {
            ACTIVITY: self._table(ACTIVITY).join(tickets, "ticket_id", "left_anti"),
            ACCOUNTS: of_listed(ACCOUNTS, "left_anti"),
            RAW_TICKETS: self._table(RAW_TICKETS).join(tickets, "ticket_id", "left_anti"),
        }

    def erase(self, customer_ids: Iterable[str]) -> DataFrame:
        """Erase customers; returns each dataset's rows before and after.

        Ids count as equal but for case and outer white space. With a customer go its account,
        every row of each ticket that any row gives to it, and those tickets' activities. All
        other rows stay as they are, in every column. Tables without such rows are not rewritten.
        """
        self.finish()
        before = self._sizes()
        remaining = self._remaining(customer_ids)
        for name in TABLES:
            rows = remaining[name].select(self._table(name).columns)
            if rows.count() < before[name]:
                write_parquet(rows, self._staged(name))
                if name == RAW_TICKETS:
                    self._note(_ETL, 1)
                self._note(name, 1)
                self._replace(name)
        if _ETL in self._due():
            self._refresh()
        for name in TABLES:
            self._clear(name)
        after = self._sizes()
        return self.spark.createDataFrame([(name, n, after[name]) for name, n in before.items()],
                                          "dataset string, rows_before bigint, rows_after bigint")
