"""Implementations of the CLI commands."""

import argparse
import inspect
import logging
import time
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from rowgate.functions.grading import QualityThresholds
from rowgate.operators.duplicates import find_duplicate_keys
from rowgate.operators.health import rank_reasons
from rowgate.operators.profiling import count_missing_values
from rowgate.operators.rulebook import ACTIVE, filter_rules_by_stage, load_rules
from rowgate.operators.rules import Rule
from rowgate.plans.corrections import merge_corrections, reprocess_quarantine
from rowgate.plans.csv_feeds import (
    csv_rules,
    read_feeds,
    refresh_from_csv,
    split_records,
)
from rowgate.plans.customers import reenrich, upsert_customers
from rowgate.plans.deliveries import filter_trigger_events
from rowgate.plans.inspection import count_rows_by_stage, run_publication_checks
from rowgate.plans.layers import MONTH, QUARANTINE, TRUSTED
from rowgate.plans.loads import backfill, load_new_sales
from rowgate.plans.refresh import refresh, refresh_without_repeats
from rowgate.plans.reports import aggregate_revenue
from rowgate.plans.sales import classify_sales
from rowgate.queries import get_builtin_queries
from rowgate.session import open_session
from rowgate.sources.lake import LOGS, Lake
from rowgate.sources.run_logs import deduplicate_runs, read_log_files
from rowgate.sources.tables import load, load_stream
from rowgate.sources.upkeep import compact, list_unused_folders
from rowgate.streaming import csv_folders, ingest, merges, monitors, uploads

STREAMS = (
    "ingest",
    "gated-ingest",
    "dedup",
    "customers",
    "correction-match",
    "rejection-windows",
    "daily-revenue",
    "run-requests",
    "upload-bursts",
)

_CELL_WIDTH = 60

logger = logging.getLogger("rowgate")


class Commands:
    """CLI handlers, one method per command. Each method's docstring is used as its help text."""

    def __init__(self, args: argparse.Namespace):
        self.args = args
        self.started = time.monotonic()

    @cached_property
    def spark(self) -> SparkSession:
        return open_session()

    @cached_property
    def lake(self) -> Lake:
        if self.args.lake:
            return Lake(self.spark, self.args.lake, self.started)
        return Lake(
            self.spark, self.args.logs_path, self.started, logs=self.args.logs_path
        )

    def refresh(self) -> None:
        """Rebuild both layers from CSV files, then run quality checks and log the run status."""
        args = self.args
        run = refresh_from_csv(
            self.spark,
            args.sales_path,
            args.customers_path,
            args.trusted_path,
            args.quarantine_path,
            args.logs_path,
            columns=args.columns,
            limits=self._limits(),
            keep_last_good=args.keep_last_good,
            started=self.started,
        )
        for layer, (folder,) in run.folders().items():
            print(f"{layer}: {folder}")
        run.raise_if_blocked()

    def inspect(self) -> None:
        """Preview a refresh from CSV files without publishing anything."""
        args = self.args
        sales, customers = read_feeds(
            self.spark, args.sales_path, args.customers_path, args.columns
        )
        layers = split_records(sales, customers).append_to(
            Lake.temporary(self.spark).draft()
        )
        reports = {
            "Rows per stage": count_rows_by_stage(
                classify_sales(sales, csv_rules()), customers
            ),
            "Missing values in sales": count_missing_values(sales),
            "Customer ids with several versions": find_duplicate_keys(
                customers, ["customer_id"]
            ),
            "Reasons for rejection": rank_reasons(layers.quarantine),
            "Checks": run_publication_checks(layers),
            "Trusted rows": layers.trusted,
            "Quarantined rows": layers.quarantine,
        }
        print(f"Sales: {sales.schema.toDDL()}\nCustomers: {customers.schema.toDDL()}\n")
        for title, report_df in reports.items():
            print(title)
            report_df.show(args.rows, truncate=_CELL_WIDTH)

    def watch(self) -> None:
        """Process each sales CSV file once as it lands in a folder."""
        args = self.args
        paths = (self.args.sales_path, self.args.customers_path)
        start_query = (
            csv_folders.gate_csv_folder if args.gated else csv_folders.watch_csv_folder
        )
        query = start_query(
            self.lake,
            *paths,
            args.every,
            self._limits(),
            args.columns,
            **self._batch_size(),
        )
        query.awaitTermination()

    def publish(self) -> None:
        """Rebuild both layers from typed tables, and publish them if their audit passes."""
        job = refresh_without_repeats if self.args.quarantine_repeats else refresh
        inputs = self._table("raw_sales"), self._versions()
        job(self.lake, *inputs, self._rules(), self._limits(), MONTH).raise_if_blocked()

    def load(self) -> None:
        """Incrementally append sales that have not been ingested yet."""
        inputs = self._table("raw_sales"), self._versions()
        if not load_new_sales(
            self.lake, *inputs, self.args.until, MONTH, self._rules()
        ):
            logger.info("No sales have arrived since the last load")

    def backfill(self) -> None:
        """Rebuild a range of sale months, leaving the others untouched."""
        months = self.args.first_month, self.args.last_month
        backfill(
            self.lake,
            self._table("raw_sales"),
            *months,
            self._rules(),
            self._versions(),
        )

    def correct(self) -> None:
        """Merge corrected sales into the layers."""
        job = reprocess_quarantine if self.args.quarantine_only else merge_corrections
        job(self.lake, self._table("sale_corrections"), self._versions(), self._rules())

    def reenrich(self) -> None:
        """Refresh the customer attributes of sales in the trusted layer."""
        reenrich(self.lake, self._versions())

    def customers(self) -> None:
        """Upsert incoming customer versions into the current customers table."""
        upsert_customers(self.lake, self._versions())

    def stream(self) -> None:
        """Run a streaming job on typed tables. Use a separate lake for each job."""
        self._start_stream().awaitTermination()

    def report(self) -> None:
        """Report revenue over the published trusted layer."""
        self._deliver(aggregate_revenue(self.lake.read(TRUSTED), *self.args.by))

    def history(self) -> None:
        """List a lake's runs with their quality status, newest first."""
        logs = read_log_files(self.spark, self.lake.location(LOGS), self.lake.root)
        self._deliver(
            deduplicate_runs(logs).drop("job_name").orderBy(desc("executed_at"))
        )

    def sql(self) -> None:
        """Run a SQL query on the published tables, exposed as temporary views such as trusted."""
        for name, table in self.lake.tables().items():
            table.scan(self.spark).createOrReplaceTempView(name)
        self._deliver(self.spark.sql(self.args.statement))

    def register(self) -> None:
        """Register the layers as catalog tables that stay in sync with later runs."""
        self.lake.register(self.args.database, TRUSTED, QUARANTINE)

    def compact(self) -> None:
        """Compact all tables in a lake into fewer, well-sized files and republish them."""
        compact(self.lake, *self.lake.tables())

    def unused(self) -> None:
        """List lake folders that the latest runs no longer reference. Nothing is deleted."""
        for folder in list_unused_folders(self.lake, self.args.keep_runs):
            print(folder)

    def query(self) -> None:
        """Run a built-in query on a folder of input tables."""
        self._deliver(
            get_builtin_queries()[self.args.name](self.spark, self.args.data_dir)
        )

    def queries(self) -> None:
        """List the built-in queries, or describe one of them."""
        for name, query in get_builtin_queries().items():
            if self.args.name is None:
                print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
            elif self.args.name == name:
                print(inspect.getdoc(query))

    def _start_stream(self) -> StreamingQuery:
        lake = self.lake
        interval = self.args.every
        thresholds = self._limits()
        read_stream = partial(
            load_stream, self.spark, self.args.data_dir, **self._batch_size()
        )
        read_sales = partial(read_stream, "raw_sales")
        match self.args.name:
            case "ingest":
                return ingest.start_ingest(
                    lake, read_sales(), self._versions, interval, thresholds
                )
            case "gated-ingest":
                return ingest.start_gated_ingest(
                    lake, read_sales(), self._versions, interval, thresholds
                )
            case "dedup":
                return merges.start_sale_dedup(lake, read_sales(), interval)
            case "customers":
                return merges.start_customer_upsert(
                    lake, read_stream("customer_versions"), interval
                )
            case "correction-match":
                return merges.start_correction_match(
                    lake, read_sales(), read_stream("sale_corrections"), interval
                )
            case "rejection-windows":
                return monitors.start_rejection_windows(
                    lake, read_sales(), interval, limits=thresholds
                )
            case "daily-revenue":
                return monitors.start_daily_revenue(lake, read_sales(), interval)
            case "run-requests":
                return uploads.start_requests_stream(
                    lake, filter_trigger_events(read_stream("storage_events")), interval
                )
            case "upload-bursts":
                return uploads.start_bursts_stream(
                    lake, filter_trigger_events(read_stream("storage_events")), interval
                )
        raise ValueError(f"There is no stream named {self.args.name}.")

    def _limits(self) -> QualityThresholds:
        return QualityThresholds(
            self.args.warning_rate, self.args.critical_rate, self.args.slow_seconds
        )

    def _batch_size(self) -> dict[str, int]:
        return (
            {"maxBytesPerTrigger": self.args.batch_bytes}
            if self.args.batch_bytes
            else {}
        )

    def _table(self, name: str) -> DataFrame:
        return load(self.spark, self.args.data_dir, name)

    def _versions(self) -> DataFrame:
        return self._table("customer_versions")

    def _rules(self) -> Sequence[Rule] | None:
        if not self.args.configured_rules:
            return None
        rules = load_rules(
            self._table("quality_rules"), self._table("raw_sales").schema
        )
        return filter_rules_by_stage(rules, ACTIVE)

    def _deliver(self, result: DataFrame) -> None:
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show(self.args.rows, truncate=_CELL_WIDTH)
