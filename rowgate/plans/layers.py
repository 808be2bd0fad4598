"""Shared steps for jobs that write the trusted and quarantine layers.

A run splits its input, writes both layers, audits the stored data, and logs the result.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.functions.grading import (
    BLOCKING_STATUSES,
    CRITICAL,
    DEFAULT_THRESHOLDS,
    PASSING_STATUSES,
    SUCCESS,
    QualityThresholds,
)
from rowgate.functions.periods import month_label
from rowgate.operators.checks import QualityError
from rowgate.operators.health import audit_split
from rowgate.operators.joins import fits_broadcast
from rowgate.operators.rules import Rule, split
from rowgate.plans.sales import classify_sales, get_current_versions, enrich_sales
from rowgate.sources.lake import Draft, Lake
from rowgate.sources.layout import Table

TRUSTED = "trusted"
QUARANTINE = "quarantine"
MONTH = "sale_month"
LAST_LOAD = "last_load"
DELIVERIES = "loaded_deliveries"
DELIVERY_KEY = ("source_file", "arrived_at")

logger = logging.getLogger("rowgate")


@dataclass(frozen=True)
class Layers:
    """A source DataFrame and its two layers. ``before_join`` is the unenriched trusted layer.

    ``shuffled`` means enrichment already partitions trusted rows evenly enough to write as is.
    """

    source: DataFrame
    trusted: DataFrame
    quarantine: DataFrame
    before_join: DataFrame | None = None
    shuffled: bool = False

    def tables(self, partition_by: str | None = None) -> dict[str, DataFrame]:
        """Return the layers by table name, adding the sale month if it is the partition column."""
        partition_cols = (
            {MONTH: month_label("sale_date")} if partition_by == MONTH else {}
        )
        return {
            TRUSTED: self.trusted.withColumns(partition_cols),
            QUARANTINE: self.quarantine.withColumns(partition_cols),
        }

    def append_to(self, draft: Draft, partition_by: str | None = None) -> "Layers":
        """Append both layers to the draft and return them as read back from storage."""
        tables = self.tables(partition_by)
        in_place = [TRUSTED] if self.shuffled else []
        stored = draft.append(tables, partition_by, in_place=in_place)
        return replace(self, **stored, shuffled=False)

    def rows(self) -> DataFrame:
        """Return the union of both layers. Trusted rows have a null quarantine reason."""
        return self.trusted.unionByName(self.quarantine, allowMissingColumns=True)


@dataclass(frozen=True)
class Run:
    """The log and stored layers of a completed run, whether published or not."""

    log: dict[str, Any]
    stored: Layers

    def describe(self) -> str:
        """Return a one-line summary of the run, including all failed checks."""
        log = self.log
        failures = "".join(
            f"; {name} = {n}" for name, n in log["violations"].items() if n
        )
        return (
            f"Run {log['run_no']} is {log['status']}: {log['quarantined_rows']} of "
            f"{log['input_rows']} rows rejected ({log['rejection_rate']}%){failures}"
        )

    def folders(self) -> dict[str, list[str]]:
        """Return each layer's published paths (a single plain Parquet directory after a refresh)."""
        tables = self.log["tables"]
        layer_names = (TRUSTED, QUARANTINE)
        return {
            name: Table(**tables[name]).paths for name in layer_names if name in tables
        }

    def raise_if_blocked(self) -> "Run":
        """Raise a ``QualityError`` if the run is FAILED or CRITICAL."""
        if self.log["status"] in BLOCKING_STATUSES:
            raise QualityError(self.describe())
        return self


def split_sales(
    sales: DataFrame,
    versions: DataFrame | None = None,
    rules: Sequence[Rule] | None = None,
    mark_known: bool = False,
) -> Layers:
    """Split sales by the given or standard rules, enriching trusted rows if ``versions`` is set."""
    valid, rejected = split(classify_sales(sales, rules))
    if versions is None:
        return Layers(sales, valid, rejected)
    trusted = enrich_sales(valid, versions, mark_known)
    shuffled = not (
        fits_broadcast(get_current_versions(versions)) or fits_broadcast(valid)
    )
    return Layers(sales, trusted, rejected, before_join=valid, shuffled=shuffled)


def read_both_layers(lake: Lake | Draft) -> DataFrame:
    """Read the union of both layers. Trusted rows have a null quarantine reason."""
    return lake.read(TRUSTED).unionByName(
        lake.read(QUARANTINE), allowMissingColumns=True
    )


def loaded_deliveries(draft: Draft) -> DataFrame | None:
    """Return the deliveries already ingested, or ``None`` if no delivery metadata is available.

    After a full refresh, the layers still contain every delivery key. The next job saves these keys
    to a tracking table, so they are retained even if corrections later replace the rows.
    """
    if DELIVERIES not in draft.tables:
        if TRUSTED not in draft.tables or not {*DELIVERY_KEY} <= {
            *draft.read(TRUSTED).columns
        }:
            return None
        draft.append(
            {DELIVERIES: read_both_layers(draft).select(*DELIVERY_KEY).distinct()}
        )
    return draft.read(DELIVERIES)


def finalize_run(
    draft: Draft,
    stored: Layers,
    *,
    check_keys: bool = True,
    publish_on: Collection[str] = PASSING_STATUSES,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
    **extra_metrics: int,
) -> Run:
    """Audit the stored rows, always log the run, and publish if its status is in ``publish_on``.

    Row counts must always reconcile. With ``check_keys``, the trusted layer must also have no null
    customer IDs and no duplicate sale IDs. Any ``extra_metrics`` are added to the run log.
    """
    audit = audit_split(
        stored.source,
        stored.trusted,
        stored.quarantine,
        before_join=stored.before_join,
        required=["customer_id"] if check_keys else [],
        unique=["sale_id"] if check_keys else [],
        limits=limits,
    )
    (metrics,) = audit.withColumn(
        "rejection_rate", F.round("rejection_rate", 2)
    ).collect()
    run = Run(
        draft.commit(
            metrics.asDict() | extra_metrics, publish=metrics.status in publish_on
        ),
        stored,
    )
    logger.log(
        logging.INFO if metrics.status == SUCCESS else logging.WARNING, run.describe()
    )
    if (seconds := run.log["duration_seconds"]) > limits.slow_seconds:
        logger.warning(
            "The run took %s s; the limit is %s s", seconds, limits.slow_seconds
        )
    return run


def finalize_load(
    draft: Draft,
    stored: Layers,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
    **extra_metrics: int,
) -> Run:
    """Finalize a run, allowing duplicate IDs and any rejection rate. Row counts must reconcile."""
    publish_on = (*PASSING_STATUSES, CRITICAL)
    run = finalize_run(
        draft,
        stored,
        check_keys=False,
        publish_on=publish_on,
        limits=limits,
        **extra_metrics,
    )
    return run if run.log["published"] else run.raise_if_blocked()


def commit_if_reconciled(
    reconciled: bool, draft: Draft, metrics: Mapping[str, int]
) -> None:
    """Log a layer update with its metrics. Publish if reconciled, else raise ``QualityError``."""
    draft.commit(metrics, publish=reconciled)
    if not reconciled:
        raise QualityError(f"The layers do not reconcile: {metrics}")
