"""Customer dimension jobs: current state, version history and sales enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rowgate.functions.hashing import checksum_term
from rowgate.operators.checks import check_unique, enforce_checks, compute_totals
from rowgate.operators.dimensions import (
    deduplicate_daily_versions,
    build_validity_ranges,
)
from rowgate.operators.duplicates import find_conflicting_keys
from rowgate.operators.joins import (
    as_of_join,
    prefilter_for_join,
    prune_lookup_table,
    spread_join,
)
from rowgate.operators.profiling import get_first_rows
from rowgate.plans.layers import MONTH, TRUSTED, commit_if_reconciled, split_sales
from rowgate.plans.refresh import replace_layers
from rowgate.plans.sales import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_KNOWN,
    Q4_START,
    TIE_BREAKERS,
    VERSION_ORDER,
    arrived_before,
    get_current_versions,
    filter_valid_sales,
)
from rowgate.schemas import CUSTOMER_COLUMNS, SALE_COLUMNS
from rowgate.sources.lake import Draft, Lake
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import load

CUSTOMERS = "customers"
PREVIEW_ROWS = 40


def upsert_customers(lake: Lake, versions: DataFrame) -> DataFrame:
    """Upsert incoming versions into the current customers table, ignoring stale versions.

    Returns the written rows, with ``action`` set to ``inserted`` or ``updated``.
    """
    draft = lake.draft()
    changes = merge_versions(draft, versions)
    upserted_customers = draft.read(CUSTOMERS).join(changes, "customer_id", "left_semi")
    enforce_checks(
        check_unique("customer_id_unique", upserted_customers, ["customer_id"])
    )
    draft.commit({})
    return changes


def merge_versions(draft: Draft, versions: DataFrame) -> DataFrame:
    """Apply the ``upsert_customers`` merge without committing, as one step of a larger run."""
    incoming = get_current_versions(versions.filter(isnotnull("customer_id")))
    if CUSTOMERS not in draft.tables:
        inserted = draft.append({CUSTOMERS: incoming})[CUSTOMERS]
        return inserted.withColumn("action", lit("inserted"))
    version = struct(*VERSION_ORDER)
    is_new = isnull("stored")
    existing = prune_lookup_table(draft.read(CUSTOMERS), versions, ["customer_id"])
    changes = materialize(
        incoming.join(
            existing.select("customer_id", version.alias("stored")),
            "customer_id",
            "left",
        )
        .filter(is_new | (version > col("stored")))
        .select(
            *CUSTOMER_COLUMNS,
            when(is_new, "inserted").otherwise("updated").alias("action"),
        )
    )
    draft.upsert({CUSTOMERS: changes.drop("action")}, changes.select("customer_id"))
    return changes


def reenrich(lake: Lake, versions: DataFrame) -> DataFrame:
    """Refresh stale customer attributes in the trusted layer.

    Staleness is detected per customer rather than per sale, and only files containing those
    customers' sales are rewritten. Returns the changed sales, with ``change_kind`` set to
    ``resolved`` if the customer was previously unknown and ``changed`` otherwise.
    """
    draft = lake.draft()
    trusted_before = draft.read(TRUSTED)
    stale_customers = materialize(
        _find_stale_customers(_fill_customer_known(trusted_before), versions)
    )
    draft.update(
        TRUSTED,
        (
            stale_customers
            if CUSTOMER_KNOWN in trusted_before.columns
            else stale_customers.drop(CUSTOMER_KNOWN)
        ),
        ["customer_id"],
    )

    trusted_after = draft.read(TRUSTED)
    row_checksum = checksum_term(SALE_COLUMNS)
    totals = compute_totals(
        rows_before=trusted_before,
        rows_after=trusted_after,
        checksum_before=(trusted_before, row_checksum),
        checksum_after=(trusted_after, row_checksum),
    )
    is_reconciled = all(
        totals[f"{metric}_before"] == totals[f"{metric}_after"]
        for metric in ("rows", "checksum")
    )
    commit_if_reconciled(is_reconciled, draft, totals)
    return _reenrich_stale_sales(_fill_customer_known(trusted_before), stale_customers)


def _fill_customer_known(trusted: DataFrame) -> DataFrame:
    """Fill a missing or null ``CUSTOMER_KNOWN``: true if any customer attribute is non-null."""
    has_attributes = coalesce(*CUSTOMER_ATTRIBUTES.values()).isNotNull()
    existing_flag = (
        col(CUSTOMER_KNOWN) if CUSTOMER_KNOWN in trusted.columns else lit(None)
    )
    return trusted.withColumn(CUSTOMER_KNOWN, coalesce(existing_flag, has_attributes))


def _find_stale_customers(trusted: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the current attributes of customers with stale values on any trusted sale."""
    attributes = struct(*CUSTOMER_ATTRIBUTES.values(), CUSTOMER_KNOWN)
    current_versions = get_current_versions(versions).withColumnsRenamed(
        CUSTOMER_ATTRIBUTES
    )
    return (
        trusted.select("customer_id", *CUSTOMER_ATTRIBUTES.values(), CUSTOMER_KNOWN)
        .distinct()
        .select("customer_id", attributes.alias("stored"))
        .join(
            current_versions.withColumn(CUSTOMER_KNOWN, lit(True)),
            "customer_id",
            "left",
        )
        .fillna({CUSTOMER_KNOWN: False})
        .filter(attributes != col("stored"))
        .select("customer_id", *CUSTOMER_ATTRIBUTES.values(), CUSTOMER_KNOWN)
        .distinct()
    )


def _reenrich_stale_sales(trusted: DataFrame, stale_customers: DataFrame) -> DataFrame:
    attributes = struct(*CUSTOMER_ATTRIBUTES.values())
    change_kind = when(col(CUSTOMER_KNOWN), "changed").otherwise("resolved")
    sales = trusted.withColumns({"stored": attributes, "change_kind": change_kind})
    sales = prefilter_for_join(
        sales.drop(*CUSTOMER_ATTRIBUTES.values(), CUSTOMER_KNOWN),
        stale_customers,
        ["customer_id"],
    )
    reenriched = spread_join(sales, stale_customers, ["customer_id"], "inner")
    return reenriched.filter(attributes != col("stored")).drop("stored")


def find_tied_versions(versions: DataFrame) -> DataFrame:
    """Find customers with conflicting versions at their latest ``updated_at``."""
    versions_with_id = versions.filter(isnotnull("customer_id"))
    latest_dates = versions_with_id.groupBy("customer_id").agg(
        F.max("updated_at").alias("latest")
    )
    return (
        find_conflicting_keys(
            versions_with_id, ["customer_id", "updated_at"], list(CUSTOMER_ATTRIBUTES)
        )
        .join(latest_dates, "customer_id")
        .filter(col("updated_at").eqNullSafe(col("latest")))
        .drop("latest")
    )


def enrich_as_of(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Enrich each sale with the customer attributes and ``version_date`` as of the sale date."""
    history = deduplicate_daily_versions(
        versions, ["customer_id"], "updated_at", TIE_BREAKERS
    ).select(
        "customer_id",
        *(col(column).alias(alias) for column, alias in CUSTOMER_ATTRIBUTES.items()),
        col("updated_at").alias("version_date"),
    )
    return as_of_join(sales, history, ["customer_id"], "sale_date", "version_date")


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each customer, as used for enrichment.

    Selects the entire row with the latest ``updated_at`` (nulls last), using the other columns as
    tie-breakers. Rows with a null ID are treated as one customer.
    """
    return get_current_versions(load(spark, data_dir, "customer_versions"))


def customer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 40 current customers, ordered by ID."""
    return get_first_rows(
        current_customers(spark, data_dir), ["customer_id"], PREVIEW_ROWS
    )


def duplicate_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer keys that would cause join fan-out without deduplication.

    Returns one row per duplicated ID with its total and distinct row counts.
    """
    return (
        load(spark, data_dir, "customer_versions")
        .groupBy(*CUSTOMER_COLUMNS)
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("version_rows"), count("*").alias("distinct_versions")
        )
        .filter(col("version_rows") > 1)
    )


def customer_version_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose current version is determined by tie-breakers rather than by date.

    Returns one row per customer with conflicting versions at its latest ``updated_at``, listing the
    conflicting columns. Only the source system can confirm which version is correct.
    """
    return find_tied_versions(load(spark, data_dir, "customer_versions"))


def unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs referenced by trusted sales but missing from the customer feed.

    These sales pass validation but have no customer attributes. Returns one row per missing ID with
    its sale count, revenue, and first and last sale dates.
    """
    known_ids = (
        load(spark, data_dir, "customer_versions").select("customer_id").distinct()
    )
    return (
        filter_valid_sales(load(spark, data_dir, "raw_sales"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("sale_count"),
            F.sum("total_amount").alias("revenue"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
        )
        .join(known_ids, "customer_id", "left_anti")
    )


def customer_history_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a slowly changing dimension (SCD Type 2) from the customer versions.

    Returns one row per version that changed an attribute. ``valid_from`` is inclusive; ``valid_to``
    is exclusive and null for the current version. Versions with a null ID or date are excluded.
    """
    versions = load(spark, data_dir, "customer_versions")
    ranges = build_validity_ranges(
        versions, ["customer_id"], "updated_at", TIE_BREAKERS
    )
    return ranges.select("customer_id", *CUSTOMER_ATTRIBUTES, "valid_from", "valid_to")


def enrich_as_of_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid sales with customer attributes as of the sale date, for point-in-time reporting.

    The attributes and ``version_date`` are null if the sale has no date or the customer has no
    version dated on or before it.
    """
    sales = filter_valid_sales(load(spark, data_dir, "raw_sales"))
    sales = sales.select("sale_id", "customer_id", "sale_date", "total_amount")
    return enrich_as_of(sales, load(spark, data_dir, "customer_versions"))


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer versions that arrived before October, then upsert the later ones.

    Returns the final table, with ``action`` indicating whether each customer was ``inserted``,
    ``updated`` or ``unchanged``.
    """
    lake = Lake.temporary(spark)
    versions = load(spark, data_dir, "customer_versions")
    is_before_cutoff = arrived_before(Q4_START)
    upsert_customers(lake, versions.filter(is_before_cutoff))
    actions = upsert_customers(lake, versions.filter(~is_before_cutoff)).select(
        "customer_id", "action"
    )
    return (
        lake.read(CUSTOMERS)
        .join(actions, "customer_id", "left")
        .fillna({"action": "unchanged"})
    )


def late_customer_reenrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trusted layer from pre-October data, then re-enrich it with all customer versions.

    Returns the sales whose attributes changed, with their new values. ``change_kind`` is
    ``resolved`` if the customer was previously unknown and ``changed`` otherwise.
    """
    lake = Lake.temporary(spark)
    sales = load(spark, data_dir, "raw_sales")
    versions = load(spark, data_dir, "customer_versions")
    is_before_cutoff = arrived_before(Q4_START)
    layers = split_sales(
        sales.filter(is_before_cutoff),
        versions.filter(is_before_cutoff),
        mark_known=True,
    )
    replace_layers(lake, layers, MONTH)
    return reenrich(lake, versions).select(
        "sale_id",
        "customer_id",
        "source_file",
        *CUSTOMER_ATTRIBUTES.values(),
        "change_kind",
    )
