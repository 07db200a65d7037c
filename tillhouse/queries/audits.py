"""Data quality audits and reports on the run log."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.sizing import repartition_if_small
from tillhouse.plans.quarantine import QUARANTINED_SALES, refresh_quarantine
from tillhouse.queries.dataset import Dataset
from tillhouse.reports import operations, quality
from tillhouse.scratch import materialize
from tillhouse.sources.drop_folder import FEEDBACKS
from tillhouse.sources.feedback_files import parse_feedback_files
from tillhouse.sources.pushes import extract_accepted_records, validate_pushes
from tillhouse.tables import SALES


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that violate each of the store's not-null and unique constraints."""
    dataset = Dataset(spark, data_dir)
    return quality.check_constraints(
        dataset.sales(), dataset.feedback(), dataset.mapping()
    )


def quarantine_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales rejected during cleaning to the quarantine table and return their ids and rejection reasons."""
    store = Dataset(spark, data_dir).new_store(SALES)
    refresh_quarantine(store)
    return store.read(QUARANTINED_SALES).select(
        "id", "reason", "kept_id", "total_differs"
    )


def reconcile_sales_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze row counts and stated totals with gold revenue by month."""
    dataset = Dataset(spark, data_dir)
    return quality.reconcile_sales_layers(dataset.sales(), dataset.silver_sales())


def amount_discrepancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discrepancies between stated totals and quantity times price, by month and country."""
    return quality.amount_discrepancy_report(Dataset(spark, data_dir).silver_sales())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose unit price differs from the product's median by more than a factor of ten."""
    prices = (
        Dataset(spark, data_dir)
        .silver_sales()
        .select("source_id", "product", "unit_price", "total_amount_calc")
    )
    return quality.price_outliers(materialize(prices))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country and product spelling variants that remain after trimming and split a gold group."""
    return quality.spelling_variants(Dataset(spark, data_dir).silver_sales())


def campaign_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag campaigns with a missing or ambiguous product mapping and count the affected feedback."""
    dataset = Dataset(spark, data_dir)
    return quality.campaign_mapping_audit(dataset.feedback(), dataset.mapping())


def feedback_comment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each feedback key with conflicts across the store, pushes and files."""
    dataset = Dataset(spark, data_dir)
    push_records = extract_accepted_records(
        validate_pushes(repartition_if_small(dataset.pushes()))
    )
    file_records = (
        parse_feedback_files(dataset.drop_folder(FEEDBACKS).contents())
        .staged()
        .records()
    )
    return quality.feedback_comment_history(
        dataset.feedback(), push_records, file_records
    )


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent run log entries."""
    return operations.recent_runs(Dataset(spark, data_dir).log())


def load_health_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures, row counts and durations of loads and builds by table and month."""
    return operations.load_health_by_month(Dataset(spark, data_dir).log())


def file_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's load status, including ongoing failures, recoveries and repeated loads."""
    return operations.file_load_status(Dataset(spark, data_dir).log())


def build_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of consecutive silver or gold build failures, during which dashboards showed stale data."""
    return operations.build_outages(Dataset(spark, data_dir).log())
