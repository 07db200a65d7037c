"""Read exported tables and create scratch stores and drop folders from them."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse import scratch
from tillhouse.layers.silver import clean_feedback, clean_sales
from tillhouse.plans.steps import Step, run_steps
from tillhouse.session import run_concurrently
from tillhouse.sources import filesystem
from tillhouse.sources.drop_folder import CSV, FEEDBACKS, DropFolder, restore_files
from tillhouse.sources.pushes import PUSH_COLUMNS
from tillhouse.sources.store import Store
from tillhouse.tables import (
    CAMPAIGN_PRODUCT,
    FEEDBACK,
    INGESTION_LOG,
    SALES,
    Table,
    to_ddl,
)
from tillhouse.text.language import PROFILE_COLUMNS
from tillhouse.text.scoring import ScoringFunction, Scorer
from tillhouse.text.sentiment import LEXICON_COLUMNS, score_texts
from tillhouse.text.translation import REPLY_COLUMNS

_FILE_COLUMNS = {
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "file_text": "string",
}
_EXPORT_NAMES = {
    SALES: "bronze_sales",
    FEEDBACK: "bronze_feedback",
    CAMPAIGN_PRODUCT: "bronze_campaign_product",
    INGESTION_LOG: "ingestion_log",
}
_FILE_TABLE_BY_KIND = {CSV: "csv_files", FEEDBACKS: "feedback_files"}

SCHEMAS = {
    **{name: table.columns for table, name in _EXPORT_NAMES.items()},
    **dict.fromkeys(_FILE_TABLE_BY_KIND.values(), _FILE_COLUMNS),
    "redelivered_files": _FILE_COLUMNS,
    "feedback_pushes": PUSH_COLUMNS,
    "translation_replies": REPLY_COLUMNS,
    "new_translation_replies": REPLY_COLUMNS,
    "sentiment_lexicon": LEXICON_COLUMNS,
    "language_profiles": PROFILE_COLUMNS,
    "labelled_comments": {
        "sample_id": "bigint",
        "comment": "string",
        "lang": "string",
        "human_label": "string",
        "is_holdout": "boolean",
    },
}


@dataclass(frozen=True)
class Dataset:
    """A folder with one ``<name>.parquet`` for each table in ``SCHEMAS``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
            self._location(name)
        )

    def sales(self) -> DataFrame:
        return self.table(_EXPORT_NAMES[SALES])

    def feedback(self) -> DataFrame:
        return self.table(_EXPORT_NAMES[FEEDBACK])

    def mapping(self) -> DataFrame:
        return self.table(_EXPORT_NAMES[CAMPAIGN_PRODUCT])

    def log(self) -> DataFrame:
        return self.table(_EXPORT_NAMES[INGESTION_LOG])

    def pushes(self) -> DataFrame:
        return self.table("feedback_pushes")

    def files(self, kind: str) -> DataFrame:
        return self.table(_FILE_TABLE_BY_KIND[kind])

    def redelivered_files(self, kind: str) -> DataFrame:
        """Return the redelivered files for the given drop folder kind. File names may repeat."""
        return self.table("redelivered_files").filter(
            f"endswith(file_name, '.json') = {kind == FEEDBACKS}"
        )

    def scorer(self, scoring_fn: ScoringFunction = score_texts) -> Scorer:
        return Scorer(
            *map(
                self.table,
                ("language_profiles", "translation_replies", "sentiment_lexicon"),
            ),
            scoring_fn,
        )

    def silver_sales(self) -> DataFrame:
        """Compute silver sales on the fly, so that columns a report does not use can be pruned."""
        return clean_sales(self.sales())

    def silver_feedback(self) -> DataFrame:
        """Compute silver feedback on the fly."""
        return clean_feedback(self.feedback(), self.mapping(), self.scorer())

    def new_store(self, *tables: Table) -> Store:
        """Create a scratch store seeded with the exported rows of the given tables."""
        store = Store(self.spark, scratch.new_scratch_folder(self.spark, "store"))
        for table in tables:
            store.adopt(table, self._location(_EXPORT_NAMES[table]))
        return store

    def empty_drop_folder(self, kind: str) -> DropFolder:
        folder = DropFolder(
            self.spark, scratch.new_scratch_folder(self.spark, kind), kind
        )
        filesystem.make_folder(folder.location)
        return folder

    def drop_folder(self, kind: str) -> DropFolder:
        """Create a scratch drop folder containing the exported files of the given kind."""
        return restore_files(self.files(kind), self.empty_drop_folder(kind))

    def drop_folders(self) -> list[DropFolder]:
        """Create the CSV and feedback drop folders concurrently."""
        return run_concurrently(
            self.spark,
            [lambda: self.drop_folder(CSV), lambda: self.drop_folder(FEEDBACKS)],
        )

    def _location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def run_stages(store: Store, *stages: Iterable[Step]) -> None:
    """Run stages sequentially and the steps within each stage concurrently. Raise if any step fails."""
    for steps in stages:
        for result in run_steps(store, list(steps)):
            result.or_raise()


def read_business_columns(store: Store, table: Table) -> DataFrame:
    """Read a silver or gold table without its surrogate key and audit timestamp."""
    return store.read(table).drop("id", "transformed_at", "aggregated_at")
