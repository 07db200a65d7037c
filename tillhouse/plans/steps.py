"""Pipeline steps. Each step modifies one table and commits its data and log entries atomically."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_now
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Store, Transaction, WriteConflict
from tillhouse.tables import INGESTION_LOG, Table

logger = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
FAILED = "FAILED"


class StepFailedError(RuntimeError):
    """Raised when a step that the caller depends on has failed."""


@dataclass(frozen=True)
class StepResult:
    """The outcome of a step. A load succeeds even if it rejects files; rejections are recorded in its log entries."""

    table_name: str
    error_message: str | None
    first_log_id: int = 1
    last_log_id: int = 0

    @property
    def status(self) -> str:
        return SUCCESS if self.error_message is None else FAILED

    def or_raise(self) -> Self:
        if self.error_message is not None:
            raise StepFailedError(f"{self.table_name}: {self.error_message}")
        return self


@dataclass(frozen=True)
class RunReport:
    """The results of a run's completed steps and its ingestion log entries, including those from restarts."""

    steps: list[StepResult]
    log: DataFrame

    @classmethod
    def of(cls, store: Store, steps: list[StepResult]) -> Self:
        log_filter = " OR ".join(
            f"id BETWEEN {step.first_log_id} AND {step.last_log_id}" for step in steps
        )
        return cls(steps, store.read(INGESTION_LOG).filter(log_filter or "false"))

    @property
    def succeeded(self) -> bool:
        return all(step.status == SUCCESS for step in self.steps)

    def or_raise(self) -> Self:
        for step in self.steps:
            step.or_raise()
        return self


@dataclass(frozen=True)
class Step:
    """A pipeline step, in which ``work`` modifies ``table`` in a transaction and returns its log entries.

    ``subjects`` returns the ``entry_no`` and ``file_name`` of the entries to log on failure, plus their
    ``table_name`` if the step also modifies other tables.
    """

    table: Table
    work: Callable[[Transaction], DataFrame]
    subjects: Callable[[SparkSession], DataFrame]

    def run(self, store: Store, marker: tuple[str, int] | None = None) -> StepResult:
        """Run the step. On failure the table is unchanged, and the error is logged and returned rather than raised.

        If ``marker`` (name, run number) is given, the result is checkpointed under that name in the same commit.
        """
        start_time = time.monotonic()

        def run_attempt(error_message: str | None, txn: Transaction) -> StepResult:
            def save_checkpoint(log_ids: tuple[int, ...]) -> None:
                # A failure that cannot be logged suggests the application is crashing, so leave the step incomplete.
                if marker and (log_ids or error_message is None):
                    result = StepResult(self.table.name, error_message, *log_ids)
                    txn.set_marker(
                        marker[0], {"run": marker[1], "result": asdict(result)}
                    )

            log_df = (
                self.work(txn)
                if error_message is None
                else self._failure_entries(error_message, txn)
            )
            return StepResult(
                self.table.name,
                error_message,
                *commit_with_log(txn, log_df, start_time, save_checkpoint),
            )

        try:
            store.create(self.table, INGESTION_LOG)
            return store.transact(partial(run_attempt, None))
        except Exception as error:
            message = format_error(error)
            logger.error(
                "%s failed: %s",
                self.table.name,
                message,
                exc_info=logger.isEnabledFor(logging.DEBUG),
            )
        try:
            return store.transact(partial(run_attempt, message))
        except Exception as error:
            logger.error(
                "could not record the failure of %s: %s",
                self.table.name,
                format_error(error),
            )
            return StepResult(self.table.name, message)

    def _failure_entries(self, message: str, txn: Transaction) -> DataFrame:
        failed_df = self.subjects(txn.spark).withColumn("error_message", F.lit(message))
        return build_log_entries(
            failed_df,
            self.table,
            error="error_message",
            time_share=1 / max(failed_df.count(), 1),
        )


def run_steps(store: Store, steps: Sequence[Step]) -> list[StepResult]:
    """Run steps concurrently. They must not read each other's tables."""
    return run_concurrently(store.spark, [partial(step.run, store) for step in steps])


def build_log_entries(
    subjects_df: DataFrame,
    table: Table,
    inserted: str | int = 0,
    updated: str | int = 0,
    skipped: str | int = 0,
    error: str = "CAST(NULL AS string)",
    time_share: str | float = 1,
) -> DataFrame:
    """Build one log entry per row of ``subjects_df``. Logged values are numbers or SQL expressions over its columns.

    ``time_share`` is the fraction of the job's duration attributed to an entry, so logged durations sum to the total.
    """
    return subjects_df.selectExpr(
        "entry_no",
        "file_name",
        (
            "table_name"
            if "table_name" in subjects_df.columns
            else f"'{table.name}' AS table_name"
        ),
        f"{inserted} AS rows_inserted",
        f"{updated} AS rows_updated",
        f"{skipped} AS rows_skipped",
        f"if({error} IS NULL, '{SUCCESS}', '{FAILED}') AS status",
        f"{error} AS error_message",
        f"{time_share} AS time_share",
    )


def commit_with_log(
    txn: Transaction,
    log_df: DataFrame,
    start_time: float,
    before_commit: Callable[[tuple[int, ...]], None] = lambda log_ids: None,
) -> tuple[int, ...]:
    """Append entries to the ingestion log and commit. Return the first and last id reserved for them.

    Logging is best effort so that it never blocks valid data: a failed log write is only reported and returns no ids.
    All jobs share the log, so if a concurrent append causes a write conflict, only the log write is retried.
    """
    while True:
        with txn.store.commit_lock:
            log_ids = _append_entries(txn, log_df, start_time)
            before_commit(log_ids)
            try:
                txn.commit()
                return log_ids
            except WriteConflict as conflict:
                if conflict.table_names != [INGESTION_LOG.name]:
                    raise


def _append_entries(
    txn: Transaction, log_df: DataFrame, start_time: float
) -> tuple[int, ...]:
    try:
        txn.refresh(INGESTION_LOG)
        last_id = txn.last_id(INGESTION_LOG)
        audit_cols = {
            "id": F.col("entry_no") + last_id,
            "duration_seconds": F.col("time_share") * (time.monotonic() - start_time),
            "ingested_at": utc_now(),
        }
        txn.append(INGESTION_LOG, log_df.withColumns(audit_cols))
        return last_id + 1, txn.last_id(INGESTION_LOG)
    except Exception as error:
        logger.error("could not write the run log: %s", format_error(error))
        return ()


def format_error(error: Exception) -> str:
    """Return the error message without the JVM stack trace."""
    message = (
        error.java_exception.getMessage()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return (message or "").split("\n\tat ")[0].strip() or type(error).__name__
