"""Resumable insight runs: build prompts, call the model, validate the replies and store the insights."""

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.insights.log import InsightLog, validate_run_id
from hearthbook.insights.model import INSIGHT_SCHEMA, Model, call_model
from hearthbook.insights.prompts import Templates, with_insight_prompt
from hearthbook.insights.replies import daily_usage, with_parsed_insight
from hearthbook.marts.serving import UnknownUserError
from hearthbook.operators.lookup import lookup_join
from hearthbook.sources.published import TableLayout, TableSet
from hearthbook.sources.schemas import INSIGHT_TYPES
from hearthbook.sources.scratch import materialize

_CALLS_TABLE = "calls"
_REQUEST_COLUMNS = ("request_id", "user_id", "insight_type")


class InsightFailed(RuntimeError):
    """Raised when the model returns no valid insight; ``status`` holds the failure reason."""

    def __init__(self, user_id: int, status: str):
        super().__init__(f"no insight for user {user_id}: {status}")
        self.status = status


def assign_batch(request_id_col: str, num_batches: int) -> Column:
    """Hash a request ID to a zero-based batch index. Runs for all users use the user ID as the request ID."""
    return F.pmod(F.xxhash64(request_id_col), F.lit(num_batches))


@dataclass(frozen=True)
class InsightRun:
    """A run that generates insights for one set of requests. Reuse the same ``run_id`` to resume it.

    Every reply is checkpointed under ``<log>/runs/<run_id>`` before its insight is stored. A resumed run only
    sends requests that have no valid reply, and log appends are idempotent per request. A run with a
    new ID starts from scratch and appends again, regardless of what earlier runs wrote.
    """

    log: InsightLog
    model: Model
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    created_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    templates: Templates = field(default_factory=dict)

    def __post_init__(self):
        validate_run_id(self.run_id)

    def write_for_all(
        self, context: DataFrame, insight_type: str, num_batches: int | None = None
    ) -> int:
        """Write an insight for every context row and return the number stored by this call."""
        return sum(self.in_installments(context, insight_type, num_batches))

    def in_installments(
        self, context: DataFrame, insight_type: str, num_batches: int | None = None
    ) -> Iterator[int]:
        """Write insights in batches, yielding each stored count. An interruption loses at most one batch of calls.

        By default, requests that fit in one wave of tasks (``model.tasks``, or else the default parallelism) form
        one batch. Saving a batch takes several Spark jobs regardless of size, so each doubling of the request
        count adds only one more batch.
        """
        if insight_type not in INSIGHT_TYPES:
            raise ValueError(
                f"the insight type is one of {INSIGHT_TYPES}, not {insight_type!r}"
            )
        requests = context.withColumns(
            {"request_id": F.col("user_id"), "insight_type": F.lit(insight_type)}
        )
        yield from self._serve(requests, insight_type, num_batches)

    def write_requested(self, requests: DataFrame, context: DataFrame) -> int:
        """Write an insight per (``request_id``, ``user_id``, ``insight_type``) row and return the number stored.

        Extra columns are passed through to the model. Requests for users without a context row are not sent
        and do not appear in :meth:`outcomes`.
        """
        joined_df = lookup_join(
            requests,
            materialize(context, "context"),
            ["user_id"],
            spread_by="request_id",
        )
        return sum(
            self._serve(
                joined_df, "requested", extras=requests.drop(*_REQUEST_COLUMNS).columns
            )
        )

    def write_for_user(
        self, context: DataFrame, user_id: int, insight_type: str
    ) -> int:
        """Write one user's insight and return its ID. Raises ``UnknownUserError`` or ``InsightFailed``."""
        user_filter = F.col("user_id") == user_id
        self.write_for_all(context.filter(user_filter), insight_type)
        outcome = self.outcomes().filter(user_filter).first()
        if outcome is None:
            raise UnknownUserError(f"there is no user {user_id}")
        if outcome.status != "stored":
            raise InsightFailed(user_id, outcome.status)
        return outcome.insight_id

    def calls(self) -> DataFrame:
        """Return every call made so far with its ``attempt``, status, usage and, if invalid, the raw reply."""
        return self._records()[_CALLS_TABLE]

    def usage(self) -> DataFrame:
        """Return the run's call counts and token usage."""
        return daily_usage(self.calls().withColumnRenamed("insight_type", "call_type"))

    def outcomes(self) -> DataFrame:
        """Return one row per request: 'stored' with the logged insight, or else its latest failure status."""
        latest_df = (
            self.calls()
            .groupBy("request_id", "user_id")
            .agg(F.max_by("status", "attempt").alias("status"))
        )
        status = F.when(F.isnotnull("insight_id"), "stored").otherwise(F.col("status"))
        stored_df = self.log.stored_by(self.run_id).drop("user_id")
        return latest_df.join(stored_df, "request_id", "left").withColumn(
            "status", status
        )

    def failed_throughout(self) -> bool:
        """Return whether the model was called at least once and no reply was valid."""
        return (
            not self.calls().isEmpty()
            and self.calls().filter("status = 'ok'").isEmpty()
        )

    def _serve(
        self,
        requests: DataFrame,
        purpose: str,
        num_batches: int | None = None,
        extras: Sequence[str] = (),
    ) -> Iterator[int]:
        run_tables = self._records()
        if run_tables.notes.setdefault("purpose", purpose) != purpose:
            raise ValueError(
                f"run {self.run_id} writes {run_tables.notes['purpose']} insights, not {purpose} ones"
            )
        if _CALLS_TABLE in run_tables:
            successful_calls = run_tables[_CALLS_TABLE].filter("status = 'ok'")
            if recovered_count := self.log.append(
                successful_calls, self.created_at, self.run_id
            ):
                yield recovered_count
            requests = requests.join(successful_calls, "request_id", "anti")
        prompts = with_insight_prompt(requests, self.templates).select(
            *_REQUEST_COLUMNS,
            *extras,
            F.col("latest_month").alias("period_month"),
            "prompt",
        )
        for batch_df in self._shares(materialize(prompts, "prompts"), num_batches):
            replies = call_model(batch_df, self.model, INSIGHT_SCHEMA).drop(*extras)
            calls = self._record(run_tables, with_parsed_insight(replies))
            yield self.log.append(
                calls.filter("status = 'ok'"),
                self.created_at,
                self.run_id,
                all_new=True,
            )

    def _shares(
        self, prompts: DataFrame, num_batches: int | None
    ) -> Iterator[DataFrame]:
        if num_batches is None:
            num_tasks = (
                self.model.tasks or self.log.spark.sparkContext.defaultParallelism
            )
            num_waves = math.ceil(
                prompts.count() / (num_tasks * self.model.requests_per_task)
            )
            num_batches = num_waves.bit_length()
        if num_batches <= 1:
            yield prompts
            return
        batched = prompts.withColumn(
            "installment", assign_batch("request_id", num_batches)
        )
        batched = materialize(
            batched.repartitionByRange("installment").sortWithinPartitions(
                "installment"
            ),
            "shares",
        )
        for batch_index in range(num_batches):
            yield batched.filter(F.col("installment") == batch_index).drop(
                "installment"
            )

    def _record(self, run_tables: TableSet, calls: DataFrame) -> DataFrame:
        """Write the calls table, which triggers the lazy model calls, and return the persisted rows."""
        audit_columns = {
            "attempt": F.lit(run_tables.version + 1),
            "requested_at": F.lit(self.created_at),
            "model": F.coalesce("model", F.lit(self.model.name)),
            "blocks": F.when(F.col("status") != "ok", F.col("blocks")),
        }
        written_df = run_tables.append(
            _CALLS_TABLE,
            calls.withColumns(audit_columns),
            TableLayout(F.col("attempt")),
        )
        run_tables.publish()
        return written_df

    def _records(self) -> TableSet:
        return TableSet(self.log.spark, f"{self.log.location}/runs/{self.run_id}")
