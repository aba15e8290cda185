"""Call a user-supplied language model from Spark tasks. This is the insight pipeline's only Python worker step."""

import math
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hearthbook.sources.schemas import schema_ddl

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUNDING_PROMPT = (
    "You help one household understand its money. Use only the figures given in the prompt. "
    "Never invent or guess a number, and say so when the figures do not tell."
)
# JSON Schema for a reply that contains an insight.
INSIGHT_SCHEMA = {
    "type": "object",
    "properties": {"title": {"type": "string"}, "body": {"type": "string"}},
    "required": ["title", "body"],
    "additionalProperties": False,
}
REPLY_COLUMNS = ("http_status", "model", "blocks", "token_usage", "stop_reason")


class Request(NamedTuple):
    """A model request. ``reply_schema`` is None for free text, and ``row`` holds the request's other columns."""

    instruction: str
    prompt: str
    reply_schema: dict | None
    row: dict


class Reply(NamedTuple):
    """A model response, with fields matching the ``model_calls`` schema."""

    http_status: int | None = None
    model: str | None = None
    blocks: list[dict] | None = None
    token_usage: dict | None = None
    stop_reason: str | None = None


class Model(NamedTuple):
    """A language model and its concurrency settings.

    ``complete`` returns a :class:`Reply` or raises; an exception's ``status_code``, which most HTTP clients set,
    distinguishes rate limits from other errors. Each task handles about ``requests_per_task`` requests, which is
    also the work lost if it fails, on ``calls_per_task`` threads; use 1 if ``complete`` is not thread-safe.
    ``tasks`` caps concurrent calls at ``tasks`` x ``calls_per_task``. If it is unset, a batch of requests uses
    at most ``tasks_per_core`` tasks per core. Once either cap is reached, each task handles more requests.
    """

    name: str
    complete: Callable[[Request], Reply]
    calls_per_task: int = 4
    tasks: int | None = None
    requests_per_task: int = 250
    tasks_per_core: int = 4

    def tasks_for(self, request_count: int, cores: int) -> int:
        required_tasks = max(math.ceil(request_count / self.requests_per_task), 1)
        return min(required_tasks, self.tasks or self.tasks_per_core * cores)


def text_reply(
    text: str,
    model: str,
    input_tokens: int | None = None,
    output_tokens: int | None = None,
) -> Reply:
    """Build a successful reply with a single text block."""
    usage = {"input_tokens": input_tokens, "output_tokens": output_tokens}
    return Reply(200, model, [{"block_type": "text", "text": text}], usage, "end_turn")


def _replay_recorded_reply(request: Request) -> Reply:
    return Reply(**request.row["recorded"])


# Replays the reply in each request's ``recorded`` column, to reprocess past calls at no cost.
REPLAY_MODEL = Model("recorded", _replay_recorded_reply, calls_per_task=1)


def call_model(
    requests: DataFrame, model: Model, reply_schema: dict | None = None
) -> DataFrame:
    """Call the model for each row, replacing ``prompt`` with the reply columns and ``error``. Skips null prompts.

    A failed call affects only its own row. Every action on the result calls the model again, as does
    a task retry, so materialize the result once and read from that. The requests are counted to choose the
    number of partitions, so they should already be materialized.
    """
    reply_struct = StructType.fromDDL(
        schema_ddl("model_calls", REPLY_COLUMNS) + ", error string"
    )
    reply_type = to_arrow_type(reply_struct)

    def process_row(row: dict) -> pa.Scalar:
        prompt = row.pop("prompt")
        try:
            reply = (
                Reply()
                if prompt is None
                else model.complete(
                    Request(GROUNDING_PROMPT, prompt, reply_schema, row)
                )
            )
            return pa.scalar(reply._asdict(), reply_type)
        except Exception as error:
            status = getattr(error, "status_code", None)
            failure = {
                "http_status": status if status in range(400, 600) else None,
                "error": ascii(error),
            }
            return pa.scalar(failure, reply_type)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(model.calls_per_task) as pool:
            map_fn = pool.map if model.calls_per_task > 1 else map
            for batch in batches:
                replies = pa.array(
                    list(map_fn(process_row, batch.to_pylist())), reply_type
                )
                passthrough = batch.drop_columns("prompt")
                yield pa.record_batch(
                    passthrough.columns + replies.flatten(),
                    passthrough.column_names + reply_struct.names,
                )

    cores = requests.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = requests.repartition(model.tasks_for(requests.count(), cores))
    return repartitioned_df.mapInArrow(
        process_batches, StructType([*requests.drop("prompt").schema, *reply_struct])
    )
