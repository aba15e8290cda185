"""Fake language models for tests. They do not call any external service."""

import json
import sys
from collections import Counter
from collections.abc import Mapping
from pathlib import Path
from uuid import uuid4

from pyspark import cloudpickle

from hearthbook.insights.model import Model, Reply, Request, text_reply

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RateLimitError(Exception):
    status_code = 429


def make_echo_model(
    call_log_dir: Path | None = None,
    faults: Mapping[int, object] | None = None,
    **model_kwargs,
) -> Model:
    """Create a model that echoes the instruction as the title and the prompt as the body.

    ``faults`` maps user IDs to a reply to return, or an exception to raise, instead.
    If ``call_log_dir`` is set, each call writes a marker file there for :func:`count_calls_per_user` to count.
    """

    def complete(request: Request) -> Reply:
        user_id = request.row["user_id"]
        if call_log_dir:
            (call_log_dir / f"{user_id}.{uuid4().hex}.call").touch()
        echo_reply = text_reply(
            json.dumps({"title": request.instruction, "body": request.prompt}),
            "echo",
            10,
            2,
        )
        reply = (faults or {}).get(user_id, echo_reply)
        if isinstance(reply, Exception):
            raise reply
        return reply

    return Model("echo", complete, **model_kwargs)


def count_calls_per_user(call_log_dir: Path) -> dict[int, int]:
    return Counter(
        int(path.name.partition(".")[0]) for path in call_log_dir.glob("*.call")
    )


ECHO = make_echo_model()
OVERLOADED = make_echo_model(faults=dict.fromkeys(range(1, 6), RateLimitError()))
