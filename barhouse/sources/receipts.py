"""Cache each request's outcome in the shared folder as soon as it arrives.

Spark only keeps a task's output once the task completes, so losing the executor or the application discards replies to
requests that were already sent. The cache lets the next attempt produce the same rows without resending the requests.
"""

import hashlib
import json
import uuid
from datetime import datetime

from pyspark.sql import SparkSession

from barhouse.task_files import SharedFolder, is_supported_uri


class ReplyCache:
    """File-backed cache of request outcomes. Each instance serves one fetch from ``endpoint``.

    Successful replies are reused across fetches. Failures are scoped to their own fetch: a retried task must report
    them again, but a later fetch must resend the request. Caching is disabled on file systems that tasks can't access.
    """

    def __init__(self, spark: SparkSession, location: str, endpoint: str):
        folder = SharedFolder.at(spark, location)
        self._folder = folder if is_supported_uri(folder.uri) else None
        self._endpoint = endpoint
        self._fetch_id = uuid.uuid4().hex

    def find(self, payload: str | None) -> dict | None:
        """Return the cached outcome of a request, or None on a cache miss. A truncated entry counts as a miss."""
        content = self._folder and self._folder.read(self._name(payload))
        try:
            outcome = json.loads(content or b"")
        except ValueError:
            return None
        if outcome.pop("fetch_id") != self._fetch_id and "failure" in outcome:
            return None
        return outcome | {"fetched_at": datetime.fromisoformat(outcome["fetched_at"])}

    def keep(self, payload: str | None, outcome: dict) -> None:
        """Cache the outcome of a request that has just been sent."""
        if self._folder:
            entry = outcome | {
                "fetch_id": self._fetch_id,
                "fetched_at": outcome["fetched_at"].isoformat(),
            }
            self._folder.write(self._name(payload), json.dumps(entry).encode())

    def _name(self, payload: str | None) -> str:
        return hashlib.sha256(
            json.dumps([self._endpoint, payload]).encode()
        ).hexdigest()
