"""A fake receiver that records requests independently of the job's tables."""

import json
import time
from collections.abc import Callable
from pathlib import Path

from vouchline.sources.receivers import Response, Receiver, Request


class RequestRecorder:
    """Records requests to files, since receivers run in separate processes."""

    def __init__(self, directory: Path) -> None:
        self._folder = directory
        self._taken: set[Path] = set()

    def receiver(self, status: int | Callable[[Request], int] = 200) -> Receiver:
        directory = self._folder

        def receive(request: Request) -> Response:
            (directory / f"{time.time_ns()}-{request.batch_id}").write_text(
                json.dumps(request)
            )
            return Response(status(request) if callable(status) else status, "noted")

        return receive

    def take_requests(self) -> list[Request]:
        """Return the requests received since the last call, sorted by batch."""
        new_paths = set(self._folder.iterdir()) - self._taken
        self._taken |= new_paths
        return sorted(Request(*json.loads(path.read_text())) for path in new_paths)

    def take_records(self) -> list[tuple]:
        payloads = [
            json.loads(request.body)["payload"] for request in self.take_requests()
        ]
        return [tuple(record.values()) for payload in payloads for record in payload]
