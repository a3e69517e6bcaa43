"""Sending payout requests from the executors to whoever credits the referrers' accounts."""

import base64
import hashlib
import re
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Receivers run on executors. Shipping this module with the tasks saves installing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The only status that means "paid". Even 201 or 204 leaves the rows pending.
ACCEPTED_STATUS = HTTPStatus.OK.value

_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class StoredBody:
    """A body whose records lie in the numbered parts of a folder. Iterating reads it in blocks."""

    uri: str

    def __iter__(self) -> Iterator[bytes]:
        files, folder = FileSystem.from_uri(self.uri)
        parts = sorted(
            (int(numbers[1]), int(numbers[2]), part.path)
            for part in files.get_file_info(FileSelector(folder))
            if (numbers := re.fullmatch(r"part-(\d+)-.*c(\d+)\.txt", part.base_name))
        )
        block = b'{"payload":['
        for *_, path in parts:
            with files.open_input_stream(path) as stream:
                while following := stream.read(_BLOCK_BYTES):
                    yield block
                    block = following
        yield block.removesuffix(b",") + b"]}"


class Request(NamedTuple):
    """One batch of payout records. A repeat of a request has the same ``idempotency_key``.

    The ``body`` is one string, unless the receiver has a true attribute ``streams_body``.
    """

    batch_id: int
    idempotency_key: str
    body: str | StoredBody


class Response(NamedTuple):
    """A receiver's reply. The status is None if no reply came."""

    status_code: int | None
    text: str


Receiver = Callable[[Request], Response]


@dataclass(frozen=True)
class HttpReceiver:
    """Posts each request as JSON, with basic authentication. Redirects count as refusals."""

    url: str
    username: str
    password: str = field(repr=False)
    timeout_seconds: float = 300

    streams_body = True

    def __call__(self, request: Request) -> Response:
        credentials = base64.b64encode(
            f"{self.username}:{self.password}".encode()
        ).decode()
        headers = {
            "Authorization": f"Basic {credentials}",
            "Content-Type": "application/json",
            "Idempotency-Key": request.idempotency_key,
        }
        if isinstance(body := request.body, str):
            body = body.encode()
        else:
            headers["Content-Length"] = str(sum(map(len, body)))
        post = urllib.request.Request(self.url, body, headers, method="POST")
        opener = urllib.request.build_opener(_NoRedirectHandler)
        try:
            response = opener.open(post, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as refusal:
            response = refusal
        with response:
            return Response(response.status, response.read().decode(errors="replace"))


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """A redirected POST becomes a GET, whose 200 would pass for a payment."""

    def redirect_request(self, *args, **kwargs) -> None:
        return None


def make_echo_receiver(
    status: int | Callable[[Request], int] = ACCEPTED_STATUS,
) -> Receiver:
    """Make a stand-in for rehearsals, which pays nobody and replies with the body that it got."""
    return lambda request: Response(
        status(request) if callable(status) else status, request.body
    )


def send_requests(requests: DataFrame, parts_uri: str, receiver: Receiver) -> DataFrame:
    """Send each stored request, and add its ``idempotency_key``, ``status_code`` and ``response``.

    Every action on the result sends again, so write it once and read that back. An error of the
    receiver becomes an answer without a status: a failed task would be retried, and would repeat
    the requests that went through before it.
    """

    def ask(row: dict) -> tuple[str | None, int | None, str]:
        body = StoredBody(f"{parts_uri}/batch_id={row['batch_id']}")
        key = None
        try:
            digest = hashlib.sha256(row["fingerprint"].encode())
            for block in body:
                digest.update(block)
            key = digest.hexdigest()
            if not getattr(receiver, "streams_body", False):
                body = b"".join(body).decode()
            return key, *receiver(Request(row["batch_id"], key, body))
        except Exception as error:
            return key, None, f"{type(error).__name__}: {error}"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys, codes, texts = zip(*map(ask, batch.to_pylist()))
            text_type = batch["fingerprint"].type
            yield (
                batch.drop_columns("fingerprint")
                .append_column("idempotency_key", pa.array(keys, text_type))
                .append_column("status_code", pa.array(codes, pa.int32()))
                .append_column("response", pa.array(texts, text_type))
            )

    kept = requests.drop("fingerprint").schema.toDDL()
    added = "idempotency_key STRING, status_code INT, response STRING"
    return requests.mapInArrow(send, f"{kept}, {added}")
