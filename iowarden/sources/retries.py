"""Read files inside tasks, retrying transient errors and failing fast on permanent ones."""

import io
import re
import time
from collections.abc import Callable
from itertools import count
from typing import TypeVar

from pyarrow.fs import FileSystem

Result = TypeVar("Result")

MAX_ATTEMPTS = 10
# Initial delay for exponential backoff; it doubles after every attempt.
FIRST_PAUSE_SECONDS = 0.02

_PERMANENT_ERRORS = (
    FileNotFoundError,
    PermissionError,
    IsADirectoryError,
    NotADirectoryError,
)
# Arrow raises these permanent errors as a plain OSError, so they must be matched by message.
_PERMANENT_ERROR_PATTERN = (
    r"is a directory|Not a regular file|ACCESS_DENIED|PERMISSION_DENIED"
)


class StorageUnavailable(RuntimeError):
    """Raised when retries are exhausted with no indication that the file itself is at fault."""


def with_retries(read_fn: Callable[[], Result]) -> Result:
    """Call ``read_fn``, retrying transient errors. Any OSError that propagates is permanent."""
    for attempt in count(1):
        try:
            return read_fn()
        except OSError as error:
            if isinstance(error, _PERMANENT_ERRORS) or re.search(
                _PERMANENT_ERROR_PATTERN, str(error)
            ):
                raise
            if attempt == MAX_ATTEMPTS:
                raise StorageUnavailable(
                    f"gave up after {attempt} attempts: {error!r}"
                ) from error
            time.sleep(FIRST_PAUSE_SECONDS * 2 ** (attempt - 1))


class RetryingFile:
    """A file-like object that retries only the failed read, so no rows are lost or duplicated.

    A decoder may report storage errors as corruption, so the last one is kept in ``failure``.
    """

    def __init__(self, filesystem: FileSystem, path: str):
        self._filesystem, self._path = filesystem, path
        self._stream, self._position = None, 0
        self.closed, self.failure = False, None

    def read(self, n_bytes: int) -> bytes:
        data = self._attempt(lambda stream: stream.read_at(n_bytes, self._position))
        self._position += len(data)
        return data

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_END:
            offset += self._attempt(lambda stream: stream.size())
        self._position = offset + (self._position if whence == io.SEEK_CUR else 0)
        return self._position

    def tell(self) -> int:
        return self._position

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()
        self.closed = True

    def _attempt(self, operation: Callable) -> bytes | int:
        def run_operation() -> bytes | int:
            # Cache the stream only on success, so that a failed stream is never reused.
            stream, self._stream = self._stream, None
            if stream is None:
                stream = self._filesystem.open_input_file(self._path)
            result, self._stream = operation(stream), stream
            return result

        try:
            return with_retries(run_operation)
        except (OSError, StorageUnavailable) as error:
            self.failure = error
            raise
