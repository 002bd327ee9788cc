"""Exceptions raised by jobs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (Py4JJavaError, PySparkException)


class JobError(Exception):
    """Base class for job failures with a user-facing message."""


class MissingColumnsError(JobError):
    """An input is missing required columns."""

    def __init__(self, source: str, columns: Sequence[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(columns)}")
        self.columns = list(columns)


class DateRangeError(JobError):
    """The start date is after the end date."""


class InvalidFieldsError(JobError):
    """A strict import found fields that fail type validation."""


class StorageError(JobError):
    """A table, directory or database could not be accessed, read or written."""


class UntrainableError(JobError):
    """The labelled dataset is too small or too imbalanced to train on."""


@contextmanager
def reporting_failure(action: str) -> Iterator[None]:
    """Wrap Spark exceptions in a ``StorageError`` that names the action and chains the original cause."""
    try:
        yield
    except SPARK_ERRORS as error:
        raise StorageError(f"{action} failed") from error
