"""Exceptions that abort a load or publish."""


class ConflictingWrite(Exception):
    """A concurrent job modified the same rows first. Nothing was published; retry the job."""


class DataQualityError(Exception):
    """Base class for failures caused by bad data rather than by the code or the cluster."""


class MissingColumns(DataQualityError):
    """An input is missing a column required by its target table."""


class FeedRejected(DataQualityError):
    """A feed failed validation during a strict load."""


class ConstraintViolation(DataQualityError):
    """Rows violate a primary key, not-null or column type constraint."""


class DataTestsFailed(DataQualityError):
    """At least one data test found failing rows."""
