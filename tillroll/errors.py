"""Exceptions raised by the jobs' own checks, before Spark or a database would report a failure."""


class MissingInputError(LookupError):
    """A required file, table or staged run does not exist."""


class MissingColumnsError(ValueError):
    """An input is missing required columns."""


class SchemaMismatchError(ValueError):
    """An existing table's columns or types differ from the schema being written."""


class IncompleteLoadError(RuntimeError):
    """The rows loaded into a database do not match the rows that were sent."""


class ConcurrentWriteError(RuntimeError):
    """Another writer modified a stored table during this write."""


class MalformedFileError(ValueError):
    """A file that must be well-formed contains a line with an unclosed or stray quote."""


class ReconciliationError(RuntimeError):
    """A job's accepted and rejected records do not add up to its input."""


class IncompleteErasureError(RuntimeError):
    """Erased values are no longer visible to readers, but may remain in files that the library must not delete."""
