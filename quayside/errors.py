"""Exceptions raised by Quayside jobs."""


class QuaysideError(Exception):
    """Base exception for jobs that abort to avoid data loss, duplication or corruption."""


class UnreadableObjectError(QuaysideError):
    """A CSV object is missing, has no header, or has an unterminated quoted field."""


class FolderInUseError(QuaysideError):
    """An output directory contains data that the job must not overwrite."""


class TableError(QuaysideError):
    """A table is missing, belongs to another warehouse or does not support the requested change."""


class SchemaMismatchError(TableError):
    """The input columns or types do not match the target table's schema."""


class ConcurrentWriteError(TableError):
    """Another writer modified the table before this write could commit."""


class SqlStatementError(QuaysideError):
    """A statement in a SQL script failed, and the remaining statements were skipped."""


class CheckpointMismatchError(QuaysideError):
    """A streaming checkpoint and its target table disagree on which batches were loaded."""
