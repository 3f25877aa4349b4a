"""Backups that rewrites save inside a store, with state files to detect interrupted runs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from idcohort.sources.files import (
    ManagedFolder,
    join_path,
    list_names,
    read_text,
    write_text,
)

_BACKUP_FOLDER = "_rewrites"
_STATE_FILE = "_state"


class IncompleteRewriteError(RuntimeError):
    """Raised when a store may be missing rows because an in-place rewrite has not completed."""


def create_backup_folder(spark: SparkSession, store_path: str) -> ManagedFolder:
    """Create an empty backup folder that readers of the store skip."""
    return ManagedFolder(spark, join_path(store_path, _BACKUP_FOLDER), "copy")


def set_pending(spark: SparkSession, backup_path: str, pending: bool) -> None:
    """Mark a fully written backup as pending or as applied to its store."""
    write_text(
        spark, join_path(backup_path, _STATE_FILE), "pending" if pending else "applied"
    )


def list_backups(spark: SparkSession, store_path: str) -> list[str]:
    """List a store's backup paths. Only interrupted runs leave backups behind."""
    parent = join_path(store_path, _BACKUP_FOLDER)
    return [join_path(parent, name) for name in list_names(spark, parent)]


def list_pending_backups(spark: SparkSession, store_path: str) -> list[str]:
    """List the paths of pending backups, whose rows may be missing from the store."""
    backups = list_backups(spark, store_path)
    return [
        path
        for path in backups
        if read_text(spark, join_path(path, _STATE_FILE)) == "pending"
    ]


def require_no_pending_rewrites(spark: SparkSession, store_path: str) -> None:
    """Raise ``IncompleteRewriteError`` if the store has pending backups and may be missing rows."""
    if list_pending_backups(spark, store_path):
        raise IncompleteRewriteError(
            f"a compaction, erasure or change of fraction of {store_path} has not finished;"
            " run it again before using the store"
        )
