"""Helpers for passing document columns through an operator without colliding with its intermediate columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename every column except ``doc_id`` and ``text`` to a positional alias."""
    return docs.toDF(
        *(_positional_alias(i, name) for i, name in enumerate(docs.columns))
    )


def get_column_alias(docs: DataFrame, name: str) -> str:
    """Return the name that a column has in ``alias_passthrough_columns(docs)``."""
    return _positional_alias(docs.columns.index(name), name)


def restore_passthrough_columns(
    aliased_df: DataFrame, docs: DataFrame, results: Mapping[str, Column]
) -> DataFrame:
    """Undo ``alias_passthrough_columns(docs)`` and add ``results``, replacing same-named columns in position."""
    pending = dict(results)
    restored_columns = [
        pending.pop(name.lower(), F.col(_positional_alias(i, name))).alias(name)
        for i, name in enumerate(docs.columns)
    ]
    return aliased_df.select(
        *restored_columns, *(column.alias(name) for name, column in pending.items())
    )


def rewrite_texts(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text operator, keeping only the original columns and recomputing ``n_chars`` if present."""
    results = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    df = alias_passthrough_columns(docs).drop(
        *(
            _positional_alias(i, name)
            for i, name in enumerate(docs.columns)
            if name in results
        )
    )
    return restore_passthrough_columns(operator(df), docs, results)


def _positional_alias(index: int, name: str) -> str:
    return name if name in ("doc_id", "text") else f"carried_{index}"
