"""A versioned table with keyed upserts whose cost scales with the change size, not the table size."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from quayside.operators.rows import as_schema, quote_name
from quayside.storage import SharedPath
from quayside.warehouse.names import TableName
from quayside.warehouse.tables import require_matching_schema
from quayside.warehouse.versioned import (
    LOAD_NO,
    TARGET_FILE_BYTES,
    CommitMetadata,
    FileGroup,
    TableVersion,
    VersionedTable,
)

_TOMBSTONE_COLUMN = "is_removed"


class UpsertTable(VersionedTable):
    """A merge-on-read table with one row per key, for streams where a full rewrite per batch is too expensive.

    Each batch writes a delta of changed rows and tombstones, and reads return the latest record
    for each key. Deltas are merged into the base file group once their total size reaches both
    the base size and ``merge_threshold_bytes``, which keeps amortized write amplification low.
    """

    KIND = "upsert"

    def __init__(
        self,
        root: SharedPath,
        name: TableName,
        merge_threshold_bytes: int = TARGET_FILE_BYTES,
    ):
        super().__init__(root, name)
        self._fold_above_bytes = merge_threshold_bytes

    def create(self, schema: StructType | str, keys: Sequence[str] = ("id",)) -> None:
        self._create(
            as_schema(schema),
            [StructField(_TOMBSTONE_COLUMN, BooleanType())],
            {"keys": list(keys)},
        )

    def upsert(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        remove_if: Column | None = None,
    ) -> int:
        """Upsert rows and delete the keys of those matching ``remove_if``. Keys must be unique within ``df``."""
        parent_version = self.current()
        require_matching_schema(self.name, parent_version.schema, df.schema)
        delta_df = df.withColumn(
            _TOMBSTONE_COLUMN, F.coalesce(F.lit(remove_if), F.lit(False))
        )
        self._commit(
            parent_version,
            parent_version.pieces + self._write(parent_version, delta_df),
            metadata,
        )

        version = self.current()
        base_size, *delta_sizes = (
            self._folder(version, group).usage().n_bytes for group in version.pieces
        )
        if sum(delta_sizes) < max(base_size, self._fold_above_bytes):
            return version.number
        return self.rewrite(lambda current_df: current_df)

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
        """Merge the delta file groups into one without rewriting the large base file group."""
        parent_version = self.current()
        base_groups = parent_version.pieces[:1]
        delta_groups = parent_version.pieces[1:]
        if len(delta_groups) < 2:
            return parent_version.number
        n_files = math.ceil(
            sum(
                self._folder(parent_version, group).usage().n_bytes
                for group in delta_groups
            )
            / target_file_bytes
        )
        merged_df = self.spark.sql(
            self._newest(parent_version, delta_groups)
        ).repartition(n_files)
        return self._commit(
            parent_version, base_groups + self._write(parent_version, merged_df)
        )

    def _prepare(self, version: TableVersion, df: DataFrame) -> DataFrame:
        return super()._prepare(version, df).withColumn(_TOMBSTONE_COLUMN, F.lit(False))

    def _select(self, version: TableVersion, file_groups: Collection[FileGroup]) -> str:
        return f"SELECT * EXCEPT ({_TOMBSTONE_COLUMN}) FROM ({self._newest(version, file_groups)}) WHERE NOT {_TOMBSTONE_COLUMN}"

    def _newest(self, version: TableVersion, file_groups: Collection[FileGroup]) -> str:
        """Build a query for the latest row or tombstone per key across the given file groups."""
        columns = ", ".join(map(quote_name, [*version.schema.names, _TOMBSTONE_COLUMN]))
        if len(file_groups) < 2:
            return f"SELECT {columns} FROM {self._source(version, file_groups)}"
        keys = ", ".join(map(quote_name, version.notes["keys"]))
        rank_expr = f"row_number() OVER (PARTITION BY {keys} ORDER BY {LOAD_NO} DESC) AS load_rank"
        return f"SELECT {columns} FROM (SELECT *, {rank_expr} FROM {self._source(version, file_groups)}) WHERE load_rank = 1"
