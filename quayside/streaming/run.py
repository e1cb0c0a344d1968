"""Run streaming queries with exactly-once writes to their target tables across restarts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.errors import CheckpointMismatchError
from quayside.operators.rows import empty_dataframe
from quayside.session import get_state_partition_count, session_defaults
from quayside.storage import SharedPath
from quayside.warehouse import FileTable, Table, VersionedTable
from quayside.warehouse.versioned import STREAM_BATCH, CommitMetadata

# Commits a micro-batch to a table as a single version with the given commit metadata.
CommitFn = Callable[[DataFrame, CommitMetadata], object]

_STREAM_DEFAULTS = {
    # Keep state on disk instead of the JVM heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read to every write and is only used for a metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With isolation enabled, each query recompiles its code and starts its own Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Trigger, checkpoint and table maintenance settings for a streaming query.

    The query runs one micro-batch per interval until stopped. With ``drain``, it processes all
    available input and then stops.

    The checkpoint is stored in a subdirectory of ``checkpoint`` named after the table ID, so a
    dropped and recreated table gets a new checkpoint and starts from the beginning. Versioned
    tables are compacted every ``compact_every`` batches, and files superseded by the stream
    itself are cleaned up after ``keep_versions`` versions.
    """

    checkpoint: str
    drain: bool = False
    interval_seconds: int = 10
    compact_every: int = 360
    keep_versions: int = 360

    def append(self, df: DataFrame, table: Table | VersionedTable) -> StreamingQuery:
        """Create the table if it does not exist and append each micro-batch atomically."""
        table.create(df.schema)
        if isinstance(table, VersionedTable):
            return self.commit_batches(df, {table: table.append})
        writer = df.writeStream.outputMode("append")
        if isinstance(table, FileTable):
            # Avoid Spark's file sink: its metadata log would hide files from other writers.
            table.admit_stream()
            return self._start(
                writer.foreachBatch(table.append_stream_batch),
                [table],
                DataStreamWriter.start,
            )
        return self._start(
            writer,
            [table],
            lambda stream_writer: stream_writer.toTable(
                str(table.name), table.table_format
            ),
        )

    def commit_batches(
        self,
        df: DataFrame,
        commit_fns: Mapping[VersionedTable, CommitFn],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes every micro-batch to each table's commit function.

        Each table commits the batch ID atomically with the data. If the query stops between two
        tables, the batch is replayed and written only to the tables that have not committed it.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Rebind to the caller's session, since the streaming session may have AQE disabled.
            batch_df = empty_dataframe(df.sparkSession, batch_df.schema).unionByName(
                batch_df
            )
            pending_tables = [
                table for table in commit_fns if table.last_stream_batch() < batch_id
            ]
            if not pending_tables:
                # Force evaluation even if no table needs the batch, or its state is not committed.
                batch_df.write.format("noop").mode("append").save()
            if len(pending_tables) > 1:
                batch_df.persist()
            try:
                for table in pending_tables:
                    commit_fns[table](batch_df, {STREAM_BATCH: batch_id})
                    self._tidy(table, batch_id)
            finally:
                batch_df.unpersist()

        writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self._start(writer, list(commit_fns), DataStreamWriter.start)

    def checkpoint_of(self, table: Table | VersionedTable) -> SharedPath:
        return SharedPath(table.spark, self.checkpoint) / table.identity()

    def _tidy(self, table: VersionedTable, batch_id: int) -> None:
        if (batch_id + 1) % self.compact_every == 0:
            table.compact()
        table.release_own_loads(self.keep_versions)

    def _start(
        self,
        writer: DataStreamWriter,
        tables: Sequence[Table | VersionedTable],
        start_query: Callable[[DataStreamWriter], StreamingQuery],
    ) -> StreamingQuery:
        spark = tables[0].spark
        checkpoint = self.checkpoint_of(tables[0])
        _require_checkpoint_in_sync(checkpoint, tables)
        trigger = (
            {"availableNow": True}
            if self.drain
            else {"processingTime": f"{self.interval_seconds} seconds"}
        )
        state_partition_conf = {
            "spark.sql.shuffle.partitions": str(get_state_partition_count(spark))
        }
        # A query copies the session config when it starts.
        with session_defaults(spark, _STREAM_DEFAULTS | state_partition_conf):
            return start_query(
                writer.option("checkpointLocation", checkpoint.uri).trigger(**trigger)
            )


def _get_last_batch_id(log_dir: SharedPath) -> int:
    """Return the latest batch ID in a checkpoint log, or -1 if the log is empty."""
    return max((int(name) for name in log_dir.names() if name.isdigit()), default=-1)


def _require_checkpoint_in_sync(
    checkpoint: SharedPath, tables: Sequence[Table | VersionedTable]
) -> None:
    """Raise if a table is ahead of the checkpoint (would skip new batches) or behind it (missing old ones)."""
    last_committed_id = _get_last_batch_id(checkpoint / "commits")
    last_started_id = _get_last_batch_id(checkpoint / "offsets")
    for table in tables:
        table_batch_id = table.last_stream_batch()
        if (
            table_batch_id is not None
            and not last_committed_id <= table_batch_id <= last_started_id
        ):
            raise CheckpointMismatchError(
                f"{table.name} holds {table_batch_id + 1} batches but {checkpoint} has finished {last_committed_id + 1}: "
                "name the checkpoint that filled this table, or drop the table and load it again"
            )


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, propagating any failure. Stop the query if interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
