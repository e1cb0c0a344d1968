"""Boilerplate line removal, backed by an incremental index of line hashes.

The index is an LSM-style set of sorted runs organised in levels. For each hash, a run stores its document
count and its owner, the document with the largest id. Each new batch is sort-merge anti-joined with the
runs to drop entries that cannot change the result, and the rest is written as a level-0 run. A full level
is compacted into one run of the next level, so an entry is rewritten only about log(batches) times.
All runs share the same bucketing and sort order, so the join shuffles only the batch.
"""

import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quayside.errors import QuaysideError
from quayside.functions.ranges import in_range
from quayside.llm.arrays import to_list_array
from quayside.llm.documents import (
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from quayside.llm.tasks import Columns, map_texts, make_text_udf
from quayside.operators.skew import salted_join
from quayside.session import get_state_partition_count
from quayside.storage import SharedPath, materialize, scratch_folder

_WHITESPACE = " \t\n\v\f\r"
_RUN_SCHEMA = "line_hash binary, n_docs bigint, owner bigint"


@dataclass(frozen=True)
class BoilerplateRule:
    """A line is boilerplate if its key has at least ``min_chars`` code points and occurs in ``min_docs`` documents.

    Text is split on line feeds. A line's key is the line trimmed of ASCII whitespace, with A-Z lowercased.
    """

    min_chars: int = 40
    min_docs: int = 5

    def sightings(self, docs: DataFrame) -> DataFrame:
        """Return the distinct ``doc_id`` and 128-bit ``line_hash`` pairs for keys that meet ``min_chars``."""
        valid_docs = docs.select("doc_id", "text").dropna()
        return map_texts(
            valid_docs, self._sight, "doc_id long, line_hash binary"
        ).distinct()

    def _hashes(self, lines: pa.Array) -> tuple[np.ndarray, list[bytes]]:
        """Return the positions and key hashes of the lines whose keys meet ``min_chars``."""
        keys = pc.ascii_lower(pc.ascii_trim(lines, _WHITESPACE))
        positions = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= self.min_chars)
        return positions, list(
            map(
                xxh3_128_digest,
                keys.take(positions).cast(pa.large_binary()).to_pylist(),
            )
        )

    def _sight(self, batch: pa.RecordBatch) -> Columns:
        lines = pc.split_pattern(batch["text"], "\n")
        positions, hashes = self._hashes(lines.flatten())
        return (
            batch["doc_id"].take(lines.value_parent_indices().take(positions)),
            hashes,
        )

    def strip(self, texts: pa.Array, hashes_to_drop: pa.Array) -> Columns:
        """Remove the lines whose hashes are listed for each text. Return the texts and dropped line counts."""
        line_lists = pc.split_pattern(texts, "\n")
        lines = line_lists.flatten()
        text_indices = line_lists.value_parent_indices().to_numpy()
        drop_pairs = set(
            zip(
                pc.list_parent_indices(hashes_to_drop).to_pylist(),
                hashes_to_drop.flatten().to_pylist(),
            )
        )
        positions, hashes = self._hashes(lines)
        keep_mask = np.ones(len(lines), bool)
        keep_mask[positions] = [
            pair not in drop_pairs
            for pair in zip(text_indices[positions].tolist(), hashes)
        ]
        remaining = to_list_array(
            lines.filter(keep_mask),
            np.bincount(text_indices[keep_mask], minlength=len(texts)),
        )
        n_dropped = np.bincount(text_indices[~keep_mask], minlength=len(texts))
        return pc.binary_join(remaining, pa.scalar("\n", texts.type)), n_dropped


class LineIndex:
    """An incremental line hash index, persisted in a shared folder so that a later session can resume it.

    Batches may arrive in any order, but each document must belong to only one. A batch is committed when
    its manifest is written, so a failed batch can be retried. Compacted runs are not deleted from storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: BoilerplateRule = BoilerplateRule(),
        runs_per_level: int = 3,
    ):
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        self.spark = spark
        self.rule = rule
        self.runs_per_level = runs_per_level
        self.folder = SharedPath(spark, folder).qualified()
        n_buckets = get_state_partition_count(spark)
        self._manifest = {
            "rule": asdict(rule),
            "n_buckets": n_buckets,
            "n_batches": 0,
            "levels": [],
        }
        if manifest_names := [
            name
            for name in (self.folder / "manifests").names()
            if name.endswith(".json")
        ]:
            self._manifest = (
                self.folder / "manifests" / manifest_names[-1]
            ).read_json()
        if self._manifest["rule"] != asdict(rule):
            raise QuaysideError(
                f"the index in {folder} was built under the rule {self._manifest['rule']}"
            )

    @property
    def levels(self) -> list[list[str]]:
        """The names of the active runs in each level."""
        return [list(level) for level in self._manifest["levels"]]

    def add(self, docs: DataFrame) -> None:
        """Index the lines of a batch of documents."""
        self.add_sightings(self.rule.sightings(docs))

    def add_sightings(self, occurrences: DataFrame) -> None:
        """Index a batch of line occurrences already hashed by ``BoilerplateRule.sightings``."""
        entries = occurrences.groupBy("line_hash").agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("owner")
        )
        entries = entries.repartition(self._manifest["n_buckets"], "line_hash")
        for run in map(self._open, chain(*self.levels)):
            known_boilerplate = run.filter(run.n_docs >= self.rule.min_docs).hint(
                "merge"
            )
            is_redundant = (entries.line_hash == known_boilerplate.line_hash) & (
                entries.owner <= known_boilerplate.owner
            )
            entries = entries.join(known_boilerplate, is_redundant, "left_anti")

        levels, runs_to_compact = self.levels, []
        for level in levels:
            if len(level) + 1 < self.runs_per_level:
                break
            runs_to_compact += level
            level.clear()
        else:
            levels.append(level := [])
        level.append(
            self._write(
                _merge_index_entries(entries.unionByName(self._read(runs_to_compact)))
                if runs_to_compact
                else entries
            )
        )

        manifest = {
            **self._manifest,
            "n_batches": self._manifest["n_batches"] + 1,
            "levels": levels,
        }
        (self.folder / "manifests" / f"{manifest['n_batches']:012}.json").create_json(
            manifest
        )
        self._manifest = manifest

    def boilerplate(self) -> DataFrame:
        """Return the ``line_hash`` and ``owner`` of every key that occurs in at least ``min_docs`` documents."""
        totals = _merge_index_entries(self._read(chain(*self.levels)))
        return totals.filter(totals.n_docs >= self.rule.min_docs).select(
            "line_hash", "owner"
        )

    def surplus(self, occurrences: DataFrame) -> DataFrame:
        """Filter materialized occurrences to boilerplate outside its owner. Salting spreads hot keys across tasks."""
        return salted_join(
            occurrences, materialize(self.boilerplate()), ["line_hash"]
        ).filter("doc_id != owner")

    def clean(self, docs: DataFrame, occurrences: DataFrame | None = None) -> DataFrame:
        """Remove the boilerplate indexed so far from documents, as described in ``drop_repeated_lines``.

        Line ``occurrences`` are computed from ``docs`` unless materialized ones are passed.
        """
        occurrences = (
            materialize(self.rule.sightings(docs))
            if occurrences is None
            else occurrences
        )
        hashes_to_drop = (
            self.surplus(occurrences)
            .groupBy("doc_id")
            .agg(F.collect_list("line_hash").alias("unwanted"))
        )
        strip_udf = make_text_udf(
            self.spark, self.rule.strip, "text string, n_dropped long"
        )
        has_lines_to_drop = F.col("unwanted").isNotNull()
        df = alias_passthrough_columns(docs).join(hashes_to_drop, "doc_id", "left")
        df = df.withColumn(
            "stripped", strip_udf(F.when(has_lines_to_drop, F.col("text")), "unwanted")
        )
        n_line_feeds = F.octet_length("text") - F.octet_length(
            F.replace("text", F.lit("\n"))
        )
        output_columns = {
            "text": F.when(has_lines_to_drop, df.stripped.text).otherwise(df.text),
            "n_lines": F.coalesce(n_line_feeds, F.lit(0)).cast("long") + 1,
            "n_dropped": df.stripped.n_dropped,
        }
        return restore_passthrough_columns(df, docs, output_columns)

    def _read(self, names: Iterable[str]) -> DataFrame:
        """Read runs as plain Parquet, because Spark 4.1 wrongly treats a union of bucketed scans as partitioned."""
        return self.spark.read.schema(_RUN_SCHEMA).parquet(
            *(str(self.folder / name) for name in names)
        )

    def _write(self, entries: DataFrame) -> str:
        """Write a run and return its name. Spark only buckets tables, so this uses a short-lived external table."""
        name = f"run_{uuid.uuid4().hex}"
        n_buckets = self._manifest["n_buckets"]
        writer = (
            entries.repartition(n_buckets, "line_hash")
            .write.bucketBy(n_buckets, "line_hash")
            .sortBy("line_hash")
        )
        writer.saveAsTable(name, format="parquet", path=str(self.folder / name))
        self.spark.sql(f"DROP TABLE {name}")
        return name

    def _open(self, name: str) -> DataFrame:
        """Read a run with its bucketing visible to the planner. The DataFrame stays valid after the table is dropped."""
        table = f"run_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash) "
            f"INTO {self._manifest['n_buckets']} BUCKETS LOCATION :folder",
            args={"folder": str(self.folder / name)},
        )
        run = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return run


def _merge_index_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("line_hash").agg(
        F.sum("n_docs").alias("n_docs"), F.max("owner").alias("owner")
    )


def drop_repeated_lines(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule(), n_batches: int = 4
) -> DataFrame:
    """Remove boilerplate lines from ``text``, keeping each only in the largest ``doc_id`` that contains it.

    The corpus is loaded into a new index in ``n_batches`` id ranges, highest first so that owners are
    resolved early; the result does not depend on the batch count. Input columns are preserved, and
    ``n_lines`` (counted before removal) and ``n_dropped`` are added, replacing any columns of those names.
    A null text counts as one empty line and stays null. Rows sharing an id count as one document, and all
    are returned. Rows with a null id are not indexed and their text is left unchanged.
    """
    spark = docs.sparkSession
    occurrences = materialize(rule.sightings(docs))
    min_id, max_id = occurrences.agg(F.min("doc_id"), F.max("doc_id")).first()
    index = LineIndex(spark, scratch_folder(spark), rule)
    if min_id is not None:
        lower_bounds = sorted(
            {
                min_id + (max_id - min_id + 1) * idx // n_batches
                for idx in range(n_batches)
            }
        )
        for start, end in reversed(list(pairwise([*lower_bounds, None]))):
            index.add_sightings(
                occurrences.filter(in_range(F.col("doc_id"), start, end))
            )
    return index.clean(docs, occurrences)
