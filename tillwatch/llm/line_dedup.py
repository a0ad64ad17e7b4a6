"""Cross-document line deduplication, backed by an index of levelled sorted runs.

The index is a log-structured merge tree (O'Neil et al., 1996) of Parquet tables. Each run maps a
line hash to its document count (`documents`) and the largest document id (`owner`). All runs use
the same bucketing and sort order, so joins and compactions never shuffle the stored data.
"""

import string
import uuid
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    isnull,
    length,
    lit,
    lower,
    nvl,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from tillwatch.llm.documents import digest, pack_documents, row_key, unpack_documents
from tillwatch.operators.skew import split_by_bloom_filter, salted_join
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources import storage
from tillwatch.sources.tables import materialize
from tillwatch.sources.versions import ManifestStore

_RUN_SCHEMA = "line_hash binary, documents long, owner long"


@dataclass(frozen=True)
class LineRule:
    """Boilerplate thresholds, applied after trimming ASCII whitespace and lowercasing A-Z.

    A normalised line is boilerplate if it has at least `min_length` code points and appears in at
    least `min_documents` documents. It is kept only in the document with the largest id.
    """

    min_length: int = 40
    min_documents: int = 5

    def occurrences(self, docs: DataFrame) -> DataFrame:
        """Return `row_key`, `line_number` and `line_hash` for each line that meets `min_length`."""
        lines = docs.select(row_key(), "text").select(
            "row_key", posexplode(split("text", "\n")).alias("line_number", "line")
        )
        line = col("line")
        # `lower` is much faster but also changes non-ASCII letters, so use it only on ASCII lines.
        key = when(length(line) == octet_length(line), lower(line)).otherwise(
            translate(line, string.ascii_uppercase, string.ascii_lowercase)
        )
        return (
            lines.withColumn("line", btrim(line, lit(string.whitespace)))
            .filter(length(line) >= self.min_length)
            .select("row_key", "line_number", digest(key).alias("line_hash"))
        )


class LineIndex:
    """Single-writer index of the lines in all ingested batches, stored in `folder`.

    A batch becomes visible only when a new manifest lists its run, so an interrupted batch does
    not affect the index. Runs superseded by a compaction are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: LineRule = LineRule(),
        fan_out: int = 4,
    ):
        if fan_out < 2:
            raise ValueError("A compaction must merge at least two runs.")
        self._spark = spark
        self._folder = folder
        self._rule = rule
        self._fan_out = fan_out
        self._manifests = ManifestStore(spark, folder)
        initial_state = {
            "rule": asdict(rule),
            "buckets": get_shuffle_partitions(spark),
            "batches": [],
            "runs": {},
        }
        self._state = self._manifests.latest(initial_state)
        if self._state["rule"] != asdict(rule):
            raise ValueError(
                f"The index in {folder} was built for {self._state['rule']}."
            )

    @property
    def levels(self) -> list[int]:
        """The level of each active run, oldest first. A level-n run covers fan_out ** n batches."""
        return list(self._state["runs"].values())

    def ingest(self, docs: DataFrame, batch_id: str) -> DataFrame:
        """Index a batch of new documents and return it with all known boilerplate removed."""
        occurrences = materialize(self._rule.occurrences(docs))
        self.add(occurrences, batch_id)
        return self.clean(docs, occurrences)

    def add(self, occurrences: DataFrame, batch_id: str) -> None:
        """Write a batch's lines as a new run. No-op if `batch_id` was already added.

        A sort-merge anti-join against each run first drops known boilerplate whose owner would not
        change, so it is not stored again. All rows with the same id must be in the same batch.
        """
        if batch_id in self._state["batches"]:
            return
        delta = (
            occurrences.select(
                "line_hash", col("row_key.doc_id").cast("long").alias("owner")
            )
            .distinct()
            .withColumn("documents", lit(1))
            .transform(_merged)
            .repartition(self._state["buckets"], "line_hash")
            .alias("new")
        )
        is_redundant = (
            (col("run.line_hash") == col("new.line_hash"))
            & (col("run.documents") >= self._rule.min_documents)
            & (col("run.owner") >= col("new.owner"))
        )
        for run in self._state["runs"]:
            delta = delta.join(
                self._read(run).alias("run").hint("merge"), is_redundant, "left_anti"
            )

        runs, level = self._state["runs"] | {self._write(delta): 0}, 0
        while (
            len(to_compact := [run for run in runs if runs[run] == level])
            >= self._fan_out
        ):
            level += 1
            compacted = self._write(self._combined(to_compact))
            runs = {run: runs[run] for run in runs if run not in to_compact} | {
                compacted: level
            }
        state = self._state | {
            "batches": [*self._state["batches"], batch_id],
            "runs": runs,
        }
        self._manifests.commit(state)
        self._state = state

    def boilerplate(self) -> DataFrame:
        """Return `line_hash` and `owner` for each indexed line that meets `min_documents`."""
        totals = self._combined(list(self._state["runs"]))
        return totals.filter(col("documents") >= self._rule.min_documents).drop(
            "documents"
        )

    def clean(
        self, docs: DataFrame, occurrences: DataFrame, counts: bool = True
    ) -> DataFrame:
        """Remove boilerplate from `text`; `counts` adds `n_lines` (before removal) and `n_dropped`.

        Bloom filters exclude non-boilerplate lines and unaffected documents before the joins.
        """
        boilerplate = materialize(self.boilerplate())
        candidate_lines, _ = split_by_bloom_filter(
            occurrences, "line_hash", boilerplate
        )
        dropped = materialize(
            salted_join(candidate_lines, boilerplate, ["line_hash"])
            .filter(~col("row_key.doc_id").eqNullSafe(col("owner")))
            .groupBy("row_key")
            .agg(collect_set("line_number").alias("dropped"))
        )
        text = col("document.text")
        lines = col("lines")
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        cleaned_text = array_join(transform(kept_indices, lambda i: lines[i]), "\n")
        output_cols = {"text": when(isnull("dropped"), text).otherwise(cleaned_text)}
        if counts:
            output_cols["n_lines"] = size(lines).cast("long")
            output_cols["n_dropped"] = nvl(array_size("dropped"), lit(0)).cast("long")
        split_lines = split(nvl(text, lit("")), "\n")
        candidate_docs, unaffected = split_by_bloom_filter(
            pack_documents(docs), "row_key", dropped
        )
        joined = candidate_docs.join(dropped, "row_key", "left")
        all_docs = joined.unionByName(unaffected, allowMissingColumns=True)
        return unpack_documents(
            all_docs.withColumn("lines", split_lines), **output_cols
        )

    def _combined(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self._spark.createDataFrame([], _RUN_SCHEMA)
        # Spark 4.1 incorrectly assumes that a columnar union of plain scans is bucket-aligned.
        # Renaming the key forces a row-based union, which does align the buckets.
        entries = [
            self._read(run).withColumnRenamed("line_hash", "key") for run in runs
        ]
        return _merged(reduce(DataFrame.union, entries), "key")

    def _write(self, df: DataFrame) -> str:
        run = f"run_{uuid.uuid4().hex}"
        num_buckets = self._state["buckets"]
        writer = df.repartition(num_buckets, "line_hash").write.bucketBy(
            num_buckets, "line_hash"
        )
        writer.sortBy("line_hash").saveAsTable(
            run, "parquet", path=f"{self._folder}/{run}"
        )
        self._spark.sql(f"DROP TABLE {run}")
        return run

    def _read(self, run: str) -> DataFrame:
        """Read a run via a short-lived table, since Spark gets bucketing only from its catalog."""
        table_name = f"run_{uuid.uuid4().hex}"
        location = f"{self._folder}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
            f"SORTED BY (line_hash) INTO {self._state['buckets']} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(table_name).select(
                "line_hash", "documents", "owner"
            )
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def remove_boilerplate_lines(
    docs: DataFrame,
    rule: LineRule = LineRule(),
    *,
    batches: int = 3,
    fan_out: int = 2,
    counts: bool = True,
) -> DataFrame:
    """Remove boilerplate from `text`; `counts` adds `n_lines` (before removal) and `n_dropped`.

    The corpus is loaded into a new index in `batches` batches. Cleaning runs after the last one,
    because a later batch can still turn an earlier line into boilerplate. The result does not
    depend on the number of batches.

    Every row is returned, even if all its lines are removed. Null or empty text counts as one
    empty line and is unchanged. Rows with the same id count as one document, as do all rows with a
    null id, which sorts below every other id. The owner keeps all of its copies of a line.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, storage.create_scratch_dir(spark), rule, fan_out)
    occurrences = materialize(rule.occurrences(docs))
    for batch_id in range(batches):
        in_batch = pmod(xxhash64("row_key.doc_id"), lit(batches)) == batch_id
        index.add(occurrences.filter(in_batch), str(batch_id))
    return index.clean(docs, occurrences, counts)


def _merged(entries: DataFrame, key: str = "line_hash") -> DataFrame:
    agg_exprs = F.sum("documents").alias("documents"), F.max("owner").alias("owner")
    return entries.groupBy(col(key).alias("line_hash")).agg(*agg_exprs)
