"""Drawing per-class quotas from manifest lines while they arrive.

For every manifest and class the stream remembers two numbers, how many lines were
taken and which was the last; lines that came before are never read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..functions.labels import is_valid_line, line_key, parse_level
from ..operators.sampling import new_cursors, number_within
from ..plans.sql_common import LINES_CTE, with_ctes
from ..session import job_dir, read_table, ship_package
from ..sources.writers import write_table
from .common import append_files, table_stream

TAKEN = "seq bigint, manifest string, label int, image_id string, batch_id bigint"
COLUMNS = ["seq", "manifest", "label", "image_id", "batch_id"]

BEFORE_ALL = -(1 << 63)


class QuotaTaker(StatefulProcessor):
    """Passes on the first lines of a manifest and class until their quota is used up."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("taken", "n bigint, last_seq bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        taken, last = self.state.get() if self.state.exists() else (0, BEFORE_ALL)
        newest, chosen = last, []
        for part in rows:
            quota, part = int(part["most"].iloc[0]), part[part["seq"] > last]
            if quota < 0:  # every line goes on as it comes
                taken, newest = taken + len(part), max([newest, *part["seq"]])
                yield part[COLUMNS]
            elif quota > taken:  # never more than the quota at a time
                chosen = [pd.concat([*chosen, part]).nsmallest(quota - taken, "seq")]
        for part in chosen:
            taken, newest = taken + len(part), max([newest, *part["seq"]])
            yield part[COLUMNS]
        self.state.update((int(taken), int(newest)))

    def close(self) -> None:
        pass


def keyed_state_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` whose streams may keep state of their own, which needs the RocksDB store."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return session


def take_quotas(lines: DataFrame, cursor: DataFrame, quotas: DataFrame) -> DataFrame:
    """Of a stream of manifest ``lines``, each class's next ``quota`` usable ones per manifest.

    Lines of one manifest arrive in the order of ``seq``. The drawing starts after
    the ``cursor`` row with the highest batch_id. A negative quota takes all lines, 0 or none takes none.
    """
    current = (cursor.groupBy("manifest", F.col("label").cast("int").alias("label"))
               .agg(F.max("batch_id").alias("batch_id"), F.max_by("last_seq", "batch_id").alias("last_seq")))
    wanted = quotas.where("quota <> 0").select(F.col("label").cast("int").alias("label"), F.col("quota").alias("most"))
    label = parse_level(F.col("level"))
    usable = lines.where(is_valid_line(F.col("file_name"), label)).select(
        "seq", "manifest", label.alias("label"), line_key(F.col("file_name")).alias("image_id"))
    pending = (usable.join(wanted, "label").join(current, ["manifest", "label"], "left")
               .where("last_seq IS NULL OR seq > last_seq")
               .select("seq", "manifest", "label", "image_id", "most", (F.coalesce("batch_id", F.lit(0)) + 1).alias("batch_id")))
    return pending.groupBy("manifest", "label").transformWithStateInPandas(
        QuotaTaker(), TAKEN, outputMode="Append", timeMode="None")


def stream_class_extraction(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Take each class's quota from arriving manifest lines, continuing after the stored cursors.

    Taken lines are appended to a table as they arrive. Run again, the job goes on
    where it stopped. Returns all taken lines, numbered within manifest and class,
    and writes the cursors from which a later extraction continues.
    """
    spark = keyed_state_session(spark)
    ship_package(spark)
    base = job_dir(spark, "stream_class_extraction", data_dir)
    lines = table_stream(spark, data_dir, "grade_manifest", files_per_batch)
    taken = take_quotas(lines, read_table(spark, data_dir, "extract_cursor"), read_table(spark, data_dir, "class_quotas"))
    append_files(taken, f"{base}/taken", f"{base}/checkpoint")
    done = spark.read.schema(TAKEN).parquet(f"{base}/taken")
    write_table(new_cursors(done), f"{base}/cursors", mode="overwrite")
    return number_within(done.drop("batch_id"), ["manifest", "label"], ["seq"], "rank").select("seq", "manifest", "label", "image_id", "rank")


STREAM_CLASS_EXTRACTION_SQL = with_ctes(LINES_CTE) + r"""
, cur AS (SELECT manifest, label, arg_max(last_seq, batch_id) AS ls FROM extract_cursor GROUP BY manifest, label),
r AS (SELECT v.*, ROW_NUMBER() OVER (PARTITION BY v.manifest, v.label ORDER BY v.seq) AS rk
      FROM valid v LEFT JOIN cur c ON v.manifest = c.manifest AND v.label = c.label WHERE c.ls IS NULL OR v.seq > c.ls)
SELECT r.seq, r.manifest, r.label, r.key AS image_id, r.rk AS rank
FROM r JOIN class_quotas q ON r.label = q.label WHERE q.quota < 0 OR r.rk <= q.quota
"""
