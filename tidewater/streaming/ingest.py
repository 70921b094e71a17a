"""Restart-safe ingestion of a message log, with read positions in a SQL table.

Every job is a ``foreachBatch`` over a log stream. Per micro-batch it

1. loads the group's stored positions (one row per partition) and applies the
   expiry policy against the retention marks,
2. keeps the records at or above each partition's start, each record once,
3. skips the batch if nothing is left,
4. writes its output, and
5. stores ``next_offset = largest offset read + 1`` per partition -- computed
   before any filtering of malformed messages, so they are not read again.

Positions make a replay harmless: records below a stored position are skipped,
so a micro-batch that Spark re-runs after a crash, or redelivered copies in a
later batch, do not land again. Transactional jobs write and advance the
positions in one transaction with a compare-and-set (see ``sinks.jdbc``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.decode import utf8_text
from tidewater.functions.split import split_space
from tidewater.functions.time import interval_start
from tidewater.operators import orders, words
from tidewater.sinks import jdbc
from tidewater.sinks.tables import append_new_records
from tidewater.sinks.text import print_preview
from tidewater.sources.jdbc import JdbcTarget


class ExpiredPosition(RuntimeError):
    """A stored position lies below the earliest retained offset."""


class LogBatchJob:
    """The position bookkeeping shared by the ingestion jobs.

    ``on_expired``: ``clamp``, ``fail`` or ``skip``; ``on_missing``:
    ``earliest`` (read the whole partition) or ``skip`` (a reader that starts
    at the log end: on a live Kafka source let the source start at ``latest``
    and use ``earliest`` here, so new records are read). ``marks`` is a
    ``(topic, partition, earliest_offset)`` frame, read again every batch.
    ``before_commit`` runs after the output is written and before the
    positions are stored (for metrics, or to test a crash at that point).
    """

    def __init__(self, store: jdbc.OffsetStore, group: str, topic: str,
                 on_expired: str = "clamp", on_missing: str = "earliest",
                 marks: DataFrame | None = None,
                 before_commit: Callable[[int], None] | None = None):
        self.store, self.group, self.topic = store, group, topic
        self.on_expired, self.on_missing = on_expired, on_missing
        self.marks, self.before_commit = marks, before_commit

    def starts(self, stored: dict[int, int]) -> dict[int, int]:
        earliest = {}
        if self.marks is not None:
            earliest = {int(r[0]): int(r[1]) for r in self.marks
                        .filter(F.col("topic") == self.topic)
                        .select("partition", "earliest_offset").collect()}
        out = {}
        for part, pos in stored.items():
            e = earliest.get(part)
            if e is not None and pos < e:
                if self.on_expired == "fail":
                    raise ExpiredPosition(f"{self.group}/{self.topic}/{part}: {pos} < {e}")
                if self.on_expired == "skip":
                    continue
                pos = e
            out[part] = pos
        return out

    def select(self, batch: DataFrame, starts: dict[int, int]) -> DataFrame:
        spark = batch.sparkSession
        recs = batch.filter(F.col("topic") == self.topic)
        if starts:
            s = spark.createDataFrame(list(starts.items()), "partition int, start_offset bigint")
            how = "left" if self.on_missing == "earliest" else "inner"
            recs = recs.join(F.broadcast(s), "partition", how)
            keep = F.col("offset") >= F.col("start_offset")
            if self.on_missing == "earliest":
                keep = F.col("start_offset").isNull() | keep
            recs = recs.filter(keep).drop("start_offset")
        elif self.on_missing == "skip":
            recs = recs.filter(F.lit(False))  # no partition has a position: read nothing
        return recs.distinct()

    def run(self, batch: DataFrame, batch_id: int,
            write: Callable[[DataFrame, dict[int, int], dict[int, int]], None]) -> None:
        stored = self.store.load(self.group, self.topic)
        recs = self.select(batch, self.starts(stored)).persist()
        try:
            ends = {int(r[0]): int(r[1]) for r in recs.groupBy("partition")
                    .agg(F.max("offset") + 1).collect()}
            if not ends:
                return
            write(recs, stored, ends)
        finally:
            recs.unpersist()

    def commit(self, stored, ends, batch_id, write_in_tx=None):
        if self.before_commit is not None and write_in_tx is None:
            self.before_commit(batch_id)
        self.store.commit(self.group, self.topic, stored, ends, write_in_tx)


def _start(stream: DataFrame, checkpoint: str, fn, trigger: dict | None) -> StreamingQuery:
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


COUNT_COLUMNS = {"batch_start": "TIMESTAMP", "n": "BIGINT"}


def resumable_count(stream: DataFrame, job: LogBatchJob, target: JdbcTarget, table: str,
                    checkpoint: str, length: str = "2 seconds",
                    trigger: dict | None = None) -> StreamingQuery:
    """Records per interval of record time, added to ``table`` together with the positions."""
    spark = stream.sparkSession
    with jdbc.connection(spark, target) as c:
        jdbc.create_table(c, table, COUNT_COLUMNS, ["batch_start"])

    def each(batch: DataFrame, batch_id: int) -> None:
        def write(recs, stored, ends):
            counts = recs.groupBy(interval_start("timestamp", length).alias("batch_start")) \
                .agg(F.count(F.lit(1)).alias("n"))
            staging = jdbc.stage(counts, target)
            try:
                def tx(conn):
                    jdbc.merge_staged(conn, table, staging, ["batch_start"], COUNT_COLUMNS,
                                      add=["n"])
                    if job.before_commit is not None:
                        job.before_commit(batch_id)
                job.commit(stored, ends, batch_id, tx)
            finally:
                with jdbc.connection(spark, target, transactional=False) as c:
                    jdbc.drop_table(c, staging)
        job.run(batch, batch_id, write)

    return _start(stream, checkpoint, each, trigger)


REGISTRY_COLUMNS = {"orderid": "VARCHAR(1024)", "name": jdbc.VARCHAR}
PARTITION_WINNER_COLUMNS = {"orderid": "VARCHAR(1024)", "partition": "INTEGER",
                            "offset": "BIGINT", "ts": "TIMESTAMP", "name": jdbc.VARCHAR}


def _same_id(a: str, b: str) -> str:
    q = jdbc.q
    return f"{a}.{q('orderid')} = {b}.{q('orderid')} AND LENGTH({a}.{q('orderid')}) = LENGTH({b}.{q('orderid')})"


def _apply_winners(conn, table: str, staging: str) -> None:
    """Upsert the staged winners per partition, and the name of every order id among them."""
    by_part, q, mysql = f"{table}_by_partition", jdbc.q, jdbc.is_mysql(conn)
    src = jdbc.dedupe_staged(conn, staging, PARTITION_WINNER_COLUMNS)
    jdbc.execute(conn, jdbc.merge_sql(by_part, src, ["orderid", "partition"], PARTITION_WINNER_COLUMNS,
                                      newer="offset", mysql=mysql))
    names = f"{staging}_n"
    jdbc.create_table(conn, names, REGISTRY_COLUMNS)
    jdbc.execute(conn, f"INSERT INTO {q(names)} ({q('orderid')}, {q('name')}) "
                       f"SELECT w.{q('orderid')}, w.{q('name')} FROM {q(by_part)} w "
                       f"WHERE EXISTS (SELECT 1 FROM {q(src)} s WHERE {_same_id('s', 'w')}) "
                       f"AND NOT EXISTS (SELECT 1 FROM {q(by_part)} v WHERE {_same_id('v', 'w')} "
                       f"AND (v.{q('ts')} > w.{q('ts')} OR (v.{q('ts')} = w.{q('ts')} "
                       f"AND v.{q('partition')} > w.{q('partition')})))")
    jdbc.execute(conn, jdbc.merge_sql(table, names, ["orderid"], REGISTRY_COLUMNS, mysql=mysql))
    jdbc.drop_table(conn, names)
    jdbc.drop_table(conn, src)


def _create_registry(spark, target: JdbcTarget, table: str) -> None:
    with jdbc.connection(spark, target) as c:
        jdbc.create_table(c, table, REGISTRY_COLUMNS, ["orderid"])
        jdbc.create_table(c, f"{table}_by_partition", PARTITION_WINNER_COLUMNS, ["orderid", "partition"])


def _upsert_orders(recs: DataFrame, target: JdbcTarget, table: str) -> None:
    """Bring the winning names of ``recs`` into the registry; doing it again changes nothing."""
    per_part = (orders.parse_orders(recs).groupBy("orderid", "partition")
                .agg(F.max_by(F.struct("offset", F.col("timestamp").alias("ts"), "name"), F.col("offset")).alias("w"))
                .select("orderid", "partition", "w.offset", "w.ts", "w.name"))
    staging = jdbc.stage(per_part, target)
    try:
        with jdbc.connection(recs.sparkSession, target) as conn:
            _apply_winners(conn, table, staging)
    finally:
        with jdbc.connection(recs.sparkSession, target, transactional=False) as c:
            jdbc.drop_table(c, staging)


def ingest_idempotent(stream: DataFrame, job: LogBatchJob, target: JdbcTarget, table: str,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert the winning name per order id, then store the positions.

    The winner is the highest offset within a partition, then across
    partitions the latest timestamp, then the higher partition. That rule is
    not a single order a newer batch could simply overwrite with (a late
    record can win its partition yet lose across partitions), so the job keeps
    each (order id, partition) winner in ``{table}_by_partition`` and
    recomputes the name of every order id a batch touches from them. The
    upsert is idempotent, so a crash between it and the position commit only
    replays writes that leave the tables as they are.
    """
    _create_registry(stream.sparkSession, target, table)

    def each(batch: DataFrame, batch_id: int) -> None:
        def write(recs, stored, ends):
            _upsert_orders(recs, target, table)
            job.commit(stored, ends, batch_id)
        job.run(batch, batch_id, write)

    return _start(stream, checkpoint, each, trigger)


AUDIT_COLUMNS = {"partition": "INTEGER", "from_offset": "BIGINT", "until_offset": "BIGINT", "n_read": "BIGINT",
                 "n_null": "BIGINT", "n_no_comma": "BIGINT", "n_missing_field": "BIGINT", "n_won": "BIGINT",
                 "n_superseded": "BIGINT"}


def ingest_orders_audited(stream: DataFrame, job: LogBatchJob, target: JdbcTarget, table: str, quarantine: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The idempotent ingest without silent losses: what can't be parsed is kept, and every record is counted.

    Per batch the malformed records go to the Parquet table at ``quarantine`` (topic,
    partition, offset, reason, value: the original bytes), the winning names to the
    registry ``table``, and the counts of each partition to ``{table}_audit``, together with
    the positions. Each write can be repeated without a trace, so a crash between any two
    of them changes nothing after the replay.
    """
    spark, audit = stream.sparkSession, f"{table}_audit"
    _create_registry(spark, target, table)
    with jdbc.connection(spark, target) as c:
        jdbc.create_table(c, audit, AUDIT_COLUMNS, ["partition", "from_offset"])

    def each(batch: DataFrame, batch_id: int) -> None:
        def write(recs, stored, ends):
            append_new_records(orders.malformed(recs), quarantine)
            _upsert_orders(recs, target, table)
            staging = jdbc.stage(orders.account(recs).select(*AUDIT_COLUMNS), target)
            try:
                def tx(conn):
                    jdbc.merge_staged(conn, audit, staging, ["partition", "from_offset"], AUDIT_COLUMNS)
                    if job.before_commit is not None:
                        job.before_commit(batch_id)
                job.commit(stored, ends, batch_id, tx)
            finally:
                with jdbc.connection(spark, target, transactional=False) as c:
                    jdbc.drop_table(c, staging)
        job.run(batch, batch_id, write)

    return _start(stream, checkpoint, each, trigger)


LEDGER_COLUMNS = {"topic": "VARCHAR(256)", "partition": "INTEGER", "offset": "BIGINT",
                  "name": jdbc.VARCHAR, "id": jdbc.VARCHAR}


def ingest_transactional(stream: DataFrame, job: LogBatchJob, target: JdbcTarget, table: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every record once and advance the positions in the same transaction.

    A malformed record fails the batch before anything is written.
    """
    spark = stream.sparkSession
    with jdbc.connection(spark, target) as c:
        jdbc.create_table(c, table, LEDGER_COLUMNS, ["topic", "partition", "offset"])

    def each(batch: DataFrame, batch_id: int) -> None:
        def write(recs, stored, ends):
            rows = orders.parse_orders(recs, on_malformed="fail", key="id").select(*LEDGER_COLUMNS)
            staging = jdbc.stage(rows, target)
            try:
                def tx(conn):
                    jdbc.insert_select(conn, table, staging, LEDGER_COLUMNS)
                    if job.before_commit is not None:
                        job.before_commit(batch_id)
                job.commit(stored, ends, batch_id, tx)
            finally:
                with jdbc.connection(spark, target, transactional=False) as c:
                    jdbc.drop_table(c, staging)
        job.run(batch, batch_id, write)

    return _start(stream, checkpoint, each, trigger)


WORD_COLUMNS = {"batch_start": "TIMESTAMP", "word": jdbc.VARCHAR, "n": "BIGINT"}


def consumer_group_word_count(stream: DataFrame, job: LogBatchJob, target: JdbcTarget,
                              table: str, checkpoint: str, length: str = "4 seconds",
                              preview_rows: int = 10, trigger: dict | None = None
                              ) -> StreamingQuery:
    """Per-interval word counts of what a consumer group reads, added to ``table``
    with its positions in one transaction; each batch's counts are previewed."""
    spark = stream.sparkSession
    with jdbc.connection(spark, target) as c:
        jdbc.create_table(c, table, WORD_COLUMNS, ["batch_start", "word"])

    def each(batch: DataFrame, batch_id: int) -> None:
        def write(recs, stored, ends):
            msgs = recs.select("timestamp", utf8_text("value").alias("text"))
            counts = words.word_count_per_interval(msgs, "timestamp", "text", split_space, length)
            if preview_rows:
                print_preview(counts, [F.col("n").desc(), "batch_start", "word"], preview_rows,
                              f"batch {batch_id}")
            staging = jdbc.stage(counts, target)
            try:
                def tx(conn):
                    jdbc.merge_staged(conn, table, staging, ["batch_start", "word"],
                                      WORD_COLUMNS, add=["n"])
                    if job.before_commit is not None:
                        job.before_commit(batch_id)
                job.commit(stored, ends, batch_id, tx)
            finally:
                with jdbc.connection(spark, target, transactional=False) as c:
                    jdbc.drop_table(c, staging)
        job.run(batch, batch_id, write)

    return _start(stream, checkpoint, each, trigger)


def land_raw(stream: DataFrame, path: str, checkpoint: str, dedupe_delay: str | None = None,
             trigger: dict | None = None) -> StreamingQuery:
    """Land every record once into Parquet partitioned by topic.

    Spark's file sink commits each micro-batch through its metadata log, so a
    restart from the checkpoint neither loses nor repeats a batch, and the
    deduplication state drops redelivered copies across batches.
    """
    from tidewater.streaming.words import dedupe_records

    out = dedupe_records(stream, dedupe_delay)
    w = (out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .partitionBy("topic").outputMode("append"))
    if trigger:
        w = w.trigger(**trigger)
    return w.start(path)
