"""SQL tables as sinks: set-based upsert and transactional append with offsets.

Executors write a batch to a staging table with Spark's JDBC writer, in
parallel and in bulk. The driver then runs one set-based statement (``MERGE``
or ``INSERT ... SELECT``) and, for transactional writes, advances the stored
read positions in the same transaction with a compare-and-set: a position is
moved only if it still holds the value read when the batch started. A retried
or replayed batch therefore finds the positions already moved, rolls back and
lands nothing twice. No data row passes through the driver; only the
per-partition positions do (one row per log partition).

The statements use quoted lower-case identifiers, as Spark's JDBC writer
creates them, and standard ``MERGE``, which Derby and most SQL engines accept.
MySQL and MariaDB have none; they get ``INSERT ... ON DUPLICATE KEY UPDATE`` and
column types of their own.
The driver-side statements go through the session's JVM gateway, so these
sinks need a classic session (not Spark Connect); :func:`connection` is the
only place that touches it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.jdbc import JdbcTarget

VARCHAR = "VARCHAR(32000)"


def q(name: str) -> str:
    """A quoted identifier."""
    return '"' + name.replace('"', '""') + '"'


@contextmanager
def connection(spark: SparkSession, target: JdbcTarget, transactional: bool = True):
    """A JDBC connection opened in the driver's JVM; committed on success, else rolled back."""
    props = spark._jvm.java.util.Properties()
    for k, v in target.options.items():
        if k != "driver":
            props.setProperty(k, str(v))
    if "driver" in target.properties:
        spark._jvm.java.lang.Class.forName(target.properties["driver"])
    conn = spark._jvm.java.sql.DriverManager.getConnection(target.url, props)
    try:
        conn.setAutoCommit(not transactional)
        yield conn
        if transactional:
            conn.commit()
    except Exception:
        if transactional:
            conn.rollback()
        raise
    finally:
        conn.close()


def execute(conn, sql: str, params: Iterable = ()) -> int:
    """Run one statement with bound parameters; returns the update count."""
    ps = conn.prepareStatement(sql)
    try:
        for i, p in enumerate(params, start=1):
            if p is None:
                ps.setNull(i, 12)
            elif isinstance(p, bool):
                ps.setBoolean(i, p)
            elif isinstance(p, int):
                ps.setLong(i, p)
            else:
                ps.setString(i, str(p))
        return ps.executeUpdate()
    finally:
        ps.close()


def query(conn, sql: str, params: Iterable = ()) -> list[tuple]:
    """Rows of a small control query (positions), as tuples of strings and numbers."""
    ps = conn.prepareStatement(sql)
    try:
        for i, p in enumerate(params, start=1):
            if isinstance(p, int):
                ps.setLong(i, p)
            else:
                ps.setString(i, str(p))
        rs = ps.executeQuery()
        n = rs.getMetaData().getColumnCount()
        out = []
        while rs.next():
            out.append(tuple(rs.getObject(i) for i in range(1, n + 1)))
        return out
    finally:
        ps.close()


def table_exists(conn, table: str) -> bool:
    md = conn.getMetaData()
    for name in (table, table.upper(), table.lower()):
        rs = md.getTables(None, None, name, None)
        if rs.next():
            return True
    return False


def is_mysql(conn) -> bool:
    return conn.getMetaData().getDatabaseProductName().lower() in ("mysql", "mariadb")


def mysql_type(kind: str, key: bool) -> str:
    """A column type of MySQL for a standard one.

    Text compares byte by byte there, trailing spaces included, as a key has to; a
    key may have 768 characters at most.
    """
    text = re.fullmatch(r"VARCHAR\((\d+)\)", kind.upper())
    if text:
        exact = "CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin"
        return f"VARCHAR({min(int(text[1]), 768)}) {exact}" if key else f"LONGTEXT {exact}"
    return {"TIMESTAMP": "DATETIME(6)"}.get(kind.upper(), kind)


def create_table_sql(table: str, columns: dict[str, str], key: list[str] | None, mysql: bool) -> str:
    """``CREATE TABLE`` with an optional primary key."""
    types = {c: mysql_type(t, c in (key or [])) if mysql else t for c, t in columns.items()}
    cols = ", ".join(f"{q(c)} {t}" + (" NOT NULL" if key and c in key else "") for c, t in types.items())
    pk = f", PRIMARY KEY ({', '.join(q(k) for k in key)})" if key else ""
    return f"CREATE TABLE {q(table)} ({cols}{pk})"


def create_table(conn, table: str, columns: dict[str, str], key: list[str] | None = None,
                 text_key_constraint: bool = False) -> None:
    """Create ``table`` if it does not exist, with an optional primary key.

    A key with a text column gets no constraint unless asked for: under PAD
    SPACE comparison ``'x'`` and ``'x '`` would collide, and the ``MERGE``
    of :func:`upsert` keeps such keys unique by itself; it gets an index instead, by
    which the ``MERGE`` finds its rows. MySQL compares keys exactly, and its upsert needs the constraint.
    """
    if table_exists(conn, table):
        return
    mysql, searched = is_mysql(conn), None
    if key and not mysql and not text_key_constraint and any(
            columns[k].upper().startswith("VARCHAR") for k in key):
        key, searched = None, key
    conn.createStatement().execute(create_table_sql(table, columns, key, mysql))
    if searched:
        conn.createStatement().execute(
            f"CREATE INDEX {q(table + '_key')} ON {q(table)} ({', '.join(q(k) for k in searched)})")


# Default cap on concurrent writer connections, and rows per insert batch.
MAX_WRITERS = 16
INSERT_BATCH = 10_000


def stage(df: DataFrame, target: JdbcTarget, prefix: str = "stage",
          max_writers: int = MAX_WRITERS) -> str:
    """Write ``df`` to a new staging table unique to this attempt; returns its name.

    At most ``max_writers`` tasks write at once (Spark coalesces to that many
    partitions), so a large cluster does not open a connection per partition.
    """
    name = f"{prefix}_{uuid.uuid4().hex[:16]}"
    props = {"numPartitions": str(max_writers), "batchsize": str(INSERT_BATCH),
             **target.options}
    try:
        df.write.jdbc(target.url, q(name), mode="errorifexists", properties=props)
    except Exception:
        with connection(df.sparkSession, target) as conn:
            if table_exists(conn, name):
                drop_table(conn, name)
        raise
    return name


def drop_table(conn, table: str) -> None:
    conn.createStatement().execute(f"DROP TABLE {q(table)}")


def check_lengths(conn, staging: str, columns: dict[str, str]) -> None:
    """Raise ValueError if a staged text is longer than its column, as a cast would cut it silently."""
    for name, kind in columns.items():
        limit = re.fullmatch(r"VARCHAR\((\d+)\)", kind.upper())
        if limit:
            rows = conn.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {q(staging)} WHERE LENGTH({q(name)}) > {limit[1]}")
            rows.next()
            if rows.getLong(1):
                raise ValueError(f"{rows.getLong(1)} values of {name} are longer than {kind}")


def distinct_sql(staging: str, columns: dict[str, str], mysql: bool = False) -> str:
    """Each staged row once, where texts count as equal only if all of their characters are.

    Databases may take texts for equal that differ in trailing spaces or in case, so lengths,
    or on MySQL the bytes, are compared as well.
    """
    texts = [c for c, t in columns.items() if t.upper().startswith("VARCHAR")]
    cols = [f"s.{q(c)} AS {q(c)}" if mysql else f"CAST(s.{q(c)} AS {t}) AS {q(c)}" for c, t in columns.items()]
    exact = [(f"CAST(s.{q(c)} AS BINARY)" if mysql else f"LENGTH(s.{q(c)})") + f" AS {q(f'exact_{i}')}"
             for i, c in enumerate(texts)]
    return (f"SELECT {', '.join(f'd.{q(c)}' for c in columns)} FROM "
            f"(SELECT DISTINCT {', '.join(cols + exact)} FROM {q(staging)} s) d")


def dedupe_staged(conn, staging: str, columns: dict[str, str]) -> str:
    """Copy the staged rows, each once, into a typed table; returns its name.

    Spark's JDBC writer commits each task's rows; a task that is retried after
    its executor was lost can stage the same rows twice. Every staged row is
    unique by its key, so repeats are exact copies and ``DISTINCT`` drops them.
    The copy is a base table because some engines accept nothing else as a
    ``MERGE`` source.
    """
    check_lengths(conn, staging, columns)
    name = f"{staging}_d"
    create_table(conn, name, columns)
    cols = ", ".join(q(c) for c in columns)
    execute(conn, f"INSERT INTO {q(name)} ({cols}) {distinct_sql(staging, columns, is_mysql(conn))}")
    return name


def merge_sql(table: str, source: str, keys: list[str], columns: dict[str, str],
              add: list[str] | None = None, newer: str | None = None, mysql: bool = False) -> str:
    """The upsert of the typed, de-duplicated ``source`` into ``table`` on ``keys``.

    Columns in ``add`` are summed with the existing value; the others are
    overwritten, with ``newer`` only where that column grows.
    """
    add = add or []
    if mysql:
        names, own = ", ".join(q(c) for c in columns), {c: f"{q(table)}.{q(c)}" for c in columns}
        # Assignments take effect from left to right, so the compared column comes last.
        rest = sorted((c for c in columns if c not in keys), key=lambda c: c == newer)
        new = {c: f"{own[c]} + VALUES({q(c)})" if c in add else f"VALUES({q(c)})" for c in rest}
        if newer:
            new = {c: f"IF(VALUES({q(newer)}) > {own[newer]}, {v}, {own[c]})" for c, v in new.items()}
        return (f"INSERT INTO {q(table)} ({names}) SELECT {names} FROM {q(source)} "
                f"ON DUPLICATE KEY UPDATE {', '.join(f'{own[c]} = {v}' for c, v in new.items())}")
    conds = []
    for k in keys:
        conds.append(f"t.{q(k)} = s.{q(k)}")
        if columns[k].upper().startswith("VARCHAR"):
            # Text keys that differ only in trailing spaces are distinct keys, but
            # SQL's PAD SPACE comparison calls them equal; their lengths differ.
            conds.append(f"LENGTH(t.{q(k)}) = LENGTH(s.{q(k)})")
    on = " AND ".join(conds)
    sets = ", ".join(
        f"{q(c)} = t.{q(c)} + s.{q(c)}" if c in add else f"{q(c)} = s.{q(c)}"
        for c in columns if c not in keys)
    ins_cols = ", ".join(q(c) for c in columns)
    ins_vals = ", ".join(f"s.{q(c)}" for c in columns)
    return (f"MERGE INTO {q(table)} t USING {q(source)} s ON {on} "
            f"WHEN MATCHED {f'AND s.{q(newer)} > t.{q(newer)} ' if newer else ''}THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({ins_cols}) VALUES ({ins_vals})")


def merge_staged(conn, table: str, staging: str, keys: list[str], columns: dict[str, str],
                 add: list[str] | None = None) -> int:
    """De-duplicate ``staging`` and ``MERGE`` it into ``table`` inside ``conn``'s transaction."""
    source = dedupe_staged(conn, staging, columns)
    n = execute(conn, merge_sql(table, source, keys, columns, add, mysql=is_mysql(conn)))
    drop_table(conn, source)
    return n


def upsert(df: DataFrame, target: JdbcTarget, table: str, keys: list[str],
           columns: dict[str, str], add: list[str] | None = None, conn=None) -> None:
    """Upsert ``df`` into ``table`` on ``keys`` with one ``MERGE``.

    With ``conn`` the statement joins that connection's transaction.
    """
    spark = df.sparkSession
    staging = stage(df.select(*columns), target)
    try:
        if conn is not None:
            merge_staged(conn, table, staging, keys, columns, add)
        else:
            with connection(spark, target) as c:
                create_table(c, table, columns, keys)
                merge_staged(c, table, staging, keys, columns, add)
    finally:
        with connection(spark, target, transactional=False) as c:
            drop_table(c, staging)


def insert_select(conn, table: str, staging: str, columns: dict[str, str]) -> int:
    """Append the staged rows, each once, to ``table``."""
    cols = ", ".join(q(c) for c in columns)
    check_lengths(conn, staging, columns)
    return execute(conn, f"INSERT INTO {q(table)} ({cols}) {distinct_sql(staging, columns, is_mysql(conn))}")


class PositionConflict(RuntimeError):
    """A stored position moved since the batch read it; the batch must not land."""


class OffsetStore:
    """Read positions in a SQL table ``(group_id, topic, partition, next_offset)``."""

    COLUMNS = {"group_id": "VARCHAR(256)", "topic": "VARCHAR(256)", "partition": "INTEGER",
               "next_offset": "BIGINT"}
    KEY = ["group_id", "topic", "partition"]

    def __init__(self, spark: SparkSession, target: JdbcTarget, table: str = "consumer_offsets"):
        self.spark, self.target, self.table = spark, target, table
        with connection(spark, target) as c:
            create_table(c, table, self.COLUMNS, self.KEY, text_key_constraint=True)

    def load(self, group: str, topic: str) -> dict[int, int]:
        """``partition -> next_offset`` of a group on a topic (one row per partition)."""
        with connection(self.spark, self.target, transactional=False) as c:
            rows = query(c, f"SELECT {q('partition')}, {q('next_offset')} FROM {q(self.table)} "
                            f"WHERE {q('group_id')} = ? AND {q('topic')} = ?", [group, topic])
        return {int(p): int(o) for p, o in rows}

    def frame(self) -> DataFrame:
        return self.spark.read.jdbc(self.target.url, q(self.table),
                                    properties=self.target.options)

    def advance(self, conn, group: str, topic: str, before: dict[int, int],
                after: dict[int, int]) -> None:
        """Compare-and-set each partition from ``before`` to ``after`` inside ``conn``'s transaction."""
        for part, nxt in sorted(after.items()):
            if part in before:
                n = execute(conn, f"UPDATE {q(self.table)} SET {q('next_offset')} = ? WHERE "
                                  f"{q('group_id')} = ? AND {q('topic')} = ? AND {q('partition')} = ? "
                                  f"AND {q('next_offset')} = ?", [nxt, group, topic, part, before[part]])
                if n != 1:
                    raise PositionConflict(f"{group}/{topic}/{part} moved from {before[part]}")
            else:
                try:
                    execute(conn, f"INSERT INTO {q(self.table)} ({q('group_id')}, {q('topic')}, "
                                  f"{q('partition')}, {q('next_offset')}) VALUES (?, ?, ?, ?)",
                            [group, topic, part, nxt])
                except Exception as e:
                    raise PositionConflict(f"{group}/{topic}/{part} was created concurrently") from e

    def commit(self, group: str, topic: str, before: dict[int, int], after: dict[int, int],
               write: Callable | None = None) -> None:
        """Run ``write(conn)`` and advance the positions in one transaction."""
        with connection(self.spark, self.target) as c:
            if write is not None:
                write(c)
            self.advance(c, group, topic, before, after)
