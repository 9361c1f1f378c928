"""Publishing the target tables into an external relational database over JDBC.

A database with foreign keys cannot be overwritten parent-first, so rows are
deleted child-first, then appended parent-first with Spark's JDBC writer
(batched inserts from every partition), then each table is counted back.  As
with any multi-statement load into an existing schema this is not atomic: a
failure part-way leaves some tables reloaded.  ``ddl`` renders the
CREATE TABLE statements of the specs (keys, foreign keys, NOT NULL, widths)
for the database's owners to apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stowage.operators.publish import PublishError
from stowage.spec import TableSpec

# Spark type -> SQL column type of the target database.
SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE PRECISION", "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN"}


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def column_type(spec_type: str, max_length: int | None) -> str:
    if spec_type == "string":
        return f"VARCHAR({max_length})" if max_length else "TEXT"
    if spec_type.startswith("decimal"):
        return spec_type.upper()
    return SQL_TYPES[spec_type]


def ddl(spec: TableSpec, schema: str | None = None) -> str:
    """CREATE TABLE statement of a spec, with its primary, unique and foreign keys."""
    qualified = (lambda t: f"{_quote(schema)}.{_quote(t)}") if schema else _quote
    lines = [
        f"  {_quote(c.name)} {column_type(c.data_type, c.max_length)}{'' if c.nullable else ' NOT NULL'}" for c in spec.columns
    ]
    lines.append(f"  PRIMARY KEY ({_quote(spec.primary_key)})")
    lines += [f"  UNIQUE ({_quote(u)})" for u in spec.unique]
    lines += [
        f"  FOREIGN KEY ({_quote(fk.column)}) REFERENCES {qualified(fk.parent)} ({_quote(fk.parent_column)})"
        for fk in spec.foreign_keys
    ]
    return f"CREATE TABLE {qualified(spec.name)} (\n" + ",\n".join(lines) + "\n)"


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.executeUpdate(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def table_name(table: str, schema: str | None = None) -> str:
    """The quoted name that deletes, writes and reads all use, so that mixed case reaches the same table."""
    return ".".join(_quote(part) for part in (schema, table) if part)


def publish_jdbc(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str],
    schema: str | None = None,
    batch_size: int = 10000,
) -> dict[str, int]:
    """Replace the rows of existing tables: delete children first, append parents first, count back.

    ``tables`` is in parent-first order.  Returns the rows stored per table.
    """
    _execute(spark, url, properties, [f"DELETE FROM {table_name(t, schema)}" for t in reversed(list(tables))])
    written: dict[str, int] = {}
    for t, df in tables.items():
        obs = Observation(f"jdbc_rows_{t}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.option("batchsize", batch_size).jdbc(
            url, table_name(t, schema), mode="append", properties=properties
        )
        written[t] = int(obs.get["rows"])
    for t, rows in written.items():
        stored = spark.read.jdbc(url, table_name(t, schema), properties=properties).count()
        if stored != rows:
            raise PublishError(f"{t}: {rows} rows written but {stored} stored")
    return written
