"""JDBC access to a relational data warehouse."""

import re
from collections.abc import Mapping
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from parcelake.scratch import materialize, scratch_scope
from parcelake.session import is_local_mode

READ_DEFAULTS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}

# Insert in large batches, and cap concurrent connections to avoid overloading the database.
WRITE_DEFAULTS = {"batchsize": "10000", "numPartitions": "32"}

_LOAD_ATTEMPTS = 3

# The most frequent id prefixes are balanced across read tasks. The last task reads the rest.
_MAX_LISTED_PREFIXES = 4096


class Database:
    """A database configured with Spark JDBC ``options`` such as ``url``, ``user`` and ``password``.

    Two extra options control parallel reads: rows are partitioned across up to ``readTasks`` tasks
    (default 8) by the first ``prefixLength`` characters (default 2) of their ids. Spark's
    ``partitionColumn`` overrides both.
    """

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        if "url" not in options:
            raise ValueError("A database needs the JDBC option 'url'.")
        self.spark = spark
        self._options = dict(options)
        self._url = self._options.pop("url")
        self._read_tasks = int(self._options.pop("readTasks", 8))
        self._prefix_length = int(self._options.pop("prefixLength", 2))

    @classmethod
    def in_memory(cls, spark: SparkSession) -> "Database":
        """Create an empty embedded Derby database for local testing."""
        if not is_local_mode(spark):
            raise ValueError(
                "Executors cannot reach an in-memory database; configure a JDBC url."
            )
        # Without this, Derby leaves a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(spark, {"url": f"jdbc:derby:memory:{uuid4().hex};create=true"})

    def exists(self, table: str) -> bool:
        """Return whether the table exists. Raises if the database is unreachable."""
        try:
            self._read(table)
        except (Py4JJavaError, PySparkException) as error:
            missing_pattern = "does not exist|doesn't exist|not found|cannot be found"
            if re.search(
                rf"{re.escape(table)}\W* ({missing_pattern})", str(error), re.IGNORECASE
            ):
                return False
            raise
        return True

    def read(self, table: str) -> DataFrame:
        """Read the table, in parallel if its first column is a string id."""
        df = self._read(table)
        key_field = df.schema[0]
        if "partitionColumn" in self._options or not isinstance(
            key_field.dataType, StringType
        ):
            return df
        return self._read(table, self._shares(table, key_field.name))

    def _shares(self, table: str, key: str) -> list[str] | None:
        """Build balanced JDBC partition predicates from the row count of each key prefix."""
        prefix_sql = self._prefix(key)
        prefix_query = f"(SELECT {prefix_sql} AS p FROM {table}) prefixes"
        count_query = f"(SELECT p, COUNT(*) AS n FROM {prefix_query} GROUP BY p) census"
        task_sizes = [0] * self._read_tasks
        task_prefixes = [[] for _ in range(self._read_tasks)]
        for prefix, count in (
            self._read(count_query)
            .orderBy("n", ascending=False)
            .take(_MAX_LISTED_PREFIXES)
        ):
            is_safe_literal = prefix and re.fullmatch(r"[\w.:/-]+", prefix)
            task_index = task_sizes.index(min(task_sizes)) if is_safe_literal else -1
            task_sizes[task_index] += count
            task_prefixes[task_index].append(f"'{prefix}'")
        predicates = [
            f"{prefix_sql} IN ({', '.join(values)})"
            for values in task_prefixes[:-1]
            if values
        ]
        return (
            [*predicates, f"{prefix_sql} IS NULL OR NOT ({' OR '.join(predicates)})"]
            if predicates
            else None
        )

    def _prefix(self, key: str) -> str:
        """Return a dialect-specific SQL expression for the prefix of a string column."""
        dialect = getattr(
            self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self._url)
        expr = dialect.quoteIdentifier(key)
        length = self._prefix_length
        if self._url.lower().startswith("jdbc:derby:"):
            # Derby chains a warning for each value truncated by a cast, which takes quadratic time.
            # SUBSTR emits no warning, but fails on strings that are too short.
            substr_expr = f"SUBSTR({expr}, 1, {length})"
            expr = f"CASE WHEN LENGTH({expr}) > {length} THEN {substr_expr} ELSE {expr} END"
        return f"CAST({expr} AS VARCHAR({length}))"

    def replace(self, table: str, rows: DataFrame) -> int:
        """Drop, recreate and load the table, and return its row count.

        Tasks commit independently, so a task retried after its commit inserts duplicates. The load
        is therefore retried on a row count mismatch. A failed load leaves partial data behind.
        """
        with scratch_scope(self.spark):
            rows = materialize(rows)
            expected = rows.count()
            for _ in range(_LOAD_ATTEMPTS):
                rows.write.jdbc(
                    self._url, table, "overwrite", {**WRITE_DEFAULTS, **self._options}
                )
                if self._count(table) == expected:
                    return expected
        raise OSError(
            f"Table {table} does not hold the {expected} rows that were loaded into it."
        )

    def _count(self, table: str) -> int:
        return self._read(f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0]

    def _read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        options = {**READ_DEFAULTS, **self._options}
        return self.spark.read.jdbc(
            self._url, table, predicates=predicates, properties=options
        )
