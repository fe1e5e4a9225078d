"""Read-only SQL over the raw, clean and master tables.

Questions read the stored tables, which are built once for each state of the
export files, so a question only reads the columns and files it needs.  A statement is checked before it runs,
using Spark's own parser through ``EXPLAIN EXTENDED`` (which parses and
analyses without executing): its parsed plan must be a query, and it may not
run external scripts, call Java methods or read files by path.  This guards
against accidental changes; it is not a security sandbox.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.plans.tables import EXPECTED_TABLES, build_clean_tables, load_raw_tables
from parcelscope.sources.lake import Lake, lake_of
from parcelscope.sources.schemas import RAW_TABLES
from parcelscope.sources.tables import input_fingerprint

# Root nodes of a parsed plan that only read data.
QUERY_ROOTS = frozenset({
    "Project", "Aggregate", "Filter", "Sort", "GlobalLimit", "LocalLimit", "Limit", "Offset", "Tail", "Distinct",
    "Deduplicate", "Union", "Intersect", "Except", "Join", "SubqueryAlias", "UnresolvedRelation", "CTE",
    "UnresolvedWith", "WithCTE", "Window", "Pivot", "Unpivot", "Generate", "LocalRelation", "OneRowRelation",
    "UnresolvedInlineTable", "Sample", "Range", "RepartitionByExpression", "Repartition", "UnresolvedHint",
})
# Plan nodes stand at the start of a line; quoted text in a query may hold the same words.
FORBIDDEN = re.compile(r"(?m)^[\s:|+-]*'?(ScriptTransformation|InsertInto|\w*Command\b)|'?reflect\(|'?java_method\(|try_reflect\(", re.IGNORECASE)
PLAN_FIELDS = "spark.sql.debug.maxToStringFields"
FILE_RELATION = re.compile(r"UnresolvedRelation \[(parquet|csv|json|orc|text|avro|binaryFile|delta), ", re.IGNORECASE)

DEFAULT_QUESTION = (
    "SELECT customer_state, count(*) AS delivered_orders, avg(is_late) AS late_rate "
    "FROM orders_master WHERE is_delivered = 1 GROUP BY customer_state ORDER BY late_rate DESC, customer_state"
)


class RefusedStatement(ValueError):
    """The statement would change something or reach outside the registered tables."""


def stored_tables(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> Lake:
    """The lake holding the raw, clean and master tables of ``data_dir``, which are made first where the export files
    are new or have changed since the tables were stored."""
    lake = lake or lake_of(spark, data_dir)
    source = input_fingerprint(spark, data_dir, RAW_TABLES)
    made_from = lake.current("stored_tables_source")
    if made_from is None or lake.rows(made_from).first()[0] != source:
        load_raw_tables(spark, data_dir, lake=lake)
        build_clean_tables(spark, data_dir, lake=lake)
        lake.save(spark.range(1).select(F.lit(source).alias("source")), "stored_tables_source")
    return lake


def register_views(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> list[str]:
    """Register the stored raw, clean and master tables of ``data_dir`` as temporary views; returns their names."""
    stored_tables(spark, data_dir, lake).publish(*EXPECTED_TABLES)
    return list(EXPECTED_TABLES)


def check_read_only(spark: SparkSession, statement: str) -> None:
    """Raise :class:`RefusedStatement` unless ``statement`` is one read-only query."""
    # Spark shortens wide nodes in plan text; the check has to see all of them.
    shown = spark.conf.get(PLAN_FIELDS)
    spark.conf.set(PLAN_FIELDS, "1000000")
    try:
        text = spark.sql("EXPLAIN EXTENDED " + statement).first()[0]
    except Exception as e:
        raise RefusedStatement(f"not a single valid statement: {e}") from None
    finally:
        spark.conf.set(PLAN_FIELDS, shown)
    parsed = text.split("== Parsed Logical Plan ==", 1)[-1].split("== Analyzed Logical Plan ==", 1)[0].strip()
    root = parsed.splitlines()[0].lstrip("'").split(" ", 1)[0] if parsed else ""
    if root not in QUERY_ROOTS:
        raise RefusedStatement(f"statements of kind {root or 'unknown'} are not allowed")
    if FORBIDDEN.search(parsed) or FILE_RELATION.search(parsed):
        raise RefusedStatement("scripts, Java calls and file paths are not allowed")


def sql_query(spark: SparkSession, statement: str) -> DataFrame:
    """Run one read-only query over the registered views."""
    check_read_only(spark, statement)
    return spark.sql(statement)


def run_sql_question(spark: SparkSession, data_dir: str, question: str = DEFAULT_QUESTION) -> DataFrame:
    """Answer an ad hoc read-only SQL question over all raw, clean and master tables of ``data_dir``."""
    register_views(spark, data_dir)
    return sql_query(spark, question)
