"""CSV tables declared in the session catalog with a fixed schema, and SQL inserts into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VISITS_SCHEMA = "user_name STRING, url STRING, ts BIGINT"


def declare_csv_table(spark: SparkSession, name: str, schema: str, path: str) -> None:
    """Declare headerless CSV table ``name`` over ``path`` with ``schema`` (never inferred).

    Leading spaces of fields are ignored, trailing ones kept; quotes have no
    meaning; a field that does not fit its type reads as null; extra fields are
    ignored and missing ones are null; empty lines yield nothing.  A table that
    already has this name is left alone, and the call fails.
    """
    spark.sql(
        f"""CREATE TABLE {name} ({schema}) USING csv
            OPTIONS (path '{path}', header 'false', ignoreLeadingWhiteSpace 'true', ignoreTrailingWhiteSpace 'false',
                     quote '\\u0000', escape '\\u0000', mode 'PERMISSIVE', enforceSchema 'true')"""
    )


def insert_selection(spark: SparkSession, source: str, target: str, view: str, predicate_sql: str,
                     columns: str = "user_name, url, ts") -> DataFrame:
    """Register ``SELECT columns FROM source WHERE predicate`` as temp view ``view`` and append it to ``target``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT {columns} FROM {source} WHERE {predicate_sql}")
    spark.sql(f"INSERT INTO {target} SELECT {columns} FROM {view}")
    return spark.table(target)


def sql_string(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
