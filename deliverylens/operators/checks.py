"""Integrity checks over canonical tables: keys, required values, references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.catalog import FOREIGN_KEYS, KEY_PARTS, REQUIRED
from deliverylens.functions.keys import pkey


def check_keys(t: dict) -> DataFrame:
    """Per table: duplicate ids, rows missing a required value, ids that differ from their key parts.

    One pass per table: rows are grouped by id (one shuffle), counting rows
    and failing rows per id; a second, tiny aggregation sums those counts.
    """
    rows = []
    for name, parts in KEY_PARTS.items():
        df = t[name]
        missing = F.lit(False)
        for c in REQUIRED[name]:
            missing = missing | F.col(c).isNull()
        mismatch = ~F.col("id").eqNullSafe(pkey(*parts))
        per_id = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.count_if(missing).alias("m"),
                                      F.count_if(mismatch).alias("x"))
        totals = per_id.agg(F.count_if(F.col("n") > 1).alias("duplicate_id"),
                            F.coalesce(F.sum("m"), F.lit(0)).alias("null_required"),
                            F.coalesce(F.sum("x"), F.lit(0)).alias("id_mismatch"))
        stacked = totals.selectExpr("stack(3, 'duplicate_id', duplicate_id, 'null_required', null_required, "
                                    "'id_mismatch', id_mismatch) as (check_name, failures)")
        rows.append(stacked.select(F.lit(name).alias("table_name"), "check_name",
                                   F.col("failures").cast("long").alias("failures")))
    return reduce(DataFrame.unionByName, rows)


def _orphan_values(t: dict, child: str, column: str, parent: str) -> DataFrame:
    """Distinct non-NULL reference values with no parent row, and how many child rows hold each.

    Counting per value first is a partial aggregation, so a hot parent id
    is one row before the anti join.
    """
    values = (t[child].filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
    parents = t[parent].select(F.col("id").alias("value"))
    return values.join(parents, "value", "left_anti")


def check_references(t: dict) -> DataFrame:
    """Per foreign key: child rows pointing at no parent, and the distinct missing values."""
    out = []
    for child, column, parent in FOREIGN_KEYS:
        missing = _orphan_values(t, child, column, parent)
        out.append(missing.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("orphans"),
                               F.count(F.lit(1)).alias("distinct_missing"))
                   .select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                           F.lit(parent).alias("parent_table"), "orphans", "distinct_missing"))
    return reduce(DataFrame.unionByName, out)


def orphan_rows(t: dict) -> DataFrame:
    """Every child row whose reference names no parent, with its table and id."""
    out = []
    for child, column, parent in FOREIGN_KEYS:
        parents = t[parent].select(F.col("id").alias("_ref"))
        rows = (t[child].filter(F.col(column).isNotNull()).select("id", F.col(column).alias("_ref"))
                .join(parents, "_ref", "left_anti"))
        out.append(rows.select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                               "id", F.col("_ref").alias("missing_value")))
    return reduce(DataFrame.unionByName, out)


def origin_row_counts(t: dict) -> DataFrame:
    """Rows per writer in every canonical table; NULL origin is its own group."""
    parts = [t[name].groupBy("origin").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "origin", "rows") for name in KEY_PARTS]
    return reduce(DataFrame.unionByName, parts)
