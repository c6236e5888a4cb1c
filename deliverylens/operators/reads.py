"""Generic reads over any canonical table: filters, parents, children, aggregates, pages.

These are the operations a generated read API offers on every table and
foreign key, expressed as DataFrame operations so Catalyst plans them:
boolean ``where`` expressions become Column predicates (and reach the
Parquet scan), parent lookups are left joins, nested children are one
partial aggregation per parent, relation filters are semi joins.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Comparison operators of a where expression, by name.
_COMPARISONS = {
    "_eq": lambda c, v: c == F.lit(v),
    "_neq": lambda c, v: c != F.lit(v),
    "_gt": lambda c, v: c > F.lit(v),
    "_gte": lambda c, v: c >= F.lit(v),
    "_lt": lambda c, v: c < F.lit(v),
    "_lte": lambda c, v: c <= F.lit(v),
    "_in": lambda c, v: c.isin(list(v)) if v else F.lit(False),
    "_nin": lambda c, v: ~c.isin(list(v)) if v else F.lit(True),
    "_like": lambda c, v: c.like(v),
    "_nlike": lambda c, v: ~c.like(v),
    "_ilike": lambda c, v: c.ilike(v),
    "_nilike": lambda c, v: ~c.ilike(v),
    "_regex": lambda c, v: c.rlike(v),
    "_is_null": lambda c, v: c.isNull() if v else c.isNotNull(),
}


def where(expr: dict, test: Callable[[str, dict], Column] | None = None) -> Column:
    """A boolean expression from a nested mapping.

    ``{"origin": {"_eq": "a"}, "_or": [{...}, {...}], "_not": {...}}``;
    several keys at one level are ANDed; ``{}`` is TRUE. Nested column
    paths use dots (``"status.category"``). SQL NULL rules apply: a NULL
    column matches no comparison, so a filter keeps only TRUE rows. ``test``
    gives the condition for a name and its comparisons; the default takes the
    name as a column.
    """
    test = test or column_test
    parts = []
    for key, value in expr.items():
        if key == "_and":
            parts.append(reduce(lambda a, b: a & b, [where(e, test) for e in value], F.lit(True)))
        elif key == "_or":
            parts.append(reduce(lambda a, b: a | b, [where(e, test) for e in value], F.lit(False)))
        elif key == "_not":
            parts.append(~where(value, test))
        else:
            parts.append(test(key, value))
    return reduce(lambda a, b: a & b, parts, F.lit(True))


def column_test(name: str, comparisons: dict) -> Column:
    """All comparisons of one column."""
    unknown = set(comparisons) - set(_COMPARISONS)
    if unknown:
        raise ValueError(f"unknown operator {sorted(unknown)[0]}")
    return reduce(lambda a, b: a & b, [_COMPARISONS[op](F.col(name), arg) for op, arg in comparisons.items()], F.lit(True))


def select_where(df: DataFrame, columns: list[str], expr: dict | None = None) -> DataFrame:
    """Rows matching ``expr``, with the chosen columns."""
    out = df.filter(where(expr)) if expr else df
    return out.select(*columns)


def lookup_parent(df: DataFrame, fk: str, parent: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Attach the parent row a foreign key names as a struct column ``name``; NULL when missing."""
    p = parent.select(F.col("id").alias("_pid"), F.struct(*[F.col(c) for c in columns]).alias(name))
    return df.join(p, df[fk] == p["_pid"], "left").drop("_pid")


def nest_children(df: DataFrame, child: DataFrame, fk: str, columns: list[str], order_by: list[str],
                  name: str) -> DataFrame:
    """Nest each row's children as a sorted array ``name``; empty, never NULL, without children.

    Children are collected per parent id in one aggregation and sorted by
    ``order_by`` (ascending, NULLs last), then by the remaining columns.
    """
    keys = [F.col(c).isNull().alias(f"_n{i}") for i, c in enumerate(order_by)]
    ordered = F.struct(*[x for i, c in enumerate(order_by) for x in (keys[i], F.col(c).alias(f"_k{i}"))],
                       *[F.col(c) for c in columns])
    nested = (child.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_pid"))
              .agg(F.sort_array(F.collect_list(ordered)).alias("_c")))
    shape = F.transform(F.col("_c"), lambda x: F.struct(*[x[c].alias(c) for c in columns]))
    element = child.select(F.struct(*[F.col(c) for c in columns]).alias("e")).schema["e"].dataType
    out = df.join(nested, df["id"] == nested["_pid"], "left")
    return out.withColumn(name, F.coalesce(shape, F.array().cast(f"array<{element.simpleString()}>"))).drop("_pid", "_c")


def filter_by_relation(df: DataFrame, key: str, related: DataFrame, related_key: str,
                       expr: dict | None = None) -> DataFrame:
    """Rows that have at least one related row matching ``expr``; each row once."""
    r = related.filter(where(expr)) if expr else related
    return df.join(r.select(F.col(related_key).alias(key)).distinct(), key, "left_semi")


_AGGREGATES = {
    "count": lambda c: F.count(F.lit(1)) if c == "*" else F.count(c),
    "min": F.min, "max": F.max, "sum": F.sum, "avg": F.avg,
    "stddev": F.stddev_samp, "variance": F.var_samp,
}


def table_aggregate(df: DataFrame, aggregates: dict[str, tuple[str, str]], expr: dict | None = None,
                    by: list[str] | None = None) -> DataFrame:
    """Aggregates of a table, optionally per foreign key.

    ``aggregates`` maps an output name to (function, column); functions are
    count, min, max, sum, avg, stddev and variance.
    """
    rows = df.filter(where(expr)) if expr else df
    aggs = [_AGGREGATES[fn](col).alias(out) for out, (fn, col) in aggregates.items()]
    return rows.groupBy(*(by or [])).agg(*aggs)


def page(df: DataFrame, order_by: list[Column], limit: int, offset: int = 0, tiebreak: str = "id") -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of a stable order; the tie-break makes pages repeatable."""
    if limit <= 0 or offset < 0:
        raise ValueError("limit must be positive and offset non-negative")
    return df.orderBy(*order_by, F.asc(tiebreak)).offset(offset).limit(limit)
