"""Reads of one table through filters on related rows, with related rows nested in the result.

Tables are related by the links of the catalog. A parent goes by the name of the
column that holds its id (``epic``), children by their table and that column
(``tms_task_assignment_by_task``). A test of related rows is an EXISTS condition,
which the optimizer plans as a semi, anti or existence join; it is never unknown,
while tests of columns keep SQL's unknown, also under ``_not``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deliverylens.catalog import LINKS, STORE_SCHEMA
from deliverylens.operators.reads import column_test, where
from deliverylens.sources.tables import read_table


class Tables(dict):
    """The canonical tables of a folder, each scanned when it is first asked for."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__()
        self.spark, self.root = spark, root

    def __missing__(self, name: str) -> DataFrame:
        self[name] = table = read_table(self.spark, self.root, _known_table(name))
        return table


def _known_table(name: str) -> str:
    if name not in STORE_SCHEMA:
        raise ValueError(f"unknown table {name}")
    return name


def parents(table: str) -> dict[str, str]:
    """Tables that a table's rows refer to, by relation name."""
    return {column: parent for child, column, parent in LINKS if child == table}


def children(table: str) -> dict[str, tuple[str, str]]:
    """Tables whose rows refer to a table, with the column that does, by relation name."""
    return {f"{child}_by_{column}": (child, column) for child, column, parent in LINKS if parent == table}


def _known_column(rows: DataFrame, path: str) -> str:
    kind = rows.schema
    for part in path.split("."):
        if not isinstance(kind, StructType) or part not in kind.names:
            raise ValueError(f"unknown column or relation {path}")
        kind = kind[part].dataType
    return path


def matching(t: Mapping[str, DataFrame], table: str, expr: dict, level: int = 0) -> DataFrame:
    """The rows of ``table`` for which a nested filter is true."""
    return t[table].alias(f"_level{level}").where(_condition(t, table, expr, level))


def _condition(t: Mapping[str, DataFrame], table: str, expr: dict, level: int) -> Column:

    def test(name: str, value: dict) -> Column:
        compared = bool(value) and all(op.startswith("_") and op not in ("_and", "_or", "_not") for op in value)
        if name in children(table):
            (other, key), own = children(table)[name], "id"
        elif name in parents(table) and not compared:
            other, key, own = parents(table)[name], "id", name
        else:
            return column_test(_known_column(t[table], name), value)
        # The level's name tells the outer column from one of the same name inside.
        return matching(t, other, value, level + 1).where(F.col(key) == F.col(f"_level{level}.{own}").outer()).exists()

    return where(expr, test)


def _shaped(t: Mapping[str, DataFrame], table: str, rows: DataFrame, columns: list | dict, *kept: Column) -> DataFrame:
    """Rows with the wanted columns, after those in ``kept``."""
    wanted = columns if isinstance(columns, dict) else {name: name for name in columns}
    chosen = []
    for n, (name, spec) in enumerate(wanted.items()):
        key, value = f"_key{n}", f"_value{n}"
        if isinstance(spec, str):
            head, _, rest = spec.partition(".")
            if not rest or head not in parents(table):
                chosen.append(F.col(_known_column(t[table], spec)).alias(name))
                continue
            spec, value_of = {head: {"value": rest}}, lambda v: v["value"]
        else:
            value_of = lambda v: v
        (relation, inner), = spec.items()
        if relation in parents(table):
            parent, written = parents(table)[relation], F.coalesce("refreshedAt", F.lit(0).cast("timestamp"))
            found = _nested(_shaped(t, parent, t[parent], inner, F.col("id").alias(key), written.alias("_order")), key, value)
            found = found.groupBy(key).agg(F.max_by(value, "_order").alias(value))
            rows, shown = rows.join(found, rows[relation] == found[key], "left"), value_of(F.col(value))
        elif relation in children(table):
            child, column = children(table)[relation]
            found = _nested(_shaped(t, child, t[child], inner, F.col(column).alias(key), F.col("id").alias("_order")), key, value)
            kind = found.schema[value].dataType.simpleString()
            found = found.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_order", value))).alias(value))
            rows = rows.join(found, rows["id"] == found[key], "left")
            shown = F.coalesce(F.transform(value, lambda x: x[value]), F.array().cast(f"array<{kind}>"))
        else:
            raise ValueError(f"unknown relation {relation}")
        chosen.append(shown.alias(name))
    return rows.select(*kept, *chosen)


def _nested(rows: DataFrame, key: str, value: str) -> DataFrame:
    """All columns but the key and the order as one struct."""
    return rows.select(key, "_order", F.struct(*[F.col(f"`{c}`") for c in rows.columns[2:]]).alias(value))


def read_rows(t: Mapping[str, DataFrame], table: str, where: dict | None = None, columns: list | dict | None = None,
              order_by: list[str] | None = None, limit: int | None = None, offset: int = 0) -> DataFrame:
    """Rows of any canonical table, as a user asks for them.

    ``where`` nests ``_and``, ``_or`` and ``_not`` over tests of columns
    (``{"status.category": {"_eq": "Done"}}``) and of related rows (``{"epic":
    {...}}``, ``{"tms_task_by_parent": {...}}``), over any number of levels.
    ``columns`` lists columns, or maps names to a column, to a parent's column
    (``"epic.name"``) or to nested rows (``{"tms_task_assignment_by_task": ["id"]}``):
    a struct for a parent, a list sorted by id for children. ``order_by`` names
    columns, with a leading ``-`` for descending; ties go by id. Without
    ``columns`` all are returned; unset limits do not restrict. Unknown tables,
    columns, relations and operators are rejected.
    """
    rows = t[_known_table(table)]
    if limit is not None and limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    if where:
        rows = matching(t, table, where)
    by = [(F.desc_nulls_first if name.startswith("-") else F.asc_nulls_last, _known_column(t[table], name.lstrip("-")))
          for name in order_by or []]
    if by or limit is not None or offset:
        rows = rows.orderBy(*[direction(name) for direction, name in by], "id").offset(offset)
        rows = rows if limit is None else rows.limit(limit)
    places = [f"_place{n}" for n in range(len(by))]
    shaped = _shaped(t, table, rows, rows.columns if columns is None else columns,
                     *[F.col(name).alias(place) for place, (_, name) in zip(places, by)], F.col("id").alias("_last"))
    if by:  # joins to related rows may lose the order
        shaped = shaped.orderBy(*[direction(place) for place, (direction, _) in zip(places, by)], "_last")
    return shaped.drop(*places, "_last")
