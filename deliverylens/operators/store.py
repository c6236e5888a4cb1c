"""Maintaining canonical tables: conform, conditional update, deletes, merges.

Every operator returns DataFrames; writing is separate (``write_table``) and
always goes to a new path, so a job never overwrites a table it is reading.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.catalog import BUILD_GENERATED, BUILD_SCHEMA, FOREIGN_KEYS, KEY_PARTS
from deliverylens.functions.timefn import parse_instant
from deliverylens.operators.graph import ancestors_of
from deliverylens.sources.tables import materialise


def conform(df: DataFrame, schema: list[tuple[str, str]], generated: list[tuple[str, str, str]], as_of) -> DataFrame:
    """Bring rows to the current schema.

    Columns are cast to their current types; columns the input lacks are
    NULL; a NULL refreshedAt becomes ``as_of``; generated struct fields are
    recomputed. Other values are not changed.
    """
    cols = []
    present = set(df.columns)
    for name, type_ in schema:
        c = F.col(name).try_cast(type_) if name in present else F.lit(None).cast(type_)
        if name == "refreshedAt":
            c = F.coalesce(c, F.lit(parse_instant(as_of)))
        cols.append(c.alias(name))
    out = df.select(*cols)
    return out.withColumns({new: F.col(src).getField(field) for new, src, field in generated})


def conform_builds(builds: DataFrame, as_of) -> DataFrame:
    return conform(builds, BUILD_SCHEMA, BUILD_GENERATED, as_of)


def expand_pull_requests(prs: DataFrame) -> DataFrame:
    """The generated pull-request columns: state fields and diff counts."""
    return prs.select(
        "id", "uid", "repository", F.col("state.category").alias("stateCategory"),
        F.col("state.detail").alias("stateDetail"),
        F.col("diffStats.linesAdded").try_cast("int").alias("linesAdded"),
        F.col("diffStats.linesDeleted").try_cast("int").alias("linesDeleted"),
        F.col("diffStats.filesChanged").try_cast("int").alias("filesChanged"))


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows matching ``cond``; a NULL condition does not match."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def origin_matches(origin: str) -> Column:
    if origin is None:
        raise ValueError("an origin is required; NULL origins are never deleted")
    return F.coalesce(F.col("origin") == F.lit(origin), F.lit(False))


def delete_by_origin(df: DataFrame, origin: str) -> tuple[DataFrame, DataFrame]:
    """Rows kept after deleting one writer's rows, and a one-row count report."""
    hit = origin_matches(origin)
    report = df.agg(F.count_if(hit).alias("affected_rows"), F.count_if(~hit).alias("remaining_rows"))
    return df.filter(~hit), report


# Every table after the tables whose rows refer to it.
CHILDREN_FIRST = ["cicd_build_step", "vcs_pull_request_review", "tms_task_assignment", "cicd_build", "vcs_pull_request",
                  "tms_task", "cicd_pipeline", "tms_epic", "tms_sprint"]


def blocked_rows(t: dict, origin: str) -> DataFrame:
    """(table_name, id) of one writer's rows that must stay because a surviving row refers to them.

    The tables are read once, for the references to rows of that writer; the
    rest works on these alone.
    """
    hit = origin_matches(origin)
    own = reduce(DataFrame.unionByName, [
        t[name].where(hit).select(F.lit(name).alias("table_name"), "id") for name in CHILDREN_FIRST])
    references, _ = materialise(reduce(DataFrame.unionByName, [
        t[child].where(F.col(column).isNotNull()).select(
            F.lit(child).alias("child_table"), F.col("id").alias("child"), (~hit).alias("survives"),
            F.lit(parent).alias("table_name"), F.col(column).alias("id")) for child, column, parent in FOREIGN_KEYS]
    ).join(own, ["table_name", "id"], "left_semi"), "references")

    blocked: dict[str, DataFrame] = {}
    for name in CHILDREN_FIRST:
        to_this = references.where(F.col("table_name") == name)
        seeds = [to_this.where("survives").select("id")]
        for child in {child for child, _, parent in FOREIGN_KEYS if parent == name != child}:
            seeds.append(to_this.where(F.col("child_table") == child).join(
                blocked[child].withColumnRenamed("id", "child"), "child", "left_semi").select("id"))
        found = reduce(DataFrame.unionByName, seeds).distinct()
        if any(child == parent == name for child, _, parent in FOREIGN_KEYS):
            found = ancestors_of(found, to_this.where(F.col("child_table") == name).select(
                F.col("child").alias("id"), F.col("id").alias("parent")))
        blocked[name] = found
    return reduce(DataFrame.unionByName, [ids.select(F.lit(name).alias("table_name"), "id") for name, ids in blocked.items()])


def purge_origin(t: dict, origin: str) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Delete one writer's rows from every table, children before parents.

    Returns the tables without the deleted rows, deleted and blocked counts per
    table, and the ids of the blocked rows: those that a surviving row refers to.
    """
    hit = origin_matches(origin)
    blocked, _ = materialise(blocked_rows(t, origin), "blocked-rows")
    survivors, counts = {}, []
    for name in KEY_PARTS:
        staying = blocked.where(F.col("table_name") == name).select("id", F.lit(True).alias("_stays"))
        marked = t[name].where(hit).join(staying, "id", "left")
        survivors[name] = t[name].where(~hit).unionByName(marked.where("_stays").drop("_stays"))
        counts.append(marked.agg(F.lit(name).alias("table_name"), F.count_if(F.col("_stays").isNull()).alias("affected_rows"),
                                 F.count("_stays").alias("blocked_rows")))
    return survivors, reduce(DataFrame.unionByName, counts), blocked


def delete_insert(target: DataFrame, delta: DataFrame, key: str = "id") -> DataFrame:
    """Replace whole target rows by key and insert new keys."""
    kept = target.join(delta.select(key), key, "left_anti")
    return kept.unionByName(delta, allowMissingColumns=True)


def merge_supplied(target: DataFrame, rows: DataFrame, key: str = "id", time: str = "refreshedAt") -> DataFrame:
    """Insert new keys; on known ones replace only the columns that ``rows`` has.

    A known row that was written later than the new one stays as it is.
    """
    later = F.coalesce(F.col(f"_new.{time}") < F.col(time), F.lit(False)) if time in target.columns else F.lit(False)
    there, new = F.col("_new").isNotNull() & ~later, rows.select(key, F.struct("*").alias("_new"))
    both = target.join(new, key, "full_outer")
    old = [F.when(there, F.col("_new")[c]).otherwise(F.col(c)).alias(c) if c in rows.columns else F.col(c)
           for c in target.columns if c != key]
    return both.select(key, *old, *[F.col("_new")[c].alias(c) for c in rows.columns if c not in target.columns])


def materialize(target: DataFrame | None, model: DataFrame, key: str = "id", full_refresh: bool = False,
                on_schema_change: str = "append_new_columns") -> DataFrame:
    """Create on first run, replace on a requested full refresh, otherwise merge by key.

    Where the columns differ, ``ignore`` keeps those of the target, ``fail``
    raises an error, ``append_new_columns`` adds the model's new ones and
    ``sync_all_columns`` keeps those of the model. Missing values are NULL.
    """
    if on_schema_change not in ("ignore", "fail", "append_new_columns", "sync_all_columns"):
        raise ValueError(f"unknown schema-change mode {on_schema_change}")
    if target is None or full_refresh:
        return model
    if on_schema_change == "fail" and set(target.columns) != set(model.columns):
        raise ValueError(f"columns changed: {sorted(set(target.columns) ^ set(model.columns))}")
    merged = delete_insert(target, model, key)
    columns = {"ignore": target.columns, "sync_all_columns": model.columns}.get(on_schema_change, merged.columns)
    return merged.select(*columns)


def incremental_mark(target: DataFrame | None):
    """The greatest refreshedAt of a target table; the epoch when it is empty or absent."""
    import datetime as dt
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    if target is None:
        return epoch
    row = target.agg(F.max("refreshedAt").alias("m")).first()
    return parse_instant(row["m"]) if row and row["m"] is not None else epoch


# ---- generated columns of the other tables ---------------------------------------------

# Quality measures of a code-quality row; each becomes <measure>Value (the measure's "value" as text).
QUALITY_MEASURES = ["bugs", "branchCoverage", "codeSmells", "complexity", "coverage", "duplications",
                    "duplicatedBlocks", "lineCoverage", "securityHotspots", "vulnerabilities"]
# Test-result counts of a test execution, read from testCaseResultsStats.
TEST_RESULT_COUNTS = ["failure", "success", "skipped", "unknown", "custom", "total"]
# Device fields of a test execution, read from deviceInfo.
DEVICE_FIELDS = ["name", "os", "browser", "type"]


def expand_category_detail(df: DataFrame, columns: list[str]) -> DataFrame:
    """``<col>Category`` and ``<col>Detail`` for each category/detail struct column."""
    return df.withColumns({**{f"{c}Category": F.col(c).getField("category") for c in columns},
                           **{f"{c}Detail": F.col(c).getField("detail") for c in columns}})


def expand_quality(df: DataFrame) -> DataFrame:
    """``<measure>Value`` text columns from the JSON measures of code-quality rows."""
    return df.withColumns({f"{m}Value": F.get_json_object(F.col(m), "$.value") for m in QUALITY_MEASURES})


def expand_test_case(df: DataFrame) -> DataFrame:
    """Before/after description and condition of test cases, from their JSON objects."""
    return df.withColumns({f"{side}{field.capitalize()}": F.get_json_object(F.col(side), f"$.{field}")
                           for side in ("before", "after") for field in ("description", "condition")})


def expand_test_execution(df: DataFrame) -> DataFrame:
    """Result counts (integers; a non-integer gives NULL) and device fields of test executions.

    Device fields keep JSON quoting, as a JSON field read as JSON does: a
    name "Pixel" is stored as the text ``"Pixel"``.
    """
    counts = {f"testCaseResultsStats{k.capitalize()}":
              F.get_json_object(F.col("testCaseResultsStats"), f"$.{k}").try_cast("int") for k in TEST_RESULT_COUNTS}
    device = F.try_parse_json(F.col("deviceInfo"))
    fields = {f"deviceInfo{k.capitalize()}": F.to_json(F.try_variant_get(device, f"$.{k}", "variant"))
              for k in DEVICE_FIELDS}
    return df.withColumns({**counts, **fields})
