"""Loading raw sync output into the canonical tables.

Each stream's latest records become rows of one canonical table. The mapped
rows are written once; every table is then merged from them by id into a new
folder, so the store being read is never changed in place.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.keys import pkey
from deliverylens.functions.timefn import instant_from_text
from deliverylens.operators.store import merge_supplied
from deliverylens.sources import sync_records as R
from deliverylens.sources.tables import materialise, new_folder, read_tables, save_tables, stored_tables

# (source, stream) -> canonical table, id prefix, field holding "organisation/repository", key field, name field.
STREAM_TABLES = {
    ("github", "pull_requests"): ("vcs_pull_request", "GitHub", "base.repo.full_name", "number", "title"),
    ("github", "commits"): ("vcs_commit", "GitHub", "repository", "sha", None),
    ("github", "collaborators"): ("vcs_user", "GitHub", None, "login", None),
    ("jira", "issues"): ("tms_task", "Jira", None, "key", "fields.summary"),
    ("jira", "sprints"): ("tms_sprint", "Jira", None, "id", "name"),
    ("pagerduty", "incidents"): ("ims_incident", "PagerDuty", None, "id", None),
}
# Streams whose records do not name their full parent, so that no row id can be built; they are rejected.
PARENTLESS = [("github", "reviews"), ("buildkite", "builds")]
# Tables whose streams always send everything: an origin's earlier rows are replaced.
FULL_REFRESH = ["vcs_user", "tms_sprint"]

TASK_CATEGORIES = {"to do": "Todo", "todo": "Todo", "in progress": "InProgress", "done": "Done"}
STATE_CATEGORIES = {"open": "Open", "closed": "Closed", "active": "Active"}
INCIDENT_CATEGORIES = {"triggered": "Created", "acknowledged": "Investigating", "resolved": "Resolved"}


def mapped_records(records: DataFrame) -> DataFrame:
    """The canonical table, id and name of each latest record, or the reason why it has no id."""
    latest = R.latest_records(records).withColumn("_v", F.try_parse_json("line"))
    table = record_id = name = F.lit(None).cast("string")
    for (source, stream), (target, prefix, repository, key, title) in STREAM_TABLES.items():
        hit = (F.col("source") == source) & (F.col("stream") == stream)
        part = R.key_text(F.col("_v"), f"$.record.data.{key}")
        whole = part != ""
        parts = [F.lit(prefix), part]
        if repository:
            full_name = F.split(R.data_field(repository), "/", -1)
            whole = whole & (F.size(full_name) == 2) & F.forall(full_name, lambda p: p != "")
            parts = [F.lit(prefix), F.get(full_name, 0), F.get(full_name, 1), part]
        table = F.when(hit, F.lit(target)).otherwise(table)
        record_id = F.when(hit, F.when(whole, pkey(*parts))).otherwise(record_id)
        if title:
            name = F.when(hit, R.data_field(title)).otherwise(name)
    parentless = F.lit(False)
    for source, stream in PARENTLESS:
        parentless = parentless | ((F.col("source") == source) & (F.col("stream") == stream))
    reason = F.when(parentless, "parent_not_named").when(table.isNull(), "no_table_for_stream").when(
        record_id.isNull(), "missing_key_part")
    return latest.select(table.alias("table_name"), record_id.alias("id"), name.alias("name"), "origin", "emitted_at",
                         "line", reason.alias("reason"))


def canonical_rows(mapped: DataFrame) -> DataFrame:
    """One record per table and id: the greatest emission time, then the greatest line."""
    best = F.max(F.struct("emitted_at", "line", "origin", "name")).alias("b")
    return (mapped.filter("id is not null").groupBy("table_name", "id").agg(best)
            .select("table_name", "id", "b.name", "b.origin", "b.emitted_at", "b.line"))


def _category(field: str, known: dict[str, str]) -> Column:
    """A category/detail object from a vendor's own word; NULL without one."""
    word = R.data_field(field)
    category = F.coalesce(*[F.when(F.lower(word) == k, F.lit(v)) for k, v in known.items()], F.lit("Custom"))
    return F.when(word.isNotNull(), F.struct(category.alias("category"), word.alias("detail")))


def _time(field: str) -> Column:
    return instant_from_text(R.data_field(field))


def _user(field: str) -> Column:
    return F.when(R.data_field(field) != "", pkey(F.lit("GitHub"), R.data_field(field)))


def payload_columns(table: str) -> dict[str, Column]:
    """The columns of a canonical table that its stream supplies."""
    key = F.element_at(F.split("id", r"\|", -1), -1)
    repository = F.substring_index("id", "|", 3)
    text, number = R.data_field, lambda f: R.data_field(f, "int")
    return {
        "vcs_pull_request": lambda: {
            "uid": key, "number": number("number"), "title": text("title"), "repository": repository,
            "state": F.when(text("merged_at").isNotNull(), F.struct(F.lit("Merged").alias("category"), text("state").alias("detail")))
            .otherwise(_category("state", STATE_CATEGORIES)),
            "createdAt": _time("created_at"), "updatedAt": _time("updated_at"), "mergedAt": _time("merged_at"),
            "diffStats": F.struct(number("additions").alias("linesAdded"), number("deletions").alias("linesDeleted"),
                                  number("changed_files").alias("filesChanged")),
            "author": _user("user.login"),
            "mergeCommit": F.when(text("merge_commit_sha").isNotNull(), pkey(repository, text("merge_commit_sha")))},
        "vcs_commit": lambda: {
            "uid": text("sha"), "sha": text("sha"), "message": text("commit.message"), "createdAt": _time("created_at"),
            "repository": repository},
        "vcs_user": lambda: {
            "uid": text("login"), "type": _category("type", {"user": "User", "bot": "Bot"}), "url": text("html_url"),
            "source": F.lit("GitHub")},
        "tms_task": lambda: {
            "uid": text("key"), "name": text("fields.summary"), "status": _category("fields.status.name", TASK_CATEGORIES),
            "type": _category("fields.issuetype.name", {"bug": "Bug", "story": "Story", "task": "Task"}),
            "points": text("fields.customfield_10016", "float"), "createdAt": _time("fields.created"),
            "updatedAt": _time("fields.updated"), "source": F.lit("Jira")},
        "tms_sprint": lambda: {
            "uid": key, "name": text("name"), "state": _category("state", STATE_CATEGORIES), "startedAt": _time("startDate"),
            "endedAt": _time("endDate"), "source": F.lit("Jira")},
        "ims_incident": lambda: {
            "uid": text("id"), "status": _category("status", INCIDENT_CATEGORIES), "severity": _category("urgency", {}),
            "createdAt": _time("created_at"), "source": F.lit("PagerDuty")},
    }[table]()


def parent_stubs(pull_requests: DataFrame, commits: DataFrame) -> dict[str, DataFrame]:
    """Rows for the repositories, organisations and authors that pull requests and commits name."""
    named = pull_requests.select("repository", "origin", "refreshedAt").unionByName(
        commits.select("repository", "origin", "refreshedAt"))
    first = F.min(F.struct("refreshedAt", "origin")).alias("f")

    def stubs(rows: DataFrame, id_: Column, **columns: Column) -> DataFrame:
        return (rows.groupBy(id_.alias("id")).agg(first).filter("id is not null")
                .select("id", "f.origin", "f.refreshedAt", *[c.alias(n) for n, c in columns.items()]))

    last, source = F.element_at(F.split("id", r"\|", -1), -1), F.substring_index("id", "|", 1)
    return {
        "vcs_repository": stubs(named, F.col("repository"), uid=last, organization=F.substring_index("id", "|", 2)),
        "vcs_organization": stubs(named, F.substring_index("repository", "|", 2), uid=last, source=source),
        "vcs_user": stubs(pull_requests, F.col("author"), uid=last, source=source),
    }


def current_batches(rows: DataFrame, table: str, cursors: DataFrame) -> DataFrame:
    """Rows of full-refresh streams without those of origins from which a later batch was loaded before."""
    of_table = [(source, stream) for (source, stream), (target, *_) in STREAM_TABLES.items() if target == table]
    saved = cursors.where(F.struct("source", "stream").isin([F.struct(F.lit(a), F.lit(b)) for a, b in of_table])).select(
        "origin", "max_emitted_at")
    newest = rows.groupBy("origin").agg(F.max("refreshedAt").alias("_newest"))
    outdated = newest.join(saved, "origin").where("max_emitted_at > _newest").select("origin")
    return rows.join(outdated, "origin", "left_anti")


def load_tables(records: DataFrame, rows: DataFrame, rejected: DataFrame, output: str, *store: str | None) -> str:
    """Merge mapped rows into the tables of ``store`` and write them all to the new folder ``output``.

    Of several ``store`` folders the first that holds a table counts.

    Columns that a payload does not supply keep their values, and so do rows that
    were written later than the record. Parents get a row only where there is none. Also written: ``sync_rejected`` (line, reason) and
    ``sync_cursor`` (each stream's high-water marks). Loading the same records
    again gives the same tables.
    """
    existing, tables = stored_tables(rows.sparkSession, *store), {}
    for name in sorted({target for target, *_ in STREAM_TABLES.values()}):
        new = (rows.filter(F.col("table_name") == name).withColumn("_v", F.try_parse_json("line"))
               .select("id", "origin", F.col("emitted_at").alias("refreshedAt"),
                       *[c.alias(n) for n, c in payload_columns(name).items()]))
        old = existing(name)
        if old is not None and name in FULL_REFRESH:
            cursors = existing("sync_cursor")
            new = new if cursors is None else current_batches(new, name, cursors)
            renewed = new.select(F.col("origin").alias("_renewed")).distinct()
            old = old.join(renewed, F.col("origin") == F.col("_renewed"), "left_anti")
        tables[name] = new if old is None else merge_supplied(old, new)
    for name, stubs in parent_stubs(tables["vcs_pull_request"], tables["vcs_commit"]).items():
        known = tables[name] if name in tables else existing(name)
        tables[name] = stubs if known is None else known.unionByName(
            stubs.join(known.select("id"), "id", "left_anti"), allowMissingColumns=True)
    tables["sync_rejected"] = rejected
    tables["sync_cursor"] = R.advance_cursor(records, existing("sync_cursor"))[1]
    save_tables(rows.sparkSession, tables, output)
    return output


def merge_records(records: DataFrame, output: str, *store: str | None) -> DataFrame:
    """Load sync records into the tables of ``store``, written to ``output``; returns the loaded rows."""
    mapped, _ = materialise(mapped_records(records), "mapped-records")
    rows, _ = materialise(canonical_rows(mapped), "canonical-rows")
    rejected = R.invalid_records(records).unionByName(mapped.filter("id is null").select("line", "reason"))
    load_tables(records, rows, rejected, output, *store)
    return rows


def run_load_sync_records(spark: SparkSession, root: str, store: str | None = None, output: str | None = None) -> DataFrame:
    """Load sync output into the canonical tables; one row per loaded record.

    ``store`` holds the tables to merge into (default: none yet), ``output`` is
    the new folder to write (default: one in the shared folder).
    """
    records = read_tables(spark, root, "sync_records")["sync_records"]
    return merge_records(records, output or new_folder(spark, "loaded-tables"), store).drop("line")
