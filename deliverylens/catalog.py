"""Static catalog of the canonical tables the jobs maintain and check.

For each table: the parts its id is built from (in key order), its
required columns, and the single-column foreign keys between tables.
"""

from __future__ import annotations

# table -> id key parts, in the order they are joined with '|'
KEY_PARTS: dict[str, list[str]] = {
    "cicd_pipeline": ["organization", "uid"],
    "cicd_build": ["pipeline", "uid"],
    "cicd_build_step": ["build", "uid"],
    "vcs_pull_request": ["repository", "uid"],
    "vcs_pull_request_review": ["pullRequest", "uid"],
    "tms_task": ["source", "uid"],
    "tms_epic": ["source", "uid"],
    "tms_sprint": ["source", "uid"],
    "tms_task_assignment": ["task", "assignee"],
}

# table -> columns that may not be NULL
REQUIRED: dict[str, list[str]] = {
    name: (["id", "refreshedAt"] if name == "tms_task_assignment" else ["id", "refreshedAt", "uid"])
    for name in KEY_PARTS
}

# (child table, child column, parent table): the child column holds the parent's id
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("cicd_build", "pipeline", "cicd_pipeline"),
    ("cicd_build_step", "build", "cicd_build"),
    ("vcs_pull_request_review", "pullRequest", "vcs_pull_request"),
    ("tms_task", "epic", "tms_epic"),
    ("tms_task", "sprint", "tms_sprint"),
    ("tms_task", "parent", "tms_task"),
    ("tms_task_assignment", "task", "tms_task"),
]

# All links that reads can follow; those of releases and boards are not checked as foreign keys.
LINKS: list[tuple[str, str, str]] = FOREIGN_KEYS + [
    ("tms_task_release_relationship", "task", "tms_task"),
    ("tms_task_release_relationship", "release", "tms_release"),
    ("tms_task_board_relationship", "task", "tms_task"),
    ("tms_task_board_relationship", "board", "tms_task_board"),
]

CANONICAL_TABLES = list(KEY_PARTS)

CATEGORY_DETAIL = "struct<category:string,detail:string>"

# Current schema of the build table, in column order. Columns a later
# schema added (runAttempt) are filled with NULL when an input lacks them.
BUILD_SCHEMA: list[tuple[str, str]] = [
    ("id", "string"), ("origin", "string"), ("refreshedAt", "timestamp"), ("uid", "string"),
    ("name", "string"), ("number", "int"), ("createdAt", "timestamp"), ("startedAt", "timestamp"),
    ("endedAt", "timestamp"), ("status", CATEGORY_DETAIL), ("url", "string"), ("pipeline", "string"),
    ("runAttempt", "int"),
]

# Generated columns: (new column, source struct column, field)
BUILD_GENERATED = [("statusCategory", "status", "category"), ("statusDetail", "status", "detail")]


def _columns(text: str) -> list[tuple[str, str]]:
    """Name and type of each column after the three that every table starts with."""
    own = [tuple(column.split(" ", 1)) for column in text.split("; ")]
    return BUILD_SCHEMA[:3] + own


def _fields(*structs: str) -> list[tuple[str, str, str]]:
    """Generated columns for the fields of category/detail columns."""
    return [(f"{s}{field.capitalize()}", s, field) for s in structs for field in ("category", "detail")]


# Current schema of every table in the store.
STORE_SCHEMA: dict[str, list[tuple[str, str]]] = {
    "cicd_pipeline": _columns("uid string; name string; description string; url string; organization string"),
    "cicd_build": BUILD_SCHEMA,
    "cicd_build_step": _columns(
        f"uid string; name string; command string; type {CATEGORY_DETAIL}; createdAt timestamp; startedAt timestamp; "
        f"endedAt timestamp; status {CATEGORY_DETAIL}; url string; build string"),
    "vcs_pull_request": _columns(
        f"uid string; number int; title string; state {CATEGORY_DETAIL}; url string; createdAt timestamp; "
        "updatedAt timestamp; mergedAt timestamp; commitCount int; commentCount int; "
        "diffStats struct<linesAdded:int,linesDeleted:int,filesChanged:int>; author string; mergeCommit string; "
        "repository string"),
    "vcs_pull_request_review": _columns(
        f"uid string; number bigint; url string; state {CATEGORY_DETAIL}; submittedAt timestamp; reviewer string; "
        "pullRequest string"),
    "tms_task": _columns(
        f"uid string; name string; description string; url string; type {CATEGORY_DETAIL}; priority string; "
        f"status {CATEGORY_DETAIL}; points float; additionalFields string; createdAt timestamp; updatedAt timestamp; "
        f"statusChangedAt timestamp; statusChangelog array<struct<status:{CATEGORY_DETAIL},changedAt:bigint>>; "
        "source string; parent string; creator string; epic string; sprint string"),
    "tms_epic": _columns(
        f"uid string; name string; description string; status {CATEGORY_DETAIL}; source string; project string"),
    "tms_sprint": _columns(
        f"uid string; name string; description string; plannedPoints float; completedPoints float; "
        f"state {CATEGORY_DETAIL}; startedAt timestamp; endedAt timestamp; source string"),
    "tms_task_assignment": _columns("assignedAt timestamp; task string; assignee string"),
    "tms_release": _columns(
        "uid string; name string; description string; startedAt timestamp; releasedAt timestamp; source string"),
    "tms_task_release_relationship": _columns("task string; release string"),
    "tms_task_board": _columns("uid string; name string; source string"),
    "tms_task_board_relationship": _columns("task string; board string"),
}

# Tables that only some stores have.
OPTIONAL_TABLES: dict[str, list[tuple[str, str]]] = {
    "ims_incident": _columns(
        f"uid string; title string; description string; url string; priority {CATEGORY_DETAIL}; "
        f"severity {CATEGORY_DETAIL}; status {CATEGORY_DETAIL}; createdAt timestamp; updatedAt timestamp; "
        "acknowledgedAt timestamp; resolvedAt timestamp; source string"),
    "survey_survey": _columns(
        f"uid string; name string; description string; type {CATEGORY_DETAIL}; status {CATEGORY_DETAIL}; "
        "startedAt timestamp; endedAt timestamp; creator string; "
        "stats struct<questionCount:int,invitationCount:int,responseCount:int>; source string"),
}

GENERATED_COLUMNS: dict[str, list[tuple[str, str, str]]] = {
    "cicd_build": BUILD_GENERATED,
    "cicd_build_step": _fields("type", "status"),
    "vcs_pull_request": _fields("state") + [(c, "diffStats", c) for c in ("linesAdded", "linesDeleted", "filesChanged")],
    "vcs_pull_request_review": _fields("state"),
    "tms_task": _fields("type", "status"),
    "tms_epic": _fields("status"),
    "tms_sprint": _fields("state"),
    "ims_incident": _fields("priority", "severity", "status"),
    "survey_survey": _fields("type", "status") + [
        (c, "stats", c) for c in ("questionCount", "invitationCount", "responseCount")],
}
