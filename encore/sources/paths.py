"""The load's path list: path i names the JSON value that fills staging column i."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.schemas import DEFAULT_EVENT_KEYS, STAGING_EVENTS

_STEP = re.compile(r"\[\s*'((?:[^'\\]|\\.)*)'\s*\]|\[\s*\"((?:[^\"\\]|\\.)*)\"\s*\]|\[\s*(\d+)\s*\]|\.([A-Za-z_][\w]*)")


def parse_path(path: str) -> list[str | int]:
    """Split a JSONPath such as ``$['a']['b'][1]`` or ``$.a.b`` into its steps."""
    text = path.strip()
    if not text.startswith("$"):
        raise ValueError(f"path must start with $: {path!r}")
    pos, steps = 1, []
    while pos < len(text):
        m = _STEP.match(text, pos)
        if not m:
            raise ValueError(f"unsupported path syntax: {path!r}")
        quoted1, quoted2, index, dotted = m.groups()
        if index is not None:
            steps.append(int(index))
        else:
            steps.append(quoted1 if quoted1 is not None else quoted2 if quoted2 is not None else dotted)
        pos = m.end()
    if not steps or not isinstance(steps[0], str):
        raise ValueError(f"path must start with a key: {path!r}")
    return steps


def default_paths() -> list[str]:
    return [f"$['{k}']" for k in DEFAULT_EVENT_KEYS]


def paths_from_table(json_paths: DataFrame) -> list[str]:
    """The ordered path list from a (position, path) table.

    The list is configuration of fixed length (one entry per staging column), so it is
    read on the driver.
    """
    rows = json_paths.select("position", "path").orderBy("position").collect()
    return [r["path"] for r in rows]


def check_paths(paths: list[str]) -> list[list[str | int]]:
    n = len(STAGING_EVENTS.fields)
    if len(paths) != n:
        raise ValueError(f"path list has {len(paths)} entries; staging_events has {n} columns")
    return [parse_path(p) for p in paths]


def column_at(steps: list[str | int]) -> Column:
    """Column reached by a parsed path in a DataFrame whose columns are the JSON keys."""
    c = F.col(f"`{steps[0]}`")
    for s in steps[1:]:
        c = c.getItem(s) if isinstance(s, int) else c.getField(s)
    return c
