"""Schema operators: resolve, conform, pad, rename, drop and reorder columns.

Spark resolves names ignoring case by default, so ``df.drop('x')`` would also
drop ``X``. These operators match names exactly in Python while the plan is
built, then issue a single ``select``: they cost nothing at run time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnError(ValueError):
    """A required input column is absent; raised before any job runs."""


def quoted(name: str) -> Column:
    """Column reference for an exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def check_no_case_clash(df: DataFrame) -> None:
    """Reject frames holding two names that differ only in case; Spark cannot
    tell them apart."""
    seen: dict[str, str] = {}
    for name in df.columns:
        low = name.lower()
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {name!r} differ only in case")
        seen[low] = name


def require_columns(df: DataFrame, names: Iterable[str], table: str = "input") -> None:
    """Fail before any job when a required column is missing (exact names)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(missing)}")


def conform(
    df: DataFrame,
    spec: Mapping[str, tuple[str, ...]],
    required: Iterable[str] = (),
    table: str = "input",
) -> tuple[DataFrame, dict[str, str | None]]:
    """Select each canonical column from its first present spelling, as text.

    Returns the conformed frame (canonical columns with no source are null
    text) and the resolution used. Required canonical columns must resolve.
    """
    resolved = {canon: next(filter(df.columns.__contains__, spellings), None) for canon, spellings in spec.items()}
    missing = [c for c in required if resolved.get(c) is None]
    if missing:
        wanted = "; ".join(f"{c} (one of {', '.join(spec[c])})" for c in missing)
        raise MissingColumnError(f"{table} lacks required column(s): {wanted}")
    cols = [
        (quoted(src).cast("string") if src else F.lit(None).cast("string")).alias(canon)
        for canon, src in resolved.items()
    ]
    return df.select(*cols), resolved


def project(df: DataFrame, mapping: Mapping[str, str], as_text: bool = False) -> DataFrame:
    """Keep the mapped columns under new names (``{new: old}``), optionally
    cast to text; one projection."""
    require_columns(df, mapping.values())
    cols = []
    for new, old in mapping.items():
        c = quoted(old).cast("string") if as_text else quoted(old)
        cols.append(c.alias(new))
    return df.select(*cols)


def pad_missing(df: DataFrame, spec: Mapping[str, str]) -> DataFrame:
    """Add each absent column as a typed null (name -> Spark type string)."""
    extra = {n: F.lit(None).cast(t) for n, t in spec.items() if n not in df.columns}
    return df.withColumns(extra) if extra else df


def tidy(
    df: DataFrame,
    renames: Mapping[str, str],
    drop: Iterable[str],
    order: Iterable[str],
) -> DataFrame:
    """Rename, drop and reorder in one projection (exact names throughout):
    renames apply to present names, dropped names are removed when present,
    listed names come first and the rest keep their order."""
    check_no_case_clash(df)
    current = [(c, renames.get(c, c)) for c in df.columns]
    dropped = set(drop)
    kept = [(src, dst) for src, dst in current if dst not in dropped]
    wanted = [n for n in order if n in {dst for _, dst in kept}]
    by_dst = {dst: src for src, dst in kept}
    head = [(by_dst[n], n) for n in wanted]
    tail = [(src, dst) for src, dst in kept if dst not in set(wanted)]
    return df.select(*[quoted(src).alias(dst) for src, dst in head + tail])
