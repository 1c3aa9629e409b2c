"""Check settings: one row per rule, enabled only by the exact flag 'use'."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENABLED_FLAG = "use"
ABSENCE_SUBJECT = "check_server"


@dataclass(frozen=True)
class Rule:
    """One check: keep points of ``item`` at or over ``threshold`` in the lookback.

    A rule without a threshold is the absence check: hosts of the inventory with
    no point of ``item`` in the lookback.
    """

    section: str
    subject: str
    item: str
    threshold: float | None
    lookback_minutes: int
    by_tag: bool = False
    as_percent: bool = False

    @property
    def lookback(self) -> timedelta:
        return timedelta(minutes=self.lookback_minutes)

    @property
    def is_absence(self) -> bool:
        return self.threshold is None


DEFAULT_RULES = (
    Rule("CHECK_SERVER", "check_server", "disk_status", None, 10),
    Rule("CHECK_DISK", "disk", "disk_status", 1.0, 20, by_tag=True),
    Rule("CHECK_FS_USAGE", "fs_usage", "fs_usage", 0.8, 10, by_tag=True, as_percent=True),
    Rule("CHECK_INODE_USAGE", "inode_usage", "inode_usage", 0.1, 10, by_tag=True,
         as_percent=True),
    Rule("CHECK_CE_COUNT", "ce_cnt", "memory_ce_cnt", 1.0, 10),
    Rule("CHECK_ZOMBIE_COUNT", "zombie_cnt", "zombie_cnt", 0.0, 10),
)


def switched_on(check_rules: DataFrame) -> DataFrame:
    """Rules whose flag is exactly 'use' (case and spaces count)."""
    return check_rules.where(F.col("use_yn") == ENABLED_FLAG)


def enabled_rules(check_rules: DataFrame) -> DataFrame:
    """Switched-on rules that are well formed, columns copied.

    Well formed: non-empty subject and item, a positive lookback, and a
    threshold that is missing only for the absence check.
    """
    ok = (
        (F.coalesce(F.length("subject"), F.lit(0)) > 0)
        & (F.coalesce(F.length("item"), F.lit(0)) > 0)
        & (F.coalesce(F.col("lookback_minutes"), F.lit(0)) > 0)
        & (F.col("threshold").isNotNull() | (F.col("subject") == ABSENCE_SUBJECT))
    )
    return switched_on(check_rules).where(ok).select(
        "section", "subject", "item", "threshold", "lookback_minutes", "by_tag", "as_percent"
    )


def collect_rules(rules: DataFrame) -> list[Rule]:
    """Bring the hand-written rule settings to the driver to build the plan.

    The rules decide which items and time range the scans read, so the filters
    reach the Parquet reader; the rule table itself is configuration.
    """
    # A rule without an item can match nothing, nor can a threshold over an empty lookback.
    # In an empty lookback every host is silent, so absence checks stay.
    return [
        Rule(r["section"], r["subject"], r["item"], r["threshold"], int(r["lookback_minutes"] or 0),
             bool(r["by_tag"]), bool(r["as_percent"]))
        for r in rules.collect()
        if r["item"] is not None and (r["threshold"] is None or (r["lookback_minutes"] or 0) > 0)
    ]


def threshold_rules(check_rules: DataFrame) -> list[Rule]:
    """Every switched-on rule with a threshold, whatever its lookback, as plan parameters."""
    rows = switched_on(check_rules).where("threshold is not null and item is not null").collect()
    return [Rule(r["section"], r["subject"], r["item"], r["threshold"],
                 int(r["lookback_minutes"] or 0), bool(r["by_tag"]), bool(r["as_percent"]))
            for r in rows]


def switched_on_items(check_rules: DataFrame) -> list[str]:
    """Items named by switched-on rules."""
    rows = switched_on(check_rules).select("item").distinct().collect()
    return sorted(r["item"] for r in rows if r["item"] is not None)
