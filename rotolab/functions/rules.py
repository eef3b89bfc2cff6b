"""Scoring rules as data.

A category is ranked on the sum of a numerator stat, optionally divided by the
sum of a denominator stat and scaled.  The standard ten-category rotisserie
preset is below; a league's own rules come from its ``category_rules`` table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Category:
    name: str
    group: str  # "hit" or "pitch"
    numerator: str
    denominator: str | None = None
    scale: float = 1.0
    direction: int = 1  # 1 if more is better, -1 if less is better
    digits: int = 0

    @property
    def key(self) -> str:
        """Snake-case column stem: ``R`` -> ``r``."""
        return self.name.lower().replace(" ", "_")

    @property
    def is_rate(self) -> bool:
        return self.denominator is not None


# The ten scoring categories: five hitting, five pitching, in display order.
DEFAULT_CATEGORIES: tuple[Category, ...] = (
    Category("R", "hit", "R"),
    Category("RBI", "hit", "RBI"),
    Category("SB", "hit", "SB"),
    Category("TB", "hit", "TB"),
    Category("OBP", "hit", "OB", "PA", 1.0, 1, 3),
    Category("W", "pitch", "W"),
    Category("SV", "pitch", "SV"),
    Category("K", "pitch", "K"),
    Category("ERA", "pitch", "Runs Allowed", "IP", 9.0, -1, 2),
    Category("WHIP", "pitch", "WH Allowed", "IP", 1.0, -1, 3),
)

GROUPS = ("hit", "pitch")

# Stats whose daily values are whole-number counts.
COUNT_STATS = ("R", "RBI", "SB", "TB", "H", "AB", "OB", "PA", "W", "SV", "K", "Runs Allowed", "WH Allowed")


def rules_from_table(rules: DataFrame) -> tuple[Category, ...]:
    """Read a ``category_rules`` table into Category objects.

    The table is configuration with one row per scoring category, however many
    there are, so it is read to the driver to build column expressions.
    """
    rows = rules.collect()
    order = {c.name: i for i, c in enumerate(DEFAULT_CATEGORIES)}
    cats = [
        Category(
            name=r["category"],
            group=r["hit_pitch"],
            numerator=r["numerator"],
            denominator=r["denominator"],
            scale=float(r["scale"]) if r["scale"] is not None else 1.0,
            direction=int(r["direction"]),
            digits=int(r["digits"]),
        )
        for r in rows
    ]
    cats.sort(key=lambda c: (GROUPS.index(c.group) if c.group in GROUPS else 9, order.get(c.name, 99), c.name))
    return tuple(cats)


def group_categories(categories: tuple[Category, ...], group: str) -> tuple[Category, ...]:
    return tuple(c for c in categories if c.group == group)


def stats_needed(categories: tuple[Category, ...]) -> tuple[str, ...]:
    """Every stat a rule set reads, numerators first."""
    out: list[str] = []
    for c in categories:
        for s in (c.numerator, c.denominator):
            if s is not None and s not in out:
                out.append(s)
    return tuple(out)


def stat_key(stat: str) -> str:
    return stat.lower().replace(" ", "_")
