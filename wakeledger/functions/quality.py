"""Data-quality entries: one score per indicator, formatted like ``(2;3;2;2;1)``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import split, translate, when

WORST_SCORE = 5

# 1-based positions of the flow indicators that depend on how an amount was obtained.
RELIABILITY, TIMELINESS = 1, 2


def format_scores(scores: Sequence[int]) -> str:
    return f"({';'.join(map(str, scores))})"


def downgrade_scores(scores: Sequence[int], *indicators: int) -> tuple[int, ...]:
    """Downgrade the scores of the given indicators by one, capped at ``WORST_SCORE``."""
    return tuple(
        min(score + 1, WORST_SCORE) if position in indicators else score
        for position, score in enumerate(scores, start=1)
    )


def parse_scores(entry: Column) -> Column:
    """Parse an entry into an array of scores. Returns null unless every score is a single digit."""
    well_formed = entry.rlike(r"\A\([0-9](?:;[0-9])*+\)\z")
    return when(well_formed, split(translate(entry, "();", ""), "").cast("array<int>"))
