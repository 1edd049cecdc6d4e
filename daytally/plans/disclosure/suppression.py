"""Apply primary and complementary cell suppression to the report and its marginal totals.

Suppressing a small group is not enough, because its values can be derived from a total and the other groups in it. A
group is exactly recoverable if its cell membership vector is a linear combination of those of the published groups.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.activities import CLASSES
from daytally.functions.respondents import GROUP
from daytally.operators.summary import LABELS_SCHEMA, summarize_respondents
from daytally.plans.report.group_means import POOLED, report_with_margins
from daytally.sources.scratch import materialize
from daytally.sources.tables import read_table, create_literal_df

MIN_RESPONDENTS = 100

Group = tuple[str, ...]


class DisclosureError(RuntimeError):
    """Raised when data pending release, or data that should have been erased, would expose respondents."""


def choose_statuses(
    group_sizes: Mapping[Group, int], min_respondents: int = MIN_RESPONDENTS
) -> dict[Group, str]:
    """Mark each group 'small', 'hidden' or 'shown', greedily publishing the largest that expose no small group."""
    statuses = {
        group: "small" if size < min_respondents else "hidden"
        for group, size in group_sizes.items()
    }
    for group in sorted(group_sizes, key=lambda group: (-group_sizes[group], group)):
        if statuses[group] == "hidden" and not find_exposed_groups(
            statuses | {group: "shown"}
        ):
            statuses[group] = "shown"
    return statuses


def find_exposed_groups(statuses: Mapping[Group, str]) -> list[Group]:
    """Return the small groups whose values can be derived from the published groups."""
    cells = [group for group in statuses if POOLED not in group]
    shown_vectors = [
        _membership_vector(group, cells)
        for group, status in statuses.items()
        if status == "shown"
    ]
    rank = np.linalg.matrix_rank(shown_vectors) if shown_vectors else 0
    small_groups = [group for group, status in statuses.items() if status == "small"]
    return [
        group
        for group in small_groups
        if np.linalg.matrix_rank([*shown_vectors, _membership_vector(group, cells)])
        == rank
    ]


def _membership_vector(group: Group, cells: Sequence[Group]) -> list[float]:
    return [
        float(
            all(label in (POOLED, cell_label) for label, cell_label in zip(group, cell))
        )
        for cell in cells
    ]


def suppress_small_groups(
    diaries: DataFrame, min_respondents: int = MIN_RESPONDENTS
) -> DataFrame:
    """Return every group and margin with its `status`. Respondent counts and hours are null unless it is 'shown'."""
    # At most 36 rows, so it is safe to collect.
    margins = materialize(report_with_margins(summarize_respondents(diaries)))
    statuses = choose_statuses(
        {row[:3]: row.diary_rows for row in margins.collect()}, min_respondents
    )
    if exposed_groups := find_exposed_groups(statuses):
        raise DisclosureError(f"the report would give away {exposed_groups}")
    status_rows = [(*group, status) for group, status in statuses.items()]
    status_df = create_literal_df(
        diaries.sparkSession, status_rows, f"{LABELS_SCHEMA}, status string"
    )
    report = margins.withColumnRenamed("diary_rows", "respondents").join(
        F.broadcast(status_df), list(GROUP)
    )
    masked_metrics = [
        F.when(F.col("status") == "shown", F.col(name)).alias(name)
        for name in ("respondents", *CLASSES)
    ]
    return report.select(*GROUP, "status", *masked_metrics).orderBy(*GROUP)


def publishable_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with all margins, suppressing small groups so they cannot be derived from subtotals."""
    return suppress_small_groups(read_table(spark, data_dir, "diaries"))
