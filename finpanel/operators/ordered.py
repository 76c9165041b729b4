"""Window functions over ordered groups of any size.

A plain window sorts each group in one task. Here a large group is cut into consecutive slices.
Every slice is windowed on its own, and what it needs from the others (their sums, their edge
values) comes from a second window over one pre-aggregated row per slice. The rows are shuffled
once, and the result is that of the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, inline

from finpanel.functions.ordering import sort_key_sql
from finpanel.operators.copies import COPY_COUNT_COLUMN, replicate_rows
from finpanel.operators.joins import broadcast_if_small, lookup_join
from finpanel.operators.skew import estimate_key_counts, measure_skew
from finpanel.operators.slicing import SLICE_COLUMN, assign_range_slices


@dataclass(frozen=True)
class WindowScan:
    """A window function in the four parts, as SQL templates, that let it cross slices."""

    value: str
    within_slice: str
    slice_summary: str
    across_slices: str
    combined: str = "coalesce({own}, {carried})"

    def over(self, window: str) -> str:
        """Return SQL for the plain window function."""
        return self.within_slice.format(value=self.value, window=window)


def previous_value(value: str) -> WindowScan:
    """The last non-null ``value`` before the row. Wrap it in a struct for a plain lag."""
    lag = "lag({value}) IGNORE NULLS OVER ({window})"
    return WindowScan(
        value, lag, "max_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)", lag
    )


def next_value(value: str) -> WindowScan:
    """The first non-null ``value`` after the row. Wrap it in a struct for a plain lead."""
    lead = "lead({value}) IGNORE NULLS OVER ({window})"
    return WindowScan(
        value, lead, "min_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)", lead
    )


def running_total(value: str) -> WindowScan:
    """The sum of ``value`` up to and including the row; null until the first value."""
    both = "coalesce({own} + {carried}, {own}, {carried})"
    return WindowScan(
        value,
        _cumulative_sum_sql("CURRENT ROW"),
        "sum({value})",
        _cumulative_sum_sql("1 PRECEDING"),
        both,
    )


def group_total(value: str) -> WindowScan:
    """The sum of ``value`` over the row's whole group."""
    total = _cumulative_sum_sql("UNBOUNDED FOLLOWING")
    return WindowScan(value, total, "sum({value})", total, "coalesce({carried}, {own})")


def row_position() -> WindowScan:
    """The row's position in its group, from 1, as a 64-bit number."""
    return running_total("1")


def _cumulative_sum_sql(end: str) -> str:
    return (
        f"sum({{value}}) OVER ({{window}} ROWS BETWEEN UNBOUNDED PRECEDING AND {end})"
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by the columns ``by`` and sorted by ``order`` (see ``functions.ordering``).

    Rows that tie in the order stay in one slice, so count a flood of them with ``count_copies``.
    """

    frame: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    sliced: bool = False
    cut_groups: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        *,
        even: bool = False,
    ) -> OrderedGroups:
        """Measure the groups, unless they are known to be ``even``, and slice if one is hot."""
        row_count, skewed = (
            (None, False) if even else measure_skew(estimate_key_counts(rows, by))
        )
        return (
            cls.split(rows, by, order, row_count=row_count)
            if skewed
            else cls(rows, by, order)
        )

    @classmethod
    def split(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        *,
        row_count: float | None = None,
    ) -> OrderedGroups:
        """Slice without measuring, for groups that are known to be large.

        The rows are read several times, so pin them first if they are costly to compute.
        """
        sliced, cuts = assign_range_slices(rows, [*by, *order], row_count)
        cut_groups = (
            rows.sparkSession.range(1, numPartitions=1)
            .select(inline(cuts))
            .selectExpr(*(f"k{index} AS {column}" for index, column in enumerate(by)))
        )
        return cls(sliced, by, order, sliced=True, cut_groups=cut_groups)

    @classmethod
    def split_by(
        cls, rows: DataFrame, by: Sequence[str], order: Sequence[str], slice_number: str
    ) -> OrderedGroups:
        """Slice by an expression that never decreases along the order; runs no job."""
        return cls(
            rows.withColumn(SLICE_COLUMN, expr(slice_number)), by, order, sliced=True
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.frame.drop(SLICE_COLUMN)

    def where(self, condition: str) -> OrderedGroups:
        """Filter the rows. They keep their slices, so a further scan needs no new shuffle."""
        return replace(self, frame=self.frame.where(condition))

    def scan(self, **scans: WindowScan) -> OrderedGroups:
        """Add one column per named window function."""
        window = _window_spec_sql(self._task_keys, self.order)
        columns = {name: scan.over(window) for name, scan in scans.items()}
        frame = self.frame
        if self.sliced:
            frame = lookup_join(frame, self._carried(scans), self._task_keys, "left")
            columns = {
                name: scan.combined.format(
                    own=columns[name], carried=f"_carried_{name}"
                )
                for name, scan in scans.items()
            }
        added = (f"{expression} AS {name}" for name, expression in columns.items())
        return replace(self, frame=frame.selectExpr(*self.frame.columns, *added))

    def rows_at(self, positions: str) -> DataFrame:
        """Pick the rows at a few positions of each group, sorting only the slices that hold one.

        ``positions`` is SQL for an array of positions from 1, and may use ``group_size``.
        """
        window = _window_spec_sql(self.by, [SLICE_COLUMN] if self.sliced else self.by)
        holders = (
            self.frame.groupBy(*self._task_keys)
            .agg(expr("count(*) AS _size"))
            .selectExpr(
                "*",
                f"{running_total('_size').over(window)} AS _end",
                f"{group_total('_size').over(window)} AS group_size",
            )
            .withColumn(
                "_wanted", expr(f"transform({positions}, p -> p - _end + _size)")
            )
            .where("exists(_wanted, p -> p BETWEEN 1 AND _size)")
            .select(*self._task_keys, "_wanted")
        )
        place = expr(
            f"row_number() OVER ({_window_spec_sql(self._task_keys, self.order)})"
        )
        return (
            lookup_join(self.frame, broadcast_if_small(holders), self._task_keys)
            .withColumn("_place", place)
            .where("array_contains(_wanted, _place)")
            .select(*self.rows.columns)
        )

    @property
    def _task_keys(self) -> list[str]:
        return [*self.by, SLICE_COLUMN] if self.sliced else list(self.by)

    def _carried(self, scans: dict[str, WindowScan]) -> DataFrame:
        """One row per slice, holding what each scan takes over from the group's other slices.

        Sampled cuts are bounded in number, and the groups they fall into have at most two slices
        per cut between them. That bounds both broadcasts.
        """
        frame = self.frame
        bounded = self.cut_groups is not None
        if bounded and self.by:
            frame = lookup_join(frame, broadcast(self.cut_groups), self.by, "left_semi")
        order = sort_key_sql(self.order)
        window = _window_spec_sql(self.by, [SLICE_COLUMN])
        summaries = (
            expr(scan.slice_summary.format(value=scan.value, order=order)).alias(name)
            for name, scan in scans.items()
        )
        carried = (
            f"{scan.across_slices.format(value=name, window=window)} AS _carried_{name}"
            for name, scan in scans.items()
        )
        keys = self._task_keys
        slices = frame.groupBy(*keys).agg(*summaries).selectExpr(*keys, *carried)
        return broadcast(slices) if bounded else slices


def add_row_number(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    *,
    row_count: int | None = None,
    even_terms: int | None = None,
) -> DataFrame:
    """Number all rows from 1 in ``order``: within slices, plus the sizes of the earlier slices.

    Rows that come with ``COPIES`` are restored under consecutive numbers. If the first
    ``even_terms`` of a long order have no hot value, slicing reads only those.
    """
    weight = COPY_COUNT_COLUMN if COPY_COUNT_COLUMN in rows.columns else "1"
    sliced, _ = assign_range_slices(rows, order[:even_terms], row_count)
    sizes = dict(sliced.groupBy(SLICE_COLUMN).agg(expr(f"sum({weight})")).collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    offset = f"array({', '.join(f'{earlier}L' for earlier in offsets)})[{SLICE_COLUMN}]"
    last_number = expr(
        f"{offset} + {running_total(weight).over(_window_spec_sql([SLICE_COLUMN], order))}"
    )
    numbered = sliced.withColumn(name, last_number).drop(SLICE_COLUMN)
    if COPY_COUNT_COLUMN not in rows.columns:
        return numbered
    restored = replicate_rows(numbered, "_copy")
    return restored.withColumn(name, expr(f"{name} - _copy")).drop("_copy")


def _window_spec_sql(partition: Sequence[str], order: Sequence[str]) -> str:
    partitioning = f"PARTITION BY {', '.join(partition)} " if partition else ""
    return f"{partitioning}ORDER BY {', '.join(order)}"
