"""Skew-aware ordered windows that spread a hot key's history across tasks.

Each hot key is range-partitioned into consecutive runs at sampled boundaries. Window functions are
evaluated per run, and one summary row per run propagates counts and boundary values between runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.search import with_bisect_right
from linkloom.plans.lineage import checkpoint_with_metrics
from linkloom.plans.skew import MAX_SPLITS, MIN_SPLITS, get_rows_per_split


class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order_cols` in ascending order.

    Rows with the same key and order values must be exact duplicates, and are counted once.
    Key and order columns must not be null. The constructor eagerly samples the range boundaries,
    which only affect load balancing.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_cols)
        boundaries = (
            rows.select(*keys, *order_cols, F.rand(seed=0).alias("_draw"))
            .filter(F.col("_draw") < 1 / get_rows_per_split(rows.sparkSession))
            .orderBy("_draw")
            .limit(MAX_SPLITS)
            .groupBy(*keys)
            .agg(
                F.sort_array(F.collect_set(F.struct(*order_cols))).alias("_borders"),
                F.count("*").alias("_drawn"),
            )
            .filter(F.col("_drawn") >= MIN_SPLITS)
        )
        self._borders, metrics = checkpoint_with_metrics(
            boundaries,
            most=F.expr("max(size(_borders))"),
            repeats=F.expr("max(_drawn - size(_borders))"),
        )
        self._most_borders = metrics["most"] or 0
        # Range boundaries cannot split identical rows, so if a row was sampled twice, deduplicate up front
        # using a shuffle with map-side aggregation. Otherwise, duplicates are dropped in the window.
        self._rows = rows.distinct() if metrics["repeats"] else rows

    @property
    def is_split(self) -> bool:
        """Whether any key is hot enough to be split into multiple runs."""
        return self._most_borders > 0

    def in_runs(self) -> DataFrame:
        """Return the rows with a `run` index that follows the sort order within each key. Duplicates may remain."""
        return (
            self._placed("left")
            if self.is_split
            else self._rows.withColumn("run", F.lit(0))
        )

    def annotate(
        self,
        *,
        position: bool = False,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
        last_known: Sequence[str] = (),
    ) -> DataFrame:
        """Deduplicate the rows and add window columns, shuffling the rows once.

        `position` adds a 1-based row number. A column `c` listed in `previous`, `following` or
        `last_known` adds `prev_c` (lag), `next_c` (lead) or `known_c` (the last non-null value up to
        and including the current row), respectively.
        """
        run_keys = [*self._keys, "run"]
        run_window = Window.partitionBy(*run_keys).orderBy(*self._order)
        cumulative_window = run_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sort_key = F.struct(*self._order)
        lagged_df = self.in_runs().withColumn(
            "_before", F.lag(sort_key).over(run_window)
        )
        deduplicated_df = lagged_df.filter(~sort_key.eqNullSafe(F.col("_before")))

        window_cols = (
            {"position": F.row_number().over(run_window).cast("bigint")}
            if position
            else {}
        )
        window_cols |= {
            f"prev_{name}": F.lag(name).over(run_window) for name in previous
        }
        window_cols |= {
            f"next_{name}": F.lead(name).over(run_window) for name in following
        }
        window_cols |= {
            f"known_{name}": F.last(name, ignorenulls=True).over(cumulative_window)
            for name in last_known
        }
        result = deduplicated_df.withColumns(
            window_cols | {"_after": F.lead("run").over(run_window)}
        )
        if self.is_split:
            merge_exprs = (
                {"position": "position + coalesce(_carried.position, 0)"}
                if position
                else {}
            )
            merge_exprs |= {
                f"prev_{c}": f"if(_before IS NULL, _carried.prev_{c}, prev_{c})"
                for c in previous
            }
            merge_exprs |= {
                f"next_{c}": f"if(_after IS NULL, _carried.next_{c}, next_{c})"
                for c in following
            }
            merge_exprs |= {
                f"known_{c}": f"coalesce(known_{c}, _carried.known_{c})"
                for c in last_known
            }
            result = result.join(
                self._carried_over(position, previous, following, last_known),
                run_keys,
                "left",
            )
            result = result.withColumns(
                {name: F.expr(expr) for name, expr in merge_exprs.items()}
            )
        return result.select(*self._rows.columns, *window_cols)

    def _placed(self, how: str) -> DataFrame:
        """Assign each row its `run` index. A left join keeps all rows; an inner join keeps only hot keys."""
        rows = self._rows.join(F.broadcast(self._borders), self._keys, how)
        indexed_df = with_bisect_right(
            rows, "run", F.col("_borders"), F.struct(*self._order), self._most_borders
        )
        return indexed_df.select(*self._rows.columns, "run")

    def _carried_over(
        self,
        position: bool,
        previous: Sequence[str],
        following: Sequence[str],
        last_known: Sequence[str],
    ) -> DataFrame:
        """For each run of a hot key, return the row offset and boundary values from other runs as the struct `_carried`."""
        sort_key = F.struct(*self._order)
        key_window = Window.partitionBy(*self._keys).orderBy("run")
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        fields = (
            [
                F.sum(F.count_distinct(*self._order))
                .over(preceding_window)
                .alias("position")
            ]
            if position
            else []
        )
        fields += [
            F.lag(F.max_by(name, sort_key)).over(key_window).alias(f"prev_{name}")
            for name in previous
        ]
        fields += [
            F.lead(F.min_by(name, sort_key)).over(key_window).alias(f"next_{name}")
            for name in following
        ]
        for name in last_known:
            last_in_run = F.max_by(name, F.when(F.col(name).isNotNull(), sort_key))
            fields.append(
                F.last(last_in_run, ignorenulls=True)
                .over(preceding_window)
                .alias(f"known_{name}")
            )
        return (
            self._placed("inner")
            .groupBy(*self._keys, "run")
            .agg(F.struct(*fields).alias("_carried"))
        )


def add_global_row_number(
    rows: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number distinct rows from 1 by ascending `order_cols`, distributing large inputs across tasks."""
    global_group = OrderedGroups(
        rows.withColumn("_all", F.lit(0)), ["_all"], order_cols
    )
    return (
        global_group.annotate(position=True)
        .drop("_all")
        .withColumnRenamed("position", output_col)
    )
