"""Configurable transformation steps applied between a job's source and target."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadbay.operators import shaping
from loadbay.operators.alerts import run_alerts
from loadbay.operators.versions import history_periods
from loadbay.settings import Settings

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Step:
    """A named transformation. For a select step, ``keeps`` lists the projected columns."""

    name: str
    apply: Transform
    keeps: Sequence[str] = ()

    @classmethod
    def from_settings(cls, settings: Settings) -> Step:
        name = settings.choice("step", _BUILDERS)
        selected_cols = settings.texts("columns") if name == "select" else ()
        return cls(name, _BUILDERS[name](settings), selected_cols)

    @property
    def is_row_wise(self) -> bool:
        """Whether the step's output is independent of how its input is split into batches."""
        return self.name in ("filter", "select", "derive")


def _build_filter(settings: Settings) -> Transform:
    return partial(
        shaping.keep_equal, name=settings.text("column"), value=settings.text("equals")
    )


def _build_select(settings: Settings) -> Transform:
    return partial(shaping.keep_columns, names=settings.texts("columns"))


def _build_derive(settings: Settings) -> Transform:
    column_name = settings.text("column")
    expression = settings.text("expression")
    return lambda df: df.withColumn(column_name, expr(expression))


def _build_distinct(settings: Settings) -> Transform:
    return partial(shaping.keep_distinct, names=settings.texts("columns", ("*",)))


def _build_limit(settings: Settings) -> Transform:
    order_by = settings.texts("orderBy", ())
    return partial(shaping.keep_first, count=settings.whole("rows"), order_by=order_by)


def _build_history(settings: Settings) -> Transform:
    return partial(
        history_periods,
        key=settings.texts("key"),
        time=settings.text("timeColumn"),
        version=settings.texts("version"),
        tracked=settings.texts("columns"),
        deleted=expr(settings.text("deletedWhen", "false")),
    )


def _build_run_alerts(settings: Settings) -> Transform:
    return partial(
        run_alerts,
        max_seconds=settings.whole("maxSeconds"),
        max_reject_percent=settings.whole("maxRejectPercent"),
    )


_BUILDERS: dict[str, Callable[[Settings], Transform]] = {
    "filter": _build_filter,
    "select": _build_select,
    "derive": _build_derive,
    "distinct": _build_distinct,
    "limit": _build_limit,
    "history": _build_history,
    "runAlerts": _build_run_alerts,
}
