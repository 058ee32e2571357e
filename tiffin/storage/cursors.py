"""Cursors that track each workflow's incremental load position."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.numbers import parse_integer
from tiffin.functions.times import parse_timestamp
from tiffin.operators.parsing import with_payload
from tiffin.runtime.files import Folder

Settings = dict[str, str | int | None]

CURSOR_TABLE = "srv_wf_settings"


@dataclass(frozen=True)
class Cursor:
    """A high-water mark on an increasing ``column``, saved under the ``setting`` key.

    ``start`` is the initial position and is exclusive. It is an integer for id cursors; for
    timestamp cursors, ``None`` means no lower bound.
    """

    column: str
    setting: str
    start: datetime | int | None = None

    @property
    def follows_ids(self) -> bool:
        return isinstance(self.start, int)

    def position(
        self, settings: Mapping[str, str | int | None]
    ) -> datetime | int | None:
        """Return the position saved in a workflow's settings, defaulting to ``start``."""
        value = settings.get(self.setting)
        if value is None:
            return self.start
        return value if self.follows_ids else datetime.fromisoformat(value)

    def at(self, position: datetime | int | None) -> Settings:
        """Serialize a position to workflow settings, preserving microsecond precision."""
        value = position.isoformat(" ") if isinstance(position, datetime) else position
        return {self.setting: value}

    @property
    def saved(self) -> str:
        """SQL expression for the position in ``with_settings`` output; null if unparseable."""
        value_expr = f"settings['{self.setting}']"
        return (
            parse_integer(value_expr, "bigint")
            if self.follows_ids
            else parse_timestamp(value_expr)
        )


def with_settings(cursor_df: DataFrame) -> DataFrame:
    """Parse the ``workflow_settings`` JSON into a ``settings`` map column."""
    parsed_df = with_payload(cursor_df, "workflow_settings", "map<string, string>")
    return parsed_df.withColumnRenamed("payload", "settings")


def read_cursor_positions(
    cursor_df: DataFrame, cursors: Mapping[str, Cursor]
) -> dict[str, datetime | int | None]:
    """Read each workflow's position from a current or legacy cursor table."""
    position_exprs = [
        f"max(if(workflow_key = '{workflow}', {cursor.saved}, null))"
        for workflow, cursor in cursors.items()
    ]
    positions = with_settings(cursor_df).selectExpr(*position_exprs).first()
    return {
        workflow: cursor.start if position is None else position
        for (workflow, cursor), position in zip(cursors.items(), positions)
    }


class CursorTable:
    """A layer's cursor table, stored as one single-line JSON settings file per workflow.

    Updates are fully written to a temporary file that then replaces the current one, so either
    the old or the new settings survive a crash.
    """

    def __init__(
        self, spark: SparkSession, warehouse_folder: Folder, layer: str
    ) -> None:
        self._spark = spark
        self._folder = warehouse_folder
        self._home = f"{layer}/{CURSOR_TABLE}"

    def load(self, workflow: str) -> Settings | None:
        """Return a workflow's settings, or ``None`` if it has never completed a run."""
        for path in filter(self._folder.exists, self._files(workflow)):
            return json.loads(
                json.loads(self._folder.read_text(path))["workflow_settings"]
            )
        return None

    def save(self, workflow: str, settings: Settings) -> None:
        """Replace a workflow's settings."""
        temp_path, current_path = self._files(workflow)
        if self._folder.exists(temp_path):
            self._folder.replace(current_path, temp_path)
        row = {
            "workflow_key": workflow,
            "workflow_settings": json.dumps(settings, sort_keys=True),
        }
        self._folder.write_text(temp_path, json.dumps(row) + "\n")
        self._folder.replace(current_path, temp_path)

    def rows(self) -> DataFrame:
        """Read the table as a DataFrame of ``workflow_key`` and ``workflow_settings``."""
        reader = self._spark.read.schema(
            "workflow_key string, workflow_settings string"
        )
        return reader.json(
            list(map(self._folder.path, self._folder.find(f"{self._home}/*.json")))
        )

    def _files(self, workflow: str) -> tuple[str, str]:
        return f"{self._home}/_{workflow}.next", f"{self._home}/{workflow}.json"
