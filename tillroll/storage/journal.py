"""An append-only log of sequentially numbered JSON files. The highest-numbered record is current."""

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tillroll.storage import files


@dataclass(frozen=True)
class Journal:
    spark: SparkSession
    folder: str

    def has(self, number: int) -> bool:
        return files.exists(self.spark, self._path(number))

    def latest(self) -> dict[str, Any] | None:
        """Return the latest record, if any. Numbers are contiguous, so exponential search avoids a folder listing."""
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        latest_number = (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self.has(n),
            )
            - 1
        )
        return self.read(latest_number) if latest_number else None

    def read(self, number: int) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, self._path(number)))

    def write(self, record: dict[str, Any]) -> None:
        """Write a record under its ``number``. Raises ``FileExistsError`` if that number already exists."""
        files.create_text(self.spark, self._path(record["number"]), json.dumps(record))

    def append(self, record: dict[str, Any]) -> None:
        """Append a record with the next sequence number."""
        latest_record = self.latest()
        self.write(
            {**record, "number": latest_record["number"] + 1 if latest_record else 1}
        )

    def _path(self, number: int) -> str:
        return files.join(self.folder, f"{number:012d}.json")
