"""CSV exports for external tools, with full overwrites and lossless round trips."""

import json
import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.storage import files

_SCHEMA_FILE = "_schema.json"

# RFC 4180 quoting with a header in every file. Nulls are written as empty fields and empty strings as "".
_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class CsvFolder:
    """A folder that contains only the latest export, giving dashboards a stable path to read from.

    New files are written to a staging folder and moved into place once complete. The previous files are archived
    in the sibling ``_earlier`` folder.
    """

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        return files.exists(self.spark, files.join(self.folder, _SCHEMA_FILE))

    def replace(self, df: DataFrame) -> None:
        parent, name = posixpath.split(self.folder)
        work_folder = files.ManagedFolder(
            self.spark, files.join(parent, "_earlier"), name
        )
        staging_path = files.join(work_folder.path, "pending")
        df.write.options(**_FORMAT).csv(staging_path)
        files.create_text(
            self.spark, files.join(staging_path, _SCHEMA_FILE), df.schema.json()
        )
        if has_previous_export := files.exists(self.spark, self.folder):
            files.move(self.spark, self.folder, files.join(work_folder.path, name))
        files.move(self.spark, staging_path, self.folder)
        if not has_previous_export:
            work_folder.remove()

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(
                f"No CSV files have been published in {self.folder}"
            )
        schema = StructType.fromJson(
            json.loads(
                files.read_text(self.spark, files.join(self.folder, _SCHEMA_FILE))
            )
        )
        # Use a nullValue that matches no real value, so Spark reads only unquoted empty fields as null.
        reader = self.spark.read.options(
            **_FORMAT, nullValue=uuid.uuid4().hex, multiLine=True, mode="FAILFAST"
        )
        return reader.schema(schema).csv(self.folder)
