"""Multi-step pipeline runs: mart selection, interruption and resumption, and exports."""

import csv
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.samples import csv_text, update
from tests.support import values
from tillroll.models import marts
from tillroll.plans.run_log import RunLog
from tillroll.reports.jobs import tpv_by_slice


def get_mart_versions(warehouse):
    return {mart.name: mart.table(warehouse).current.number for mart in marts.MARTS}


def write_csv_files(folder, tables):
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        (folder / f"{name}.csv").write_text(
            "\n".join([",".join(rows[0]), *map(csv_text, rows)])
        )


def read_exported_revenue(warehouse):
    part_files = sorted(
        Path(urlparse(warehouse.folder).path, "exports", "fct_daily_revenue").rglob(
            "*.csv"
        )
    )
    rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    return [(row["order_date"], row["gross_revenue_usd"]) for row in rows]


def test_run_resumes_only_if_unfinished_with_unchanged_inputs(warehouse):
    def start_run(inputs):
        run = RunLog(warehouse, "nightly", inputs)
        was_finished = run.is_finished("load")
        run.mark_finished("load")
        return run, was_finished

    start_run({"files": 1})
    assert start_run({"files": 1})[1]
    run, was_finished = start_run({"files": 2})
    assert not was_finished
    run.close()
    assert not start_run({"files": 2})[1]
