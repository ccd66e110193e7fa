"""Synthetic input tables for tests. All reports, locations and messages are fictional."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from blotter import schemas
from blotter.plans.incidents import enrich_reports

NOW = datetime(2024, 1, 31)
RECENT_TIME = datetime(2024, 1, 22, 10)
MICROSECOND = timedelta(microseconds=1)

SCHEMAS = {
    "reports": schemas.REPORTS,
    "report_analysis": schemas.REPORT_ANALYSIS,
    "report_changes": schemas.REPORT_CHANGES,
    "analysis_messages": schemas.ANALYSIS_MESSAGES,
    "report_export_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "refresh_runs": {"run_id": "bigint", "started_at": "timestamp_ntz"},
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,8)": pa.decimal128(10, 8),
    "decimal(11,8)": pa.decimal128(11, 8),
}


def report(
    id: int, lat: float | None = 1, lng: float | None = 2, **others: object
) -> dict:
    """Build a recent, completed report row. `others` overrides the defaults."""
    return {"id": id, **_report_values(lat, lng), **others}


def analysis(
    report_id: int,
    category: str | None = "theft",
    severity: int | None = 3,
    **others: object,
) -> dict:
    """Build a report analysis row."""
    return {
        "report_id": report_id,
        "category": category,
        "severity": severity,
        **others,
    }


def change(
    change_id: int,
    report_id: int,
    lat: float | None = 1,
    lng: float | None = 2,
    **others: object,
) -> dict:
    """Build a change event that updates a report to be recent and completed. `others` overrides the defaults."""
    metadata = {"change_type": "update", "changed_at": NOW, "received_at": NOW}
    return {
        "change_id": change_id,
        "report_id": report_id,
        **metadata,
        **_report_values(lat, lng),
        **others,
    }


def message(message_id: int, payload: str | None = "{}", **others: object) -> dict:
    """Build an analysis message row."""
    return {
        "message_id": message_id,
        "report_id": 1,
        "received_at": NOW,
        "payload": payload,
        **others,
    }


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from `rows` using the named input table's schema. Missing values are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Return the result of `make_arrow_table` as a Spark DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.to_ddl(SCHEMAS[table_name])
    )


def incidents(
    spark: SparkSession, reports: Iterable[Mapping], analyses: Iterable[Mapping] = ()
) -> DataFrame:
    """Build the incidents DataFrame from the given report and analysis rows."""
    return enrich_reports(
        make_input_df(spark, "reports", reports),
        make_input_df(spark, "report_analysis", analyses),
    )


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def make_single_cluster_tables(
    num_reports: int = 12, **others: object
) -> dict[str, list[dict]]:
    """Build enough similar reports at one location and time for each of the three jobs to output one row."""
    ids = range(1, num_reports + 1)
    return {
        "reports": [report(id, **others) for id in ids],
        "report_analysis": [analysis(id) for id in ids],
    }


def make_edge_case_tables(seed: int, size: int = 1500) -> dict[str, list[dict]]:
    """Generate all input tables with ties, boundary values, nulls, duplicates and skewed keys."""
    rng = _EdgeCaseGenerator(seed)
    ids = rng.sample(range(2**33, 2**33 + 3 * size), size)
    reports = [
        report(
            id,
            *rng.place(),
            **rng.state(),
            updated_at=rng.time(),
            description=rng.words(),
        )
        for id in ids
    ]
    hot_id, unknown_ids = ids[0], range(1, size // 10)
    reports[0] = report(hot_id, 0.305, 10.305)

    analyses = [
        analysis(
            id,
            rng.category(),
            rng.severity(),
            analyzed_at=rng.choice([None, NOW, NOW + MICROSECOND]),
        )
        for id in (*ids, *unknown_ids[:5], *[hot_id] * (size // 3))
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3]))
    ]
    changes = [
        change(
            change_id,
            rng.choice([hot_id, rng.choice(ids), rng.choice(unknown_ids)]),
            *rng.place(),
            **rng.state(),
        )
        | {
            "change_type": rng.choice(
                ["insert", "insert", "update", "delete", "Delete"]
            )
        }
        | {"changed_at": rng.feed_time(), "received_at": rng.feed_time()}
        for change_id in range(size // 3)
    ]
    messages = [
        message(
            message_id,
            rng.payload(),
            report_id=rng.choice(changes)["report_id"],
            received_at=rng.feed_time(),
        )
        for message_id in range(size // 6)
    ]
    lines = [
        rng.export_line(rng.choice([*ids[:20], *unknown_ids[:20]]))
        for _ in range(size // 8)
    ]
    start_times = (
        NOW,
        NOW,
        NOW - timedelta(hours=6),
        NOW - timedelta(days=7),
        NOW - timedelta(days=7, minutes=50),
    )
    return {
        "reports": reports,
        "report_analysis": rng.with_repeats(analyses),
        "report_changes": rng.with_repeats(changes),
        "analysis_messages": rng.with_repeats(messages),
        "report_export_lines": [
            {"line_id": line_id, "file_name": "a.csv", "line_text": line}
            for line_id, line in enumerate(lines)
        ],
        "refresh_runs": [
            {"run_id": run_id, "started_at": started_at}
            for run_id, started_at in enumerate(start_times)
        ],
    }


class _EdgeCaseGenerator(random.Random):
    def place(self) -> tuple[float | None, float | None]:
        location_weights = {
            (-0.05, 36.08): 15,
            (self.randint(-12, 12) * 0.005, self.randint(-12, 12) * 0.005): 35,
            (self.gauss(0.3, 0.004), self.gauss(10.3, 0.004)): 15,
            (self.uniform(5, 5.12), self.uniform(20, 20.12)): 20,
            (self.uniform(60, 60.02), self.choice([180, -180, 179.995, -179.995])): 4,
            (self.choice([90, 89.999]), self.uniform(-180, 180)): 2,
            (self.uniform(-99, 99), self.uniform(-400, 400)): 4,
            (self.choice([None, 0, 95]), self.choice([None, 0])): 5,
        }
        return self.choices(list(location_weights), list(location_weights.values()))[0]

    def time(self) -> datetime | None:
        cutoff_days = self.choice([0, 7, 23, 30, 37, 60, 83, 90])
        days_ago = self.choice(
            [
                self.randint(-2, 45),
                self.randint(0, 30),
                self.randint(0, 125),
                cutoff_days,
            ]
        )
        time_of_day = timedelta(
            hours=self.choice([0, 0, 1, 3, 4, 7, 22, 23]),
            minutes=self.choice([0, 0, 10, 20]),
        )
        timestamp = (
            NOW
            - timedelta(days=days_ago)
            + time_of_day
            + self.choice([0, 0, 0, 1, -1]) * MICROSECOND
        )
        return self.choices(
            [timestamp, None, datetime(1970, 1, 1) - time_of_day], [96, 2, 2]
        )[0]

    def feed_time(self) -> datetime:
        offset = timedelta(
            hours=self.choice([0, 6, 12, 100]), minutes=self.choice([0, 0, -1, 30])
        )
        return NOW + offset + self.choice([0, 0, 1, -1]) * MICROSECOND

    def state(self) -> dict:
        statuses = (
            ["complete"] * 15
            + ["completed"] * 15
            + ["Complete", "completed ", "pending", "", None]
        )
        return {"created_at": self.time(), "report_status": self.choice(statuses)}

    def words(self) -> str | None:
        return self.choice(
            ["bag taken", "bag taken", "Bag taken", "window broken\nat night", "", None]
        )

    def category(self) -> str | None:
        rare_categories = [
            "other",
            "Theft",
            "theft ",
            "theft_1",
            "",
            "null",
            "ｔｈｅｆｔ",
            "🔥 fire",
            "a/b",
            None,
            None,
        ]
        return self.choice(["theft"] * 12 + ["fraud"] * 5 + rare_categories)

    def severity(self) -> int | None:
        return self.choice([1, 2, 3, 4, 5] * 4 + [None, None, -1, 0, 10])

    def payload(self) -> str | None:
        valid_json = json.dumps(
            {"category": self.category(), "severity": self.severity()}
        )
        edge_cases = [
            valid_json[:-1],
            f"[{valid_json}]",
            '{"severity": "3"}',
            '{"category": 3}',
            "{}",
            "",
            None,
        ]
        return self.choice([valid_json] * 8 + edge_cases)

    def export_line(self, id: int) -> str:
        row = report(id, *self.place(), **self.state(), updated_at=self.time())
        line = ",".join(
            self.choice(["{}", '"{}"']).format(_to_csv_field(value))
            for value in row.values()
        )
        return self.choice(
            [line] * 8 + [line + ",", "x" + line, line.replace("-01-", "-13-"), ""]
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows


def _to_csv_field(value: object) -> str:
    return (
        ""
        if value is None
        else format(value, "f") if isinstance(value, Decimal) else str(value)
    )


def _report_values(lat: float | None, lng: float | None) -> dict:
    latitude, longitude = (
        None if degrees is None else Decimal(f"{degrees:.8f}") for degrees in (lat, lng)
    )
    return {
        "latitude": latitude,
        "longitude": longitude,
        "created_at": RECENT_TIME,
        "report_status": "complete",
    }
