"""Builders for small test datasets. All events, including the deliberately corrupted ones, are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnflow.events import (
    CORRECTION_SCHEMA,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    JSON_FIELDS,
    REQUEST_SCHEMA,
)
from tarnflow.operators.vectors import Vectors, standardize_vectors

START = datetime(2024, 1, 1)
EPOCH = datetime(1970, 1, 1)
INVALID_JSON_DOCUMENTS = (
    None,
    "",
    "{",
    "[]",
    "17",
    "null",
    '"{\\"page\\": 1}"',
    '{"page": "/a"} x',
    "{'page': '/a'}",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    "Pro",
    "pro ",
    "é",
    "é",
    "\U0001f600",
    "￿",
    7,
    False,
    ["a"],
    {"z": 1, "a": 2},
)
EDGE_CASE_NUMBERS = (
    None,
    "12",
    " 7 ",
    12.5,
    -12.5,
    "1e3",
    1.005,
    3_000_000_000,
    "NaN",
    "",
    "1,5",
    True,
    [3],
)

_TEXT_COLUMNS = [(name, pa.string()) for name in EVENT_COLUMNS]
_SCHEMAS = {
    "source_events": to_arrow_schema(EVENT_SCHEMA),
    "bronze_events": to_arrow_schema(EVENT_SCHEMA),
    "event_corrections": to_arrow_schema(CORRECTION_SCHEMA),
    "neighbor_requests": to_arrow_schema(REQUEST_SCHEMA),
    "migrated_events": pa.schema(
        [
            ("received_at", pa.timestamp("us")),
            *list(to_arrow_schema(EVENT_SCHEMA))[::-1],
            ("app_version", pa.string()),
        ]
    ),
    "exported_events": pa.schema(
        [("row_id", pa.int64()), ("file_name", pa.string()), *_TEXT_COLUMNS]
    ),
    "sync_configs": pa.schema(
        {"config_id": pa.int64()}
        | dict.fromkeys(
            ["source_schema", "source_table", "watermark_column"], pa.string()
        )
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}


def make_timestamp(**offset: float) -> datetime:
    return START + timedelta(**offset)


def event(
    id: int,
    ts: datetime | None = START,
    user_id: str | None = "ann",
    event_type="click",
    **fields,
) -> dict:
    """Build a raw event. Each of ``fields`` sets a key in every JSON column that defines it, or a whole JSON column."""
    json_columns = {
        column: fields.get(
            column, json.dumps({key: fields[key] for key in keys if key in fields})
        )
        for column, keys in JSON_FIELDS.items()
    }
    return {
        "id": id,
        "user_id": user_id,
        "event_type": event_type,
        "ts": ts,
        **json_columns,
    }


def make_correction(correction_id: int, corrected_event: dict) -> dict:
    return {"correction_id": correction_id, "corrected_at": None, **corrected_event}


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def ids(df: DataFrame) -> list[int]:
    return sorted(row.id for row in df.select("id").collect())


def create_vectors(
    spark: SparkSession, points: np.ndarray, num_partitions: int = 3
) -> Vectors:
    """Create standardized vectors whose ``user_id`` values sort in the same order as ``points``."""
    table = pa.table(
        {"user_id": [f"u{i:06}" for i in range(len(points))], "vector": points.tolist()}
    )
    feature_names = [f"f{i}" for i in range(points.shape[1])]
    return standardize_vectors(
        spark.createDataFrame(table).repartition(num_partitions),
        "user_id",
        feature_names,
    )


def append_stream_file(data_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to a streaming source table."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores file names that start with an underscore, so it never reads a partially written file.
    pq.write_table(
        pa.Table.from_pylist(list(rows), _SCHEMAS[table]), table_dir / "_landing"
    )
    (table_dir / "_landing").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def write_data_dir(data_dir: Path, tables: Mapping[str, list[dict]]) -> Path:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return data_dir


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build a small dataset with skew on one user and one session, a heavily duplicated row and many invalid values."""
    rng = random.Random(5)
    source_rows = [_make_edge_case_event(rng, i * 2**18 - 2**22) for i in range(420)]
    source_rows += [
        event(2**40 + i, make_timestamp(days=3), f"crawler {i}", page="/home")
        for i in range(9)
    ]
    source_rows += [
        event(2**41, None, "undated"),
        event(2**41 + 1, make_timestamp(days=24, hours=6), "newcomer", value=0.5),
    ]

    synced_rows = [
        row
        for row in source_rows
        if row["ts"] is None or row["ts"] <= make_timestamp(days=20)
    ]
    bronze_rows = [row for row in synced_rows if rng.random() < 0.95]
    bronze_rows += [
        _make_edge_case_event(rng, row["id"]) | {"ts": row["ts"]}
        for row in rng.sample(synced_rows, 15)
    ]
    bronze_rows += (
        rng.sample(bronze_rows, 20)
        + [bronze_rows[7]] * 100
        + [event(-1, EPOCH, "gone")]
    )

    corrected_ids = [row["id"] for row in rng.sample(source_rows, 12)] + [
        -1,
        5,
        bronze_rows[7]["id"],
    ]
    corrections = [
        make_correction(i, _make_edge_case_event(rng, rng.choice(corrected_ids)))
        for i in range(40)
    ]
    request_user_ids = ["kiosk", "kiosk", "crawler 8", "user 3", "", None, "nobody"]
    k_values = [None, -1, 0, 1, 2, 7, 2**31 - 1]
    return {
        "source_events": source_rows,
        "bronze_events": rng.sample(bronze_rows, len(bronze_rows)),
        "event_corrections": rng.sample(corrections + corrections[:9], 49),
        "migrated_events": [
            row | {"received_at": None, "app_version": "1.0"}
            for row in source_rows[::3]
        ],
        "exported_events": _make_edge_case_export(rng, source_rows),
        "neighbor_requests": [
            {
                "request_id": i,
                "user_id": request_user_ids[i % 7],
                "k": k_values[i // 7],
                "requested_at": START,
            }
            for i in range(49)
        ],
        "sync_configs": [
            dict(zip(_SCHEMAS["sync_configs"].names, config, strict=True))
            for config in [
                (-1, "Odd schema`é", "source_events", None),
                (2, "", "source_events", "ts"),
                (3, "a", "migrated_events", "received_at"),
                (4, "a", "source_events", "TS"),
                (5, "a", "source_events", ""),
                (6, "a", "bronze_events", "ts"),
                (7, "a", "exported_events", None),
            ]
        ],
        "embeddings": [
            {"vec_id": i, "embedding": embedding}
            for i, embedding in enumerate(
                [
                    [rng.randrange(3)] * 32 + [rng.random()] * 31 + [1.0]
                    for _ in range(40)
                ]
                * 2
                + [
                    None,
                    [],
                    [1.0] * 63,
                    *(
                        [0.0] * 63 + [invalid]
                        for invalid in (None, float("nan"), float("-inf"))
                    ),
                ]
            )
        ],
    }


def _make_edge_case_event(rng: random.Random, id: int) -> dict:
    def sample_value(typical_values: Iterable, edge_cases: Iterable = EDGE_CASE_TEXTS):
        return rng.choice(list(typical_values if rng.random() < 0.85 else edge_cases))

    user_id = sample_value(
        ["kiosk"] * 15 + [f"user {i}" for i in range(30)], EDGE_CASE_TEXTS[:8]
    )
    fields = {
        "page": sample_value(["/home"] * 9 + [f"/item/{i}" for i in range(15)]),
        "duration_ms": sample_value(range(5000), EDGE_CASE_NUMBERS),
        "value": sample_value([0, 1, 1.01, 19.99], EDGE_CASE_NUMBERS),
        "device_type": sample_value(["web", "tablet", "smart_tv"]),
        "previous_purchase_count": sample_value(range(4), EDGE_CASE_NUMBERS),
        "source": sample_value(["web", "push"]),
        "country": sample_value(["US", "DE", "us"]),
        "session_id": sample_value(["unset", f"{user_id} a", f"{user_id} b"]),
        "ab_variant": sample_value("AB"[len(str(user_id)) % 2], ["A", "B", "a", None]),
        "tier": sample_value(["free", "free", "starter", "pro", "enterprise", "trial"]),
        "signup_days_ago": sample_value(
            [-1, 0, 7, 8, 30, 31, 90, 91, 36501], EDGE_CASE_NUMBERS
        ),
        "mrr_value": sample_value([0, 9.99, 49.5], EDGE_CASE_NUMBERS),
    }
    fields |= {
        column: rng.choice(INVALID_JSON_DOCUMENTS)
        for column in JSON_FIELDS
        if rng.random() < 0.06
    }
    timestamps = [make_timestamp(hours=6 * step) for step in range(-280, 120)]
    ts = sample_value(
        timestamps,
        [
            None,
            EPOCH,
            EPOCH - timedelta(microseconds=1),
            make_timestamp(days=20),
            make_timestamp(days=20, microseconds=1),
        ],
    )
    return event(
        id,
        ts,
        user_id,
        sample_value(
            ["click", "purchase", "rating", "wishlist_add"], [None, "", "Purchase"]
        ),
        **fields,
    )


def _make_edge_case_export(rng: random.Random, source_rows: list[dict]) -> list[dict]:
    edge_case_ids = [
        None,
        "",
        " 7 ",
        "+7",
        "-0",
        "007",
        "7.0",
        "\t7",
        "7\n",
        "٧",
        str(2**63),
        str(-(2**63)),
        "id",
    ]
    edge_case_timestamps = [
        None,
        "",
        "2024-02-29T23:59:59.5",
        " 0001-01-01 00:00:00 ",
        "0000-01-01 00:00:00",
        "2024-01-01",
    ]
    edge_case_timestamps += [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:00Z",
        "2024-01-01 00:00:00.1234567",
    ]
    export_rows = [
        row | {"id": str(row["id"]), "ts": row["ts"] and str(row["ts"])}
        for row in source_rows[:120]
    ]
    export_rows += [
        rng.choice(export_rows) | {"id": raw_id} for raw_id in edge_case_ids
    ]
    export_rows += [
        rng.choice(export_rows) | {"ts": raw_ts} for raw_ts in edge_case_timestamps
    ]
    return [
        row | {"row_id": i, "file_name": f"hour_{i % 3}.csv"}
        for i, row in enumerate(export_rows)
    ]
