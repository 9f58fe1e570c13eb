"""End-to-end tests that run every CLI command against one data lake in a realistic order."""

import logging

import pytest

from tarnflow.cli import COMMANDS, main
from tarnflow.plans.ingest.sync import SyncValidationError
from tests.compare import assert_same_rows, run_sql_definition

SCRIPT = """
sync --source {data} --table bronze_events
sync-backlog --source {data} --table source_events
sync-lookback --source {data} --table source_events --hours 24
sync-live --source {data} --table source_events
sync-configured --source {data} --configs {data}/sync_configs.parquet
reconcile --source {data} --table source_events
lateness --source {data} --table source_events
lookback-coverage --source {data} --table source_events
deduplicate
compact
correct --source {data} --table event_corrections
merge --source {data} --table source_events
load-export --source {data} --table exported_events
daily --source {data} --table source_events --incremental
full-refresh --source {data} --table bronze_events
gold
gold-by-day
correct-gold --source {data} --table event_corrections
metrics
pages
reach
features --run-date 2024-02-01
backfill --run-dates 2023-12-01 2024-01-01
similarity
lookup --source {data} --table neighbor_requests --output {out}/answers
export-clusters --path {out}/clusters
fit-segments
drift
segment-metrics
segment-moves
assign-segments
refit-segments
stream-sync --source {data} --table source_events
stream-gold --source {data} --table bronze_events --batch-files 1
stream-distinct --source {data} --table bronze_events
stream-corrections --source {data} --table event_corrections
stream-variants --source {data} --table bronze_events
stream-hours --source {data} --table bronze_events
stream-sessions --source {data} --table bronze_events
stream-features --source {data} --table bronze_events
stream-lookup --source {data} --table neighbor_requests
unused-folders
report --name json_key_inventory
report --name tier_changes --output {out}/changes
report --name cluster_profiles
query --name high_water_mark --source {data}
""".strip().splitlines()


@pytest.fixture
def run(spark, lake, odd_folder, tmp_path):
    def run_command(command):
        args = command.format(data=odd_folder, out=tmp_path).split()
        main(["--lake", lake.root, "--prefix", lake.prefix, *args], spark)

    yield run_command
    logging.getLogger("tarnflow").setLevel(logging.NOTSET)


def test_all_commands(spark, run, layers, odd_folder, tmp_path, caplog):
    assert {command.split()[0].replace("-", "_") for command in SCRIPT} == set(COMMANDS)
    for command in SCRIPT:
        run(command)
    assert_same_rows(
        layers.features.read(), run_sql_definition(odd_folder, "user_features")
    )
    assert_same_rows(
        layers.metric("page_performance").read(),
        run_sql_definition(odd_folder, "page_performance"),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "answers")),
        run_sql_definition(odd_folder, "knn_lookup"),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "changes")),
        run_sql_definition(odd_folder, "tier_changes"),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "clusters")), layers.cluster_neighbors.read()
    )
    for message in (
        "batch size",
        "of them late",
        "rows per cluster",
        "shares of variance",
        "sample user",
    ):
        assert message in caplog.text


def test_invalid_arguments_raise_descriptive_errors(run):
    with pytest.raises(SyncValidationError, match="no source table"):
        run("sync --source {data} --table missing")
    with pytest.raises(SystemExit, match="tier_changes"):
        run("report --name unheard_of")
    with pytest.raises(SystemExit):
        main(["gold"])
