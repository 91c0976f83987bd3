import json
import shlex

import pytest

from tests.builders import (
    add_archive_file,
    add_parquet_file,
    make_order_json,
    order,
    rows,
    send_messages,
    utc,
)
from tillstream import cli, commands
from tillstream.jobs import archive_upkeep, decoding
from tillstream.schema import ORDER_SCHEMA
from tillstream.sources.store import Store
from tillstream.sources.tables import SCHEMAS


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `~` to a temporary directory and returns the JSON rows printed to stdout."""

    def run_command(command_line):
        cli.main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command_line)])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def get_positive_values(series):
    return {row["label"]: row["value"] for row in series if row["value"] > 0}


def test_orders_flow_from_source_table_to_served_metrics(run, tmp_path):
    add_parquet_file(
        tmp_path / "orders", ORDER_SCHEMA, [order(quantity=2), order(item_id="i-2")]
    )
    run("publish --orders ~/orders --topic ~/topic")
    run("write-archive --topic ~/topic --archive ~/archive --once")
    run("create-views --views ~/views")
    run("recompute --archive ~/archive --views ~/views --strict")
    run("count --topic ~/topic --counters ~/from-end --once")
    run(
        "count --topic ~/topic --counters ~/from-start --once --from-start --lifetime 600"
    )
    run("compact-counters --counters ~/from-start")
    for counters_dir, quantity in (("from-end", 2), ("from-start", 4)):
        assert run(
            f"serve quantity --views ~/views --counters ~/{counters_dir} --days 2024-03-01 --limit 1"
        ) == [{"day": "2024-03-01", "data": [{"item_id": "i-1", "quantity": quantity}]}]
    series = run(
        "snapshot --views ~/views --counters ~/from-end --now 2024-03-02T04:00+05:00"
    )
    assert get_positive_values(series) == {"08:00": 2, "i-1": 2, "i-2": 1, "meal": 300}


def test_run_command_executes_pipeline_end_to_end(run, tmp_path):
    send_messages(
        tmp_path / "topic",
        ("2024-03-01T08:00", make_order_json()),
        ("2024-03-01T08:01", "till offline"),
    )
    series = run("run --topic ~/topic --root ~/system --once --now 2024-03-01T09:00")
    assert get_positive_values(series) == {"08:00": 2, "i-1": 2, "meal": 200}


def test_views_are_maintained_and_queried_with_bound_parameters(run, tmp_path, capsys):
    for job in ("build", "refresh", "follow --once"):
        add_archive_file(tmp_path / "archive", "2024-03-01 08", [make_order_json()])
        run(f"{job} --archive ~/archive --views ~/views")
    run(
        "backfill --archive ~/archive --views ~/views --first-day 2024-03-01 --last-day 2024-03-01"
    )
    run("compact-views --views ~/views")
    cli.main(["unused-folders", "--store", f"{tmp_path}/views"])
    assert capsys.readouterr().out.count("/batch_top_items/") == 4
    sql_command = "sql 'SELECT quantity FROM batch_top_items WHERE item_id = :item' --views ~/views --parameters"
    assert run(f"{sql_command} item=i-1") == [{"quantity": 3}]
    assert run(f'{sql_command} "item=\' OR 1=1 --"') == []


def test_archive_from_group_offsets_then_compact_build_order_table_and_mirror_topic(
    spark, run, tmp_path
):
    send_messages(
        tmp_path / "topic",
        *[
            ("2024-03-01T08:00", make_order_json(quantity=quantity))
            for quantity in (1, 2)
        ],
    )
    add_parquet_file(
        tmp_path / "offsets",
        SCHEMAS["consumer_offsets"],
        [("old", 0, 1, utc("2024-03-01T08:00"))],
    )
    run(
        "write-archive --topic ~/topic --archive ~/archive --once --offsets ~/offsets --group old"
    )
    assert [
        row["line_count"]
        for row in run("compact-archive --archive ~/archive --target ~/compact")
    ] == [1]
    run("order-table --archive ~/compact --target ~/table")
    assert rows(
        archive_upkeep.read_order_table(Store(spark, f"{tmp_path}/table")), "quantity"
    ) == [(2,)]
    run(
        "echo --topic ~/topic --checkpoint ~/progress --sink parquet --sink-options path=~/mirror --once"
    )
    run("decode --topic ~/mirror --target ~/decoded")
    assert rows(
        Store(spark, f"{tmp_path}/decoded").read(decoding.DECODED_TABLE), "quantity"
    ) == [(1,), (2,)]


def test_predefined_query_writes_parquet_output(spark, run, tmp_path, awkward_dir):
    assert (
        run(
            f"query weekday_hour_profile --data {shlex.quote(awkward_dir)} --output ~/profile"
        )
        == []
    )
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 7 * 24


@pytest.mark.parametrize(
    "text",
    [
        "serve revenue --views v --counters c --days 2024-02-30",
        "count --topic t --counters c --lifetime 0",
        "build --archive a",
        "query no_such_query --data d",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(text):
    with pytest.raises(SystemExit, match="2"):
        cli.main(text.split())


@pytest.mark.parametrize("command", commands.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out
