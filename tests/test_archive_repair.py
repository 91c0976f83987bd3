import json
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.builders import (
    add_archive_file,
    add_parquet_file,
    make_df,
    rows,
    send_messages,
    utc,
)
from tests.sql_check import sql_rows
from tillstream import commands
from tillstream.operators.json_values import with_fingerprint
from tillstream.plans.archive.queries import repair_archive
from tillstream.schema import struct_of
from tillstream.sources.archive import Archive
from tillstream.sources.tables import SCHEMAS
from tillstream.sources.topic import FolderTopic

EQUIVALENT_JSON_GROUPS = [
    [
        '{"a":100,"a b":"é"}',
        ' {"a b": "\\u00e9",\n"a": 1e2}',
        '{"a":7,"a b":"é","a":100}',
        '{"a":100.00,"a b":"é"}',
    ],
    ['{"a":"100","a b":"é"}'],
    ['{"a":0,"b":null}', '{"b":null,"a":-0}', '{"\\u0061":0e9,"b":null}'],
    ['{"a":":1,","b":"}"}', '{"b":"\\u007d","a":":1,"}'],
    ['{"a":1000000000000000000}', '{"a":1e18}'],
    ['{"a":10000000000000000000}', '{"a":0.1E+20}'],
    ['{"a":10000000000000000001}'],
    ['{"a":{"x":[1,true],"y":"\\ud800"}}', '{"a":{"y":"\\uD800","x":[1.0, true]}}'],
    ['{"a":{"x":[true,1],"y":"\\ud800"}}'],
    ["null", " null "],
    ['"null"'],
    ["{}", "{ }"],
    ["[" * 3000 + "]" * 3000, "[ " * 3000 + "]" * 3000],
]


def canonicalize_json(text):
    return json.dumps(
        json.loads(text, parse_int=Fraction, parse_float=Fraction),
        sort_keys=True,
        default=repr,
    )


def test_fingerprints_match_iff_json_is_equivalent(spark):
    texts = [
        (text,)
        for text in [*sum(EQUIVALENT_JSON_GROUPS, []), None, "", '{"a":1', "{} junk"]
    ]
    groups = defaultdict(list)
    for text, fingerprint in rows(
        with_fingerprint(make_df(spark, struct_of(value="string"), texts))
    ):
        groups[fingerprint].append(text)
    assert sorted(groups.values()) == sorted(map(sorted, EQUIVALENT_JSON_GROUPS))


def test_repair_restores_latest_committed_duplicates_and_is_idempotent(spark, tmp_path):
    topic, root, offsets = (tmp_path / name for name in ("topic", "archive", "offsets"))
    values_by_hour = {
        "10": '{"n":\n1}',
        "08": '{"n":1}',
        "09": "2",
        "11": "till offline",
        "12": "3",
    }
    send_messages(
        topic,
        *[(f"2024-03-01T{hour}:00", value) for hour, value in values_by_hour.items()],
    )
    add_parquet_file(
        offsets,
        SCHEMAS["consumer_offsets"],
        [("writer", 0, 4, utc("2024-03-01T11:30"))],
    )
    file = add_archive_file(root, "2024-02-01 00", ['{"n": 1.0}', "2", "2", '{"n":'])
    original_bytes = file.read_bytes()
    for expected in ([(0, 0, "2024-03-01", "10", '{"n": 1}')], []):
        result_df = commands.repair_archive(
            spark, FolderTopic(str(topic)), str(root), str(offsets), "writer"
        )
        assert rows(result_df) == expected
    assert (file.read_bytes(), Archive(spark, str(root)).lines().count()) == (
        original_bytes,
        5,
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir", "sample_dir"])
def test_repair_matches_reference_multiset_difference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lines = sql_rows(
        "SELECT value FROM archive_lines WHERE json_valid(value)", data_dir
    )
    committed_messages_sql = """
        SELECT topic_partition, topic_offset, dt, hour, value, value ->> 'order_id'
        FROM {{json_messages}} JOIN {{writer_positions}} USING (topic_partition)
        WHERE topic_offset < next_offset ORDER BY arrival_ts, topic_partition, topic_offset
    """
    archived_counts = Counter(canonicalize_json(text) for (text,) in lines)
    expected = []
    for *metadata, text, order_id in sql_rows(committed_messages_sql, data_dir):
        archived_counts[canonicalize_json(text)] -= 1
        if archived_counts[canonicalize_json(text)] < 0:
            expected.append((*metadata, canonicalize_json(text), order_id))
    restored = rows(repair_archive(spark, data_dir))
    assert [
        (*metadata, canonicalize_json(text), order_id)
        for *metadata, text, order_id in restored
    ] == sorted(expected)
