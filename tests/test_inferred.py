"""Test schema inference on the feeds against a plain Python reference implementation."""

from __future__ import annotations

import json
from collections import Counter

from starbuild.plans.inferred import SCHEMA_INFERENCE_SETTINGS, read_json_inferred
from starbuild.session import clone_session
from tests.builders import write_staging
from tests.comparing import get_data_dir, sort_rows, query, collect_sorted_rows


def flatten_scalars(field_path: str, values: list) -> list[tuple]:
    """Flatten a field's values from all lines into one (field, type, text, number) per scalar."""
    values = [value for value in values if value is not None]
    value_types = set(map(type, values))
    if value_types == {dict}:
        keys = {key for value in values for key in value}
        return [
            row
            for k in keys
            for row in flatten_scalars(f"{field_path}.{k}", [v.get(k) for v in values])
        ]
    if value_types == {list}:
        return flatten_scalars(
            f"{field_path}[]", [item for value in values for item in value]
        )
    if float in value_types and value_types <= {int, float}:
        return [(field_path[1:], "double", None, float(value)) for value in values]
    data_type = (
        "bigint"
        if value_types == {int}
        else "boolean" if value_types == {bool} else "string"
    )
    return [
        (field_path[1:], data_type, v if isinstance(v, str) else json.dumps(v), None)
        for v in values
    ]


def test_inferred_types_match_python_reference_for_both_feeds(spark):
    data_dir, expected = get_data_dir("sf0.01"), []
    from_clause = "FROM raw_lines WHERE selected AND object IS NOT NULL"
    for feed, lines in query(
        data_dir, f"SELECT feed, list(object) {from_clause} GROUP BY feed"
    ):
        counts = Counter(flatten_scalars("", list(map(json.loads, lines))))
        expected += [(feed, *value, n) for value, n in counts.items()]
    assert collect_sorted_rows(read_json_inferred(spark, data_dir)) == sort_rows(
        expected
    )


def test_preserves_special_field_names_and_mixed_type_values(spark, tmp_path):
    field_names = [
        "a.b `c`, OBJECT<",
        "_corrupt_record",
        "_metadata",
        "select",
        "1",
        "ü",
        "",
    ]
    # These edge-case and malformed lines are synthetic.
    lines = [
        json.dumps(dict.fromkeys(field_names, True)),
        '{"id": 1, "ID": "1", "mixed": 1.50, "none": null, "hollow": {}}',
        '{"id": 3, "id": 2e0, "mixed": {"a": [1, 2]}, '
        '"deep": [{"x": [7, 7]}, null, {"y": "\\u00fc"}]}',
        '[{"id": "not an object"}]',
        " ",
    ]
    path = "log_data/1/2/a.json"
    archived_lines = [
        {"path": path, "line_no": n, "body": body} for n, body in enumerate(lines)
    ]
    output_dir = str(tmp_path / "out")
    counts_df = read_json_inferred(
        spark, write_staging(tmp_path, log_lines=archived_lines), output_dir
    )
    assert collect_sorted_rows(counts_df.drop("feed")) == sort_rows(
        [
            ("ID", "string", "1", None, 1),
            *[(name, "boolean", "true", None, 1) for name in field_names],
            ("deep[].x[]", "bigint", "7", None, 2),
            ("deep[].y", "string", "ü", None, 1),
            ("id", "double", None, 1.0, 1),
            ("id", "double", None, 2.0, 1),
            ("mixed", "string", "1.50", None, 1),
            ("mixed", "string", '{"a": [1, 2]}', None, 1),
        ]
    )
    stored_df = clone_session(spark, SCHEMA_INFERENCE_SETTINGS).read.parquet(
        f"{output_dir}/log_data_table.parquet"
    )
    assert stored_df.count() == 3 and {"none", "hollow"} < set(stored_df.columns)
    quarantined_df = spark.read.parquet(f"{output_dir}/bad_log_lines_table.parquet")
    assert collect_sorted_rows(quarantined_df.select("path", "body")) == [
        (path, lines[3])
    ]
