from metricloom.plans.spool import run_line_load
from metricloom.sinks.table import Table
from metricloom.sources.spool import parse_lines

COMMON_JSON_FIELDS = (
    '"process_id":1,"snapshot_id":2,"reported_ms":3,"metric_name":"m","kind":"any"'
)


def test_lines_are_strictly_validated_without_failing_the_job(table):
    # The invalid lines are synthetic test data.
    expected_faults = {
        f"{{{COMMON_JSON_FIELDS}}}": None,
        f' \t{{ "other" : {{"kind": 1}}, "_seal": [], {COMMON_JSON_FIELDS}, "metric_count": null }}\r': None,
        f'{{{COMMON_JSON_FIELDS},"gaug\\u0065":{{"num":1,"text":null}},"quantiles":[null,1e999]}}': None,
        None: "blank",
        "   ": "blank",
        "{}": "incomplete",
        f"{{{COMMON_JSON_FIELDS}}}".replace('"any"', "null"): "incomplete",
        f"{{{COMMON_JSON_FIELDS}}}".replace("kind", "Kind"): "incomplete",
        **dict.fromkeys(
            [
                "\t",
                "null",
                '""',
                f"[{{{COMMON_JSON_FIELDS}}}]",
                f"{{{COMMON_JSON_FIELDS}}} trailing",
                f"{{{COMMON_JSON_FIELDS}}},{{{COMMON_JSON_FIELDS}}}",
                f"{{{COMMON_JSON_FIELDS}}}]}}",
                f'{{}}],"items":[{{}},{{{COMMON_JSON_FIELDS}}}',
                f"{{{COMMON_JSON_FIELDS},}}",
                f"{{{COMMON_JSON_FIELDS}}}".replace('"m"', "5"),
                f"{{{COMMON_JSON_FIELDS}}}".replace("3", "9223372036854775807"),
                '{"metric_count":"1"}',
                *(
                    f'{{{COMMON_JSON_FIELDS},"metric_count":{count}}}'
                    for count in ("2.5", '""', "true", "01", 2**63)
                ),
                *(
                    f'{{{COMMON_JSON_FIELDS},"gauge":{gauge}}}'
                    for gauge in ('""', "[]", '{"text":1}')
                ),
                *(
                    f'{{{COMMON_JSON_FIELDS},"gauge":{{"num":{number}}}}}'
                    for number in ('"NaN"', "NaN", '"1"')
                ),
                *(
                    f'{{{COMMON_JSON_FIELDS},"quantiles":{values}}}'
                    for values in ('""', "1", "{}", '["1"]', "[true]")
                ),
            ],
            "malformed",
        ),
    }
    parsed_df = parse_lines(
        table("reading_lines", *({"raw_line": line} for line in expected_faults))
    )
    assert {row.raw_line: row.fault for row in parsed_df.collect()} == expected_faults


def test_lines_with_extreme_timestamps_load_and_supersede_earlier_lines(
    table, tmp_path
):
    def make_line(line_id: int, snapshot_id: int, millis: int) -> dict:
        fields = COMMON_JSON_FIELDS.replace('ms":3', f'ms":{millis}').replace(
            'id":2', f'id":{snapshot_id}'
        )
        return {"line_id": line_id, "file_name": "f", "raw_line": f"{{{fields}}}"}

    year_57140_ms = 1_741_000_000_000_000
    max_ms = 9_223_372_036_854_775
    lines = [
        make_line(1, 1, 3),
        make_line(2, 1, year_57140_ms),
        make_line(3, 2, max_ms),
        make_line(4, 3, -max_ms),
        make_line(5, 4, max_ms + 1),
    ]
    status_df = run_line_load(table("reading_lines", *lines), str(tmp_path)).orderBy(
        "line_id"
    )
    assert [status for (status,) in status_df.select("status").collect()] == [
        "superseded",
        *["loaded"] * 3,
        "malformed",
    ]
    stored_df = (
        Table(status_df.sparkSession, tmp_path / "readings")
        .read()
        .filter("report_date IS NOT NULL")
    )
    assert sorted(stored_df.selectExpr("unix_millis(reported_at)").collect()) == [
        (-max_ms,),
        (year_57140_ms,),
        (max_ms,),
    ]
