import pytest

from metricloom.cli import main
from metricloom.sinks.table import Table
from metricloom.sinks.transport import RecordingTransport


def test_dry_run_push_applies_cli_options(spark, data_root, tmp_path):
    config = tmp_path / "beans.yaml"
    config.write_text(
        "lowercaseOutputName: true\nwhitelistObjectNames: ['java.lang:type=Threading']\n"
    )
    main(
        [
            "push",
            "--input",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path),
            "--dry-run",
            "--protocol",
            "https",
            "--address",
            "gate.invalid",
            "--no-own-collectors",
            "--jmx",
            "--jmx-config",
            str(config),
            "--filter",
            ".*heap[.]usage",
            "--rename",
            ".*(heap)",
            "jvm_${1}",
        ]
    )
    requests = RecordingTransport(str(tmp_path / "recorded")).requests(spark).collect()
    assert all(
        request.url.startswith("https://gate.invalid/metrics/job")
        for request in requests
    )
    families = {
        line.split()[2]
        for request in requests
        for line in request.body.split("\n")
        if line.startswith("# TYPE")
    }
    assert families == {
        "jvm_heap_usage",
        "java_lang_threading_threadcount",
        "java_lang_threading_timingenabled",
    }


def test_query_writes_result_to_output_table(spark, data_root, tmp_path, capsys):
    main(
        [
            "query",
            "derive_identity",
            "--input",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    assert (
        capsys.readouterr().out
        == f"{Table(spark, tmp_path).read().count()} rows in {tmp_path}\n"
    )


@pytest.mark.parametrize(
    "flags", [["--period", "0"], ["--address", "a b"], ["--rename", "(", "x"]]
)
def test_invalid_options_exit_with_usage_error(spark, tmp_path, flags):
    with pytest.raises(SystemExit) as exc_info:
        main(["stream", "--input", str(tmp_path), "--output", str(tmp_path), *flags])
    assert exc_info.value.code == 2


def test_error_message_names_missing_input_table(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["query", "meter_rates", "--input", str(tmp_path)])
    assert capsys.readouterr().err.endswith("readings.parquet does not exist\n")


def test_paths_lists_only_latest_export_with_fleet_options_applied(
    spark, data_root, tmp_path, capsys
):
    for labels in ("env=old", "env=new"):
        path_args = ["--input", str(data_root / "sf0.001"), "--output", str(tmp_path)]
        main(
            [
                "export",
                *path_args,
                "--no-own-collectors",
                "--labels",
                labels,
                "--group-key",
                "tier=batch",
            ]
        )
    main(["paths", "--input", str(tmp_path / "samples")])
    samples = spark.read.parquet(*capsys.readouterr().out.splitlines()[2:])
    last_entries = samples.selectExpr(
        "element_at(sample_labels, -1).value", "element_at(group_key, -1).value"
    )
    assert set(last_entries.collect()) - {("new", "unknown")} == {("new", "batch")}
