"""Tests for the report, its text output files and the CLI."""

import pytest
from pyspark.errors import PySparkException

from namesift import cli
from namesift.sources.score_text import read_scores, write_ranking, write_scores
from namesift.streaming.alerts import NewDomains
from tests.support import tables
from tests.support.compare import collect_sorted_rows
from tests.support.frames import build_query_capture

NAMES = ["a.example.com", "a.example.com", "b.example.com", "x.y.example.com"]
NAMES += ["www.example.org", "www.example.org", "example.com", "."]

EXPECTED_OUTPUT = """\
FQDN ENTROPY: 2.5
CONDITIONAL ENTROPY:
(example.com,1.5)
(example.org,0.0)
TOTAL NUMBER OF PACKETS: 8
"""

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def captures(tmp_path):
    capture_dir = tmp_path / "captures"
    capture_dir.mkdir()
    (capture_dir / "whole.pcap").write_bytes(build_query_capture(*NAMES[:3]))
    # These two files are intentionally corrupt.
    (capture_dir / "short.pcap").write_bytes(
        build_query_capture(*NAMES[3:], "lost.example.com")[:-5]
    )
    (capture_dir / "junk.gz").write_bytes(b"made-up junk")
    return str(capture_dir)


@pytest.fixture
def table(tmp_path):
    input_dir = tables.write_data_dir(
        tmp_path, packet_log=[*map(tables.query, [*NAMES, None])]
    )
    return f"{input_dir}/packet_log.parquet"


def read_output_text(output_dir) -> str:
    (part_file,) = output_dir.glob("part-*")
    return part_file.read_text()


def test_report_prints_and_saves_results_and_logs_corrupt_files(
    captures, tmp_path, capsys, caplog
):
    assert cli.main(["report", captures, "2", str(tmp_path / "out")]) == 0
    assert capsys.readouterr().out == EXPECTED_OUTPUT
    assert (
        read_output_text(tmp_path / "out") == "(example.com,1.5)\n(example.org,0.0)\n"
    )
    assert "junk.gz is unreadable" in caplog.text
    assert "short.pcap is cut off" in caplog.text


def test_report_from_table(table, tmp_path, capsys):
    assert cli.main(["report-table", table, "2", str(tmp_path / "out")]) == 0
    assert capsys.readouterr().out == EXPECTED_OUTPUT


def test_report_from_ingested_packets(captures, tmp_path, capsys):
    arguments = ["report-store", str(tmp_path / "store"), "2", str(tmp_path / "out")]
    assert cli.main(arguments) == 1
    assert cli.main(["ingest", captures, str(tmp_path / "store")]) == 0
    assert cli.main(arguments) == 0
    assert capsys.readouterr().out == "loaded 3 new files\n" + EXPECTED_OUTPUT


def test_report_saves_top_ten_to_single_file_in_rank_order(tmp_path):
    names = [f"h{host}.d{size}.test" for size in range(1, 15) for host in range(size)]
    (tmp_path / "one.pcap").write_bytes(build_query_capture(*names))
    cli.main(["report", str(tmp_path / "one.pcap"), "2", str(tmp_path / "out")])
    suffixes = [
        line[1:].split(",")[0]
        for line in read_output_text(tmp_path / "out").splitlines()
    ]
    assert suffixes == [f"d{size}.test" for size in range(14, 4, -1)]


@pytest.mark.parametrize("command", ["report", "report-table", "export"])
def test_rejects_existing_output_directory(captures, tmp_path, capsys, command):
    assert cli.main([command, captures, "2", str(tmp_path)]) == 1
    assert "already exists" in capsys.readouterr().err


def test_report_fails_when_input_has_only_subdirectories(captures, tmp_path, capsys):
    assert cli.main(["report", str(tmp_path), "2", str(tmp_path / "out")]) == 1
    assert "holds only folders" in capsys.readouterr().err


def test_strict_report_fails_on_truncated_capture_without_output(
    captures, tmp_path, capsys
):
    assert (
        cli.main(
            ["report", f"{captures}/*.pcap", "2", str(tmp_path / "out"), "--strict"]
        )
        == 1
    )
    expected_error = (
        "namesift: capture short.pcap is cut off: it ends inside a record\n"
    )
    assert capsys.readouterr().err == expected_error
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "arguments",
    ["", "report in 2", "report in -1 out", "report in 1.5 out", "run nothing in out"],
)
def test_invalid_arguments_fail_with_usage_message(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == 2
    assert capsys.readouterr().err.startswith("usage: namesift")


def test_builtin_jobs_can_be_listed_and_run(spark, table, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "\ndns_packet_total: The number of packets" in capsys.readouterr().out
    assert (
        cli.main(["run", "dns_packet_total", str(tmp_path), str(tmp_path / "out")]) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [(8,)]


def test_validate_prints_outcome_counts(table, tmp_path, capsys):
    assert cli.main(["validate", table, str(tmp_path / "out")]) == 0
    assert capsys.readouterr().out == "clean: 8\nnot_dns: 1\n"


@pytest.mark.parametrize(
    ("command", "done"), [("merge-names", "merged"), ("daily-scores", "applied")]
)
def test_daily_load_is_idempotent(table, tmp_path, capsys, command, done):
    for _ in range(2):
        assert cli.main([command, table, "2024-03-04", str(tmp_path / "store")]) == 0
    assert capsys.readouterr().out == f"{done}\n{done} before\n"


def test_stream_runs_with_once_flag(spark, table, tmp_path, capsys):
    stream_dirs = [str(tmp_path / "feed"), str(tmp_path / "store")]
    spark.read.parquet(table).write.parquet(stream_dirs[0])
    assert cli.main(["stream", "blocklist", *stream_dirs, "--once"]) == 1
    assert "needs --lists" in capsys.readouterr().err
    assert cli.main(["stream", "new-domains", *stream_dirs, "--once"]) == 0
    new_domains_df = NewDomains(spark, *stream_dirs).result().select("domain")
    assert collect_sorted_rows(new_domains_df) == [("example.com",), ("example.org",)]


def test_saved_scores_round_trip_exactly(spark, tmp_path):
    valid_scores = [
        ("a,1).(b", 1e-7),
        ("", 0.0),
        (' "q" \t', 1 / 3),
        ("例 \x85.🌐", 21.5),
    ]
    scores = [*valid_scores, ("line\nbreak", 1.0), ("carriage\rreturn", 1.0)]
    scores_dir = str(tmp_path / "scores")
    write_scores(
        spark.createDataFrame(scores, "suffix string, entropy double"), scores_dir
    )

    assert collect_sorted_rows(read_scores(spark, scores_dir)) == collect_sorted_rows(
        valid_scores
    )
    with pytest.raises(FileExistsError):
        write_scores(read_scores(spark, scores_dir), scores_dir)


def test_write_ranking_skips_and_logs_suffix_with_newline(spark, tmp_path, caplog):
    ranking = [(1, "a\n.b", 2.0), (2, "c.d", 1.0)]
    write_ranking(
        spark.createDataFrame(ranking, ["rank", "suffix", "entropy"]), f"{tmp_path}/out"
    )
    assert read_output_text(tmp_path / "out") == "(c.d,1.0)\n"
    assert "rank 1 is not saved" in caplog.text


def test_read_scores_fails_on_malformed_line(spark, tmp_path):
    (tmp_path / "part-0").write_text("(a.b,1.0)\n(c.d,much)\n")
    with pytest.raises(PySparkException, match=r"c\.d,much"):
        read_scores(spark, str(tmp_path)).collect()
