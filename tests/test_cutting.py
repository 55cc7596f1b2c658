"""Test that byte-range splitting is exact for any content, using synthetic captures and no Spark."""

from types import SimpleNamespace
from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from namesift.sources import pieces
from namesift.sources.captures import read_splits
from namesift.sources.decoders import Decoding
from tests.support import plain_decoder
from tests.support.frames import capture, build_query_capture, query_frame

LOOKALIKE_RECORDS = build_query_capture(*"abcdefghijkl")[24:]

FRAMES = st.one_of(
    st.just(query_frame("a.test")),
    st.binary(max_size=40),
    st.integers(0, len(LOOKALIKE_RECORDS)).map(lambda size: LOOKALIKE_RECORDS[:size]),
    st.just(LOOKALIKE_RECORDS),
)


def cut(path, split_bytes: int) -> tuple[list[pieces.Piece], int]:
    """Return a file's splits and the number of jobs needed to compute them."""
    spark_stub = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=1))
    whole_file = pieces.Piece(path.name, str(path), path.stat().st_size)

    def run_locally(_, func, *iterables):
        return list(map(func, *iterables))

    with patch.object(pieces, "_in_tasks", side_effect=run_locally) as mock_in_tasks:
        return (
            pieces._split_large_files(spark_stub, [whole_file], split_bytes),
            mock_in_tasks.call_count,
        )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(FRAMES, max_size=25), st.integers(0, 60), st.integers(20, 900))
def test_splits_contain_each_record_exactly_once(
    tmp_path_factory, frames, truncated_bytes, split_bytes
):
    pcap_bytes = capture(frames)
    path = tmp_path_factory.getbasetemp() / "cut.pcap"
    path.write_bytes(pcap_bytes[: len(pcap_bytes) - truncated_bytes])
    status, expected = plain_decoder.read_file(path.name, path.read_bytes())

    splits, _ = cut(path, split_bytes)

    errors = []
    batches = read_splits(
        splits, Decoding("frame", ["packet_no", "frame"]), errors.append
    )
    rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert rows == [(packet.packet_no, packet.frame) for packet in expected]
    assert [error.status for error in errors] == ([] if status == "ok" else [status])


def test_typical_traffic_needs_no_rescan(tmp_path):
    path = tmp_path / "plain.pcap"
    path.write_bytes(
        build_query_capture(*(f"{'x' * (n % 60)}{n}.test" for n in range(5000)))
    )
    splits, job_count = cut(path, 5000)
    assert len(splits) > 100
    assert job_count == 2
