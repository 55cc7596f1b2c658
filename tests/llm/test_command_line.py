import pytest

from namesift.llm.__main__ import main
from tests.llm.support import EDGE_CASE_ROWS, documents


def test_job_writes_output_and_fails_if_it_exists(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    args = ["line_quality", str(tmp_path), str(tmp_path / "out")]
    main(args)
    assert spark.read.parquet(args[-1]).count() == len(EDGE_CASE_ROWS)
    with pytest.raises(FileExistsError):
        main(args)
