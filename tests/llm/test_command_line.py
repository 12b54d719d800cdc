import pytest

from hourlake.llm.__main__ import main
from tests.llm.corpus import documents


def test_command_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    documents(spark, ["a", None, "abc"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_path = str(tmp_path / "result")
    args = ["shards", "--data", str(tmp_path), "--output", output_path]
    main(args, spark)
    with pytest.raises(SystemExit, match="2"):
        main(args, spark)
    actual = spark.read.parquet(output_path).select("doc_id", "offset")
    assert dict(actual.collect()) == {0: 0, 1: 2, 2: 3}
