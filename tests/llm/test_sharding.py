import zlib
from collections import Counter

from hourlake.llm import plans, sharding
from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    with_extra_columns,
)


def expected_shard_positions(rows: list[tuple], num_shards: int) -> list[tuple]:
    doc_sizes = [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows]
    doc_sizes.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    total = sum(size for _, size in doc_sizes)
    offset = 0
    slots = Counter()
    positions = []
    for doc_id, size in doc_sizes:
        shard = (2 * offset + size) * num_shards // (2 * total)
        positions.append((doc_id, size, offset, shard, slots[shard]))
        slots[shard] += 1
        offset += size
    return positions


def test_shard_positions_match_running_sum_with_edge_case_rows(spark):
    gen = TextGenerator()
    rows = [(gen.random.randint(-(2**62), 2**62), gen.text(i % 50)) for i in range(300)]
    rows += [
        (None, "no id"),
        (None, None),
        (7, ""),
        (8, "é" * 9000),
        (9, "same"),
        (9, "same"),
    ]
    docs = with_extra_columns(
        documents(spark, rows), "_before", "_range", "shard", "size"
    )
    actual = sorted(
        sharding.assign_shards(docs, 7).collect(), key=lambda row: row.offset
    )
    positions = [
        (row.doc_id, row.size, row.offset, row.shard, row.slot) for row in actual
    ]
    assert positions == expected_shard_positions(rows, 7)
    assert_extra_columns_preserved(actual, "_before", "_range")


def test_handles_empty_input_and_fewer_rows_than_shards(spark, tmp_path):
    assert sharding.assign_shards(documents(spark, []), 3).isEmpty()
    sharding.write_shards(documents(spark, ["a", "b"]), str(tmp_path / "out"), 8)
    assert sorted(path.name for path in tmp_path.glob("out/shard=*")) == [
        "shard=2",
        "shard=6",
    ]


def test_balances_sample_data_without_python_udfs(spark, samples):
    data_dir = str(samples / "sf0.01")
    result = plans.balanced_shards(spark, data_dir)
    rows, shard_sizes = result.collect(), Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    max_doc_size = max(row.size for row in rows)
    target_size = sum(shard_sizes.values()) / 8
    assert sorted(shard_sizes) == list(range(8))
    assert all(abs(size - target_size) <= max_doc_size for size in shard_sizes.values())
    docs = plans.table(spark, data_dir, "documents").collect()
    checksums = {doc.doc_id: zlib.crc32(doc.text.encode()) for doc in docs}
    assert {row.doc_id: row.text_crc32 for row in rows} == checksums
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "SinglePartition" not in plan
