import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, input_file_name

from shotwise.llm.corpus import read_corpus_table
from shotwise.llm.queries import shard_layout
from shotwise.llm.sharding import assign_shards, permute_index, write_shards
from tests.llm.support import create_documents_df, make_edge_case_rows


def assert_shards_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    assert sorted(row.slot * n_shards + row.shard for row in rows) == list(
        range(len(rows))
    )
    assert all(0 <= row.shard < n_shards for row in rows)


@pytest.mark.parametrize("count", [1, 2, 5, 16, 17, 1025, 10_001])
def test_permutation_is_bijective(spark, count):
    permuted = [
        index
        for (index,) in spark.range(count)
        .select(permute_index(col("id"), count))
        .collect()
    ]
    assert sorted(permuted) == list(range(count))
    assert count < 1000 or abs(np.corrcoef(permuted, range(count))[0, 1]) < 0.1


def test_permuted_indices_stay_in_range_for_large_row_count(spark):
    count = 3 * 10**11
    permuted = (
        spark.range(count - 500, count)
        .select(permute_index(col("id"), count))
        .distinct()
        .collect()
    )
    assert len(permuted) == 500 and all(0 <= index < count for (index,) in permuted)


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    def get_assignments(partitions: int, seed: int) -> set:
        return set(
            assign_shards(
                spark.range(200).repartition(partitions), 7, ["id"], seed
            ).collect()
        )

    assert get_assignments(1, 3) == get_assignments(6, 3) != get_assignments(6, 4)


def test_writes_edge_case_rows_in_slot_order(spark, tmp_path):
    docs = create_documents_df(spark, make_edge_case_rows())
    write_shards(assign_shards(docs, 4), str(tmp_path / "shards"))
    written = (
        spark.read.parquet(str(tmp_path / "shards"))
        .withColumn("file", input_file_name())
        .collect()
    )
    assert_shards_balanced_and_contiguous(written, 4)
    assert Counter((row.doc_id, row.text) for row in written) == Counter(
        make_edge_case_rows()
    )
    assert all(
        a.slot + 1 == b.slot for a, b in zip(written, written[1:]) if a.file == b.file
    )
    assert assign_shards(docs.limit(0), 4).collect() == []


def test_sample_shard_layout_covers_all_documents(spark, sample_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
    }
    layout = shard_layout(spark, sample_dir).collect()
    assert_shards_balanced_and_contiguous(layout, 24)
    assert {row[:4] for row in layout} == {
        (n, len(text) + 8, zlib.crc32(text), "rows") for n, text in texts.items()
    }
