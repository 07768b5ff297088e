"""Every pair of a group's rows meets exactly once, however the group is cut."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from cdclake.llm.tiles import compared, deal_tiles, tiles


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_each_pair_meets_once(spark, tmp_path, block_rows):
    groups = {"one": 1, "two": 2, "hot": 45, "mid": 7}
    rows = [(g, f"{g}{i}") for g, n in groups.items() for i in range(n)]
    spark.createDataFrame(rows, "name string, item string").write.parquet(str(tmp_path / "rows"))

    def pairs(batches):
        for table, first, last in compared(batches, 1):
            items = table.column("item").to_pylist()
            for r, c, asked in tiles(first, last, 4):
                found = [(items[a + r.start], items[b + c.start]) for a, b in zip(*asked.nonzero())]
                yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.string()) for k in (0, 1)], names=["a", "b"])

    met = deal_tiles(spark.read.parquet(str(tmp_path / "rows")), ["name"], "item", block_rows).mapInArrow(pairs, "a string, b string")
    asked = Counter(frozenset(p) for g, n in groups.items() for p in combinations([f"{g}{i}" for i in range(n)], 2))
    assert Counter(frozenset((r.a, r.b)) for r in met.collect()) == asked


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], "name string, item string").write.parquet(str(tmp_path / "rows"))
    assert deal_tiles(spark.read.parquet(str(tmp_path / "rows")), ["name"], "item", 5).count() == 0
