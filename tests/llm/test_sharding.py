from collections import defaultdict

from tasteflow.llm.sharding import assign_shards, write_shards


def test_shards_fit_and_split_only_where_needed(make_docs):
    texts = ["x" * (i % 90) for i in range(900)] + ["y" * 5000]
    rows = assign_shards(make_docs(texts), max_bytes=2000).collect()
    sizes, members = defaultdict(int), defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.n_bytes
        members[row.shard].append(row.n_bytes)
    assert len(rows) == 901 and all(row.shard_bytes == sizes[row.shard] for row in rows)
    assert [members[shard] for shard, size in sizes.items() if size > 2000] == [[5000]]
    for shard in sizes:  # the bucket above was too large, and no shard lies inside another
        above = sum(size for other, size in sizes.items() if other.startswith(shard[:-1]))
        assert above > 2000 and sum(other.startswith(shard) for other in sizes) == 1


def test_odd_rows_and_files(spark, odd_docs, tmp_path):
    assert {row.shard for row in assign_shards(odd_docs).collect()} == {""}
    assert assign_shards(odd_docs, max_bytes=10).count() == 10
    assert assign_shards(odd_docs.limit(0)).count() == 0
    write_shards(odd_docs, str(tmp_path / "shards"), max_bytes=50_000)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written.columns) == sorted(odd_docs.columns)
    assert sorted(row.doc_id for row in written.collect()) == [0, 1, 2, 3, 4, 5, 6, 7, 8, 8]
