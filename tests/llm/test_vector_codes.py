import numpy as np
import pytest

from tasteflow.llm import vector_codes

SCHEMA = "vec_id long, vector array<float>, label int, code string"


def plain_nearest(parts, entries):
    distances = ((parts[:, None, :] - entries[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


@pytest.mark.parametrize("spread, entries", [(3, 256), (500, 40), (1 << 26, 17), (500, 1)])
def test_search_finds_what_trying_all_entries_finds(spread, entries):
    draw = np.random.default_rng(1)
    parts, book = draw.integers(-spread, spread, (400, 8)), draw.integers(-spread, spread, (entries, 8))
    book[entries // 2] = book[0]  # equal entries: the first one counts
    for found, right in zip(vector_codes.nearest_entries(parts, book), plain_nearest(parts, book)):
        assert (found == right).all()


def test_codes_equal_a_plain_computation(spark):
    draw = np.random.default_rng(2)
    values = np.round(draw.normal(size=(300, 8)), 3).astype(np.float32)
    values[150:160] = values[3]
    rows = [(i, row.tolist(), i % 3 if i % 4 else None, "x") for i, row in enumerate(values)]
    odd = [(500, None, 1, "x"), (501, [1.0, None] * 4, 1, "x"), (502, [float("nan")] * 8, 1, "x"),
           (503, [float("inf")] * 8, 1, "x"), (504, [1.0], 1, "x"), (505, [], 1, "x")]
    vectors = vector_codes.usable_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).drop("code")

    whole = np.floor(1024 * values.astype(float)).astype(int).reshape(300, 4, 2).swapaxes(0, 1)
    books = whole[:, :20].copy()
    for _ in range(4):
        for parts, book in zip(whole, books):
            index, _ = plain_nearest(parts, book)
            for entry in np.unique(index):
                book[entry] = parts[index == entry].sum(axis=0) // (index == entry).sum()
    fitted = vector_codes.fit_codebooks(vectors, n_entries=20)
    assert (fitted == books).all()

    index, errors = zip(*map(plain_nearest, whole, books))
    coded = vector_codes.with_label_errors(vector_codes.compress_vectors(vectors, fitted)).collect()
    assert len(coded) == 300
    labels = {row[0]: row[2] for row in rows}
    for row in coded:
        assert row["code"] == "".join(f"{one[row['vec_id']]:02x}" for one in index)
        assert row["error"] == sum(errors)[row["vec_id"]]
        assert row["label_error"] == sum(sum(errors)[i] for i in labels if labels[i] == row["label"])


def test_no_usable_vectors(spark):
    vectors = vector_codes.usable_vectors(spark.createDataFrame([(1, None, 1, "x")], SCHEMA)).drop("code")
    codebooks = vector_codes.fit_codebooks(vectors)
    assert codebooks.shape == (4, 0, 0)
    assert vector_codes.with_label_errors(vector_codes.compress_vectors(vectors, codebooks)).isEmpty()
