import pytest

from postlens.plans.catalog import ORDERED, QUERIES, REFERENCE_SQL
from tests.oracle import duckdb_rows, norm_rows, sort_key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = QUERIES[name](spark, root)
    got = norm_rows(df.collect())
    cols, expected = duckdb_rows(root, REFERENCE_SQL[name])
    expected = norm_rows(expected)
    assert df.columns == cols
    if name in ORDERED:
        assert got == expected
    else:
        assert sorted(got, key=sort_key) == sorted(expected, key=sort_key)
    # No body repeats across ids and no account changes location in these tables.
    if folder == "sf0.01" and name not in {"duplicate_body_groups", "actor_location_changes"}:
        assert got, "reference comparison on an empty result proves little"


@pytest.mark.parametrize("n", [1, 7, 10])
def test_top_keys_cut_off_ties(spark, data_dir, n):
    from postlens.plans import features

    root = f"{data_dir}/sf0.01"
    got = [tuple(r) for r in features.top_city_keys(spark, root, n).collect()]
    _, expected = duckdb_rows(root, f"SELECT key, count(*) AS count FROM city_posts GROUP BY key "
                                    f"ORDER BY count DESC, key LIMIT {n}")
    assert got == [tuple(r) for r in expected] and len(got) == n
