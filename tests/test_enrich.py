from lumenset.plans import enrich as E
from lumenset.sources.tables import read_store_tables
from oracle import assert_same, duck


def largest_dataset(con):
    return con.sql(
        "SELECT dataset_id FROM store_images GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    ).fetchall()[0][0]


def test_enrich_all_matches_sql(spark, medium):
    con = duck(medium)
    df = E.enrich_tables(read_store_tables(spark, medium))
    n = assert_same(df, con, E.ENRICH_ALL_DATASETS_SQL)
    assert n > 0


def test_enrich_one_dataset_matches_sql(spark, medium):
    con = duck(medium)
    d = largest_dataset(con)
    df = E.enrich_tables(read_store_tables(spark, medium), d)
    assert df.columns == ["image_uri", "image_label", "image_issues", "object_labels", "object_issues"]
    assert_same(df, con, E.ENRICH_DATASET_SQL.replace("{dataset_id}", f"'{d}'"))


def test_enrich_odd_rows_match_sql(spark, odd):
    con = duck(odd)
    df = E.enrich_tables(read_store_tables(spark, odd))
    assert_same(df, con, E.ENRICH_ALL_DATASETS_SQL)
