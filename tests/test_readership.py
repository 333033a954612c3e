"""Monthly leaders and category views on small tables with known results."""

from __future__ import annotations

import datetime as dt

from tierline.plans.readership import recovered_views, top_posts_by_month, views_by_category


def test_months_rank_posts_with_ties_and_the_month_before(spark):
    posts = spark.createDataFrame([(1, "a", "post"), (1, "a", "post"), (2, "b", "post"), (3, "c", "postcard"), (4, "d", "page")],
                                  "ID long, post_title string, post_type string")
    jan, feb = dt.datetime(2024, 1, 9), dt.datetime(2024, 2, 1)
    views = spark.createDataFrame([(1, 5, jan), (2, 3, jan), (3, None, jan), (4, 99, jan), (2, 4, feb), (3, 4, feb), (1, 0, feb), (1, 9, None)],
                                  "id long, count long, date_todate timestamp_ntz")
    rows = {tuple(r) for r in top_posts_by_month(posts, views, most=2).collect()}
    assert rows == {(2024, 1, 1, 1, "a", 5, 0.625, None), (2024, 1, 2, 2, "b", 3, 0.375, None),
                    (2024, 2, 1, 2, "b", 4, 0.5, 2), (2024, 2, 1, 3, "c", 4, 0.5, 3)}


def test_categories_include_those_below_and_loops_are_equal(spark):
    # 1 is above 2, which is above 3; 4 and 5 are each other's parent; 6 has a parent that is no category.
    taxonomy = spark.createDataFrame([(10 * t, t, "category", p) for t, p in ((1, 0), (2, 1), (3, 2), (4, 5), (5, 4), (6, 77))]
                                     + [(70, 7, "post_tag", 1)], "term_taxonomy_id long, term_id long, taxonomy string, parent long")
    terms = spark.createDataFrame([(1, "a &amp; b"), (1, "a &amp; b")], "term_id long, name string")
    links = spark.createDataFrame([(100, 10), (100, 30), (100, 30), (101, 30), (102, 40), (103, 70)], "object_id long, term_taxonomy_id long")
    views = spark.createDataFrame([(100, 2), (100, 2), (101, None), (102, 7), (103, 50), (None, 9)], "id long, count long")
    rows = {tuple(r) for r in views_by_category(taxonomy, terms, links, views).collect()}
    assert rows == {(1, "a & b", 2, 4, 4), (2, None, 2, 0, 4), (3, None, 2, 4, 4), (4, None, 1, 7, 7), (5, None, 1, 0, 7), (6, None, 0, 0, 0)}


def test_only_lost_views_are_joined_to_their_posts(spark):
    # 2,000 views of one post; of the others, page 1 was lost without an id, page 2 with an unknown one, and page 3 has two owners.
    rows = ([(n, "/A/", "d", 1, 1) for n in range(2000)] + [(3000, "/a?x", "d", 1, None), (3001, "/b", "d", 2, 99), (3002, "/b/", "d", 2, 2),
            (3003, "/c", "d", 1, None), (3004, "/c", "d", 1, 1), (3005, "/c", "d", 1, 2), (3006, None, "d", 1, None), (3007, "/", "d", 1, None),
            (3008, "/a", "d", 1, None), (3008, "/a", "d", 1, None)])
    statistics = spark.createDataFrame(rows, "page_id long, uri string, date string, count long, id long")
    found = recovered_views(statistics, spark.createDataFrame([(1,), (2,), (2,), (None,)], "ID long"))
    assert sorted((r.page_id, r.old_id, r.post_ID) for r in found.collect()) == [(3000, None, 1), (3001, 99, 2), (3008, None, 1), (3008, None, 1)]
    joined = [path for path in found.inputFiles() if "lost-views" in path]
    assert joined and spark.read.parquet(*joined).count() < 100
