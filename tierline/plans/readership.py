"""What readers look at: the leading posts of each month, and views by category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.text import unescape_amp
from tierline.operators.columns import starts_with
from tierline.operators.joins import salted_join
from tierline.operators.prefilter import likely_in
from tierline.plans.gold import daily_views
from tierline.plans.silver import clean_dataset
from tierline.plans.wordpress import GOLD_POST_TYPE_PREFIX
from tierline.session import new_work_dir, stored
from tierline.sources.sinks import write_table
from tierline.sources.tables import read_table


def top_posts_by_month(posts: DataFrame, statistics: DataFrame, most: int = 10) -> DataFrame:
    """Posts with rank ``most`` or better in a month, their share of its views and previous rank.

    A post's rank is 1 plus the number of posts with more views. It is counted over the
    distinct view totals of a month rather than over its posts, so no task sorts them all.
    """
    views = stored(daily_views(posts, statistics).where("view_date is not null")
                   .groupBy("post_ID", F.trunc("view_date", "month").alias("first_day"))
                   .agg(F.sum(F.coalesce("views", F.lit(0))).alias("views")), "monthly-views")
    totals = views.groupBy("first_day", "views").agg(F.count("*").alias("posts"))
    month = Window.partitionBy("first_day")
    more = month.orderBy(F.desc("views")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = totals.select("first_day", "views", (F.coalesce(F.sum("posts").over(more), F.lit(0)) + 1).alias("rank"),
                          F.sum(F.col("views") * F.col("posts")).over(month).alias("all_views"))
    top = views.join(ranks.where(F.col("rank") <= most), ["first_day", "views"])
    before = (views.select("post_ID", F.add_months("first_day", 1).alias("first_day"), F.col("views").alias("views_before"))
              .join(top.select("post_ID", "first_day"), ["post_ID", "first_day"], "left_semi")
              .join(ranks.select(F.add_months("first_day", 1).alias("first_day"), F.col("views").alias("views_before"),
                                 F.col("rank").alias("previous_rank")), ["first_day", "views_before"]))
    titles = (posts.where(starts_with(F.col("post_type"), GOLD_POST_TYPE_PREFIX))
              .groupBy(F.col("ID").alias("post_ID")).agg(F.min("post_title").alias("post_title")))
    return (top.join(before, ["post_ID", "first_day"], "left").join(titles, "post_ID")
            .select(F.year("first_day").cast("bigint").alias("year"), F.month("first_day").cast("bigint").alias("month"),
                    "rank", "post_ID", "post_title", "views",
                    F.try_divide(F.col("views").cast("double"), F.col("all_views").cast("double")).alias("share"),
                    "previous_rank"))


def monthly_top_posts(spark: SparkSession, root: str) -> DataFrame:
    """The ten most viewed posts of every month."""
    return top_posts_by_month(read_table(spark, root, "posts"),
                              clean_dataset("statistics_pages", read_table(spark, root, "statistics_pages")))


def categories_below(categories: DataFrame) -> DataFrame:
    """Pairs ``above`` and ``below`` of categories, each category with itself included.

    ``categories`` has ``term_id`` and ``parent``. Every turn doubles the length of the
    paths covered and ends when no pair is new, so loops do no harm.
    """
    ids = categories.select("term_id").distinct()
    pairs = stored(categories.join(ids.withColumnRenamed("term_id", "parent"), "parent", "left_semi")
                   .select(F.col("parent").alias("above"), F.col("term_id").alias("below"))
                   .unionByName(ids.select(F.col("term_id").alias("above"), F.col("term_id").alias("below"))).distinct(),
                   "category-pairs")
    known, count = -1, pairs.count()
    while count > known:
        further = pairs.select(F.col("above").alias("below"), F.col("below").alias("last"))
        pairs = stored(pairs.join(further, "below").select("above", F.col("last").alias("below")).distinct(), "category-pairs")
        known, count = count, pairs.count()
    return pairs


def views_by_category(taxonomy: DataFrame, terms: DataFrame, relationships: DataFrame, statistics: DataFrame) -> DataFrame:
    """Posts and views of every category, alone and with all categories below it.

    Views are summed per post first, so a post with very many views is one row in the joins.
    """
    categories = taxonomy.where("taxonomy = 'category'").select("term_taxonomy_id", "term_id", "parent")
    filed = (relationships.join(categories, "term_taxonomy_id").select(F.col("term_id").alias("below"), "object_id").distinct())
    views = statistics.where("id is not null").groupBy(F.col("id").alias("object_id")).agg(F.sum("count").alias("views"))
    filed = stored(filed.join(views, "object_id", "left"), "filed-posts")
    own = filed.groupBy(F.col("below").alias("term_id")).agg(F.sum("views").alias("own"))
    total = (filed.join(categories_below(categories), "below").select(F.col("above").alias("term_id"), "object_id", "views")
             .distinct().groupBy("term_id").agg(F.count("*").alias("n"), F.sum("views").alias("total")))
    names = terms.groupBy("term_id").agg(F.min(unescape_amp(F.col("name"))).alias("name"))
    number = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    return (categories.select("term_id").distinct().join(names, "term_id", "left").join(own, "term_id", "left")
            .join(total, "term_id", "left")
            .select("term_id", "name", number("n").alias("posts"), number("own").alias("own_views"),
                    number("total").alias("total_views")))


def category_tree_views(spark: SparkSession, root: str) -> DataFrame:
    """Posts and page views of every category of the blog."""
    return views_by_category(*[read_table(spark, root, name)
                               for name in ("term_taxonomy", "terms", "term_relationship", "statistics_pages")])


def address(uri: Column) -> Column:
    """A page's address without query, fragment, letter case and the slashes at its end."""
    return F.regexp_replace(F.lower(F.regexp_extract(uri, "^[^?#]*", 0)), "/+$", "")


def recovered_views(statistics: DataFrame, posts: DataFrame) -> DataFrame:
    """Page-view rows with a missing or unknown post id whose address belongs to a single post.

    What a view is missing is settled on distinct pairs of address and id, so a page with very many
    views is one row there. Only views of the pairs that were given a post are then joined.
    """
    ids = posts.select(F.col("ID").alias("known")).where("known is not null").distinct()
    views = (statistics.select("page_id", "uri", "date", "count", "id", address(F.col("uri")).alias("path")).where("path <> ''")
             .withColumn("pair", F.xxhash64("path", "id")))
    pairs = stored(views.select("pair", "path", "id").distinct(), "viewed-pages")
    named = stored(pairs.where("id is not null").join(ids, F.col("id") == F.col("known"), "left"), "named-pages")
    owners = (named.groupBy("path").agg(F.min("known").alias("post_ID"), F.max("known").alias("last"), F.max(F.col("id") == 0).alias("no_post"))
              .where("post_ID = last and not no_post").select("path", "post_ID"))
    lost = named.where("known is null and id <> 0").drop("known").unionByName(pairs.where("id is null"))
    found = stored(lost.join(owners, "path").select(F.col("pair").alias("found"), F.col("path").alias("found_path"), F.col("id").alias("found_id"), "post_ID"),
                   "recovered-pages")
    rows = stored(likely_in(views, "pair", found.select("found").distinct()), "lost-views")
    return (salted_join(rows, found, "pair", "found").where("path = found_path and id <=> found_id")
            .select("page_id", "uri", "date", "count", F.col("id").alias("old_id"), "post_ID"))


def recovered_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Lost page views with the post that they belong to, stored beside the table they come from."""
    repaired = recovered_views(read_table(spark, root, "statistics_pages"), read_table(spark, root, "posts"))
    return spark.read.parquet(write_table(repaired, new_work_dir(spark, "recovered-views")))


def readership_by_age(posts: DataFrame, statistics: DataFrame) -> DataFrame:
    """Views of the posts published in each month, by the number of months since.

    ``posts`` and ``statistics`` are cleaned. Views are summed per post and month before the
    posts are looked up.
    """
    cohorts = (posts.where(starts_with(F.col("post_type"), GOLD_POST_TYPE_PREFIX)).groupBy(F.col("ID").alias("post"))
               .agg(F.trunc(F.min("post_date_todate"), "month").alias("cohort")).where("post is not null and cohort is not null"))
    views = (statistics.where("id is not null and date_todate is not null").groupBy("id", F.trunc("date_todate", "month").alias("month"))
             .agg(F.sum(F.coalesce("count", F.lit(0))).alias("views")))
    age = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    by_age = (views.join(cohorts, F.col("id") == F.col("post")).withColumn("age", age).where("age >= 0").groupBy("cohort", "age")
              .agg(F.count_if(F.col("views") > 0).alias("read_posts"), F.sum("views").alias("views")))
    cohort = Window.partitionBy("cohort")
    so_far = F.sum("views").over(cohort.orderBy("age").rowsBetween(Window.unboundedPreceding, 0)).cast("double")
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("posts"))
    return (by_age.withColumn("share_so_far", F.try_divide(so_far, F.sum("views").over(cohort).cast("double"))).join(sizes, "cohort")
            .select("cohort", F.col("age").cast("int").alias("age"), "posts", "read_posts", "views", "share_so_far"))


def post_readership_by_age(spark: SparkSession, root: str) -> DataFrame:
    """How posts are read as they age, for the posts of each month."""
    return readership_by_age(*[clean_dataset(name, read_table(spark, root, name)) for name in ("posts", "statistics_pages")])
