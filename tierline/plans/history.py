"""What the recorded refreshes add up to: tables that outlast a snapshot, and their history.

Each refresh replaces a dataset whole, so a record that a later fetch leaves out is gone
from the layers.  The jobs here go back to the fetches instead.  A *sighting* is one element
of a fetch; sightings are ordered by the start of their run, the run, the place of the fetch
in it and the place in the array.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.naming import dataset_from_url
from tierline.operators import quality as Q
from tierline.operators.projection import spread
from tierline.plans.bronze import elements_are_table, typed_records, with_elements
from tierline.plans.gold import gold_from_silver
from tierline.plans.raw import accepted_fetches, payload_fields, run_starts
from tierline.plans.refresh import GOLD_INPUTS, empty_table
from tierline.plans.silver import SILVER_DATASETS, clean_dataset
from tierline.plans.wordpress import BRONZE_SCHEMAS, GOLD_TABLE, silver_posts_ruleset, silver_statistics_pages_ruleset
from tierline.session import new_work_dir, stored
from tierline.sources.keyed_store import KeyedStore
from tierline.sources.sinks import write_table
from tierline.sources.tables import read_table

# Fields whose change makes a new version of a post.
POST_VERSION_FIELDS = ("post_date", "post_title", "post_status", "post_modified", "post_parent", "post_type")


def sightings(responses: DataFrame, dataset: str, key: str | None = None, starts: DataFrame | None = None) -> DataFrame:
    """Typed rows of all accepted fetches of a dataset that are arrays of objects.

    Columns are those of the bronze table, ``seen`` (the place in the order of sightings) and
    ``requested_at``.  Rows without ``key``, if one is named, are left out.  Each payload is parsed once, which
    also tells whether the fetch is accepted.  ``starts`` has the start of every run, if
    ``responses`` doesn't hold whole runs.
    """
    starts = stored(run_starts(responses), "run-starts") if starts is None else starts
    fetches = responses.where((dataset_from_url("url") == dataset) & (F.col("status_code") == 200))
    rows = (with_elements(spread(fetches.join(starts, "run_id"))).where(elements_are_table())
            .select("run_start", "run_id", "position", "response_id", "requested_at",
                    F.posexplode("_elements").alias("place", "element")))
    seen = F.struct("run_start", "run_id", "position", "response_id", "place")
    typed = typed_records(rows.select(seen.alias("seen"), "requested_at", "element"), BRONZE_SCHEMAS[dataset], False,
                          keep=("seen", "requested_at"))
    return typed if key is None else typed.where(F.col(key).isNotNull())


def lasting_store(spark: SparkSession, lake: str, dataset: str) -> KeyedStore:
    """The store in which every record of a dataset stays, in its latest form."""
    key = {"posts": "ID", "statistics_pages": "page_id"}[dataset]
    return KeyedStore(spark, f"{lake}/lasting/{dataset}", (key,), ("seen",))


def run_accumulated_refresh(spark: SparkSession, responses: DataFrame, lake: str, starts: DataFrame | None = None) -> DataFrame:
    """Merge recorded fetches into the lasting tables under ``lake`` and rebuild gold from them.

    May be given all fetches at once or run by run, in any order and repeatedly: the latest
    sighting of a record wins, whichever merge brings it.  Returns the stored gold table.
    """
    starts = stored(run_starts(responses), "run-starts") if starts is None else starts
    tables = []
    for dataset in ("posts", "statistics_pages"):
        store = lasting_store(spark, lake, dataset)
        store.merge(sightings(responses, dataset, store.keys[0], starts).drop("requested_at"))
        tables.append(clean_dataset(dataset, store.read(otherwise=empty_table(spark, dataset, cleaned=False)).drop("seen")))
    return spark.read.parquet(write_table(gold_from_silver(*tables), f"{lake}/gold/{GOLD_TABLE}"))


def accumulated_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Page views and posts of all recorded refreshes, none lost to a later snapshot."""
    return run_accumulated_refresh(spark, read_table(spark, root, "api_responses"), new_work_dir(spark, "lasting-lake"))


def versions_of_posts(seen_posts: DataFrame) -> DataFrame:
    """One row for each stretch of sightings of a post with equal values.

    All steps share one partitioning and order, so the sightings are shuffled once.  The
    same sighting read twice counts once.
    """
    order = Window.partitionBy("ID").orderBy("seen")
    distinct = (seen_posts.select("ID", *POST_VERSION_FIELDS, "seen", "requested_at")
                .withColumn("again", F.lag("seen").over(order) == F.col("seen")).where("again is null or not again"))
    values = F.struct(*POST_VERSION_FIELDS)
    changed = ~F.lag(values).over(order).eqNullSafe(values)
    numbered = (distinct.withColumn("changed", changed.cast("long"))
                .withColumn("version", F.sum("changed").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    versions = numbered.groupBy("ID", "version").agg(
        F.min_by(F.struct(*POST_VERSION_FIELDS, "requested_at"), "seen").alias("first"), F.count("*").alias("sightings"))
    valid_to = F.lead("first.requested_at").over(Window.partitionBy("ID").orderBy("version"))
    return versions.select("ID", "version", *[f"first.{name}" for name in POST_VERSION_FIELDS],
                           F.col("first.requested_at").alias("valid_from"), valid_to.alias("valid_to"), "sightings")


def post_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of every post with the time from which and until which each was seen."""
    history = versions_of_posts(sightings(read_table(spark, root, "api_responses"), "posts", "ID"))
    return spark.read.parquet(write_table(history, new_work_dir(spark, "post-history")))


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``day`` and ``number``: each row's place in its group, from 1, by ``order``.

    ``order`` begins with a time. Rows are numbered within their day and the rows of
    earlier days added as a sum over days, so no task sorts a whole group.
    """
    rows = rows.withColumn("day", F.to_date(order[0]))
    days = rows.groupBy(*group, "day").agg(F.count("*").alias("n"))
    by_day = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*[F.col(name).alias(f"_{name}") for name in (*group, "day")], F.coalesce(F.sum("n").over(by_day), F.lit(0)).alias("_earlier"))
    same = reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in (*group, "day")])
    within = F.row_number().over(Window.partitionBy(*group, "day").orderBy(*order))
    return rows.join(days, same).withColumn("number", F.col("_earlier") + within).drop(*days.columns)


def table_fetches(responses: DataFrame, datasets: tuple[str, ...] | list[str]) -> DataFrame:
    """The last accepted fetch of each run and dataset, with its ``rows`` (NULL if it is no table)."""
    accepted = accepted_fetches(responses.where(dataset_from_url("url").isin(*datasets)))
    counted = with_elements(accepted).select(
        "run_id", "dataset", "position", "response_id", F.when(elements_are_table(), F.size("_elements")).cast("long").alias("rows"))
    last = F.max_by(F.struct("response_id", "rows"), F.struct("position", "response_id"))
    return counted.groupBy("run_id", "dataset").agg(last.alias("last")).select("run_id", "dataset", "last.*")


def stored_after_runs(responses: DataFrame, datasets: tuple[str, ...] | list[str] = SILVER_DATASETS) -> DataFrame:
    """For every run and dataset, the fetch that the stored table comes from after the run.

    Columns: run_id, run_start, number, dataset, refreshed, and ``held`` with response_id,
    rows and number (of the run that stored it), NULL while nothing is stored.  The last table is
    carried forward within a day, and from day to day, so no task goes through all runs.
    """
    grid = numbered(run_starts(responses), [], ["run_start", "run_id"]).withColumn("dataset", F.explode(F.array(*map(F.lit, datasets))))
    tables = table_fetches(responses, datasets).where("rows is not null")
    own = F.when(F.col("response_id").isNotNull(), F.struct("response_id", "rows", "number"))
    rows = stored(grid.join(tables, ["run_id", "dataset"], "left").withColumn("own", own).drop("response_id", "rows"), "runs")
    until_now = Window.partitionBy("dataset", "day").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    days = rows.groupBy("dataset", "day").agg(F.max_by("own", F.when(F.col("own").isNotNull(), F.col("number"))).alias("last"))
    before = F.last("last", ignorenulls=True).over(Window.partitionBy("dataset").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("dataset", "day", before.alias("before"))
    held = F.coalesce(F.last("own", ignorenulls=True).over(until_now), F.col("before"))
    return (rows.join(days, ["dataset", "day"])
            .select("run_id", "run_start", "number", "dataset", F.col("own").isNotNull().alias("refreshed"), held.alias("held")))


def refresh_history(spark: SparkSession, root: str) -> DataFrame:
    """After every run: what each cleaned dataset was built from, its rows and how stale it was."""
    after = stored_after_runs(read_table(spark, root, "api_responses"))
    held = F.col("held").isNotNull()
    return after.select("run_id", "dataset", "refreshed", "held.response_id", F.coalesce("held.rows", F.lit(0)).cast("long").alias("rows"),
                        (F.col("number") - F.col("held.number")).cast("long").alias("stale_runs"), held.alias("ok"),
                        F.when(~held, F.lit("empty")).alias("reason"))


def run_quality_history(responses: DataFrame) -> DataFrame:
    """Results of both rulesets on the tables stored after every run, as of the start of the run.

    Every stored table is joined to the runs after which it was in place, so all runs are
    evaluated in one aggregate for each ruleset.
    """
    after = stored(stored_after_runs(responses, GOLD_INPUTS), "stored-after-runs")
    starts = stored(run_starts(responses), "run-starts")
    tables = {}
    for name in GOLD_INPUTS:
        held = after.where(F.col("dataset") == name).select("run_id", "number", F.col("run_start").alias("as_of"), F.col("held.response_id").alias("held_id"))
        rows = clean_dataset(name, sightings(responses, name, starts=starts)).withColumn("fetch_id", F.col("seen.response_id")).drop("seen", "requested_at")
        tables[name] = held.join(rows, F.col("held_id") == F.col("fetch_id"), "left").withColumn("_row", F.col("fetch_id").isNotNull())
    known = tables["posts"].where("ID is not null").select(F.col("run_id").alias("post_run"), F.col("ID").alias("post")).distinct()
    views = tables["statistics_pages"]
    found = (F.col("run_id") == F.col("post_run")) & (F.col("id") == F.col("post"))
    rulesets = {"posts": silver_posts_ruleset(F.col("as_of")), "statistics_pages": silver_statistics_pages_ruleset(F.col("as_of"))}
    flag = next(rule.flag for rule in rulesets["statistics_pages"].rules if isinstance(rule, Q.ReferentialIntegrity))
    tables["statistics_pages"] = views.join(known, found, "left").withColumn(flag, F.col("post").isNotNull()).drop("post_run", "post")
    outside = {"run_id", "number", "as_of", "held_id", "fetch_id", "_row", flag}
    return reduce(DataFrame.unionByName, [
        Q.evaluate_by(rulesets[name], table, ["run_id", "number"], [column for column in table.columns if column not in outside])
        .withColumn("dataset", F.lit(name)) for name, table in tables.items()])


def quality_history(spark: SparkSession, root: str) -> DataFrame:
    """Every rule after every run, and whether it began to fail or recovered with this run."""
    results = run_quality_history(read_table(spark, root, "api_responses"))
    results = spark.read.parquet(write_table(results, new_work_dir(spark, "quality-history")))
    before = results.select((F.col("number") + 1).alias("number"), "dataset", "position", F.col("passed").alias("passed_before"))
    change = (F.when(F.col("passed_before") & ~F.col("passed"), "failed").when(~F.col("passed_before") & F.col("passed"), "recovered"))
    return (results.join(before, ["number", "dataset", "position"], "left")
            .select("run_id", "dataset", "position", "metric", "passed", change.alias("change")))


def field_changes(responses: DataFrame) -> DataFrame:
    """Fields that a fetch has, lacks or types otherwise than the fetch before it of the same dataset."""
    accepted = accepted_fetches(responses)
    tables = stored(with_elements(accepted).where(elements_are_table()).select("response_id", "run_id", "position", "dataset", "payload"), "table-fetches")
    fetches = tables.drop("payload").join(run_starts(responses), "run_id")
    fetches = stored(numbered(fetches, ["dataset"], ["run_start", "run_id", "position", "response_id"])
                     .select("response_id", "dataset", "number"), "numbered-fetches")
    kinds = F.array_sort(F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))))
    fields = stored(payload_fields(tables).groupBy("response_id", "field").agg(kinds.alias("kinds")).join(fetches, "response_id"), "fetch-fields")
    now = fields.select("dataset", "number", "field", F.col("kinds").alias("new_kinds"))
    before = fields.select("dataset", (F.col("number") + 1).alias("number"), "field", F.col("kinds").alias("old_kinds"))
    both = now.join(before, ["dataset", "number", "field"], "full")
    old, new = F.col("old_kinds"), F.col("new_kinds")
    change = (F.when(old.isNull(), "added").when(new.isNull(), "removed")
              .when((old != new) & (F.size(old) > 0) & (F.size(new) > 0), "retyped"))
    return (both.withColumn("change", change).where("change is not null").join(fetches, ["dataset", "number"])
            .select("response_id", "dataset", "field", "change", "old_kinds", "new_kinds"))


def schema_history(spark: SparkSession, root: str) -> DataFrame:
    """When fields of each dataset appeared, went or changed their type."""
    return field_changes(read_table(spark, root, "api_responses"))
