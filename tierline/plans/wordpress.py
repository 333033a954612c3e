"""Presets of the blog lakehouse: declared schemas, cleaning recipes and rulesets."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from tierline.operators.quality import (AtLeast, AtMost, Between, ColumnCount, IsComplete,
                                        IsPrimaryKey, ReferentialIntegrity, RowCount,
                                        RowCountMatch, Ruleset)

SOURCE = "wordpress_api"

# Bronze columns of each known dataset, in stored order, with their types.
BRONZE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "posts": [
        ("ID", "bigint"), ("post_date", "string"), ("post_date_gmt", "string"),
        ("post_title", "string"), ("post_excerpt", "string"), ("post_status", "string"),
        ("comment_status", "string"), ("ping_status", "string"), ("post_name", "string"),
        ("to_ping", "string"), ("pinged", "string"), ("post_modified", "string"),
        ("post_modified_gmt", "string"), ("post_content_filtered", "string"),
        ("post_parent", "bigint"), ("guid", "string"), ("menu_order", "bigint"),
        ("post_type", "string"), ("post_mime_type", "string"), ("comment_count", "bigint"),
    ],
    "statistics_pages": [
        ("page_id", "bigint"), ("uri", "string"), ("type", "string"), ("date", "string"),
        ("count", "bigint"), ("id", "bigint"),
    ],
    "terms": [("term_id", "bigint"), ("name", "string"), ("slug", "string"), ("term_group", "bigint")],
    "term_taxonomy": [
        ("term_taxonomy_id", "bigint"), ("term_id", "bigint"), ("taxonomy", "string"),
        ("description", "string"), ("parent", "bigint"),
    ],
    "term_relationship": [("object_id", "bigint"), ("term_taxonomy_id", "bigint"),
                          ("term_order", "bigint")],
}

# Datasets whose bronze table keeps fields beyond the declared ones.
KEEPS_EXTRA_FIELDS = {"terms", "term_taxonomy", "term_relationship"}


@dataclass(frozen=True)
class CleaningRecipe:
    """How one bronze dataset becomes its silver table."""

    drop: tuple[str, ...] = ()
    timestamps: tuple[tuple[str, str], ...] = ()  # (source column, output prefix)
    unescape: tuple[str, ...] = ()


# Silver cleaning per dataset; a dataset outside this map is not cleaned.
SILVER_RECIPES: dict[str, CleaningRecipe] = {
    "posts": CleaningRecipe(
        drop=("post_date_gmt", "post_excerpt", "comment_status", "ping_status", "post_name",
              "to_ping", "pinged", "post_modified_gmt", "post_content_filtered", "guid",
              "menu_order", "post_mime_type", "comment_count"),
        timestamps=(("post_date", "post_date"), ("post_modified", "post_modified"))),
    "statistics_pages": CleaningRecipe(timestamps=(("date", "date"),)),
    "terms": CleaningRecipe(drop=("term_group",), unescape=("name",)),
    "term_taxonomy": CleaningRecipe(drop=("description", "parent")),
    "term_relationship": CleaningRecipe(drop=("term_order",)),
}

# Evaluation time of the rulesets' "not in the future" bounds.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)
# Earliest year the blog's own content can carry.
FIRST_YEAR = 2021


def _date_rules(start: int, prefix: str, as_of: dt.datetime) -> list:
    """Completeness and bounds of a parsed timestamp and its three parts."""
    p = start
    return [
        IsComplete(p, column=f"{prefix}_todate"),
        AtMost(p + 1, column=f"{prefix}_todate", bound=as_of),
        IsComplete(p + 2, column=f"{prefix}_year"),
        AtLeast(p + 3, column=f"{prefix}_year", bound=FIRST_YEAR),
        IsComplete(p + 4, column=f"{prefix}_month"),
        Between(p + 5, column=f"{prefix}_month", low=0, high=13),
        IsComplete(p + 6, column=f"{prefix}_day"),
        Between(p + 7, column=f"{prefix}_day", low=0, high=32),
    ]


def silver_posts_ruleset(as_of: dt.datetime = DEFAULT_AS_OF) -> Ruleset:
    """The 27-rule ruleset of silver posts."""
    rules = [
        ColumnCount(1, expected=15),
        RowCount(2, greater_than=0),
        RowCountMatch(3, reference="bronze_posts", ratio=1.0),
        IsPrimaryKey(4, column="ID"),
        IsComplete(5, column="post_date"),
        IsComplete(6, column="post_title"),
        IsComplete(7, column="post_status"),
        IsComplete(8, column="post_modified"),
        IsComplete(9, column="post_parent"),
        AtLeast(10, column="post_parent", bound=0),
        IsComplete(11, column="post_type"),
    ]
    rules += _date_rules(12, "post_date", as_of)
    rules += _date_rules(20, "post_modified", as_of)
    return Ruleset("silver_posts", tuple(rules))


def silver_statistics_pages_ruleset(as_of: dt.datetime = DEFAULT_AS_OF) -> Ruleset:
    """The 20-rule ruleset of silver statistics_pages, with its reference to posts.

    The "not in the future" rule on ``date_todate`` appears twice, at positions
    8 and 14, and both results are kept.
    """
    rules = [
        ColumnCount(1, expected=10),
        RowCount(2, greater_than=0),
        RowCountMatch(3, reference="bronze_statistics_pages", ratio=1.0),
        IsPrimaryKey(4, column="page_id"),
        IsComplete(5, column="uri"),
        IsComplete(6, column="type"),
        IsComplete(7, column="date"),
        AtMost(8, column="date_todate", bound=as_of),
        IsComplete(9, column="count"),
        Between(10, column="count", low=0, high=1000),
        IsComplete(11, column="id"),
        ReferentialIntegrity(12, column="id", parent="silver_posts", parent_column="ID",
                             threshold=0.9),
        IsComplete(13, column="date_todate"),
        AtMost(14, column="date_todate", bound=as_of),
        IsComplete(15, column="date_year"),
        AtLeast(16, column="date_year", bound=FIRST_YEAR),
        IsComplete(17, column="date_month"),
        Between(18, column="date_month", low=0, high=13),
        IsComplete(19, column="date_day"),
        Between(20, column="date_day", low=0, high=32),
    ]
    return Ruleset("silver_statistics_pages", tuple(rules))


# Gold table name, and its fifteen columns: (source column, output name, type).
GOLD_TABLE = "statistics_postname"
GOLD_MAPPING: list[tuple[str, str, str]] = [
    ("p.ID", "post_ID", "bigint"),
    ("p.post_title", "post_title", "string"),
    ("p.post_status", "post_status", "string"),
    ("p.post_parent", "post_parent", "bigint"),
    ("p.post_type", "post_type", "string"),
    ("p.post_date_todate", "post_date", "timestamp_ntz"),
    ("p.post_date_year", "post_date_year", "bigint"),
    ("p.post_date_month", "post_date_month", "bigint"),
    ("p.post_date_day", "post_date_day", "bigint"),
    ("s.page_id", "statistics_id", "bigint"),
    ("s.date_todate", "statistics_date", "timestamp_ntz"),
    ("s.count", "statistics_count", "bigint"),
    ("s.date_year", "statistics_date_year", "bigint"),
    ("s.date_month", "statistics_date_month", "bigint"),
    ("s.date_day", "statistics_date_day", "bigint"),
]
# Only post types beginning with this text reach gold (case-sensitive).
GOLD_POST_TYPE_PREFIX = "post"
# Partition keys of the partitioned gold layout.
GOLD_PARTITION_KEYS = ("statistics_date_year", "statistics_date_month")
