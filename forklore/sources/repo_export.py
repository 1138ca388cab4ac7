"""Saved repository-listing pages (organisation GraphQL pages and REST fork
lists) turned into repository and commit tables.

Bodies are parsed with declared schemas. A body that is not JSON of the
expected shape parses to null and its page is skipped (see `rejected_pages`).
A repository listed on several pages takes its latest page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklore.functions.text import whole_json

COMMIT_NODE = ("struct<oid:string,authoredDate:string,committedDate:string,pushedDate:string,"
               "author:struct<name:string,email:string,date:string>>")
GRAPHQL_NODE = (
    "struct<name:string,nameWithOwner:string,readme:struct<text:string>,"
    "templateRepository:struct<nameWithOwner:string>,"
    f"ref:struct<target:struct<history:struct<edges:array<struct<node:{COMMIT_NODE}>>>>>>")
GRAPHQL_PAGE = (
    "struct<data:struct<organization:struct<repositories:struct<"
    f"nodes:array<{GRAPHQL_NODE}>,"
    "pageInfo:struct<hasNextPage:boolean,endCursor:string>>>>>")
REST_FORK = (
    "struct<id:long,name:string,full_name:string,owner:struct<login:string,type:string>,"
    "fork:boolean,parent:struct<full_name:string>,created_at:string,pushed_at:string,"
    "default_branch:string,owner_name:string>")
REST_PAGE = f"array<{REST_FORK}>"

REPO_COLUMNS = ["repo_id", "owner", "name", "source", "fork_of", "template_of", "readme",
                "owner_name", "n_commits", "page_id"]


def _parsed(pages: DataFrame) -> DataFrame:
    gql = whole_json(F.when(F.col("source") == "graphql_org", F.col("body")), GRAPHQL_PAGE)
    rest = whole_json(F.when(F.col("source") == "rest_forks", F.col("body")), REST_PAGE)
    # An array of other things, such as error messages, is no fork list.
    is_list = (F.size(rest) == 0) | F.exists(rest, lambda fork: fork["full_name"].isNotNull())
    return pages.select("page_id", "source", "fetched_at",
                        gql["data"]["organization"]["repositories"]["nodes"].alias("nodes"),
                        F.when(is_list, rest).alias("forks"))


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages skipped because their body is not JSON of the expected shape."""
    p = _parsed(pages)
    ok = F.when(F.col("source") == "graphql_org", F.col("nodes").isNotNull()) \
        .when(F.col("source") == "rest_forks", F.col("forks").isNotNull()) \
        .otherwise(F.lit(False))
    return p.filter(~ok).select("page_id", "source", F.lit("body is not JSON of the expected shape").alias("reason"))


def _repo_rows(pages: DataFrame) -> DataFrame:
    """One row per repository listing, before choosing a page per repository."""
    p = _parsed(pages)
    gql = (p.filter(F.col("nodes").isNotNull())
           .select("page_id", "fetched_at", "source", F.explode("nodes").alias("n"))
           .select(
               "page_id", "fetched_at", "source",
               F.col("n.nameWithOwner").alias("repo_id"),
               F.lit(None).cast("string").alias("fork_of"),
               F.col("n.templateRepository.nameWithOwner").alias("template_of"),
               F.col("n.readme.text").alias("readme"),
               F.lit(None).cast("string").alias("owner_name"),
               F.col("n.ref.target.history.edges").alias("edges"),
               F.col("n.ref").isNull().alias("no_ref")))
    rest = (p.filter(F.col("forks").isNotNull())
            .select("page_id", "fetched_at", "source", F.explode("forks").alias("f"))
            .select(
                "page_id", "fetched_at", "source",
                F.col("f.full_name").alias("repo_id"),
                F.col("f.parent.full_name").alias("fork_of"),
                F.lit(None).cast("string").alias("template_of"),
                F.lit(None).cast("string").alias("readme"),
                F.col("f.owner_name").alias("owner_name"),
                F.lit(None).cast(f"array<struct<node:{COMMIT_NODE}>>").alias("edges"),
                F.lit(None).cast("boolean").alias("no_ref")))
    return gql.unionByName(rest).filter(F.col("repo_id").isNotNull())


def latest_listing(pages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each repository's row from its latest page (then the larger page_id), with
    all or only the named `columns`.

    An aggregate with `max_by` rather than a window, so rows are reduced on the
    map side before the shuffle.
    """
    rows = _repo_rows(pages)
    value = F.struct(*(columns or [c for c in rows.columns if c != "repo_id"]))
    chosen = F.max_by(value, F.struct("fetched_at", "page_id")).alias("r")
    return rows.groupBy("repo_id").agg(chosen).select("repo_id", "r.*")


def _owner_and_name() -> list[F.Column]:
    return [F.substring_index("repo_id", "/", 1).alias("owner"),
            F.expr("substr(repo_id, instr(repo_id, '/') + 1)").alias("name")]


def repo_names(pages: DataFrame) -> DataFrame:
    """What finding submissions needs of each repository: no README or history."""
    columns = ["fork_of", "template_of", "owner_name"]
    return latest_listing(pages, columns).select("repo_id", *_owner_and_name(), *columns)


def repo_readmes(pages: DataFrame) -> DataFrame:
    """Each repository's README text."""
    return latest_listing(pages, ["readme"])


def flatten_repo_export(pages: DataFrame) -> DataFrame:
    """One clean row per repository (see `REPO_COLUMNS`)."""
    is_gql = F.col("source") == "graphql_org"
    n_commits = F.when(is_gql, F.when(F.col("edges").isNull(), F.lit(0))
                       .otherwise(F.size("edges")))
    return latest_listing(pages).select(
        "repo_id", *_owner_and_name(),
        "source", "fork_of", "template_of", "readme", "owner_name",
        n_commits.cast("int").alias("n_commits"), "page_id")


def export_commit_history(pages: DataFrame) -> DataFrame:
    """The commit history carried on each repository's chosen organisation page, 0
    being the newest commit."""
    r = latest_listing(pages, ["source", "edges"]).filter(F.col("source") == "graphql_org")
    e = r.select("repo_id", F.posexplode("edges").alias("seq", "e"))
    return e.select(
        "repo_id",
        F.col("e.node.oid").alias("sha"),
        F.col("seq").cast("int").alias("seq"),
        F.col("e.node.authoredDate").try_cast("timestamp").alias("authored_at"),
        F.col("e.node.committedDate").try_cast("timestamp").alias("committed_at"),
        F.col("e.node.pushedDate").try_cast("timestamp").alias("pushed_at"),
        F.col("e.node.author.name").alias("author_name"),
        F.col("e.node.author.email").alias("author_email"),
        F.col("e.node.author.date").try_cast("timestamp").alias("author_at"))
