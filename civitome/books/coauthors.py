"""The co-author graph: an edge connects two authors who share a book id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.books.catalogue import explode_authors
from civitome.operators.components import connected_components
from civitome.operators.pagerank import pagerank
from civitome.operators.skew import profile_key, salted_join, get_shuffle_partitions
from civitome.plans.scratch import stage
from civitome.sources.tables import read_table

AUTHORS_PER_BLOCK = 256


def count_shared_books(
    catalogue: DataFrame, authors_per_block: int = AUTHORS_PER_BLOCK
) -> DataFrame:
    """Compute the shared book count and Jaccard similarity for each pair of co-authors.

    Every pair must be output, so a team of n authors yields n(n-1)/2 rows, generated once regardless
    of how many books it wrote. Long author lists are hashed into blocks, and each pair of blocks has
    its own join key, which distributes even a single huge author list across the cluster.
    """
    authorship = _stage_book_authors(catalogue)
    book_counts = authorship.groupBy("author").agg(F.expr("count(*) AS books"))
    members = salted_join(
        _deduplicate_author_teams(authorship),
        book_counts,
        profile_key(authorship, "author"),
    )
    members = members.withColumn(
        "blocks", F.expr(f"ceil(team_size / {authors_per_block})")
    )
    members = members.withColumn("block", F.expr("pmod(xxhash64(author), blocks)"))
    members = stage(members.withColumn("who", F.struct("author", "books")), "teams")

    high_blocks = "explode(sequence(block, blocks - 1))"
    low_blocks = "explode(sequence(0L, block))"
    left = members.selectExpr(
        "book_id", "block AS low", f"{high_blocks} AS high", "who AS a", "team_books"
    )
    right = members.selectExpr(
        "book_id", f"{low_blocks} AS low", "block AS high", "who AS b"
    )
    # The join output is much larger than its input, so prevent broadcasting and partition coalescing.
    keys = ["book_id", "low", "high"]
    num_partitions = get_shuffle_partitions(catalogue.sparkSession)
    pairs = left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint("merge"), keys
    )
    return (
        pairs.filter("low < high OR a.author < b.author")
        .groupBy(
            F.expr("least(a.author, b.author) AS author_a"),
            F.expr("greatest(a.author, b.author) AS author_b"),
        )
        .agg(
            F.expr("sum(team_books) AS book_ct"),
            F.expr(
                "sum(team_books) / (max(a.books + b.books) - sum(team_books)) AS overlap"
            ),
        )
    )


def find_author_components(catalogue: DataFrame) -> DataFrame:
    """Return each author with the size and lexicographically smallest name of their connected component.

    Linking a book's authors to just one of them gives the same components with one edge per book-author row.
    """
    authors, authorship = _assign_node_ids(_stage_book_authors(catalogue))
    min_nodes = authorship.groupBy("book_id").agg(F.expr("min(node) AS b"))
    edges = salted_join(
        authorship, min_nodes, profile_key(authorship, "book_id")
    ).selectExpr("node AS a", "b")

    authors = stage(
        authors.join(connected_components(edges.distinct()), "node").drop("node"),
        "components",
    )
    groups = authors.groupBy("component").agg(
        F.expr("min(author) AS group_name"), F.expr("count(*) AS group_size")
    )
    return salted_join(authors, groups, profile_key(authors, "component")).drop(
        "component"
    )


def compute_author_pagerank(catalogue: DataFrame) -> DataFrame:
    """Compute PageRank to within 0.1% for every author who has a co-author. Scores have a mean of 1."""
    members = stage(
        _deduplicate_author_teams(_stage_book_authors(catalogue)).select(
            "book_id", "author"
        ),
        "teams",
    )
    authors, authorship = _assign_node_ids(members)
    scores = pagerank(authorship.selectExpr("book_id AS set", "node AS member"))
    return authors.join(scores.toDF("node", "coauthor_ct", "score"), "node").drop(
        "node"
    )


def _stage_book_authors(catalogue: DataFrame) -> DataFrame:
    return stage(explode_authors(catalogue).select("book_id", "author"), "credits")


def _deduplicate_author_teams(authorship: DataFrame) -> DataFrame:
    """Keep one book's rows per distinct set of two or more authors, adding ``team_size`` and ``team_books``.

    Author sets are compared by a 128-bit fingerprint, which avoids collecting any author list in one place.
    """
    hashes = (
        F.expr(f"bit_xor(xxhash64({seed}, author)) AS half_{seed}") for seed in (1, 2)
    )
    books = (
        authorship.groupBy("book_id")
        .agg(F.expr("count(*) AS team_size"), *hashes)
        .filter("team_size > 1")
    )
    by_team = books.groupBy("team_size", "half_1", "half_2")
    teams = by_team.agg(
        F.expr("min(book_id) AS book_id"), F.expr("count(*) AS team_books")
    ).drop("half_1", "half_2")
    return salted_join(authorship, teams, profile_key(authorship, "book_id"))


def _assign_node_ids(authorship: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return an author-to-``node`` id mapping and the rows keyed by that id, which shuffles much faster than a name."""
    nodes = stage(
        authorship.select("author")
        .distinct()
        .withColumn("node", F.monotonically_increasing_id()),
        "authors",
    )
    return nodes, stage(
        salted_join(authorship, nodes, profile_key(authorship, "author")).drop(
            "author"
        ),
        "credits",
    )


def coauthor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the pairs of authors who share books in ``book_catalogue``."""
    return count_shared_books(read_table(spark, tables_dir, "book_catalogue"))


def coauthor_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the connected components of the co-author graph of ``book_catalogue``."""
    return find_author_components(read_table(spark, tables_dir, "book_catalogue"))


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the PageRank centrality of each co-author in ``book_catalogue``."""
    return compute_author_pagerank(read_table(spark, tables_dir, "book_catalogue"))
