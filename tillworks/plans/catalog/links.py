"""Graph queries over the catalog: pagination chains, job identity across renames, and spec lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillworks.functions.text import empty_as_null
from tillworks.operators.graph import connected_components, find_roots
from tillworks.operators.joins import skewed_join
from tillworks.operators.lineage import compute_lineage
from tillworks.plans.catalog.listing import MAPPING, resolve_name, usable_entries
from tillworks.plans.catalog.specs import paths
from tillworks.scratch import materialize


def page_chains(pages: DataFrame) -> DataFrame:
    """For each page, return the head of its pagination chain, its distance from it, and whether the chain is complete."""
    token = empty_as_null("page_token").alias("token")
    next_token = empty_as_null("next_page_token").alias("next")
    tokens = materialize(
        pages.select("page_no", token, next_token, "has_more").distinct()
    )
    issuers = tokens.groupBy(col("next").alias("token")).agg(
        F.min("page_no").alias("issuer")
    )
    # An orphaned page points to itself, so it has no head, like any other cycle.
    parent = when(col("token").isNotNull(), coalesce("issuer", "page_no"))
    nodes = skewed_join(tokens, issuers, "token", "left").select(
        col("page_no").alias("node"), parent.alias("parent")
    )
    chains = find_roots(nodes).toDF("page_no", "head_page_no", "hops")

    last_pages = tokens.filter(col("next").isNull() & ~col("has_more").eqNullSafe(True))
    complete = chains.join(last_pages, "page_no", "left_semi").select(
        "head_page_no", lit(True).alias("is_complete")
    )
    flagged = skewed_join(chains, complete.distinct(), "head_page_no", "left")
    return flagged.withColumn("is_complete", col("is_complete").isNotNull())


def identity_groups(pages: DataFrame, mapping_entries: DataFrame) -> DataFrame:
    """Group all ids and names that a listing or a mapping ever linked, across renames and re-creations."""
    edges = (
        usable_entries(pages)
        .select(*MAPPING)
        .union(resolve_name(mapping_entries, "name").select(*MAPPING))
    )
    return connected_components(edges, "job_id", "name").toDF(
        "job_id", "group_id", "n_ids", "n_names"
    )


def lineage_depth(specs: DataFrame) -> DataFrame:
    """For each spec, return how many upstream specs write its input paths, and its depth from the nearest source."""
    specs = materialize(specs.select("name", "spec"))
    node_paths = paths(specs).withColumnRenamed("name", "node")
    return compute_lineage(node_paths, specs.select(col("name").alias("node"))).toDF(
        "name", "n_feeders", "depth", "source_name"
    )
