"""Queries over the stored edge table and the graph metrics derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgraph.config import INTERNAL_MARKER, use_utc
from mailgraph.operators import edges as E
from mailgraph.operators import graph as G
from mailgraph.operators import rankings as RK
from mailgraph.sources import tables as TB


def edge_docs(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return TB.read_table(spark, base, TB.EDGE_DOCS)


def valid_edges(spark: SparkSession, base: str) -> DataFrame:
    return E.valid_edges(edge_docs(spark, base))


def edge_store_audit(spark: SparkSession, base: str) -> DataFrame:
    return E.edge_store_audit(edge_docs(spark, base))


def vertices(spark: SparkSession, base: str) -> DataFrame:
    return G.vertices(valid_edges(spark, base))


def degrees(spark: SparkSession, base: str) -> DataFrame:
    return G.degrees(valid_edges(spark, base))


def pagerank(spark: SparkSession, base: str) -> DataFrame:
    return G.pagerank(valid_edges(spark, base))


def weighted_pagerank(spark: SparkSession, base: str) -> DataFrame:
    return G.weighted_pagerank(valid_edges(spark, base))


def components(spark: SparkSession, base: str) -> DataFrame:
    return G.connected_components(valid_edges(spark, base))


def vertex_metrics(spark: SparkSession, base: str) -> DataFrame:
    return G.vertex_metrics(valid_edges(spark, base))


def communities(spark: SparkSession, base: str) -> DataFrame:
    return G.communities(vertex_metrics(spark, base))


def graph_stats(spark: SparkSession, base: str) -> DataFrame:
    members = components(spark, base)
    return G.graph_stats(edge_docs(spark, base), members, members.select("community_id").distinct())


def top_edges(spark: SparkSession, base: str) -> DataFrame:
    return RK.top_edges(edge_docs(spark, base))


def recent_edges(spark: SparkSession, base: str) -> DataFrame:
    return RK.recent_edges(edge_docs(spark, base))


def top_people(spark: SparkSession, base: str) -> DataFrame:
    return RK.top_people(vertex_metrics(spark, base))


def top_people_by_degree(spark: SparkSession, base: str) -> DataFrame:
    return RK.top_people_by_degree(edge_docs(spark, base))


def community_overview(spark: SparkSession, base: str) -> DataFrame:
    members = components(spark, base).withColumn(
        "is_internal", F.col("email").contains(INTERNAL_MARKER))
    return RK.community_overview(G.communities(members))


def top_subgraph(spark: SparkSession, base: str) -> DataFrame:
    return RK.top_subgraph(RK.top_people(vertex_metrics(spark, base), 40), top_edges(spark, base))


def relations_overview(spark: SparkSession, base: str) -> DataFrame:
    return RK.relations_overview(RK.top_edges(edge_docs(spark, base), 30))


def weighted_degrees(spark: SparkSession, base: str) -> DataFrame:
    return G.weighted_degrees(valid_edges(spark, base))
