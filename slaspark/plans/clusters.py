"""Groups of robots that share hosts, directly or through other robots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaspark.operators.components import bipartite_components
from slaspark.sources.tables import Tables


def robot_host_edges(roles: DataFrame, machines: DataFrame) -> DataFrame:
    """One row per (robot, upper-cased host) where one of the robot's roles runs."""
    hosts = machines.where(F.col("machine").isNotNull()).select("role_id", F.upper("machine").alias("host"))
    return hosts.join(roles.select("role_id", "assistant_id"), "role_id").select("assistant_id", "host").distinct()


def machine_clusters(roles: DataFrame, machines: DataFrame) -> DataFrame:
    edges = robot_host_edges(roles, machines)
    labels = bipartite_components(edges, "assistant_id", "host")
    sizes_robots = labels.groupBy(F.col("component")).agg(F.count(F.lit(1)).alias("cluster_robots"))
    sizes_hosts = (
        edges.join(labels, "assistant_id")
        .select("component", "host")
        .distinct()
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("cluster_hosts"))
    )
    return labels.join(sizes_robots, "component").join(sizes_hosts, "component").select(
        "assistant_id", F.col("component").alias("cluster_id"), "cluster_robots", "cluster_hosts"
    )


def robot_machine_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each robot with a host, its cluster (least robot id) and the cluster's robot and host counts."""
    t = Tables(spark, tables_dir)
    return machine_clusters(t.robot_roles, t.role_machines)
