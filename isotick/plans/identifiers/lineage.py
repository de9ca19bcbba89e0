"""Identifier lineage: id reuse across securities and each security's chain of successor ids."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotick.operators.graph import connected_components, follow_chains
from isotick.operators.lookup import Lookup
from isotick.plans.identifiers.mappings import ID, ID_HISTORY_KEY, get_usable_mappings
from isotick.sources.archive import Archive


def group_by_shared_ids(mappings: DataFrame) -> DataFrame:
    """Group securities by shared ids, labelling each with its group's lowest ``sec_id`` and size.

    Securities sharing an id are linked to the lowest one, which connects them without a self-join.
    """
    id_securities = mappings.select(*ID, F.col("sec_id").alias("a")).dropna()
    shared_ids = (
        id_securities.groupBy(ID)
        .agg(F.min("a").alias("b"), F.max("a").alias("highest"))
        .filter("b < highest")
    )
    edges = (
        Lookup.stored(shared_ids.drop("highest"), ID, "shared-ids")
        .join(id_securities)
        .select("a", "b")
    )
    securities = mappings.select(F.col("sec_id").alias("member")).dropna().distinct()
    components = connected_components(
        securities.withColumn("node", F.col("member")), edges
    )
    return components.toDF("sec_id", "group_id", "group_size")


def follow_renamings(mappings: DataFrame) -> DataFrame:
    """Return each distinct usable mapping with the final id and end date of its successor chain.

    The successor is the security's first mapping to start on or after this one's end date. Ties
    are broken by latest end date, then lowest id. The successor depends only on the end date, so
    chains are built over a security's distinct end dates, however many mappings share them.
    """

    def node_key(date_col: str) -> Column:
        return F.struct(*ID_HISTORY_KEY, F.col(date_col).alias("day"))

    usable = get_usable_mappings(mappings)
    # Structs compare field by field, so the minimum is the preferred successor.
    sort_key = F.struct(
        "start_date",
        (-F.unix_date("end_date")).alias("brevity"),
        "external_id",
        "end_date",
    )
    starts = usable.select(
        *ID_HISTORY_KEY, F.col("start_date").alias("day"), sort_key.alias("next")
    )
    ends = usable.select(
        *ID_HISTORY_KEY, F.col("end_date").alias("day"), F.lit(True).alias("is_end")
    )
    lookahead_window = Window.partitionBy(*ID_HISTORY_KEY).orderBy(F.desc("day"))
    edges = (
        starts.unionByName(ends, allowMissingColumns=True)
        .groupBy(*ID_HISTORY_KEY, "day")
        .agg(F.min("next").alias("next"), F.bool_or("is_end").alias("is_end"))
        .withColumn("next", F.min("next").over(lookahead_window))
        .filter(F.col("is_end") & F.col("next").isNotNull())
        .select(
            node_key("day").alias("source"),
            node_key("next.end_date").alias("target"),
            F.col("next.external_id").alias("label"),
        )
    )
    return (
        Lookup(follow_chains(edges), ["source"])
        .join(usable.distinct().withColumn("source", node_key("end_date")), "left")
        .select(
            *usable.columns,
            F.coalesce("label", "external_id").alias("final_id"),
            F.coalesce("target.day", "end_date").alias("final_end"),
            F.coalesce("hops", F.lit(0)).alias("hops"),
        )
    )


def id_lineage_groups(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report groups of securities linked by shared ids, to scope the impact of a mapping error."""
    return group_by_shared_ids(Archive(spark, archive_dir)["sec_id_external"])


def id_successor_chains(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each mapping with its security's final id after all renames."""
    return follow_renamings(Archive(spark, archive_dir)["sec_id_external"])
