"""Jobs over ego-network edge files (tables ``edge_lines`` and ``ego_circles``).

An edge file ``<ego id>.edges`` lists friendships of one ego's network, one
``<id> <id>`` line each, usually in both directions. Lines are parsed by
:mod:`graphloom.sources.lines`. Per-file results are computed for all files
in one job by carrying ``file`` as a graph key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import compare as K
from graphloom.operators import components as C
from graphloom.operators import graph as G
from graphloom.operators.triangles import triangles_per_vertex
from graphloom.sources import lines as L
from graphloom.sources.sinks import output_path, publish_table, write_table
from graphloom.sources.tables import table
from graphloom.state import materialize


def _lines(spark: SparkSession, root: str, files: Iterable[str] | None = None) -> DataFrame:
    """The line table, limited to the files of the given names."""
    df = table(spark, root, "edge_lines")
    return df if files is None else df.where(F.col("file").isin(list(files)))


def parse_edge_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every line with its two parsed ids; lines without two are flagged
    invalid and written to a quarantine."""
    lines = _lines(spark, root)
    *_, valid = L.parse_edge_column(F.col("line"))
    L.quarantine(lines, valid, out or output_path(spark, "edge_line_quarantine", root))
    return L.parse_edge_lines(lines)


def edges_with_payload(spark: SparkSession, root: str, value: int = 123123) -> DataFrame:
    """Parsed edges of the good lines with a constant integer payload ``attr``."""
    return G.with_edge_attr(L.good_edges(_lines(spark, root)), value)


def symmetrize(spark: SparkSession, root: str) -> DataFrame:
    """Parsed edges in both directions, repeats kept (row count doubles)."""
    return G.symmetrize(L.good_edges(_lines(spark, root)))


def vertices_from_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct endpoints of the parsed edges, labelled with their ids."""
    return G.vertices_from_edges(L.good_edges(_lines(spark, root)))


def edge_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per file: bad lines, distinct pairs, self-pairs and one-way pairs."""
    parsed = L.parse_edge_lines(_lines(spark, root))
    per_line = parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(~F.col("valid")).alias("n_bad")
    )
    good = parsed.where("valid")
    pairs = good.groupBy(
        "file", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).agg(F.countDistinct(F.col("src") <= F.col("dst")).alias("directions"))
    per_pair = pairs.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("a") == F.col("b")).alias("n_self"),
        F.count_if((F.col("a") != F.col("b")) & (F.col("directions") == 1)).alias("n_one_way"),
    )
    return per_line.join(per_pair, "file", "left").select(
        "file",
        "n_lines",
        "n_bad",
        F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
        F.coalesce("n_self", F.lit(0)).alias("n_self"),
        F.coalesce("n_one_way", F.lit(0)).alias("n_one_way"),
        (F.col("n_bad") == 0).alias("readable"),
    )


def components_from_edges(
    spark: SparkSession,
    edges: DataFrame,
    verify: bool = True,
    job: str = "edge-file-components",
) -> tuple[DataFrame, dict | None]:
    """Join-method labels of an edge list whose vertices are its endpoints,
    audited against star contraction when ``verify`` is set."""
    vertices = G.vertices_from_edges(edges)
    labels = C.components_by_join(spark, vertices, edges, job=job)
    report = None
    if verify:
        expected = C.connected_components(spark, edges, job=f"{job}-check")
        audit = K.audit_labels(expected, labels)
        counts = K.component_counts(expected, labels).first()
        report = dict(K.check_audit(audit, strict=True), n_components_expected=counts["n_a"], n_components=counts["n_b"])
    return labels, report


def components_edge_file(
    spark: SparkSession,
    root: str,
    files: Iterable[str] | None = None,
    verify: bool = True,
    out: str | None = None,
) -> DataFrame:
    """Label every vertex of the chosen edge files by the join method.

    A chosen file with an unparsable line fails the job before anything is
    written. By default all readable files are labelled, and the names of the
    others are written beside the labels. With ``verify``, the labels are
    audited against independently computed components; a mismatched or missing
    vertex fails the job, and the audit (with both sides' component counts) is
    written beside the labels.
    """
    chosen = None if files is None else sorted(files)
    out = out or output_path(spark, "edge_file_components", f"{root}|{chosen}")
    lines = _lines(spark, root, chosen)
    if chosen is None:
        *_, valid = L.parse_edge_column(F.col("line"))
        lines = L.readable_lines(lines, valid, f"{out}/skipped_files")
    labels, report = components_from_edges(spark, L.strict_edges(lines), verify)
    target = publish_table(labels, f"{out}/labels")
    if report is not None:
        write_table(spark.createDataFrame([report]), f"{out}/audit")
    return spark.read.parquet(target)


def components_clean_edge_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Components of all edge files together; unparsable lines are quarantined,
    labels audited (smallest id per component, failing on any difference)."""
    parsed = L.parse_edge_lines(_lines(spark, root))
    out = out or output_path(spark, "clean_edge_components", root)
    write_table(parsed.where(~F.col("valid")).select("line_id", "file", "line_no"), f"{out}/quarantine")
    edges = parsed.where("valid").select("src", "dst")
    labels = C.connected_components(spark, edges, job="clean-edge-components")
    check = C.components_by_join(spark, G.vertices_from_edges(edges), edges, job="clean-edge-check")
    K.check_audit(K.audit_labels(check, labels), strict=True)
    target = publish_table(labels, f"{out}/labels")
    return spark.read.parquet(target)


def ego_overlap_edges(spark: SparkSession, root: str) -> DataFrame:
    """Pairs listed in more than one file: ``(a, b, n_files)``."""
    good = L.good_edges(_lines(spark, root), keep=("file",))
    per_pair = good.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.countDistinct("file").alias("n_files")
    )
    return per_pair.where(F.col("n_files") >= 2)


def ego_components(spark: SparkSession, root: str) -> DataFrame:
    """Per file: vertices, distinct pairs, components and the largest component."""
    good = L.good_edges(_lines(spark, root), keep=("file",))
    labels = C.connected_components(spark, good, by=["file"], job="ego-components")
    sizes = labels.groupBy("file", "label").agg(F.count(F.lit(1)).alias("size"))
    comp = sizes.groupBy("file").agg(
        F.sum("size").alias("n_vertices"),
        F.count(F.lit(1)).alias("n_components"),
        F.max("size").alias("largest"),
    )
    pairs = G.undirected_pairs(good, by=["file"]).groupBy("file").agg(F.count(F.lit(1)).alias("n_pairs"))
    return comp.join(pairs, "file").select(
        "file",
        F.col("n_vertices").cast("bigint").alias("n_vertices"),
        "n_pairs",
        "n_components",
        F.col("largest").cast("bigint").alias("largest"),
    )


def circle_connectivity(spark: SparkSession, root: str) -> DataFrame:
    """For each circle: members, members seen in the ego's file, and the number
    of connected pieces the members form over that file's friendships.

    All circles are solved by one star-contraction job keyed by circle; a
    member without a friendship inside the circle is a piece of its own.
    """
    circles = table(spark, root, "ego_circles").select("circle_row_id", "ego_id", "circle", "members")
    members = circles.select(
        "circle_row_id", "ego_id", F.explode(F.array_distinct("members")).alias("id")
    ).where(F.col("id").isNotNull())
    good = L.good_edges(_lines(spark, root), keep=("file",)).select(
        F.regexp_extract("file", r"^(.*)\.edges$", 1).try_cast("bigint").alias("ego_id"), "src", "dst"
    )
    in_file = (
        good.select("ego_id", F.explode(F.array("src", "dst")).alias("id"))
        .distinct()
        .withColumn("in_file", F.lit(True))
    )
    m_src = members.select("circle_row_id", "ego_id", F.col("id").alias("src"))
    m_dst = members.select("circle_row_id", "ego_id", F.col("id").alias("dst"))
    inner = good.join(m_src, ["ego_id", "src"]).join(m_dst, ["circle_row_id", "ego_id", "dst"])
    labels = C.connected_components(
        spark, inner.select("circle_row_id", "src", "dst"), members.select("circle_row_id", "id"),
        by=["circle_row_id"], job="circle-components",
    )
    pieces = labels.groupBy("circle_row_id").agg(F.countDistinct("label").alias("n_pieces"))
    seen = members.join(in_file, ["ego_id", "id"], "left").groupBy("circle_row_id").agg(
        F.count(F.lit(1)).alias("n_members"), F.count_if(F.col("in_file").isNotNull()).alias("n_in_file")
    )
    return circles.join(seen, "circle_row_id", "left").join(pieces, "circle_row_id", "left").select(
        "circle_row_id",
        "ego_id",
        "circle",
        F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"),
        F.coalesce("n_in_file", F.lit(0)).cast("bigint").alias("n_in_file"),
        F.coalesce("n_pieces", F.lit(0)).cast("bigint").alias("n_pieces"),
    )


def network_statistics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fact sheet of all ego networks together: size, largest component,
    triangles and clustering.

    Each vertex's pairs, triangles and clustering are published as a table.
    Unusable lines are skipped; without usable ones every figure is 0.
    """
    good = materialize(spark, L.good_edges(_lines(spark, root)), "network-statistics", "edges")
    ids = G.endpoints(good)
    pairs = materialize(spark, G.undirected_pairs(good).where("a != b"), "network-statistics", "pairs")
    degrees = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n_pairs"))
    possible = F.col("n_pairs") * (F.col("n_pairs") - 1) / 2
    vertices = (
        ids.join(degrees, "id", "left")
        .join(triangles_per_vertex(pairs, degrees), "id", "left")
        .na.fill(0, ["n_pairs", "n_triangles"])
        .withColumn("clustering", F.when(F.col("n_pairs") < 2, 0.0).otherwise(F.col("n_triangles") / possible))
    )
    out = out or output_path(spark, "network_vertices", root)
    vertices = spark.read.parquet(publish_table(vertices, out))
    labels = C.connected_components(spark, G.pairs_as_edges(pairs), ids, job="network-components")
    # a component has half as many pairs as its vertices have ends of pairs
    largest = vertices.join(labels, "id").groupBy("label").agg(
        F.struct(F.count(F.lit(1)).alias("vertices"), (F.sum("n_pairs") / 2).cast("bigint").alias("pairs")).alias("size")
    ).agg(F.max("size").alias("largest"))
    totals = vertices.agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.sum("n_pairs").alias("ends"),
        F.sum("n_triangles").alias("corners"),
        F.avg("clustering").alias("avg_clustering"),
        F.sum(possible).alias("possible"),
    )
    facts = totals.crossJoin(largest).select(  # one row each
        "n_vertices",
        (F.col("ends") / 2).cast("bigint").alias("n_pairs"),
        F.col("largest.vertices").alias("largest_vertices"),
        F.col("largest.pairs").alias("largest_pairs"),
        (F.col("corners") / 3).cast("bigint").alias("n_triangles"),
        "avg_clustering",
        F.when(F.col("possible") > 0, F.col("corners") / F.col("possible")).alias("closed_share"),
    )
    return facts.na.fill(0)
