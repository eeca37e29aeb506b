"""Ready-made jobs over a data folder holding the triple set and its side tables.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds
``vp_triples.parquet`` (``pred, sub, obj``), ``pred_dict.parquet`` (``pred,
name``) and ``done_preds.parquet`` (``value``: the done-list, one row per
line).  Jobs that work on a VP store first write one from the triples (one
folder per predicate id of the triples or the dictionary) below the session's
checkpoint folder and then read it back, as a production run over a VP store
would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import REPORT_COLUMNS, both_ends, has_null_end
from ..operators import edges as ops
from ..operators import components, entities, lists, peeling, reach, statistics, walks
from ..session import cut, settle, work_dir
from ..sources import vp_store
from ..sources.report_store import ReportSink, export_report_csv, read_report_csv
from ..sources.tables import read_done_list, read_pred_dict, read_triples
from . import reports

TRIPLES = "vp_triples.parquet"
DICTIONARY = "pred_dict.parquet"
DONE_LIST = "done_preds.parquet"
#: Ids of the nodes that all data sets share.
VOCABULARY = (1, 3500)


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}"


def triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_triples(spark, _path(data_dir, TRIPLES))


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pred_dict(spark, _path(data_dir, DICTIONARY))


def done_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_done_list(spark, _path(data_dir, DONE_LIST))


def edges_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_edges(triples(spark, data_dir))


def build_store(spark: SparkSession, data_dir: str) -> str:
    """Write the triples as a VP store (one folder per id of the triples or dictionary)."""
    root = work_dir(spark, "vp-store")
    vp_store.build_vp_store(triples(spark, data_dir), dictionary(spark, data_dir), root)
    return root


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return lists.catalogue_from_tables(triples(spark, data_dir), dictionary(spark, data_dir))


# --------------------------------------------------------------------------- readers and lists


def read_triples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The triple set with its schema checked, every row as given."""
    return triples(spark, data_dir)


def read_pred_dict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicate dictionary as stored."""
    return dictionary(spark, data_dir)


def read_done_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The done-list lines, byte for byte."""
    return done_list(spark, data_dir)


def skip_done_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples of predicates not on the done-list."""
    return lists.skip_done(triples(spark, data_dir), done_list(spark, data_dir))


def only_listed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples of predicates named on the list."""
    return lists.only_listed(triples(spark, data_dir), done_list(spark, data_dir))


def skipped_predicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue ids the list leaves out."""
    return lists.skipped_predicates(catalogue(spark, data_dir), done_list(spark, data_dir))


def done_list_unmatched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Done-list lines that name no known predicate, with their line counts."""
    return lists.done_list_unmatched(catalogue(spark, data_dir), done_list(spark, data_dir))


def dictionary_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with rows but no dictionary entry, and entries without rows."""
    return lists.dictionary_gaps(triples(spark, data_dir), dictionary(spark, data_dir))


def duplicate_predicate_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary names shared by several ids."""
    return lists.duplicate_predicate_names(dictionary(spark, data_dir))


def null_end_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and null-end rows to separate tables; return the quarantine."""
    base = work_dir(spark, "quarantine")
    _, bad = vp_store.quarantine_null_ends(triples(spark, data_dir), f"{base}/clean", f"{base}/quarantine")
    return bad


# --------------------------------------------------------------------------- edge sets


def distinct_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges_of(spark, data_dir)


def node_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.node_set(edges_of(spark, data_dir))


def predicate_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.predicate_stats(triples(spark, data_dir))


def to_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.to_edges(edges_of(spark, data_dir))


def vertex_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vertex_index(edges_of(spark, data_dir))


def adjacency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.adjacency(edges_of(spark, data_dir))


def reverse_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reverse_edges(edges_of(spark, data_dir))


def node_degrees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.node_degrees(edges_of(spark, data_dir))


def top_in_degree_nodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_in_degree_nodes(edges_of(spark, data_dir), 10)


def self_loop_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.self_loops(edges_of(spark, data_dir))


def approx_node_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_node_counts(triples(spark, data_dir))


def approx_edge_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_edge_counts(triples(spark, data_dir))


def predicate_shape_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predicate: largest degrees, self-loops, null and repeated rows, cyclicity."""
    t = triples(spark, data_dir)
    e = ops.distinct_edges(t)
    raw = t.groupBy("pred").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(has_null_end(), 1).otherwise(0)).alias("null_rows")
    )
    distinct_rows = (
        t.groupBy("pred", "sub", "obj").agg(F.lit(1).alias("x")).groupBy("pred").agg(F.count(F.lit(1)).alias("drows"))
    )
    deg = ops.node_degrees(e).groupBy("pred").agg(F.max("out_deg").alias("max_out"), F.max("in_deg").alias("max_in"))
    loops = ops.self_loops(e).groupBy("pred").agg(F.count(F.lit(1)).alias("self_loops"))
    cyc = peeling.cyclic_predicates(e)
    z = F.lit(0).cast("long")
    return (
        raw.join(distinct_rows, "pred")
        .join(deg, "pred", "left")
        .join(loops, "pred", "left")
        .join(cyc, "pred", "left")
        .select(
            "pred",
            F.coalesce("max_out", z).alias("max_out"),
            F.coalesce("max_in", z).alias("max_in"),
            F.coalesce("self_loops", z).alias("self_loops"),
            F.col("null_rows").cast("long").alias("null_rows"),
            (F.col("rows") - F.col("drows")).cast("long").alias("dup_rows"),
            F.coalesce("cyclic", F.lit(False)).alias("cyclic"),
        )
    )


# --------------------------------------------------------------------------- paths and levels


def degree_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many nodes of each predicate have each in-degree and out-degree."""
    return ops.degree_distribution(edges_of(spark, data_dir))


def weakly_connected_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every node; the number of components of each size is written beside the job's other tables."""
    found = cut(components.component_sizes(edges_of(spark, data_dir)))
    components.size_counts(found).write.parquet(work_dir(spark, "component-size-counts"))
    return found


def predicate_join_selectivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each predicate's table survives a join with each other one."""
    return statistics.join_selectivity(edges_of(spark, data_dir))


def node_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The PageRank of every node within its predicate."""
    return statistics.pagerank(edges_of(spark, data_dir))


def organisation_member_rollup_job(spark: SparkSession, data_dir: str, member_of: str = "10042", part_of: str = "10051") -> DataFrame:
    """Members of every organisation, with and without those of its parts."""
    e = edges_of(spark, data_dir)
    return reach.rolled_up_members(e.where(F.col("pred") == member_of), e.where(F.col("pred") == part_of))


def reachability_from_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many nodes each shared vocabulary node reaches, over the triples and those of the vocabulary itself."""
    both = triples(spark, data_dir).unionByName(read_triples(spark, _path(data_dir, "vocab_triples.parquet")))
    e = settle(ops.distinct_edges(both))
    return reach.reach_counts(e, ops.node_set(e).where(F.col("id").between(*VOCABULARY)))


def condensed_path_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest paths between groups of nodes that reach each other; each node's group is written beside the job's other tables."""
    e = cut(edges_of(spark, data_dir))
    groups = cut(reach.mutual_groups(e))
    groups.write.parquet(work_dir(spark, "mutual-groups"))
    return reach.condensed_paths(e, groups)


def class_link_summary_job(spark: SparkSession, data_dir: str, type_pred: str = "10017") -> DataFrame:
    """Which classes each predicate links, and how often."""
    return entities.class_links(edges_of(spark, data_dir), type_pred)


def subject_shapes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sets of predicates occur together on one subject, and how often."""
    return entities.subject_shapes(edges_of(spark, data_dir))


def organisation_citation_flow_job(spark: SparkSession, data_dir: str, cites: str = "10071", author: str = "10133", employer: str = "10151") -> DataFrame:
    """How often the papers of each organisation cite those of each other one."""
    return entities.citation_flow(edges_of(spark, data_dir), cites, author, employer)


def sameas_merged_store_job(spark: SparkSession, data_dir: str, same: str = "10090") -> DataFrame:
    """The store with one id for each set of equal nodes; it and the replaced ids are written beside the job's other tables."""
    e = cut(edges_of(spark, data_dir))
    replaced = cut(entities.equal_nodes(e, same))
    replaced.write.parquet(work_dir(spark, "replaced-nodes"))
    merged = cut(entities.merged_edges(e, replaced, same))
    vp_store.write_into_folders(merged, work_dir(spark, "vp-merged-nodes"))
    return merged


def inferred_statements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edges that follow from the store: heads work for and workers belong to organisations, and parts of parts are parts.

    A store with stored and implied edges is written beside the job's other tables.
    """
    e = cut(edges_of(spark, data_dir))
    found = cut(entities.implied(e, broader={"10166": "10151", "10151": "10042"}, transitive=["10051", "10102", "10195"]))
    vp_store.write_into_folders(e.unionByName(found), work_dir(spark, "vp-inferred"))
    return found


def event_schedule_job(spark: SparkSession, data_dir: str, precedes: str = "10102") -> DataFrame:
    """Earliest and latest times of the events of every project."""
    e = edges_of(spark, data_dir).where(F.col("pred") == precedes)
    return entities.schedule(reports.with_weights(e, spark.read.parquet(_path(data_dir, "edge_weights.parquet"))))


def weighted_longest_path_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heaviest path of every predicate, by the largest weight known of each edge, or 1."""
    weights = spark.read.parquet(_path(data_dir, "edge_weights.parquet"))
    return reports.weighted_report(triples(spark, data_dir), catalogue(spark, data_dir), weights)


def cyclic_predicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = triples(spark, data_dir)
    return peeling.cyclic_predicates(ops.distinct_edges(t), t.select("pred"))


def cycle_residue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peeling.cycle_residue(edges_of(spark, data_dir))


def topological_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peeling.topological_order(edges_of(spark, data_dir))


def level_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peeling.level_histogram(edges_of(spark, data_dir))


def edge_level_triplets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peeling.edge_level_triplets(edges_of(spark, data_dir))


def longest_path_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peeling.longest_path_up(edges_of(spark, data_dir))


def longest_path_down_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peeling.longest_path_down(edges_of(spark, data_dir))


def longest_path_witness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peeling.longest_path_witness(edges_of(spark, data_dir))


def bounded_walk_vertex_values_20_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peeling.bounded_walk_vertex_values(edges_of(spark, data_dir), 20)


def bounded_walk_vertices_20_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest walk counted in vertices (every vertex starts at 1), at most 20 steps."""
    lengths = peeling.bounded_walk_lengths(edges_of(spark, data_dir), 20)
    v = (F.col("longest") + 1).cast("int")
    return lengths.select("pred", v.alias("longest_vertices"), (v == 21).alias("capped"))


def seeded_walk_vertex_values_job(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    e = edges_of(spark, data_dir)
    values, _ = walks.seeded_longest_paths(e, walks.fixed_seeds(e, seed))
    return values


def max_id_seed_vertex_values_20_job(spark: SparkSession, data_dir: str) -> DataFrame:
    e = edges_of(spark, data_dir)
    return walks.seeded_walk_values(e, walks.max_id_seeds(e), 20)


def potential_walk_20_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return walks.potential_walk(edges_of(spark, data_dir), 20)


def vertex_program_general_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The general vertex program running the all-source longest walk, 20 rounds."""
    return walks.bounded_walk_program(edges_of(spark, data_dir), 20)


def method_comparison_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predicate: walk capped at 10 and 20, max-id seeded at 20, exact, cyclic.

    The exact report gives the length and cyclicity; the capped walks follow
    from them (``min(k, exact)``, or ``k`` on a cycle).  The seeded walk
    runs its own frontier loop.
    """
    e = cut(edges_of(spark, data_dir))
    summary = peeling.exact_summary(e)
    seeded = walks.seeded_walk_values(e, walks.max_id_seeds(e), 20).groupBy("pred").agg(F.max("val").alias("seed20"))

    def cap(k: int):
        return F.when(F.col("cyclic"), F.lit(k)).otherwise(F.least(F.col("longest"), F.lit(k))).cast("int")

    return summary.join(seeded, "pred", "left").select(
        "pred",
        cap(10).alias("cap10"),
        cap(20).alias("cap20"),
        F.coalesce("seed20", F.lit(0)).cast("int").alias("seed20"),
        F.col("longest").alias("exact"),
        "cyclic",
    )


# --------------------------------------------------------------------------- reports over a VP store


def bounded_report(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    root = build_store(spark, data_dir)
    sink = work_dir(spark, f"report-bounded-{k}")
    return reports.store_report(spark, root, reports.BOUNDED, k=k, done=done_list(spark, data_dir), report_path=sink)


def bounded_report_20_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest walk capped at 20 per predicate not on the done-list, rows saved as they finish."""
    return bounded_report(spark, data_dir, 20)


def bounded_report_10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest walk capped at 10 per predicate not on the done-list."""
    return bounded_report(spark, data_dir, 10)


def max_id_seed_report_20_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest walk of at most 20 edges from each predicate's largest node id."""
    root = build_store(spark, data_dir)
    sink = work_dir(spark, "report-max-id-seed")
    return reports.store_report(
        spark, root, reports.MAX_ID_SEED, k=20, done=done_list(spark, data_dir), report_path=sink
    )


def exact_report_listed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact longest path for the predicates named on the list; unlisted ids written apart."""
    root = build_store(spark, data_dir)
    listed = done_list(spark, data_dir)
    folders = vp_store.list_vp_folders(spark, root)
    names = spark.createDataFrame([(f.pred,) for f in folders], "pred string")
    lists.skipped_predicates(names, listed).write.parquet(work_dir(spark, "unlisted"))
    sink = work_dir(spark, "report-exact-listed")
    return reports.store_report(spark, root, reports.EXACT, k=None, listed=listed, report_path=sink)


def exact_report_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact longest path for every id of the triples or the dictionary."""
    t = triples(spark, data_dir)
    return reports.table_report(t, catalogue(spark, data_dir), reports.EXACT, k=None)


def fixed_seed_report_job(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Longest path from a given seed (default 0) per store id, refusing reachable cycles."""
    root = build_store(spark, data_dir)
    return reports.store_report(spark, root, reports.FIXED_SEED, k=None, seed=seed)


def report_with_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capped-at-20 report with each predicate's dictionary name."""
    rep = bounded_report_20_job(spark, data_dir)
    return rep.join(dictionary(spark, data_dir), "pred", "left").select(*REPORT_COLUMNS, "name")


def report_csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the capped-at-20 report as CSV with a header and read it back."""
    rep = bounded_report_20_job(spark, data_dir)
    out = work_dir(spark, "report-csv")
    export_report_csv(rep, out)
    return read_report_csv(spark, out)


# --------------------------------------------------------------------------- the VP store itself


def vp_store_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the triples as a VP store and read it back with the folder names."""
    return vp_store.read_vp_all(spark, build_store(spark, data_dir))


def read_vp_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vp_store.read_vp_all(spark, build_store(spark, data_dir))


def partitioned_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the triples as a table partitioned by predicate, and read it back."""
    root = work_dir(spark, "partitioned-store")
    vp_store.write_partitioned_store(triples(spark, data_dir), root)
    return vp_store.read_vp_all(spark, root)


def vp_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vp_store.vp_catalogue(spark, build_store(spark, data_dir))


def read_vp_single_job(spark: SparkSession, data_dir: str, pred: str = "10071") -> DataFrame:
    """One predicate's folder as ``(sub, obj)`` rows."""
    return vp_store.read_vp(spark, build_store(spark, data_dir), pred)


def vp_store_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vp_store.validate_vp_store(spark, build_store(spark, data_dir))


def vp_store_dedup_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store cleaned (distinct edges with both ends) and read it back."""
    root = work_dir(spark, "vp-clean")
    quarantine = work_dir(spark, "vp-quarantine")
    vp_store.write_clean_store(triples(spark, data_dir), dictionary(spark, data_dir), root, quarantine)
    return vp_store.read_vp_all(spark, root)


def graph_vertices_filled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge ends plus every id from 0 to the largest id, the fillers as id ranges."""
    return ops.filled_vertex_ranges(edges_of(spark, data_dir))
