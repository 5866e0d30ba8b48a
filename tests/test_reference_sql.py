"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest

from compare import diff, duckdb_views
from graphloom.plans import crawl, ego, friends, generated, labels, link_files
from graphloom.plans.reference import reference_names
from graphloom.streaming import friends as friend_streams
from graphloom.streaming import links as link_streams

JOBS = {
    "adjacency": crawl.adjacency,
    "apply_messages": labels.apply_messages,
    "circle_connectivity": ego.circle_connectivity,
    "compare_labels": labels.compare_labels,
    "compare_methods": friends.compare_methods,
    "compare_runs_with_methods": friends.compare_runs_with_methods,
    "complete_vertices": labels.complete_vertices,
    "component_counts": labels.component_counts,
    "component_account_status": friends.component_account_status,
    "component_members": friends.component_members,
    "component_merges": labels.component_merges,
    "component_size_histogram": friends.component_size_histogram,
    "components_by_join": friends.components_by_join,
    "components_by_messages": labels.components_by_messages,
    "components_clean_edge_lines": ego.components_clean_edge_lines,
    "components_edge_file": ego.components_edge_file,
    "connected_components": friends.connected_components,
    "crawl_link_churn": crawl.crawl_link_churn,
    "crawl_pagerank": crawl.crawl_pagerank,
    "crawl_rank_publish": crawl.crawl_rank_publish,
    "current_friend_graph": friends.current_friend_graph,
    "distinct_links": crawl.distinct_links,
    "edge_file_audit": ego.edge_file_audit,
    "edge_messages": labels.edge_messages,
    "edges_with_payload": ego.edges_with_payload,
    "ego_components": ego.ego_components,
    "ego_overlap_edges": ego.ego_overlap_edges,
    "friend_degree_top": friends.friend_degree_top,
    "friend_graph_stream_merge": friend_streams.friend_graph_stream_merge,
    "host_pagerank": crawl.host_pagerank,
    "in_degree_top": crawl.in_degree_top,
    "initial_ranks": crawl.initial_ranks,
    "isolated_accounts": friends.isolated_accounts,
    "label_drift": labels.label_drift,
    "label_mismatches": labels.label_mismatches,
    "labels_changed": friends.labels_changed,
    "link_file_audit": link_files.link_file_audit,
    "links_from_table": crawl.links_from_table,
    "load_crawl_links": crawl.load_crawl_links,
    "lower_labels": friends.lower_labels,
    "merge_label_snapshot": labels.merge_label_snapshot,
    "min_messages": friends.min_messages,
    "neighbor_labels": friends.neighbor_labels,
    "out_degrees": crawl.out_degrees,
    "pagerank_link_file": link_files.pagerank_link_file,
    "pagerank_per_crawl": crawl.pagerank_per_crawl,
    "pagerank_round_trace": crawl.pagerank_round_trace,
    "parse_edge_lines": ego.parse_edge_lines,
    "parse_link_lines": link_files.parse_link_lines,
    "propagate_max_label": friends.propagate_max_label,
    "publish_component_labels": labels.publish_component_labels,
    "rank_change_between_crawls": crawl.rank_change_between_crawls,
    "rank_contributions": crawl.rank_contributions,
    "rank_update": crawl.rank_update,
    "reciprocal_links": crawl.reciprocal_links,
    "seed_from_snapshot": labels.seed_from_snapshot,
    "sink_pages": crawl.sink_pages,
    "stream_components": friend_streams.stream_components,
    "stream_hourly_friendships": friend_streams.stream_hourly_friendships,
    "stream_link_counts": link_streams.stream_link_counts,
    "symmetrize": ego.symmetrize,
    "top_pages": crawl.top_pages,
    "triplets": labels.triplets,
    "undeclared_endpoints": friends.undeclared_endpoints,
    "verify_components": labels.verify_components,
    "degrees_of_separation": friends.degrees_of_separation,
    "friendship_history": friends.friendship_history,
    "generated_edges": generated.generated_edges,
    "message_superstep_trace": labels.message_superstep_trace,
    "network_statistics": ego.network_statistics,
    "suspension_impact": friends.suspension_impact,
    "vertices_from_edges": ego.vertices_from_edges,
}

def test_every_reference_has_a_job():
    assert set(reference_names()) <= set(JOBS)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} not present")
    return root, duckdb_views(root)
