"""Dictionary-based reference implementations of the graph algorithms."""

from collections import Counter, defaultdict


def compute_distances(start, neighbours):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def build_adjacency_list(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    return neighbours


def components(nodes, edges):
    """Return (node, smallest node in its connected component, component size) rows."""
    neighbours = build_adjacency_list([*edges, *(edge[::-1] for edge in edges)])
    rows = {}
    for node in sorted(nodes):
        if node not in rows:
            members = compute_distances(node, neighbours)
            rows |= {member: (member, node, len(members)) for member in members}
    return list(rows.values())


def page_rank(nodes, edges):
    """Return (node, in-degree, out-degree, PageRank score) rows."""
    out_degree = Counter(edge[0] for edge in edges)
    in_degree = Counter(edge[1] for edge in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(250):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        next_scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(nodes) for node in nodes
        }
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / out_degree[source]
        scores = next_scores
    return [(node, in_degree[node], out_degree[node], scores[node]) for node in nodes]
