"""Reference implementations of standard graph algorithms on edge sets."""

from collections import Counter, defaultdict


def successors(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


def reverse_edges(edges):
    return {(target, source) for source, target in edges}


def undirected_adjacency(edges):
    return successors(set(edges) | reverse_edges(edges))


def bfs_distances(adjacency, sources):
    distances, frontier, depth = {}, set(sources), 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            neighbor for vertex in frontier for neighbor in adjacency.get(vertex, ())
        } - distances.keys(), depth + 1
    return distances


def page_rank(weights, teleport):
    """Compute PageRank by power iteration.

    ``weights`` maps edges to weights, and ``teleport`` maps every vertex to its teleport probability.
    """
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    ranks = dict(teleport)
    for _ in range(250):
        teleport_mass = 0.15 + 0.85 * sum(
            rank for vertex, rank in ranks.items() if vertex not in out_weights
        )
        next_ranks = {
            vertex: teleport_mass * probability
            for vertex, probability in teleport.items()
        }
        for (source, target), weight in weights.items():
            next_ranks[target] += 0.85 * ranks[source] * weight / out_weights[source]
        ranks = next_ranks
    return ranks


def core_numbers(edges):
    remaining = undirected_adjacency(edges)
    cores = {}
    k = 0
    while remaining:
        vertex = min(remaining, key=lambda v: len(remaining[v]))
        k = cores[vertex] = max(k, len(remaining[vertex]))
        for neighbor in remaining.pop(vertex):
            remaining[neighbor].discard(vertex)
    return cores


def modularity(edges, community):
    adjacency = undirected_adjacency(edges)
    community_degrees = Counter()
    internal_degree = 0
    for vertex, neighbors in adjacency.items():
        community_degrees[community[vertex]] += len(neighbors)
        internal_degree += sum(
            community[neighbor] == community[vertex] for neighbor in neighbors
        )
    total_degree = sum(community_degrees.values())
    return internal_degree / total_degree - sum(
        (degree / total_degree) ** 2 for degree in community_degrees.values()
    )


def louvain(edges):
    weights = {
        vertex: Counter(sorted(neighbors))
        for vertex, neighbors in sorted(undirected_adjacency(edges).items())
    }
    membership = {vertex: vertex for vertex in weights}
    while True:
        community = louvain_level(weights)
        if len(set(community.values())) == len(weights):
            return membership
        membership = {
            vertex: community[supernode] for vertex, supernode in membership.items()
        }
        aggregated_weights = defaultdict(Counter)
        for vertex, neighbors in weights.items():
            for neighbor, weight in neighbors.items():
                aggregated_weights[community[vertex]][community[neighbor]] += weight
        weights = aggregated_weights


def louvain_level(weights):
    degrees = {vertex: sum(neighbors.values()) for vertex, neighbors in weights.items()}
    community = {vertex: vertex for vertex in weights}
    community_degrees = dict(degrees)
    total_degree = sum(degrees.values())
    moved = True
    while moved:
        moved = False
        for vertex, neighbors in weights.items():
            current = community[vertex]
            link_weights = Counter({current: 0})
            for neighbor, weight in neighbors.items():
                link_weights[community[neighbor]] += weight * (neighbor != vertex)
            community_degrees[current] -= degrees[vertex]
            best = community[vertex] = max(
                link_weights,
                key=lambda c: link_weights[c] * total_degree
                - community_degrees[c] * degrees[vertex],
            )
            community_degrees[best] += degrees[vertex]
            moved |= best != current
    return community


def auc(positives, negatives):
    """Return the ROC AUC: the probability that a random positive outscores a random negative (ties count half)."""
    positive_counts = Counter(positives)
    negative_counts = Counter(negatives)
    u_statistic = negatives_below = 0
    for score in sorted(positive_counts | negative_counts):
        u_statistic += positive_counts[score] * (
            negatives_below + negative_counts[score] / 2
        )
        negatives_below += negative_counts[score]
    return u_statistic / (positive_counts.total() * negative_counts.total())
