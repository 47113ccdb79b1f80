"""Brute-force graph measures in plain Python, the tests' ground truth.

Each function takes an edge list ``[(a, b), ...]`` (undirected, self-loops
allowed) and follows the textbook definition directly, with no shortcuts.
"""

from __future__ import annotations

from collections import deque


def nodes_of(edges):
    return sorted({x for e in edges for x in e})


def neighbours(edges):
    adj = {n: set() for n in nodes_of(edges)}
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def bfs(adj, s):
    dist, sigma, order, preds = {s: 0}, {s: 1.0}, [], {s: []}
    q = deque([s])
    while q:
        v = q.popleft()
        order.append(v)
        for w in sorted(adj[v]):
            if w not in dist:
                dist[w] = dist[v] + 1
                sigma[w] = 0.0
                preds[w] = []
                q.append(w)
            if dist[w] == dist[v] + 1:
                sigma[w] += sigma[v]
                preds[w].append(v)
    return dist, sigma, order, preds


def betweenness(edges, sources=None):
    adj = neighbours(edges)
    n = len(adj)
    node_b = {v: 0.0 for v in adj}
    edge_b = {}
    for a, b in edges:
        if a != b:
            edge_b[(min(a, b), max(a, b))] = 0.0
    for s in (sources if sources is not None else adj):
        dist, sigma, order, preds = bfs(adj, s)
        delta = {v: 0.0 for v in order}
        for w in reversed(order):
            for v in preds[w]:
                c = sigma[v] / sigma[w] * (1 + delta[w])
                delta[v] += c
                edge_b[(min(v, w), max(v, w))] += c
            if w != s:
                node_b[w] += delta[w]
    node_scores = {v: (x / ((n - 1) * (n - 2)) if n > 2 else 0.0) for v, x in node_b.items()}
    edge_scores = {e: x / (n * (n - 1)) for e, x in edge_b.items()} if n > 1 else {}
    return node_scores, edge_scores


def closeness(edges):
    adj = neighbours(edges)
    n = len(adj)
    out = {}
    for v in adj:
        dist = bfs(adj, v)[0]
        r = len(dist) - 1
        total = sum(dist.values())
        out[v] = (r / total) * (r / (n - 1)) if r > 0 and n > 1 else 0.0
    return out


def components(edges):
    adj = neighbours(edges)
    label = {}
    for v in sorted(adj):
        if v in label:
            continue
        comp = set(bfs(adj, v)[0])
        lo = min(comp)
        for x in comp:
            label[x] = lo
    return label


def avg_path_length(edges):
    adj = neighbours(edges)
    n = len(adj)
    if n == 1:
        return 0.0
    if len(set(components(edges).values())) > 1:
        return None
    total = sum(sum(bfs(adj, v)[0].values()) for v in adj)
    return total / (n * (n - 1))


def transitivity(edges):
    adj = neighbours(edges)
    tri = sum(1 for a in adj for b in adj[a] for c in adj[b] if a < b < c and c in adj[a])
    triples = sum(len(x) * (len(x) - 1) / 2 for x in adj.values())
    return 3 * tri / triples if tri else 0.0


def pagerank(weighted_edges, d=0.85, iters=1000, tol=1e-14):
    """``weighted_edges``: ``[(a, b, w)]``; each edge runs both ways, a loop once."""
    nodes = nodes_of([(a, b) for a, b, _ in weighted_edges])
    n = len(nodes)
    out = {v: {} for v in nodes}
    for a, b, w in weighted_edges:
        out[a][b] = out[a].get(b, 0.0) + w
        if a != b:
            out[b][a] = out[b].get(a, 0.0) + w
    pr = {v: 1.0 / n for v in nodes}
    for _ in range(iters):
        dangling = sum(pr[v] for v in nodes if not out[v])
        nxt = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for v in nodes:
            tot = sum(out[v].values())
            for u, w in out[v].items():
                nxt[u] += d * pr[v] * w / tot
        err = sum(abs(nxt[v] - pr[v]) for v in nodes)
        pr = nxt
        if err < tol:
            break
    return pr


def girvan_newman_level(edges, level=1):
    """Communities after ``level`` splits, removing the top edge each time."""
    current = sorted({(min(a, b), max(a, b)) for a, b in edges if a != b})
    all_nodes = nodes_of(edges)
    loops = [(v, v) for v in all_nodes]

    def count(es):
        return len(set(components(es + loops).values()))

    for _ in range(level):
        if not current:
            break
        start = count(current)
        while current and count(current) <= start:
            _, eb = betweenness(current + loops)
            best = max(eb.items(), key=lambda kv: (float(f"{kv[1]:.9g}"), tuple(-ord(c) for c in "")))
            top = float(f"{best[1]:.9g}")
            cands = sorted(e for e, x in eb.items() if float(f"{x:.9g}") == top)
            current.remove(cands[0])
    return components(current + loops)
