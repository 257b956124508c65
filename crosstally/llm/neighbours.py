"""Near-duplicate embeddings by range search over a pruned neighbour graph."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.llm.blocks import NO_ID
from crosstally.llm.components import join_roots
from crosstally.operators.graph import components
from crosstally.session import materialize, run_folder

LOG = logging.getLogger(__name__)
# Vectors that groups of clusters are fitted on, at most, and vectors for each centre within a group.
SAMPLE = 20_000
PER_CENTRE = 32
# Vectors whose links are counted by brute force, those that get a made-up partner, and the share that must be found.
AUDITED = 256
PLANTED = 1_024
LEAST_RECALL = 0.95
# Links that the brute-force count must see to weigh; where there are fewer, the partners alone decide.
LEAST_LINKS = 64
# Vectors a cluster owns on average, and the most in a tile, into which larger clusters are cut.
CLUSTER = 2_048
TILE = 8_192
# Clusters in all, those that are fitted as one group, and the groups in which a vector looks for its clusters.
CLUSTERS = 1 << 16
GROUPED = 256
GROUPS = 4
# Clusters in which a vector is indexed, and searched at least.
INDEXED = 2
SEARCHED = 3
# Candidates and neighbours of a node, and how much closer a neighbour must be to replace a candidate.
CANDIDATES = 32
DEGREE = 16
SLACK = 1.2
# Neighbours a node also gets from each wider ring of ranks, every ring twice as wide as the one before.
PER_RING = 2
MEDOIDS = 32
ROWS = 512


def _fit_centres(x: np.ndarray, number: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means from evenly spaced rows."""
    centres = x[np.linspace(0, len(x) - 1, number).astype(int)]
    for _ in range(rounds):
        near = (x @ centres.T).argmax(1)
        sums = np.stack([np.bincount(near, x[:, k], number) for k in range(x.shape[1])], 1)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-12), centres)
    return centres


class Centres:
    """The centres of all clusters, in groups around few centres of their own."""

    def __init__(self, top: np.ndarray, groups: list[np.ndarray]):
        self.top, self.groups = top, groups
        self.first = np.append(0, np.cumsum([len(g) for g in groups]))

    def nearest(self, x: np.ndarray, most: int) -> np.ndarray:
        """For each row the numbers of its nearest clusters, the best first, out of its nearest groups."""
        most, wide = min(most, self.first[-1]), min(len(self.groups), max(GROUPS, -(-2 * most // min(map(len, self.groups)))))
        near = np.argsort(-(x @ self.top.T), axis=1)[:, :wide]
        cosine = np.full((len(x), wide, most), -2.0)
        number = np.zeros((len(x), wide, most), "i8")
        for g in np.unique(near):
            row, place = (near == g).nonzero()
            found = x[row] @ self.groups[g].T
            best = np.argsort(-found, axis=1)[:, :most]
            cosine[row, place, :best.shape[1]] = np.take_along_axis(found, best, 1)
            number[row, place, :best.shape[1]] = self.first[g] + best
        order = np.argsort(-cosine.reshape(len(x), -1), axis=1, kind="stable")[:, :most]
        return np.take_along_axis(number.reshape(len(x), -1), order, 1)


def fit_clusters(vectors: DataFrame, sample: np.ndarray, total: int) -> Centres:
    """One centre for each ``CLUSTER`` vectors, ``CLUSTERS`` at most.

    If they are many, the sample only yields centres of groups. Each group then fits its clusters in
    a task of its own, on ``PER_CENTRE`` vectors for each.
    """
    number = min(CLUSTERS, -(-total // CLUSTER))
    if number <= GROUPED:
        return Centres(_fit_centres(sample, 1), [_fit_centres(sample, number)])
    top = _fit_centres(sample, -(-number // GROUPED))

    def deal(found: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in found:
            if len(batch):
                yield pd.DataFrame({"x": batch.x, "g": (np.stack(batch.x) @ top.T).argmax(1)})

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(rows.x)
        return pd.DataFrame({"g": rows.g[0], "centre": list(_fit_centres(x[np.lexsort(x.T)], max(1, len(x) // PER_CENTRE)))})

    share = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(max(1, total // (number * PER_CENTRE)))) == 0
    fitted = (vectors.where(share).select("x").mapInPandas(deal, "x array<double>, g int").groupBy("g")
              .applyInPandas(fit, "g int, centre array<double>").toPandas())
    groups = {g: np.stack(own.centre) for g, own in fitted.groupby("g")}
    return Centres(top[sorted(groups)], [groups[g] for g in sorted(groups)])


def plant_partners(x: np.ndarray, least: float) -> np.ndarray:
    """For each unit vector another one with a cosine from ``least`` to half way to 1, in a random direction."""
    draw = np.random.default_rng(0)
    aside = draw.normal(size=x.shape)
    aside -= (aside * x).sum(1, keepdims=True) * x
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    cosine = draw.uniform(least, (1 + least) / 2, (len(x), 1))
    return cosine * x + np.sqrt(1 - cosine ** 2) * aside


def clusters_to_search(centres: Centres, x: np.ndarray, partners: np.ndarray) -> int:
    """How many of its nearest clusters a vector must search, so that nearly all partners are in one."""
    home, number = centres.nearest(x, 1), SEARCHED
    while number < centres.first[-1] and (centres.nearest(partners, number) == home).any(1).mean() < (1 + LEAST_RECALL) / 2:
        number += -(-number // 3)
    return number


def pruned_neighbours(x: np.ndarray) -> np.ndarray:
    """For each unit vector up to ``DEGREE`` near others, then some from further away; -1 where there are fewer.

    Candidates are taken from the nearest on. Each one taken rules out those
    that are closer to it, by ``SLACK``, than to the vector. The nearest may all lie in one
    tight group, so the ranks behind them are cut into rings, and a few
    vectors drawn from each ring lead out of the group.
    """
    size = min(CANDIDATES, len(x) - 1)
    ends = [size]
    while ends[-1] < len(x) - 1:
        ends.append(min(2 * ends[-1], len(x) - 1))
    out = np.full((len(x), DEGREE + PER_RING * (len(ends) - 1)), -1)
    draw = np.random.default_rng(0)
    for at in range(0, len(x) if size else 0, ROWS):
        own = np.arange(at, min(at + ROWS, len(x)))
        near = x[own] @ x.T
        near[own - at, own] = -2
        ranked = np.argpartition(-near, np.array(ends) - 1, axis=1)
        drawn = [draw.integers(low, high, (len(own), PER_RING)) for low, high in zip(ends, ends[1:])]
        if drawn:
            out[own, DEGREE:] = np.take_along_axis(ranked, np.hstack(drawn), 1)
        found = ranked[:, :size]
        cosine = np.take_along_axis(near, found, 1)
        order = np.argsort(-cosine, axis=1)
        found, cosine = np.take_along_axis(found, order, 1), np.take_along_axis(cosine, order, 1)
        away = np.sqrt(np.maximum(0, 2 - 2 * cosine))
        between = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ijk,ilk->ijl", x[found], x[found])))
        live, taken = np.ones(found.shape, bool), np.zeros(len(own), int)
        for k in range(size):
            use = (live[:, k] & (taken < DEGREE)).nonzero()[0]
            out[own[use], taken[use]] = found[use, k]
            taken[use] += 1
            live[use] &= SLACK * between[use, k] > away[use]
    return out


class Graph:
    """The vectors a tile owns, with the neighbours they have in it."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, near: list[np.ndarray]):
        order = np.argsort(ids, kind="stable")
        self.ids, self.x = ids[order], x[order]
        source = np.repeat(np.arange(len(ids)), [len(near[k]) for k in order])
        target, here = self.find(np.concatenate([np.zeros(0, "i8"), *(near[k] for k in order)]))
        source, target = source[here], target[here]
        ends = np.append(source, target)  # both ways, so that nobody is out of reach
        self.to = np.append(target, source)[np.argsort(ends, kind="stable")]
        self.first = np.append(0, np.bincount(ends, minlength=len(ids)).cumsum())
        self.medoids = np.unique((_fit_centres(self.x, min(MEDOIDS, len(ids)), 3) @ self.x.T).argmax(1))

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return at, self.ids[at] == ids

    def beside(self, nodes: np.ndarray) -> np.ndarray:
        size = self.first[nodes + 1] - self.first[nodes]
        return self.to[np.repeat(self.first[nodes] - np.append(0, size.cumsum()[:-1]), size) + np.arange(size.sum())]

    def search(self, q: np.ndarray, near: np.ndarray, least: float) -> np.ndarray:
        """All nodes reached whose cosine with ``q`` is at least ``least``.

        From the best medoid the search walks to ever closer nodes. Around the end of
        the walk, and the nodes in ``near``, it widens through every node in range.
        """
        best = self.medoids[(self.x[self.medoids] @ q).argmax()]
        while True:
            around = self.beside(np.array([best]))
            if not len(around):
                break
            next_best = around[(self.x[around] @ q).argmax()]
            if self.x[next_best] @ q <= self.x[best] @ q:
                break
            best = next_best
        seen = np.zeros(len(self.ids), bool)
        edge, found = np.unique(np.append(near, best)), []
        while len(edge):
            seen[edge] = True
            edge = edge[self.x[edge] @ q >= least]
            found.append(edge)
            edge = self.beside(edge)
            edge = np.unique(edge[~seen[edge]])
        return np.concatenate(found)


def _unit(rows: pd.Series, size: int) -> np.ndarray:
    x = np.zeros((len(rows), size))
    for k, v in enumerate(rows):
        x[k, :len(v)] = v
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _search(vectors: DataFrame, planted: DataFrame, centres: Centres, least: float, searched: int, exact: bool) -> tuple[DataFrame, DataFrame]:
    """The number of links of each of the ``vectors``, and links that join up all linked ones.

    Each vector searches its ``searched`` nearest clusters, by their graphs or,
    if ``exact``, by comparing it with all vectors there. The ``planted`` ones are indexed and search too, but nobody finds them: they
    have a link if they find their ``target``.
    """
    folder = run_folder(vectors.sparkSession, "graph")

    def place(found: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in found:
            if len(batch):
                yield batch.assign(clusters=centres.nearest(np.stack(batch.x), max(searched, INDEXED)).tolist())

    both = vectors.withColumn("target", F.lit(0).cast("long"))
    both = both if exact else both.unionByName(planted)
    placed = materialize(both.mapInPandas(place, "id long, n long, x array<double>, target long, clusters array<int>"), f"{folder}/placed")
    # One row per cluster.
    tiles = (placed.where("n > 0").groupBy(F.col("clusters")[0].alias("cluster")).count()
             .select("cluster", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")))
    ranked = placed.select("*", F.posexplode("clusters").alias("place", "cluster")).drop("clusters").join(tiles, "cluster")
    own_tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows.id.to_numpy()
        near = pruned_neighbours(np.stack(rows.x))
        return pd.DataFrame({"id": ids, "near": [ids[k[k >= 0]] for k in near]})

    lists = (ranked.where(F.col("place") < INDEXED).withColumn("tile", own_tile).select("id", "x", "cluster", "tile")
             .groupBy("cluster", "tile").applyInPandas(build, "id long, near array<long>")
             .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows[rows.owned]
        if not len(own):
            return pd.DataFrame({"a": [], "b": [], "links": []})
        x, held, weight = np.stack(rows.x), np.stack(own.x), own.n.to_numpy()
        ids, root, links = np.append(own.id, rows.id), np.arange(len(own) + len(rows)), np.zeros(len(rows), "i8")
        for at in range(0, len(rows), ROWS):
            near = (x[at:at + ROWS] @ held.T >= least) & (rows.id.to_numpy()[at:at + ROWS, None] != own.id.to_numpy())
            links[at:at + ROWS] = near @ weight
            i, j = near.nonzero()
            join_roots(root, len(own) + at + i, j)
        return pd.DataFrame({"a": ids, "b": ids[root], "links": np.append(np.zeros(len(own), "i8"), links)})

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "place"], ignore_index=True)
        own = rows[rows.owned]
        if not len(own):
            return pd.DataFrame({"a": [], "b": [], "links": []})
        graph = Graph(own.id.to_numpy(), np.stack(own.x), list(own.near))
        weight = own.n.to_numpy()[np.argsort(own.id.to_numpy(), kind="stable")]
        # Owned vectors come first in the forest, then those that only search here.
        ids, root, links = np.append(graph.ids, rows.id), np.arange(len(own) + len(rows)), np.zeros(len(rows), "i8")
        for k, (number, x, near, n, target) in enumerate(zip(rows.id, rows.x, rows.near, rows.n, rows.target)):
            at, here = graph.find(np.asarray(near, "i8"))
            found = graph.search(x, at[here], least)
            if n == 0:
                links[k] = (graph.ids[found] == target).sum()
                continue
            found = found[graph.ids[found] != number]
            links[k] = weight[found].sum()
            if len(found):
                join_roots(root, np.full(len(found), len(own) + k), found)
        return pd.DataFrame({"a": ids, "b": ids[root], "links": np.append(np.zeros(len(own), "i8"), links)})

    here = F.when((F.col("place") == 0) & (F.col("n") > 0), own_tile)
    visits = ranked.where(F.col("place") < searched)
    visits = visits.withColumn("near", F.lit(None).cast("array<long>")) if exact else visits.join(lists, "id")
    visits = (visits
              .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .select("id", "n", "x", "target", "near", "cluster", "tile", "place", F.coalesce(here == F.col("tile"), F.lit(False)).alias("owned")))
    found = materialize(visits.groupBy("cluster", "tile").applyInPandas(compare if exact else search, "a long, b long, links long"), f"{folder}/found")
    return found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links")), found.where("a <> b").select("a", "b")


def _recall(vectors: DataFrame, planted: DataFrame, links: DataFrame, least: float, exact: bool) -> float:
    """The share of links found of those that ``AUDITED`` vectors have, by brute force over all, or of planted ones if that is less."""
    made, met = planted.join(links, "id", "left").agg(F.count("*"), F.count_if(F.col("links") > 0)).first()
    asked = vectors.join(links, "id").orderBy(F.xxhash64("id", F.lit(1)), "id").limit(AUDITED).select("id", "x", "links").toPandas()
    ids, x = asked.id.to_numpy(), np.stack(asked.x)

    def count(found: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        true = np.zeros(len(ids))
        for batch in found:
            if len(batch):
                near = (x @ np.stack(batch.x).T >= least) & (ids[:, None] != batch.id.to_numpy())
                true += near @ batch.n.to_numpy()
        yield pd.DataFrame({"id": ids, "true": true.astype("i8")})

    true = vectors.mapInPandas(count, "id long, true long").groupBy("id").agg(F.sum("true").alias("true")).toPandas()
    both = asked.merge(true, "left", "id")
    wanted = both.true.sum()
    had = np.minimum(both.links, both.true).sum()
    LOG.info("found %d of %d links and %s of %d planted partners", had, wanted, "-" if exact else met, made)
    return min(had / wanted if wanted >= LEAST_LINKS else 1.0, 1.0 if exact else met / made)


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of at least ``least``, and group what links join.

    1. Equal vectors become one node. Centres fitted on samples cut the space into clusters, and
       every node is indexed in its two nearest: there it gets a pruned list of
       neighbours. Its lists are united.
    2. Every node searches the graphs of its nearest clusters for all nodes in range. Cosines
       are in double precision. How many clusters it takes is measured with made-up partners
       of ``PLANTED`` nodes, just in range.
    3. These partners search as all nodes do, and the links of a few hundred nodes are counted by brute
       force. So the audit has links to look for even where duplicates are rare. If fewer than ``LEAST_RECALL``
       of either were found, all nodes are compared with every node of their clusters instead, then of twice as many,
       and so on up to all clusters. The log tells how many were found.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable) and ``kept`` (whether it is
    its own). Vectors that are null, zero or hold null or non-finite
    numbers link with nothing. Shorter vectors count as filled up with zeros. Repeated rows count each.
    Rows with a null ``vec_id`` have no links, no component, and are kept. Other columns are not read.
    """
    folder = run_folder(embeddings.sparkSession, "vectors")
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))) & F.exists("v", lambda e: e != 0)
    rows = rows.withColumn("v", F.when(F.col("vec_id").isNotNull() & finite, F.col("v")))
    nodes = rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    size, total = nodes.agg(F.max(F.size("v")), F.count("*")).first()
    alone = lambda found: found.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not total:
        return alone(rows)

    def units(found: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in found:
            yield pd.DataFrame({"v": batch.v, "id": batch.id, "n": batch.n, "x": list(_unit(batch.v, size))})

    nodes = materialize(nodes.mapInPandas(units, "v array<double>, id long, n long, x array<double>"), f"{folder}/nodes")
    vectors = nodes.select("id", "n", "x")
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "x").toPandas()
    sample = np.stack(drawn.x)
    centres = fit_clusters(vectors, sample, total)
    partners = plant_partners(sample[:PLANTED], least)
    # Their ids only have to differ from each other: nobody finds them.
    planted = embeddings.sparkSession.createDataFrame(
        [(NO_ID - k, 0, partner, target) for k, (partner, target) in enumerate(zip(partners.tolist(), drawn.id.tolist()))],
        "id long, n long, x array<double>, target long")
    searched, exact = clusters_to_search(centres, sample[:PLANTED], partners), False
    while True:
        links, pairs = _search(vectors, planted, centres, least, searched, exact)
        if exact and searched >= centres.first[-1] or _recall(vectors, planted, links, least, exact) >= LEAST_RECALL:
            break
        searched, exact = searched * 2 if exact else searched, True
    groups = components(pairs)
    named = (nodes.select("v", "id", "n").join(links, "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("v", (F.col("links") + F.col("n") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
    linked = rows.where("v is not null").join(named, "v").select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    return linked.unionByName(alone(rows.where("v is null")))
