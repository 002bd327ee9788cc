"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated into one *node*, and shingle frequencies are counted across the corpus.
2. Prefix filtering: two similar sets must share one of their rarest shingles, their *prefix*. Most prefixes contain
   only unique shingles, so those texts are pruned. Nodes that share a prefix shingle join the *block* of the most
   typical one, its *pivot*, so near duplicates end up in one or two blocks, however many shingles they share.
3. A dual traversal of a signature tree finds the similar pairs (edges) within each block.
4. A block too large for one task is split into tiles that each include the pivot. Nodes connected to the pivot are
   *settled* and need no further comparison with each other; only the rest are then compared against all tiles.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    TextSegments,
    combine,
    lengths_to_offsets,
    compute_window_hashes,
)
from ordermill.llm.census import (
    GROUP_BYTES,
    HashCounter,
    TextGroups,
    resolve_count_requests,
)
from ordermill.llm.components import connected_components
from ordermill.llm.corpus import (
    content_key,
    documents,
    select_kept_documents,
    row_key,
    materialize,
)
from ordermill.llm.signature_tree import build_tree, find_components, find_similar_pairs
from ordermill.operators.joins import select_hot_keys, lookup_join

# A text takes one slot ("place") in a tile, plus one for each full multiple of this many shingles.
SHINGLES_PER_PLACE = 2048
_NODE_SCHEMA = "key BINARY, copies BIGINT, node BIGINT, n_shingles BIGINT, oddness DOUBLE, prefix ARRAY<BIGINT>, text STRING"


class JaccardJoin:
    """A self-join that matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is a run of ``shingle_words`` words, with A-Z lowercased. A shorter text is a single shingle, and long
    texts are not truncated. A null, empty or blank text has an empty set and matches nothing. Duplicate rows are
    treated like any other duplicate text. ``tile_places`` and ``group_bytes`` limit the work per task and do not
    affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        tile_places: int = 256,
        group_bytes: int = GROUP_BYTES,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle holds at least one word, and a threshold is above 0 and at most 1"
            )
        self._width = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._tile_places = tile_places
        keyed = documents(docs, row_key=row_key()).withColumn(
            "key", content_key("text")
        )
        self._rows = materialize(
            keyed.select(
                "doc_id", "row_key", "key", F.octet_length("text").alias("text_bytes")
            )
        )
        self._nodes = materialize(
            self._with_prefixes(keyed.select("key", "text"), group_bytes)
        )
        self._members = materialize(self._block_members())

    def components(self) -> DataFrame:
        """Return one row per input row: doc_id, n_shingles, component_id, component_size, node, kept and row_key.

        ``component_id`` is the smallest doc_id in the document's connected component, and is null only if all its
        doc_ids are. ``kept`` flags the row with that id and its exact duplicates; ties are broken by the smallest
        row_key. ``node`` identifies the text in ``pairs``. Empty input returns no rows.
        """
        roots = connected_components(self._spanning_links())
        nodes = self._nodes.join(roots, "node", "left").selectExpr(
            "key", "n_shingles", "node", "nvl(root, node) root"
        )
        rows = self._rows.withColumn(
            "place", F.expr("xxhash64(_metadata.file_name, _metadata.row_index)")
        )
        rows = lookup_join(
            rows,
            nodes,
            "key",
            "place",
            hot=select_hot_keys(self._nodes, "key", "copies"),
        )
        component_expr = (
            "IF(n_shingles = 0, hex(row_key), CAST(root AS STRING)) AS component"
        )
        rows = materialize(
            rows.selectExpr(
                "doc_id", "n_shingles", "node", "row_key", "place", component_expr
            )
        )
        representatives = rows.groupBy("component").agg(
            F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, row_key)) AS leader"),
            F.count("*").alias("component_size"),
        )
        return lookup_join(rows, representatives, "component", "place").selectExpr(
            "doc_id",
            "n_shingles",
            "leader.doc_id AS component_id",
            "component_size",
            "node",
            "row_key = leader.row_key AS kept",
            "row_key",
        )

    def pairs(self) -> DataFrame:
        """Return every similar pair of distinct texts: node, other (the larger node ID) and similarity.

        The result can grow quadratically with the size of a near-duplicate cluster; ``components`` never computes it.
        """
        tasks = self._tile_pairs(self._members.withColumn("settled", F.lit(False)))
        return self._compare(
            tasks, _find_similar_pairs, "node BIGINT, other BIGINT, similarity DOUBLE"
        ).distinct()

    def _with_prefixes(self, texts: DataFrame, group_bytes: int) -> DataFrame:
        groups = TextGroups(
            texts, self._rows.agg(F.sum("text_bytes")).first()[0], group_bytes
        )
        counter = HashCounter(buckets=groups.count)
        responses = resolve_count_requests(
            counter,
            groups.apply(
                partial(_count_shingles, counter, self._width), counter.schema
            ),
        )
        return groups.apply_with(
            responses,
            partial(_build_prefixes, counter, self._width, self._threshold),
            _NODE_SCHEMA,
        )

    def _block_members(self) -> DataFrame:
        """Return (block, node, places) rows such that any two similar nodes share a block."""
        numerator, denominator = self._threshold.as_integer_ratio()
        postings = self._nodes.selectExpr(
            "node", "n_shingles", "oddness", "posexplode(prefix) AS (spare, shingle)"
        )
        shingles = postings.groupBy("shingle").agg(
            F.expr("min(struct(oddness, node)).node AS block"),
            F.min("n_shingles").alias("smallest"),
            F.count("*").alias("count"),
        )
        shingles = materialize(shingles.where("count > 1"))
        postings = lookup_join(
            postings.drop("oddness"),
            shingles,
            "shingle",
            "node",
            hot=select_hot_keys(shingles, "shingle"),
        )
        # Positional filter: if this is the rarest shingle two sets share, only it and later shingles can overlap.
        max_overlap = (
            f"(n_shingles * {numerator} + {denominator - 1}) DIV {denominator} + spare"
        )
        members = postings.where(
            f"node = block OR ({max_overlap}) * {numerator + denominator} >= (n_shingles + smallest) * {numerator}"
        )
        return members.selectExpr(
            "block", "node", f"1 + n_shingles DIV {SHINGLES_PER_PLACE} AS places"
        ).distinct()

    def _spanning_links(self) -> DataFrame:
        """Return (node, other) edges with the same connected components as the full similarity graph."""
        blocks = self._members.groupBy("block").agg(
            self._tiles("true").alias("tiles"), F.count("*").alias("count")
        )
        blocks = materialize(blocks.where("count > 1"))
        members = lookup_join(
            self._members, blocks, "block", "node", hot=select_hot_keys(blocks, "block")
        )
        tiles_expr = "IF(node = block, sequence(0L, tiles - 1), array(pmod(xxhash64(node), tiles)))"
        tasks = members.selectExpr(
            "block", "node", "node = block AS settled", f"explode({tiles_expr}) AS tile"
        )
        edges = self._connect(tasks.withColumn("other_tile", F.col("tile")))
        if blocks.where("tiles > 1").count():
            pivot_connected = edges.where("other = block").select(
                "block", "node", F.lit(True).alias("reached")
            )
            members = members.where("tiles > 1").join(
                pivot_connected, ["block", "node"], "left"
            )
            members = members.selectExpr(
                "block", "node", "places", "node = block OR reached <=> true AS settled"
            )
            edges = edges.union(self._connect(self._tile_pairs(materialize(members))))
        return edges.select("node", "other")

    def _tile_pairs(self, members: DataFrame) -> DataFrame:
        """Build tasks that compare each unsettled member with the rest of its block. Unsettled tiles are numbered first."""
        blocks = members.groupBy("block").agg(
            self._tiles("NOT settled").alias("open"),
            self._tiles("settled").alias("closed"),
            F.count("*").alias("count"),
        )
        blocks = materialize(blocks.where("open > 0 AND count > 1"))
        members = lookup_join(
            members, blocks, "block", "node", hot=select_hot_keys(blocks, "block")
        )
        own_tile_expr = "IF(settled, open + pmod(xxhash64(node), closed), pmod(xxhash64(node), open)) AS own"
        tile_pairs = members.selectExpr(
            "*",
            own_tile_expr,
            "explode(sequence(0L, open - 1 + IF(settled, 0, closed))) AS met",
        )
        return tile_pairs.selectExpr(
            "block",
            "node",
            "settled",
            "least(own, met) AS tile",
            "greatest(own, met) AS other_tile",
        )

    def _tiles(self, condition: str) -> Column:
        return F.expr(f"ceil(sum(IF({condition}, places, 0)) / {self._tile_places})")

    def _connect(self, tasks: DataFrame) -> DataFrame:
        return materialize(
            self._compare(
                tasks, _spanning_links, "block BIGINT, node BIGINT, other BIGINT"
            )
        )

    def _compare(
        self, tasks: DataFrame, find_edges: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        width, threshold = self._width, self._threshold
        texts = self._nodes.where("text IS NOT NULL").select(
            "node", "n_shingles", "text"
        )
        by_task = tasks.join(texts, "node").groupBy("block", "tile", "other_tile")
        return by_task.applyInArrow(
            lambda members: find_edges(width, threshold, members), schema
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest doc_id in each ``JaccardJoin`` component, preserving all columns."""
    return select_kept_documents(
        docs, JaccardJoin(docs, shingle_words, threshold).components()
    )


def _build_shingle_sets(texts: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TextSegments.words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = compute_window_hashes(hashes, width)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
        else:
            shingle_sets.append(
                reduce(
                    combine, hashes[start:end], np.zeros(min(end - start, 1), np.uint64)
                )
            )
    return shingle_sets


def _count_shingles(counter: HashCounter, width: int, texts: pa.Table) -> pa.Table:
    shingles = np.concatenate(_build_shingle_sets(texts["text"], width))
    return counter.requests(
        texts["group"][0].as_py(), shingles, np.ones(len(shingles), np.int32)
    )


def _build_prefixes(
    counter: HashCounter,
    width: int,
    threshold: Fraction,
    texts: pa.Table,
    responses: pa.Table,
) -> pa.Table:
    """Build one node per text. Its prefix omits unique shingles and is ordered by descending frequency."""
    shingle_sets = _build_shingle_sets(texts["text"], width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    counts_per_text = np.split(
        counter.totals(responses, np.concatenate(shingle_sets)),
        lengths_to_offsets(sizes)[1:-1],
    )
    prefixes = [None] * len(shingle_sets)
    outlier_scores = np.ones(len(shingle_sets))
    for i, (shingles, counts) in enumerate(zip(shingle_sets, counts_per_text)):
        prefix_length = len(shingles) - ceil(threshold * len(shingles)) + 1
        n_unique = np.count_nonzero(counts == 1)
        if n_unique < min(prefix_length, len(shingles)):
            rarest_first = np.argsort(counts, kind="stable")
            prefixes[i] = shingles[rarest_first[n_unique:prefix_length][::-1]].view(
                np.int64
            )
            outlier_scores[i] = np.mean(
                counts <= counts[rarest_first[len(counts) // 2]] // 2
            )
    prefixes = pa.array(prefixes, pa.list_(pa.int64()))
    return pa.table(
        {
            "key": texts["key"],
            "copies": texts["copies"],
            "node": (texts["group"][0].as_py() << 32) + np.arange(len(shingle_sets)),
            "n_shingles": sizes,
            "oddness": outlier_scores,
            "prefix": prefixes,
            "text": pc.if_else(prefixes.is_valid(), texts["text"], None),
        }
    )


def _spanning_links(width: int, threshold: Fraction, members: pa.Table) -> pa.Table:
    """Return an edge from each member to the first member of its component. The pivot represents all settled members."""
    members = members.sort_by(
        [("settled", "descending"), ("n_shingles", "ascending"), ("node", "ascending")]
    )
    is_settled = members["settled"].to_numpy()
    block_ids = members["block"].to_numpy()
    nodes = np.where(is_settled, block_ids, members["node"].to_numpy())
    roots = nodes[
        find_components(
            _build_shingle_sets(members["text"], width),
            threshold,
            np.count_nonzero(is_settled),
        )
    ]
    has_edge = nodes != roots
    return pa.table(
        {
            "block": block_ids[has_edge],
            "node": nodes[has_edge],
            "other": roots[has_edge],
        }
    )


def _find_similar_pairs(width: int, threshold: Fraction, members: pa.Table) -> pa.Table:
    members = members.sort_by("n_shingles")
    nodes = members["node"].to_numpy()
    sizes = members["n_shingles"].to_numpy()
    pairs = list(
        find_similar_pairs(
            build_tree(_build_shingle_sets(members["text"], width)), threshold
        )
    )
    left, right, overlap = np.array(pairs, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "node": np.minimum(nodes[left], nodes[right]),
            "other": np.maximum(nodes[left], nodes[right]),
            "similarity": overlap / (sizes[left] + sizes[right] - overlap),
        }
    )
