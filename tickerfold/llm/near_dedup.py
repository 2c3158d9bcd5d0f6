"""Near-duplicate detection using MinHash with tensored banding (Andoni and Indyk, 2006), verified on full shingle sets.

Each text gets ``n_halves`` half keys of ``half_width`` minhashes, and each pair of halves forms the key of one LSH
table. The defaults give 378 tables of 8 minhashes from 112 minhashes instead of 3,024. This also reduces the shuffle:
a key can only collide if both halves do, so keys are built only from halves shared with another text.

Buckets are never capped or expanded into all pairs:

1. Exact duplicates are collapsed into one node before any keys are built.
2. Bucket members are compared only with the first member, and verified edges are merged into connected components.
3. Members that are still in different components are resolved exactly by `_resolve_components`.

Texts with no words have no shingles and never match. The similarity threshold is inclusive. Duplicate rows get the same
result. A row with a null id is kept only if all ids in its component are null. Long texts are not truncated, empty
input gives empty output, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tickerfold.llm.components import merge_components, with_root
from tickerfold.llm.documents import row_key, join_texts
from tickerfold.llm.shingles import (
    shingle_hashes,
    shingle_set,
    hash_words,
    split_utf8_words,
)
from tickerfold.llm.tasks import valid_utf8_text, with_text_columns
from tickerfold.operators.keys import (
    aggregate,
    first_per_key,
    match,
    top_per_key,
    union_all,
)
from tickerfold.session import materialize

_SHINGLES_PER_BLOCK = 2048
_PARITY_BITS = 1024
# Spark only pushes a per-group limit below the shuffle for limits of up to 1,000 rows.
_FIRST_PIVOTS, _MOST_PIVOTS = 8, 1000


@dataclass(frozen=True)
class LshConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``percent``.
    """

    shingle_words: int = 5
    percent: int = 80
    n_halves: int = 28
    half_width: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            1 <= self.percent <= 100
            and self.n_halves >= 2
            and min(self.shingle_words, self.half_width) >= 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, n_halves at least 2, and the other sizes positive"
            )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share no key (8e-6 at 0.8 with the defaults)."""
        p_match = similarity**self.half_width
        return (1 - p_match) ** self.n_halves + self.n_halves * p_match * (
            1 - p_match
        ) ** (self.n_halves - 1)

    def sign(self, texts: pa.StringArray) -> list[tuple]:
        """Compute each text's shingle count, word digest and half keys. Texts with no words get 0 and two nulls."""
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(
                1 << 32, size=(self.n_halves * self.half_width, 1), dtype=np.uint32
            )
            | 1
        )
        weights = (
            rng.integers(1 << 63, size=(self.n_halves, self.half_width), dtype=np.int64)
            | 1
        )

        def compute_signature(words: list[bytes]) -> tuple:
            if not words:
                return 0, None, None
            shingles = (
                shingle_hashes(hash_words(words), self.shingle_words) >> 32
            ).astype(np.uint32) | 1
            blocks = np.split(
                shingles, range(_SHINGLES_PER_BLOCK, len(shingles), _SHINGLES_PER_BLOCK)
            )
            minhashes = np.minimum.reduce(
                [(multipliers * block).min(axis=1) for block in blocks]
            )
            half_keys = (minhashes.reshape(weights.shape) * weights).sum(axis=1)
            return len(shingles), hashlib.sha256(b" ".join(words)).digest(), half_keys

        return list(
            zip(
                *(
                    compute_signature(split_utf8_words(text))
                    for text in _iter_utf8_bytes(texts)
                )
            )
        )

    def hash_shingles(self, texts: pa.StringArray) -> list[list[np.ndarray]]:
        """Compute each text's shingle hashes and a parity bitmap marking the hash buckets with an odd count."""
        word_hashes = (
            hash_words(split_utf8_words(text)) for text in _iter_utf8_bytes(texts)
        )
        hashes = [
            shingle_hashes(doc_words, self.shingle_words).view(np.int64)
            for doc_words in word_hashes
        ]
        counts = (
            np.bincount((doc_hashes >> 32) % _PARITY_BITS, minlength=_PARITY_BITS)
            for doc_hashes in hashes
        )
        return [
            hashes,
            [np.packbits(doc_counts & 1).view(np.int64) for doc_counts in counts],
        ]

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``src`` and ``dst`` for pairs that meet the similarity threshold, comparing words instead of hashes."""
        shingles = lru_cache(2)(
            lambda text: shingle_set(split_utf8_words(text), self.shingle_words)
        )

        def is_match(left: bytes, right: bytes) -> bool:
            n_common = len(shingles(left) & shingles(right))
            return 100 * n_common >= self.percent * (
                len(shingles(left)) + len(shingles(right)) - n_common
            )

        for pairs in batches:
            mask = list(
                map(
                    is_match,
                    _iter_utf8_bytes(pairs["src_text"]),
                    _iter_utf8_bytes(pairs["dst_text"]),
                )
            )
            yield pairs.select(["src", "dst"]).filter(pa.array(mask, pa.bool_()))


def near_duplicates(docs: DataFrame, banding: LshConfig = LshConfig()) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key``.

    There is one row per input row. ``component_id`` is the lowest id in the connected component, and the row with that
    id is kept. Apply the result with `documents.filter_deduplicated`.
    """
    texts = docs.select(row_key().alias("row_key"), "text")
    signatures = with_text_columns(
        texts, banding.sign, "n_shingles bigint, digest binary, halves array<bigint>"
    )
    rows = materialize(signatures.drop("text"))
    distinct = first_per_key(
        rows.filter("n_shingles > 0"),
        ["digest"],
        ["row_key.doc_id NULLS LAST", "row_key.content"],
    )
    nodes = materialize(distinct.withColumn("node", monotonically_increasing_id()))

    star_edges = materialize(build_bucket_star_edges(nodes))
    paired = nodes.join(
        star_edges.selectExpr("explode(array(src, dst)) AS node").distinct(),
        "node",
        "left_semi",
    )
    candidates = join_texts(
        paired.select("row_key", "node", "n_shingles"), docs
    ).withColumn("text", valid_utf8_text())
    candidates = materialize(
        first_per_key(candidates.drop("row_key"), ["node"], ["n_shingles"])
    )

    roots = merge_components(_confirmed(star_edges, candidates, banding))
    roots = _resolve_components(
        _find_unresolved_nodes(star_edges, roots), candidates, roots, banding
    )

    node_roots = with_root(nodes.selectExpr("node", "digest", "row_key.doc_id"), roots)
    min_ids = aggregate(node_roots, ["root"], "min(doc_id) AS least_id")
    components = match(node_roots, min_ids, ["root"], "inner").select(
        "digest", "least_id"
    )
    component_id = "coalesce(least_id, row_key.doc_id)"
    return rows.join(components, "digest", "left").selectExpr(
        "row_key.doc_id",
        "n_shingles",
        f"{component_id} AS component_id",
        f"row_key.doc_id <=> {component_id} AS kept",
        "row_key",
    )


def build_bucket_star_edges(nodes: DataFrame) -> DataFrame:
    """Return distinct edges between each bucket's minimum node, ``dst``, and each of its other members, ``src``.

    A half key is represented by the set of nodes that have it. If the minimum node of one half also has the other half,
    it is that bucket's minimum. This resolves almost all keys among near-duplicates; the rest are handled by
    `_build_unresolved_star_edges`.
    """
    half_keys = nodes.selectExpr("node", "explode(halves) AS half")
    node_set_expr = (
        "struct(min(node) AS least, bit_xor(xxhash64(node)) AS hash) AS holders"
    )
    collisions = aggregate(half_keys, ["half"], "count(*) AS n", node_set_expr).filter(
        "n > 1"
    )
    shared = aggregate(
        match(half_keys, collisions, ["half"], "inner"),
        ["node"],
        "collect_list(holders) AS own",
    )

    candidate_edges = shared.selectExpr(
        "node AS src", "own", "explode(array_distinct(own.least)) AS dst"
    )
    dst_min_halves = "array_distinct(filter(own, holders -> holders.least = dst).hash)"
    dst_missing_halves = (
        "array_except(filter(own, holders -> holders.least < dst).hash, theirs)"
    )
    compared = materialize(
        match(
            candidate_edges,
            shared.selectExpr("node AS dst", "own.hash AS theirs"),
            ["dst"],
            "inner",
        ).selectExpr(
            "src",
            "dst",
            "size(filter(own, holders -> array_contains(theirs, holders.hash))) > 1 AS shares_a_key",
            f"{dst_min_halves} AS led",
            f"{dst_missing_halves} AS lacked",
        )
    )
    edges = union_all(
        [
            compared.filter("shares_a_key"),
            _build_unresolved_star_edges(compared.filter("size(lacked) > 0")),
        ]
    )
    return edges.filter("src <> dst").select("src", "dst").distinct()


def _build_unresolved_star_edges(unresolved: DataFrame) -> DataFrame:
    """Link each ``src`` to the minimum node, ``dst``, of the buckets keyed by a ``led`` half and a ``lacked`` half.

    The minimum unresolved node of a half is the minimum of every such bucket it belongs to. Only keys that this node
    also lacks are built and shuffled.
    """
    members = unresolved.selectExpr("src", "lacked", "explode(led) AS half")
    min_nodes = aggregate(
        members,
        ["half"],
        "min(src) AS dst",
        "min_by(lacked, src) AS theirs",
        "count(*) AS n",
    )
    compared = match(members, min_nodes.filter("n > 1"), ["half"], "inner")
    pending_keys = "transform(array_except(lacked, theirs), other -> xxhash64(half, other)) AS open_keys"
    compared = materialize(
        compared.selectExpr(
            "src", "dst", "arrays_overlap(lacked, theirs) AS is_led", pending_keys
        )
    )
    keys = compared.selectExpr("src", "explode(open_keys) AS key")
    buckets = aggregate(keys, ["key"], "min(src) AS dst", "count(*) AS n").filter(
        "n > 1"
    )
    return union_all(
        [compared.filter("is_led"), match(keys, buckets, ["key"], "inner")]
    ).select("src", "dst")


def _join_pair_features(pairs: DataFrame, texts: DataFrame, name: str) -> DataFrame:
    """Join the shingle count and column ``name`` of both texts onto ``pairs``."""
    for side in ("src", "dst"):
        pairs = pairs.join(
            texts.selectExpr(
                f"node {side}", f"n_shingles {side}_size", f"{name} {side}_{name}"
            ),
            side,
        )
    return pairs


def _confirmed(pairs: DataFrame, texts: DataFrame, banding: LshConfig) -> DataFrame:
    pairs = _join_pair_features(pairs, texts, "text")
    size_filter = f"100 * least(src_size, dst_size) >= {banding.percent} * greatest(src_size, dst_size)"
    return pairs.filter(size_filter).mapInArrow(
        banding.confirm, "src bigint, dst bigint"
    )


def _find_unresolved_nodes(star_edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each ``node`` that may share a bucket with a node in another component it has not been compared with."""
    members = with_root(star_edges.selectExpr("src AS node", "dst"), roots)
    multi_component = aggregate(
        members, ["dst"], "min(root) <> max(root) AS is_divided"
    ).filter("is_divided")
    return (
        match(members, multi_component, ["dst"], "left_semi")
        .select("node", "root")
        .distinct()
    )


def _resolve_components(
    unresolved: DataFrame, candidates: DataFrame, roots: DataFrame, banding: LshConfig
) -> DataFrame:
    """Merge all components connected by a match between ``unresolved`` nodes, and return the updated ``roots``.

    Each such pair shares a `_build_prefix_index` group, with at least one node outside the group's largest component.
    Each iteration picks a few of those nodes as pivots, most promising first, compares them with the members that could
    match, and removes them from the group. A group is resolved once no nodes remain outside its largest component.
    """
    texts = candidates.join(materialize(unresolved), "node")
    texts = materialize(
        with_text_columns(
            texts, banding.hash_shingles, "shingles array<bigint>, parity array<bigint>"
        )
    )
    prefix_index = _build_prefix_index(texts, banding.percent)
    n_pivots = _FIRST_PIVOTS
    while True:
        members = materialize(
            _filter_unresolved_members(with_root(prefix_index, roots))
        )
        if members.isEmpty():
            return roots
        pivots = top_per_key(
            members.filter("is_outsider"),
            ["shingle"],
            ["room - size DESC", "node"],
            n_pivots,
            "rank",
        )
        pivots = pivots.selectExpr(
            "shingle", "node AS pivot", "struct(root, size, room) AS other"
        )
        pairs = match(members, pivots, ["shingle"], "inner").filter(
            "root <> other.root AND size <= other.room AND other.size <= room"
        )
        pairs = materialize(
            pairs.selectExpr(
                "greatest(node, pivot) AS src", "least(node, pivot) AS dst"
            ).distinct()
        )
        roots = merge_components(
            _confirmed(_plausible(pairs, texts, banding.percent), texts, banding), roots
        )
        processed_pivots = pivots.selectExpr("shingle", "pivot AS node")
        prefix_index = members.join(
            processed_pivots, ["shingle", "node"], "left_anti"
        ).drop("root", "is_outsider")
        n_pivots = min(n_pivots * n_pivots, _MOST_PIVOTS)


def _plausible(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Prefilter ``pairs`` by their hashes, so only the texts of likely matches are sent to Python.

    Each differing parity bit implies a shingle found in only one of the texts. This prunes most pairs using narrow
    rows; the rest are compared on all their shingle hashes.
    """
    hamming = "aggregate(zip_with(src_parity, dst_parity, (a, b) -> bit_count(a ^ b)), 0, (total, n) -> total + n)"
    symmetric_diff_size = (
        "src_size + dst_size - 2 * size(array_intersect(src_shingles, dst_shingles))"
    )
    for feature, distance in (("parity", hamming), ("shingles", symmetric_diff_size)):
        within_threshold = (
            f"{100 + percent} * ({distance}) <= {100 - percent} * (src_size + dst_size)"
        )
        pairs = (
            _join_pair_features(pairs, texts, feature)
            .filter(within_threshold)
            .select("src", "dst")
        )
    return pairs


def _build_prefix_index(texts: DataFrame, percent: int) -> DataFrame:
    """Build a prefix-filter index in which any two matching texts from different components share a ``shingle`` group.

    Such texts can only share shingles that occur in multiple components. With those sorted rarest first, the position
    of the first shared shingle bounds the overlap, and therefore the maximum size of a matching text (``room``).
    Texts that only share a passage have too few such shingles and are not indexed.
    """
    shingles = texts.selectExpr(
        "node", "root", "n_shingles AS size", "explode(shingles) AS shingle"
    )
    shingle_stats = aggregate(
        shingles,
        ["shingle"],
        "count(*) AS frequency",
        "min(root) <> max(root) AS crosses",
    )
    sorted_shingles = aggregate(
        match(shingles, shingle_stats.filter("crosses"), ["shingle"], "inner"),
        ["node", "size"],
        "sort_array(collect_list(struct(frequency, shingle))).shingle AS shingles",
    )
    prefix_len = (
        f"int(greatest(0, size(shingles) + 1 - ({percent} * size + 99) div 100))"
    )
    prefixes = sorted_shingles.selectExpr(
        "node",
        "size",
        "size(shingles) AS n_crossing",
        f"posexplode(slice(shingles, 1, {prefix_len})) AS (place, shingle)",
    )
    max_match_size = (
        f"{100 + percent}L * (n_crossing - place) div {percent} - size AS room"
    )
    return materialize(prefixes.selectExpr("shingle", "node", "size", max_match_size))


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Keep members that may still match across components. ``is_outsider`` flags those outside the group's largest."""
    components = aggregate(
        members,
        ["shingle", "root"],
        "count(*) AS n",
        "min(size) AS size",
        "max(room) AS room",
    )
    groups = aggregate(
        components,
        ["shingle"],
        "max_by(root, struct(n, size - room, root)) AS largest",
        "min(size) AS least_size",
        "max(room) AS most_room",
        "count(*) > 1 AND max(room - size) >= 0 AS is_open",
    ).filter("is_open")
    eligible = match(members, groups, ["shingle"], "inner").filter(
        "room >= least_size AND size <= most_room"
    )
    return eligible.selectExpr(*members.columns, "root <> largest AS is_outsider")


def _iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_buffer().to_pybytes() for text in texts)
