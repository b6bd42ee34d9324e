"""Group near-duplicate documents using b-bit MinHash, verifying every match on the full shingle sets.

1. Sketch every text in one pass, and collapse documents with identical shingle sets into one node.
2. Compare the packed signatures of nodes that share an LSH band bucket. Pairs whose estimated similarity could reach
   the threshold form candidate components. Signatures are shuffled to the buckets, but texts are not.
3. Co-locate the texts of each candidate component, and link pairs whose exact Jaccard similarity reaches the
   threshold into the final groups.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    expr,
    min_by,
    monotonically_increasing_id,
)

from lendscope.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    list_array,
    segment_sums,
    splitmix64,
    struct_array,
)
from lendscope.llm.documents import (
    SLICE_BYTES,
    join_on_row_key,
    pack_with_row_key,
    row_key,
    slice_by_bytes,
    text,
    make_text_udf,
    unpack_input,
)
from lendscope.llm.linking import connect_within_groups
from lendscope.llm.minhash import BitMinHash, build_shingle_sets
from lendscope.operators.joins import join_lookup
from lendscope.sources.scratch import materialize

SHINGLE_WORDS = 5
TILE_MEMBERS = 1024

# When sizing a tile of texts, a document counts as one member per this many shingles.
_SHINGLES_PER_WEIGHT_UNIT = 1024


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    minhash: BitMinHash = BitMinHash(),
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the join key ``row`` for each input row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``minhash.threshold``.
    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Texts
    without words are never linked. Each row is matched on its own text, even if its id is repeated. A null id is
    used as ``component_id``, and kept, only if the group has no other id.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    sketch_udf = make_text_udf(
        partial(_compute_sketches, minhash, shingle_words),
        "n_shingles long, fingerprint binary, signature binary, bands array<long>",
    )
    sketches = docs.select(row_key(), sketch_udf(text()).alias("sketch")).select(
        "row", "sketch.*"
    )
    sketches = materialize(sketches, "minhash-sketches")

    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.min("row").alias("row"),
            F.min("row.doc_id").alias("first_id"),
            count("*").alias("copies"),
            *(any_value(name).alias(name) for name in ("signature", "bands")),
        )
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "minhash-nodes"
    )
    components = _find_verified_components(
        docs, nodes, shingle_words, minhash, tile_members
    )

    grouped = join_lookup(
        sketches,
        _select_group_representatives(nodes, components),
        ["fingerprint"],
        spread_by=["row"],
        how="left",
    )
    return grouped.selectExpr(
        "row",
        "row.doc_id",
        "n_shingles",
        "coalesce(leader, row.doc_id) AS component_id",
    ).withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    minhash: BitMinHash = BitMinHash(),
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` marks as ``kept``, unchanged.

    Rows with the same id and text are deduplicated to a single row.
    """
    decisions = (
        find_near_duplicate_groups(docs, shingle_words, minhash)
        .groupBy("row", "kept")
        .count()
    )
    duplicate_keys = materialize(
        decisions.filter("NOT kept OR count > 1").drop("count"), "near-duplicates"
    )
    unique_rows = join_on_row_key(
        pack_with_row_key(docs), duplicate_keys.select("row"), "left_anti"
    )
    repeated_kept_keys = duplicate_keys.filter("kept").select("row")
    if repeated_kept_keys.isEmpty():
        return unpack_input(unique_rows)
    repeated_rows = join_on_row_key(
        pack_with_row_key(docs), repeated_kept_keys, "left_semi"
    )
    return unpack_input(
        unique_rows.union(
            repeated_rows.groupBy("row").agg(
                min_by("input", col("input").cast("string"))
            )
        )
    )


def _find_verified_components(
    docs: DataFrame,
    nodes: DataFrame,
    shingle_words: int,
    minhash: BitMinHash,
    tile_members: int,
) -> DataFrame:
    buckets = nodes.selectExpr("explode(bands) AS group", "node", "1 AS weight")
    signatures = nodes.select("node", "signature")
    candidate_components = connect_within_groups(
        buckets, signatures, partial(_make_candidate_predicate, minhash), tile_members
    )

    candidates = materialize(
        nodes.join(candidate_components, "node").drop("bands", "fingerprint"),
        "minhash-suspects",
    )
    members = candidates.selectExpr(
        "component AS group",
        "node",
        f"ceil(n_shingles / {_SHINGLES_PER_WEIGHT_UNIT}) AS weight",
    )
    texts = join_on_row_key(
        docs.select(row_key(), text()), candidates.select("row", "node", "signature")
    ).drop("row")
    make_predicate = partial(_make_exact_jaccard_predicate, minhash, shingle_words)
    return connect_within_groups(
        members, materialize(texts, "minhash-texts"), make_predicate, tile_members
    )


def _select_group_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to the group's smallest id, as ``leader``."""
    linked_nodes = nodes.select("node", "fingerprint", "first_id").join(
        components, "node"
    )
    min_ids = materialize(
        linked_nodes.groupBy("component").agg(F.min("first_id").alias("leader")),
        "minhash-firsts",
    )
    near_matches = join_lookup(
        linked_nodes, min_ids, ["component"], spread_by=["node"]
    ).select("fingerprint", "leader")
    exact_matches = (
        nodes.filter("copies > 1")
        .join(components, "node", "left_anti")
        .select("fingerprint", "first_id")
    )
    return materialize(near_matches.union(exact_matches), "minhash-leaders")


def _compute_sketches(
    minhash: BitMinHash, shingle_words: int, texts: pa.Array
) -> pa.Array:
    sets = build_shingle_sets(texts, shingle_words)
    bands, signatures = minhash.sketch(sets)
    fingerprints = np.stack(
        [
            segment_sums(hashes, sets.offsets)
            for hashes in (sets.hashes, splitmix64(sets.hashes))
        ],
        axis=1,
    )

    def flatten_with_offsets(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            matrix.ravel().view(np.int64),
            np.arange(len(matrix) + 1) * matrix.shape[1],
        )

    return struct_array(
        n_shingles=np.diff(sets.offsets),
        fingerprint=binary_array(*flatten_with_offsets(fingerprints)),
        signature=binary_array(*flatten_with_offsets(signatures)),
        bands=list_array(*flatten_with_offsets(bands)),
    )


def _make_candidate_predicate(
    minhash: BitMinHash, rows: pa.RecordBatch
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a predicate that uses signatures to test whether row pairs could reach the similarity threshold."""
    signatures = (
        to_bytes_and_offsets(rows["signature"])[0]
        .view(np.uint64)
        .reshape(len(rows), -1)
    )
    min_estimate = minhash.least_estimate()
    return (
        lambda left, right: minhash.estimate(signatures[left], signatures[right])
        >= min_estimate
    )


def _make_exact_jaccard_predicate(
    minhash: BitMinHash, shingle_words: int, rows: pa.RecordBatch
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a predicate that tests row pairs' exact Jaccard similarity against the threshold in integer arithmetic."""
    is_candidate = _make_candidate_predicate(minhash, rows)
    threshold = Fraction(str(minhash.threshold))
    chunks = (
        build_shingle_sets(rows["text"][row_slice], shingle_words)
        for row_slice in slice_by_bytes(rows["text"], SLICE_BYTES)
    )
    sets = [
        chunk.of(index) for chunk in chunks for index in range(len(chunk.offsets) - 1)
    ]

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_similar = is_candidate(left, right)
        for pair in np.flatnonzero(is_similar):
            merged = np.sort(
                np.concatenate([sets[left[pair]], sets[right[pair]]]), kind="stable"
            )
            n_shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
            is_similar[pair] = (
                n_shared * threshold.denominator
                >= (len(merged) - n_shared) * threshold.numerator
            )
        return is_similar

    return verify_pairs
