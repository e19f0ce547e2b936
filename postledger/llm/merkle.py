"""Document fingerprints as Merkle trees over sections, paragraphs and sentences.

Every character belongs to exactly one sentence, so two roots are equal if and only if the texts
are. A paragraph is a line plus its trailing line breaks. A section ends at a blank line or at a
content-defined boundary chosen by paragraph digest. Boundaries do not depend on position, so an
insertion leaves later sections unchanged.

Trees are diffed top-down. Subtrees with equal digests are skipped, and only the ranges between them
are expanded, down to the sentences that differ. The original texts are not needed.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, col, greatest, lit, when

from postledger.llm.columns import sanitize_text

LEVELS = ("sections", "paragraphs", "sentences")
PARAGRAPHS_PER_SECTION = 8
_DIGEST_BYTES = 16
_PARAGRAPH = re.compile(r"[^\n]+\n*|\n+")
_SENTENCE = re.compile(r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*")


class _Level(NamedTuple):
    """One tree level. Node ``i`` spans the code points from ``bounds[i]`` to ``bounds[i + 1]``."""

    digests: list[bytes]
    bounds: list[int]

    def packed(self) -> bytes:
        return b"".join(self.digests) + np.array(self.bounds, "<u4").tobytes()

    @classmethod
    def unpack(cls, packed: bytes) -> "_Level":
        num_nodes = len(packed) // (_DIGEST_BYTES + 4)
        digests = np.frombuffer(packed, f"V{_DIGEST_BYTES}", num_nodes)
        return cls(
            digests.tolist(),
            np.frombuffer(packed, "<u4", offset=digests.nbytes).tolist(),
        )

    def between(self, start: int, end: int) -> "_Level":
        first = bisect_left(self.bounds, start)
        last = bisect_left(self.bounds, end)
        return _Level(self.digests[first:last], self.bounds[first : last + 1])


class _Edit(NamedTuple):
    old_start: int
    old_end: int
    new_start: int
    new_end: int


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=_DIGEST_BYTES).digest()


def _build_parent_level(children: _Level, offsets: list[int]) -> _Level:
    digests = [
        _digest(b"".join(children.digests[start:end]))
        for start, end in pairwise(offsets)
    ]
    return _Level(digests, [children.bounds[offset] for offset in offsets])


def _build_tree(text: str) -> tuple:
    lines = _PARAGRAPH.findall(text)
    line_sentences = [_SENTENCE.findall(line) for line in lines]
    leaves = [sentence for line in line_sentences for sentence in line]
    sentences = _Level(
        [_digest(leaf.encode()) for leaf in leaves],
        list(accumulate(map(len, leaves), initial=0)),
    )
    paragraphs = _build_parent_level(
        sentences, list(accumulate(map(len, line_sentences), initial=0))
    )
    section_ends = [
        line_no
        for line_no, (line, digest) in enumerate(
            zip(lines, paragraphs.digests), start=1
        )
        if line_no == len(lines)
        or line.endswith("\n\n")
        or digest[0] % PARAGRAPHS_PER_SECTION == 0
    ]
    sections = _build_parent_level(paragraphs, [0, *section_ends])
    root = _digest(b"".join(sections.digests)).hex()
    return root, len(text), sections.packed(), paragraphs.packed(), sentences.packed()


def _matches_in_order(old: list[bytes], new: list[bytes]) -> list[tuple[int, int]]:
    """Pair the n-th occurrences of each digest and return their longest increasing subsequence."""
    shared = set(old).intersection(new)
    new_indices = defaultdict(list)
    for index in reversed(range(len(new))):
        if new[index] in shared:
            new_indices[new[index]].append(index)
    tails, chains = [], [None]
    for old_index, digest in enumerate(old):
        if new_indices.get(digest):
            new_index = new_indices[digest].pop()
            length = bisect_left(tails, new_index)
            tails[length : length + 1] = [new_index]
            chains[length + 1 : length + 2] = [((old_index, new_index), chains[length])]
    matches, chain = [], chains[-1]
    while chain:
        match, chain = chain
        matches.append(match)
    return matches[::-1]


def _refine_edit(edit: _Edit, old: _Level, new: _Level) -> Iterator[_Edit]:
    """Split an edit into smaller edits by excluding the nodes that match at this level."""
    old = old.between(*edit[:2])
    new = new.between(*edit[2:])
    old_from = new_from = 0
    sentinel = (len(old.digests), len(new.digests))
    for old_to, new_to in [*_matches_in_order(old.digests, new.digests), sentinel]:
        if old_from < old_to or new_from < new_to:
            yield _Edit(
                old.bounds[old_from],
                old.bounds[old_to],
                new.bounds[new_from],
                new.bounds[new_to],
            )
        old_from, new_from = old_to + 1, new_to + 1


def _diff_trees(old: dict, new: dict) -> list[_Edit]:
    if old["root"] == new["root"]:
        return []
    edits = [_Edit(0, old["n_chars"], 0, new["n_chars"])]
    for level in LEVELS:
        old_nodes, new_nodes = _Level.unpack(old[level]), _Level.unpack(new[level])
        edits = [
            refined
            for edit in edits
            for refined in _refine_edit(edit, old_nodes, new_nodes)
        ]
    return edits


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree: a struct of hex ``root``, ``n_chars`` and the packed ``LEVELS``.

    Null text is treated as empty. Like the other column functions here, this is row-wise, so
    duplicate rows, extra columns and empty tables need no special handling.
    """
    fields = [
        ("root", pa.string()),
        ("n_chars", pa.int64()),
        *((n, pa.binary()) for n in LEVELS),
    ]

    @arrow_udf(
        f"root string, n_chars long, {', '.join(f'{name} binary' for name in LEVELS)}"
    )
    def build_tree(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_build_tree(text.as_py()) for text in texts], pa.struct(fields)
        )

    return build_tree(sanitize_text(text))


def locate_edits(old_tree: Column | str, new_tree: Column | str) -> Column:
    """Return the changed spans in order: ``old_start``, ``old_end``, ``new_start``, ``new_end``.

    Offsets are zero-based code points, with exclusive ends. Replacing each old span with its new
    span turns the old text into the new one. Equal texts have no edits, and a null tree gives null.
    """
    edits_type = pa.list_(pa.struct([(name, pa.int64()) for name in _Edit._fields]))

    @arrow_udf(f"array<struct<{', '.join(f'{name}: long' for name in _Edit._fields)}>>")
    def tree_edits(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        pairs = (
            (old.as_py(), new.as_py())
            for old, new in zip(old_trees, new_trees, strict=True)
        )
        return pa.array(
            [_diff_trees(old, new) if old and new else None for old, new in pairs],
            edits_type,
        )

    return tree_edits(old_tree, new_tree)


def similarity(old_tree: Column, new_tree: Column) -> Column:
    """Return the fraction of both texts' code points outside all edits; 1 iff they are equal."""
    changed_chars = aggregate(
        locate_edits(old_tree, new_tree),
        lit(0).cast("long"),
        lambda total, edit: total
        + edit.old_end
        - edit.old_start
        + edit.new_end
        - edit.new_start,
    )
    return 1 - changed_chars / greatest(
        old_tree["n_chars"] + new_tree["n_chars"], lit(1)
    )


def diff_snapshots(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Compare two corpus snapshots, returning the ``change`` and ``edits`` for each ``doc_id``.

    ``change`` is added, removed, unchanged or edited, and only edited documents have edits. Trees
    are built map-side and shuffled instead of the texts. A null id is treated like any other, and
    duplicate ids are deduplicated by keeping the smallest root. Extra columns are ignored, and
    either table may be empty.
    """

    def select_trees(docs: DataFrame, side: str) -> DataFrame:
        return docs.select("doc_id", merkle_tree("text").alias(side))

    trees = select_trees(old_docs, "old").unionByName(
        select_trees(new_docs, "new"), allowMissingColumns=True
    )
    paired = trees.groupBy("doc_id").agg(
        F.min("old").alias("old"), F.min("new").alias("new")
    )
    old, new = col("old"), col("new")
    is_edited = old["root"] != new["root"]
    change = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(is_edited, "edited")
    )
    edits = locate_edits(when(is_edited, old), when(is_edited, new))
    return paired.select(
        "doc_id", change.otherwise("unchanged").alias("change"), edits.alias("edits")
    )
