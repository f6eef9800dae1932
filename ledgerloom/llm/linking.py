"""Per-task clustering logic: find similar texts within a bounded-size block using few pairwise comparisons."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.batches import Batches, slices
from ledgerloom.llm.similarity import Similarity, has_alignment
from ledgerloom.llm.words import Words, counts_to_offsets, splitmix64


class BlockMember(NamedTuple):
    """A text in a block. Members with the same ``label`` are already known to be in the same cluster."""

    group: int
    block: int
    node: int
    label: int
    is_crowded: bool
    is_sample: bool
    keys: list[int]
    shingles: np.ndarray


def iter_blocks(batches: Batches, similarity: Similarity) -> Iterator["Block"]:
    """Yield blocks from rows sorted by group and block. Rows need ``text`` and every member field but ``shingles``."""

    def iter_members() -> Iterator[BlockMember]:
        for batch in slices(batches):
            words = Words(batch["text"])
            shingles, offsets = words.shingles(
                similarity.shingle_words, words.bounds[:-1], words.bounds[1:]
            )
            fields = [batch[name].to_pylist() for name in BlockMember._fields[:-1]]
            yield from map(BlockMember, *fields, np.split(shingles, offsets[1:-1]))

    for _, block_members in groupby(
        iter_members(), lambda member: (member.group, member.block)
    ):
        yield Block(list(block_members), similarity)


class Block:
    """A block of texts whose distinct elements are mapped to dense integer ids."""

    def __init__(self, members: Sequence[BlockMember], similarity: Similarity):
        self.members = members
        self._similarity = similarity
        elements = [similarity.elements(member.shingles) for member in members]
        self.sizes = np.array([len(member_elements) for member_elements in elements])
        self._bounds = counts_to_offsets(self.sizes)
        self._hashes, self._numbers = np.unique(
            np.concatenate(elements), return_inverse=True
        )

    def merged_labels(self) -> list[int]:
        """Return the members' cluster labels after merging all similar pairs that share a key.

        Pairs already in the same cluster are skipped, as are members with too little overlap with the block.
        """
        labels = np.array([member.label for member in self.members])
        keys = np.array([member.keys for member in self.members])
        max_partner_sizes = self._reaches(np.bincount(self._numbers) > 1)
        element_mask = np.zeros(len(self._hashes), bool)
        for i in range(1, len(labels)):
            size_ok = (self.sizes[:i] <= max_partner_sizes[i]) & (
                self.sizes[i] <= max_partner_sizes[:i]
            )
            element_mask[self._own(i)] = True
            for j in np.flatnonzero(
                size_ok & (labels[:i] != labels[i]) & (keys[:i] == keys[i]).any(axis=1)
            ):
                if labels[j] != labels[i] and self._similar(i, j, element_mask):
                    min_label, max_label = sorted((labels[i], labels[j]))
                    labels[labels == max_label] = min_label
            element_mask[self._own(i)] = False
        return labels.tolist()

    def leads(self) -> list[tuple[np.ndarray, int | None]]:
        """Return ``(keys, max_partner_size)`` per member of an oversized group, to find its matches in other blocks.

        This is prefix filtering. The group's template consists of the elements shared by at least two sampled members,
        and it sorts last in the element order. Similar texts share one of their first ``spare + 1`` elements. The
        prefix elements outside the template are the keys. Texts with fewer keys may match on the template alone, with
        partners no larger than ``max_partner_size``.
        """
        in_sample = np.repeat([member.is_sample for member in self.members], self.sizes)
        in_template = (
            np.bincount(self._numbers[in_sample], minlength=len(self._hashes)) > 1
        )
        prefix_filters = []
        for i, max_partner_size in enumerate(self._reaches(in_template).tolist()):
            prefix_length = self._similarity.spare(self.sizes[i]) + 1
            rare_ids = np.sort(self._own(i)[~in_template[self._own(i)]])[:prefix_length]
            keys = splitmix64(
                self._hashes[rare_ids] + np.uint64(self.members[i].group)
            ).view(np.int64)
            prefix_filters.append(
                (keys, max_partner_size if len(rare_ids) < prefix_length else None)
            )
        return prefix_filters

    def _own(self, member_index: int) -> np.ndarray:
        return self._numbers[
            self._bounds[member_index] : self._bounds[member_index + 1]
        ]

    def _reaches(self, is_matchable: np.ndarray) -> np.ndarray:
        counts = np.add.reduceat(
            is_matchable[self._numbers], self._bounds[:-1], dtype=np.int64
        )
        return self._similarity.largest_partner(self.sizes, counts)

    def _similar(self, i: int, j: int, element_mask: np.ndarray) -> bool:
        min_overlap = self._similarity.needed(self.sizes[i], self.sizes[j])
        if np.count_nonzero(element_mask[self._own(j)]) < min_overlap:
            return False
        return not self._similarity.in_order or has_alignment(
            self.members[i].shingles, self.members[j].shingles, min_overlap
        )
