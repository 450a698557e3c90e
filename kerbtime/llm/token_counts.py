"""Linear-time greedy WordPiece token counting, without materializing the tokens.

The vocabulary is a trie with failure links, as in LinMaxMatch (Song et al., 2021). When no edge
matches the next byte, the failure link gives the node to resume from after popping the longest
matching tokens, along with the number popped. This avoids backtracking over the input.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbtime.llm.corpus import select_id_and_text
from kerbtime.llm.words import TokenizedTexts, to_bytes, sum_by_group, map_texts

_WORD_START, _INSIDE_WORD, _NOWHERE = 0, 1, -1
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


class PieceAutomaton:
    """Longest-match-first automaton over word-initial and continuation pieces.

    An empty initial piece represents a word-start marker that is a standalone token.
    """

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ):
        children: list[dict[int, int]] = [{}, {}]
        terminals = {_insert(children, _WORD_START, piece) for piece in initial_pieces}
        terminals |= {
            _insert(children, _INSIDE_WORD, piece)
            for piece in continuation_pieces
            if piece
        }
        self._links = [_NOWHERE] * len(children)
        self._popped = [0] * len(children)
        if _WORD_START in terminals:
            self._links[_WORD_START], self._popped[_WORD_START] = _INSIDE_WORD, 1

        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminals:
                    self._links[node], self._popped[node] = _INSIDE_WORD, 1
                    continue
                link = self._links[parent]
                pop_count = self._popped[parent]
                while link != _NOWHERE and byte not in children[link]:
                    link, pop_count = self._links[link], pop_count + self._popped[link]
                if link != _NOWHERE:
                    self._links[node], self._popped[node] = (
                        children[link][byte],
                        pop_count,
                    )

        # One transition table per byte uses far less memory than one per node.
        self._edges: list[dict[int, int]] = [{} for _ in range(256)]
        for parent, edges in enumerate(children):
            for byte, node in edges.items():
                self._edges[byte][parent] = node

    @classmethod
    def marking_starts(
        cls, pieces: Iterable[bytes], marker: bytes = b" "
    ) -> "PieceAutomaton":
        """Build from a vocabulary that prefixes word-initial pieces with `marker`."""
        marked, unmarked = _split_by_marker(pieces, marker)
        return cls(marked, unmarked)

    @classmethod
    def marking_continuations(
        cls, pieces: Iterable[bytes], marker: bytes = b"##"
    ) -> "PieceAutomaton":
        """Build from a vocabulary that prefixes continuation pieces with `marker`."""
        marked, unmarked = _split_by_marker(pieces, marker)
        return cls(unmarked, marked)

    def length(self, word: bytes) -> int:
        """Return the word's greedy token count, or 0 if it cannot be tokenized."""
        edges = self._edges
        links = self._links
        pop_counts = self._popped
        node, token_count = _WORD_START, 0
        for byte in word:
            transitions = edges[byte]
            while node not in transitions:
                token_count = token_count + pop_counts[node]
                node = links[node]
                if node == _NOWHERE:
                    return 0
            node = transitions[node]
        while node != _INSIDE_WORD:
            token_count = token_count + pop_counts[node]
            node = links[node]
            if node == _NOWHERE:
                return 0
        return token_count


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each (`doc_id`, `text`) row.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. Null or empty text has zero counts. Null and duplicate ids pass
    through, other columns are ignored, and empty input gives empty output. Requires no shuffle.
    """
    texts = select_id_and_text(docs)
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(automaton)

    def count_batch(batch: pa.Array) -> pa.Array:
        words = TokenizedTexts(batch)
        lengths = np.fromiter(
            map(broadcast_automaton.value.length, to_bytes(words.distinct)), np.int64
        )
        n_unknown = sum_by_group((lengths == 0)[words.codes], words.bounds)
        n_tokens = sum_by_group(lengths[words.codes], words.bounds) + n_unknown
        return pa.StructArray.from_arrays(
            [words.counts, n_tokens, n_unknown], _COUNT_COLUMNS
        )

    counts = map_texts(
        count_batch, "text", ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    )
    return texts.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def _insert(children: list[dict[int, int]], node: int, piece: bytes) -> int:
    for byte in piece:
        if byte not in children[node]:
            children[node][byte] = len(children)
            children.append({})
        node = children[node][byte]
    return node


def _split_by_marker(
    pieces: Iterable[bytes], marker: bytes
) -> tuple[list[bytes], list[bytes]]:
    marked, unmarked = [], []
    for piece in pieces:
        (marked if piece.startswith(marker) else unmarked).append(
            piece.removeprefix(marker)
        )
    return marked, unmarked
