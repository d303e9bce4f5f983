"""Fuzzy matching of words against a lexicon, with each match weighted by its context.

The lexicon is stored as a trie and intersected with a Levenshtein automaton, so each state is a set of (trie node,
edits) pairs. States are built lazily and cached in a transition table, which NumPy uses to advance all words in a
block at once. See Schulz and Mihov, "Fast String Correction with Levenshtein Automata" (2002).
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from barwright.llm.characters import TextBlock, iter_text_blocks

# Suffix that marks a term as a stem, which matches any longer word with that prefix.
STEM_WILDCARD = "*"
# Digits and symbols commonly substituted for letters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_DEAD, _START, _UNKNOWN = 0, 1, -1
# The transition table is reset once it exceeds this many entries.
_MAX_TRANSITIONS = 4_000_000

_CUE_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]")
_OPENING_QUOTE_PATTERN = re.compile(r"""(?:[“„«]|(?<!\S)["'‘](?!\s))[^"“”„«»\n]*\Z""")
_CLOSING_QUOTE_PATTERN = re.compile(r"""[^"“”„«»\n]*?(?:[”“»]|(?<!\s)["'’](?!\w))""")


class Term(NamedTuple):
    """A word or stem with its abuse weights for exact and fuzzy matches.

    A weight of 0 allowlists a benign word so that it is not matched as a misspelling of another term.
    """

    spelling: str
    weight: float = 6.0
    misspelt_weight: float = 4.0

    @property
    def allowed_edits(self) -> int:
        """Maximum edit distance: 1 for five to eight letters and 2 for nine or more. Stems allow no edits."""
        if self.misspelt_weight <= 0 or self.spelling.endswith(STEM_WILDCARD):
            return 0
        return min((len(self.spelling) - 1) // 4, 2)


@dataclass(frozen=True)
class ContextWindow:
    """Distinguishes quoted or reported terms from those directed at a person.

    A match's weight is multiplied by ``quoted`` inside quotation marks or on a line that starts with ``>``, by
    ``reported`` if the preceding ``words`` tokens in its sentence include a reporting or negation cue, and otherwise
    by ``aimed`` if the window on either side includes a second-person cue.
    """

    words: int = 5
    characters: int = 120
    quoted: float = 0.1
    reported: float = 0.3
    aimed: float = 1.5
    reporting_cues: frozenset[str] = frozenset(
        "called calling calls never quote quoted said saying says slur term word words writes wrote".split()
    )
    addressing_cues: frozenset[str] = frozenset("u ur you your yours yourself".split())

    def factor(self, text: str, start: int, end: int) -> float:
        """Return the weight multiplier for the match at ``text[start:end]``. ``text`` must begin with a newline."""
        _, line_break, before = text[
            max(start - self.characters, 0) : start
        ].rpartition("\n")
        after = text[end : end + self.characters]
        if (line_break and before.startswith(">")) or (
            _OPENING_QUOTE_PATTERN.search(before)
            and _CLOSING_QUOTE_PATTERN.match(after)
        ):
            return self.quoted
        words_before = _CUE_WORD_PATTERN.findall(
            _SENTENCE_END_PATTERN.split(before)[-1].lower()
        )[-self.words :]
        words_after = _CUE_WORD_PATTERN.findall(
            _SENTENCE_END_PATTERN.split(after, maxsplit=1)[0].lower()
        )[: self.words]
        if not self.reporting_cues.isdisjoint(words_before):
            return self.reported
        return (
            1.0
            if self.addressing_cues.isdisjoint(words_before + words_after)
            else self.aimed
        )


def plain_letter(character: str) -> str:
    """Normalize a character by decoding leetspeak and lowercasing. Non-word characters become a space."""
    if character in _LEETSPEAK_MAP:
        return _LEETSPEAK_MAP[character]
    return character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "


def extract_distinct_words(texts: list[str]) -> Iterator[set[str]]:
    """Yield the distinct words in each text, using the same normalization as the automaton."""
    for block in iter_text_blocks(
        texts, lambda character: ord(plain_letter(character))
    ):
        normalized = block.symbols.astype("<u4").tobytes().decode("utf-32-le")
        for start, end in zip(block.bounds, block.bounds[1:], strict=False):
            yield set(normalized[start:end].split(" ")) - {""}


class LexiconAutomaton:
    """Matches each word to the closest term within that term's edit limit, preferring whole words over stems."""

    def __init__(self, terms: Sequence[Term]) -> None:
        self.terms = terms
        # Symbol 0 is the word separator, and 1 represents any letter that is not in the lexicon.
        self._letters = [
            " ",
            "",
            *sorted(
                {letter for term in terms for letter in term.spelling}
                - {STEM_WILDCARD, " "}
            ),
        ]
        self._symbols = {letter: symbol for symbol, letter in enumerate(self._letters)}
        self._children = [{}]
        self._edits_below = [0]
        self._term_at = {}
        for term_index, term in enumerate(terms):
            self._term_at[self._insert(term)] = term_index
        self._forget_states()

    def scan(
        self, texts: list[str], context: ContextWindow
    ) -> Iterator[tuple[int, list[dict]]]:
        """Yield each text's word count and its matches against terms with a positive weight."""
        for block in iter_text_blocks(
            texts, lambda character: self._symbols.get(plain_letter(character), 1)
        ):
            in_word = block.symbols != 0
            starts, ends = (
                np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T + 1
            )
            matches = [[] for _ in range(len(block))]
            for word_index, term_index, edits in self._accepted(block, starts):
                term = self.terms[term_index]
                start = int(starts[word_index])
                end = int(ends[word_index])
                text_index = block.bounds.searchsorted(start) - 1
                text_offset = int(block.bounds[text_index]) + 1
                matches[text_index].append(
                    {
                        "start": start - text_offset,
                        "end": end - text_offset,
                        "spelling": "".join(map(plain_letter, block.joined[start:end])),
                        "term": term.spelling,
                        "edits": edits,
                        "weight": term.misspelt_weight if edits else term.weight,
                        "context": context.factor(block.joined, start, end),
                    }
                )
            yield from zip(
                np.diff(starts.searchsorted(block.bounds)).tolist(),
                matches,
                strict=True,
            )

    def _accepted(self, block: TextBlock, starts: np.ndarray) -> list[list[int]]:
        """Return [word index, term index, edits] for each match, pruning words as soon as no term can match."""
        if len(self._states) * len(self._letters) > _MAX_TRANSITIONS:
            self._forget_states()
        final_states = np.full(len(starts), _DEAD)
        word_indices = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START)
        while len(word_indices):
            states = self._advance(states, block.symbols.take(positions))
            positions = positions + 1
            has_ended = block.symbols.take(positions) == 0
            final_states[word_indices[has_ended]] = states[has_ended]
            active = np.flatnonzero((states != _DEAD) & ~has_ended)
            word_indices = word_indices.take(active)
            positions = positions.take(active)
            states = states.take(active)
        matched = np.flatnonzero(self._verdicts[final_states, 0] != _UNKNOWN)
        return np.column_stack(
            [matched, self._verdicts[final_states[matched]]]
        ).tolist()

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        flat_indices = states * len(self._letters) + symbols
        for flat_index in np.unique(
            flat_indices[self._table.take(flat_indices) == _UNKNOWN]
        ).tolist():
            state_id, symbol = divmod(flat_index, len(self._letters))
            next_state_id = self._state_of(
                self._after(self._states[state_id], self._letters[symbol])
            )
            self._table[state_id, symbol] = next_state_id
        return self._table.take(flat_indices)

    def _after(
        self, state: frozenset[tuple[int, int]], letter: str
    ) -> list[tuple[int, int]]:
        """Return the (node, edits) pairs reached by consuming ``letter`` as an insertion, match or substitution."""
        moves = [(node, edits + 1) for node, edits in state]
        for node, edits in state:
            moves += [
                (child, edits + (label not in (letter, STEM_WILDCARD)))
                for label, child in self._children[node].items()
            ]
        return moves

    def _state_of(self, moves: list[tuple[int, int]]) -> int:
        """Get or create the state ID for ``moves`` and all positions reachable from them by deletions."""
        min_edits = {}
        while moves:
            node, edits = moves.pop()
            if edits < min_edits.get(node, self._edits_below[node] + 1):
                min_edits[node] = edits
                moves += [(child, edits + 1) for child in self._children[node].values()]
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            if state_id == len(self._table):
                self._table, self._verdicts = (
                    np.concatenate([table, np.full_like(table, _UNKNOWN)])
                    for table in (self._table, self._verdicts)
                )
            self._verdicts[state_id] = self._verdict(state)
        return self._numbers[state]

    def _verdict(self, state: frozenset[tuple[int, int]]) -> tuple[int, int]:
        """Return the term index and edit distance of the best match for a word that ends in this state."""
        candidates = []
        for node, edits in state:
            if (term_index := self._term_at.get(node)) is not None and edits <= (
                term := self.terms[term_index]
            ).allowed_edits:
                is_stem = term.spelling.endswith(STEM_WILDCARD)
                candidates.append(
                    (
                        edits,
                        is_stem,
                        -len(term.spelling) * is_stem,
                        -term.weight,
                        term_index,
                    )
                )
        if not candidates:
            return _UNKNOWN, 0
        edits, *_, term_index = min(candidates)
        return (term_index if self.terms[term_index].weight > 0 else _UNKNOWN), edits

    def _insert(self, term: Term) -> int:
        path = [0]
        for letter in term.spelling:
            node = self._children[path[-1]].setdefault(letter, len(self._children))
            if node == len(self._children):
                self._children.append(
                    {STEM_WILDCARD: node} if letter == STEM_WILDCARD else {}
                )
                self._edits_below.append(0)
            path.append(node)
        for node in path:
            self._edits_below[node] = max(self._edits_below[node], term.allowed_edits)
        return path[-1]

    def _forget_states(self) -> None:
        self._states, self._numbers = [], {}
        self._table, self._verdicts = np.full(
            (2, len(self._letters)), _UNKNOWN
        ), np.full((2, 2), _UNKNOWN)
        self._state_of([])
        self._state_of([(0, 0)])
