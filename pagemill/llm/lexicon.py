"""Fuzzy matching of words against a lexicon, tolerating misspellings and obfuscation."""

import re
import unicodedata
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

# Common English insults and profanity.
ABUSIVE_TERMS = """
    arsehole asshole bastard bitch bullshit clown cretin cunt dickhead dimwit dipshit disgusting
    douchebag dumbass fuck fucker fucking halfwit idiot idiotic imbecile jackass loser lowlife moron
    moronic motherfucker nitwit pathetic scum scumbag shit shithead slut stupid trash twat wanker
    whore worthless
""".split()

# Separators allowed between the letters of a spelled-out word, as in "i.d.i.o.t".
SEPARATOR_CHARS = " .-_"
# The soft hyphen and zero-width characters.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufe0f\ufeff"
# Leetspeak digits and symbols, followed by Cyrillic homoglyphs of Latin letters.
_HOMOGLYPH_TABLE = str.maketrans(
    "013457@$!" "аеіорсху", "oieastasi" "aeiopcxy", SEPARATOR_CHARS + _INVISIBLE_CHARS
)
_REPEATED_CHAR_PATTERN = re.compile(r"([^*])\1{2,}")
# Wildcard that matches any single letter, as in "id*ot".
MASK_CHAR = "*"
# The automaton's state cache is cleared once it exceeds this many states.
MAX_STATES = 30_000

_ROOT_NODE = 0
_DEAD, _START = 0, 1


def fold(word: str) -> str:
    """Normalise case, compatibility forms (NFKC), homoglyphs, separators and repeated characters.

    Return an empty string for input without letters, such as a number.
    """
    word = word.lower()
    if not (word.isascii() and word.isalpha()):
        word = unicodedata.normalize("NFKC", word)
        if not any(map(str.isalpha, word)):
            return ""
        word = word.lower().strip(MASK_CHAR).translate(_HOMOGLYPH_TABLE)
    return (
        _REPEATED_CHAR_PATTERN.sub(r"\1\1", word)
        if _REPEATED_CHAR_PATTERN.search(word)
        else word
    )


def may_stand_in_word(character: str) -> bool:
    """Return whether the character is a letter, digit, combining mark or invisible character."""
    category = unicodedata.category(character)
    normalised = unicodedata.normalize("NFKC", character)
    is_styled_letter = len(normalised) == 1 and normalised.isalpha()
    return (
        category[0] in "LM"
        or category == "Nd"
        or is_styled_letter
        or character in _INVISIBLE_CHARS
    )


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. Short terms get 0 to avoid false positives."""
    return (len(term) >= 5) + (len(term) >= 8)


class TermMatch(NamedTuple):
    """A matched lexicon ``term`` and its edit distance (``edits``) from the word."""

    edits: int
    term: str


class TermAutomaton:
    """The Levenshtein automata of all terms, intersected with the trie of the terms.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit
    count. States are built lazily and cached, so matching costs one table lookup per letter
    regardless of lexicon size, and most words are rejected after three or four letters. The first
    letter may be accented or transposed with the second. Substituting it is not allowed, because
    that nearly always produces a different word, as in "crash" and "boron".

    Transposing two adjacent letters counts as one edit (Schulz and Mihov, 2002). A state encodes
    a half-completed transposition as the negated id of its target node.
    """

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        # Per node, the maximum edit distance allowed by any term that passes through it.
        self._budgets = [0]
        # Per node, the letter leading to its parent, which completes a transposition.
        self._previous = [""]
        self._terms: dict[int, str] = {}
        for term in terms:
            node = _ROOT_NODE
            for previous_letter, letter in pairwise(["", *term]):
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._budgets.append(0)
                    self._previous.append(previous_letter)
                node = self._children[node][letter]
                self._budgets[node] = max(self._budgets[node], max_edit_distance(term))
            self._terms[node] = term
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        self._matches: list[TermMatch | None] = []
        self._number({})
        self._number({_ROOT_NODE: 0})

    def _number(self, edits_by_node: dict[int, int]) -> int:
        state = frozenset(edits_by_node.items())
        if state not in self._numbers:
            candidates = (
                TermMatch(edits, self._terms[node])
                for node, edits in state
                if node in self._terms
            )
            matches = [
                match
                for match in candidates
                if match.edits <= max_edit_distance(match.term)
            ]
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._moves.append({})
            self._matches.append(min(matches, default=None))
        return self._numbers[state]

    def _move(self, state: int, letter: str) -> int:
        edits_by_node: dict[int, int] = {}
        unaccented = unicodedata.normalize("NFD", letter)[0]

        def visit(node: int, edits: int) -> None:
            if edits < edits_by_node.get(node, self._budgets[node] + 1):
                edits_by_node[node] = edits
                for skipped_child in self._children[node].values():
                    visit(skipped_child, edits + 1)

        for node, edits in self._states[state]:
            if node < 0:
                if letter == self._previous[-node]:
                    visit(-node, edits)
                continue
            visit(node, edits + 1)
            for expected, child in self._children[node].items():
                if node != _ROOT_NODE or expected in (letter, unaccented):
                    visit(child, edits + (letter not in (expected, MASK_CHAR)))
                transposed_node = self._children[child].get(letter)
                if transposed_node and edits < self._budgets[transposed_node]:
                    edits_by_node[-transposed_node] = edits + 1
        self._moves[state][letter] = next_state = self._number(edits_by_node)
        return next_state

    def match(self, word: str) -> TermMatch | None:
        """Return the closest term within its allowed edit distance of a folded word, or None."""
        if len(self._states) > MAX_STATES:
            self._forget()
        state, transitions = _START, self._moves
        for letter in word:
            next_state = transitions[state].get(letter)
            state = self._move(state, letter) if next_state is None else next_state
            if state == _DEAD:
                return None
        return self._matches[state]
