"""A weighted grammar for scoring abusive clauses, composed of five finite-state transducers.

Tokens are mapped to word classes. The insult and threat transducers emit ABUSE at the end of each
pattern match. Negation and reported speech down-weight any ABUSE within their scope, and the
target transducer applies an end-of-clause weight if the clause targets someone. A clause's score
is the sum of its match weights multiplied by its end-of-clause weight.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from halfspace.llm.transducers import Arc, Transducer

_ALPHABET = range(15)
(
    WORD,
    INSULT,
    DEMEANING,
    INTENSIFIER,
    TARGET,
    COPULA,
    INTENT,
    VIOLENCE,
    PERISH,
    NEGATOR,
) = range(10)
REPORT, QUOTE, STOP, LINE_END, ABUSE = range(10, 15)

# English lexicon by word class. DEMEANING words count as insults only when applied to a person.
_WORDS = {
    INSULT: """asshole assholes bastard bastards bitch cretin cretins dumbass halfwit idiot idiotic
        idiots imbecile imbeciles jackass moron moronic morons scum scumbag stupid""",
    DEMEANING: """clown clowns coward creep disgrace disgusting dumb filth fool fools freak garbage
        jerk liar loser losers parasite pathetic pig rat trash ugly useless vermin worthless""",
    INTENSIFIER: "absolute complete damn filthy fucking total utter",
    TARGET: "he her him she them they u y'all ya you your yourself yourselves",
    COPULA: "'re 's are is look looks sound sounds was were",
    INTENT: "'ll deserve deserves going gonna hope must shall should wanna want will wish wo",
    VIOLENCE: "behead choke hang hurt kill lynch murder punch shoot stab strangle torture",
    PERISH: "die hanged killed lynched rot",
    NEGATOR: "hardly n't neither never no nobody nor not",
    REPORT: "allegedly called claimed claims quoted reported said says shouted told wrote yelled",
    QUOTE: '" “ ” « »',
    STOP: ". ! ? ; but",
}
_TOKEN = re.compile(r"""\w+(?:'\w+)*|[.!?;"“”«»\n]""")
_CLITICS = ("n't", "'ll", "'re", "'s")
# Prefix length for language-independent stemming by truncation.
STEM_LETTERS = 5

# The scope of a pattern or negation in words, followed by the grammar weights.
_SCOPE_WORDS = 3
_INTENSIFIED = 1.5
_THREAT = 3.0
_AIMED = 2.0
_NEGATED = 0.05
_REPORTED = 0.1


def tokenize(text: str | None) -> list[str]:
    return _TOKEN.findall((text or "").lower().replace("’", "'"))


def extract_terms(text: str | None) -> set[str]:
    """Return the distinct tokens in a text, plus stems of the longer ones, such as ``idiot*``."""
    tokens = set(tokenize(text))
    return tokens | {
        f"{token[:STEM_LETTERS]}*" for token in tokens if len(token) >= STEM_LETTERS
    }


def is_stem(term: str) -> bool:
    return term.endswith("*")


def _insult_transition(state: tuple[int, bool], symbol: int) -> Arc:
    """Match INSULT, TARGET COPULA .. DEMEANING, or TARGET DEMEANING.

    A preceding INTENSIFIER increases the weight. The state tracks how many more words can
    describe a target, or -1 immediately after a TARGET.
    """
    reach, intensified = state
    if symbol == INSULT or (symbol == DEMEANING and reach):
        return Arc((max(reach, 1), False), ABUSE, _INTENSIFIED if intensified else 1.0)
    if symbol == TARGET:
        return Arc((-1, False), symbol)
    if symbol == COPULA and reach < 0:
        return Arc((_SCOPE_WORDS, False), symbol)
    if symbol in (INTENSIFIER, NEGATOR):
        return Arc((reach, symbol == INTENSIFIER), symbol)
    return Arc((max(reach - 1, 0) if symbol == WORD else 0, False), symbol)


def _threat_transition(state: tuple[tuple[int, ...], int], symbol: int) -> Arc:
    """Match INTENT VIOLENCE TARGET, or TARGET and INTENT in any order before PERISH; allow gaps."""
    prefix, reach = state
    if symbol not in (INTENT, VIOLENCE, TARGET, PERISH):
        expired = reach <= 1 or symbol in (STOP, LINE_END)
        return Arc(((), 0) if expired else (prefix, reach - 1), symbol)
    prefix = prefix if prefix[-1:] == (symbol,) else (*prefix, symbol)
    patterns = (
        (INTENT, VIOLENCE, TARGET),
        (TARGET, INTENT, PERISH),
        (INTENT, TARGET, PERISH),
    )
    if prefix in patterns:
        return Arc(((), 0), ABUSE, _THREAT)
    while prefix and not any(pattern[: len(prefix)] == prefix for pattern in patterns):
        prefix = prefix[1:]
    return Arc((prefix, _SCOPE_WORDS if prefix else 0), symbol)


def _target_transition(aimed: bool, symbol: int) -> Arc:
    if symbol in (STOP, LINE_END):
        return Arc(False, symbol, _AIMED if aimed else 1.0)
    return Arc(aimed or symbol == TARGET, symbol)


def _negation_transition(reach: int, symbol: int) -> Arc:
    """Down-weight ABUSE for a few ordinary words after a NEGATOR; a second NEGATOR cancels this."""
    if symbol == NEGATOR:
        return Arc(0 if reach else _SCOPE_WORDS, symbol)
    if symbol in (STOP, LINE_END):
        return Arc(0, symbol)
    weight = _NEGATED if reach and symbol == ABUSE else 1.0
    return Arc(max(reach - (symbol == WORD), 0), symbol, weight)


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    """Down-weight ABUSE in reported speech (to clause end) or quotes (at most to line end)."""
    reported, quoted = state
    weight = _REPORTED if symbol == ABUSE and (reported or quoted) else 1.0
    reported = (reported or symbol == REPORT) and symbol not in (STOP, LINE_END)
    return Arc(
        (reported, quoted != (symbol == QUOTE) and symbol != LINE_END), symbol, weight
    )


class AbuseGrammar:
    """The composed transducer and its lexicon.

    ``insults`` adds terms in any language, in the format returned by ``extract_terms``. Stems match
    by prefix, excluding words that are already in the lexicon or in ``allowlist``.
    """

    def __init__(self, insults: Sequence[str] = (), allowlist: Sequence[str] = ()):
        stages = [
            Transducer(_ALPHABET, False, _target_transition),
            Transducer(_ALPHABET, (0, False), _insult_transition),
            Transducer(_ALPHABET, ((), 0), _threat_transition),
            Transducer(_ALPHABET, 0, _negation_transition),
            Transducer(_ALPHABET, (False, False), _reported_speech_transition),
        ]
        composed = reduce(Transducer.compose, stages)
        self._arcs = [
            [tuple(outgoing[symbol]) for symbol in _ALPHABET]
            for outgoing in composed.arcs
        ]

        classes = {
            word: symbol for symbol, words in _WORDS.items() for word in words.split()
        }
        classes = dict.fromkeys(allowlist, WORD) | classes
        for word in insults:
            if classes.get(word, WORD) in (WORD, DEMEANING):
                classes[word] = INSULT
        self._symbols = {
            word: (symbol,) for word, symbol in (classes | {"\n": LINE_END}).items()
        }
        for stem in (
            *classes,
            "i",
            "we",
            "ca",
            "do",
            "does",
            "did",
            "would",
            "could",
            "ai",
        ):
            for clitic in _CLITICS:
                self._symbols.setdefault(
                    stem + clitic, (classes.get(stem, WORD), classes[clitic])
                )
        triggers = (INSULT, DEMEANING, VIOLENCE, PERISH)
        self._cores = {
            word for word, symbols in self._symbols.items() if symbols[0] in triggers
        }
        self._stems = tuple(term[:-1] for term in insults if is_stem(term))

    def clause_weights(self, tokens: list[str]) -> list[float]:
        """Return the weight of each clause that matches a pattern."""
        stem_matches = self._stems and {
            token for token in tokens if token.startswith(self._stems)
        }
        if not stem_matches and self._cores.isdisjoint(tokens):
            return []
        weights, match_weight, state = [], 0.0, 0
        for token in (*tokens, "\n"):
            for symbol in self._symbols.get(token) or (
                INSULT if token in stem_matches else WORD,
            ):
                state, output, weight = self._arcs[state][symbol]
                if output == ABUSE:
                    match_weight += weight
                elif match_weight and output in (STOP, LINE_END):
                    weights.append(match_weight * weight)
                    match_weight = 0.0
        return weights
