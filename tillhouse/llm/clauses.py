"""Detect abusive clauses by classifying words with a lexicon and scoring them with the grammar."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick

from tillhouse.llm import grammar

# A lexicon entry ending in this wildcard matches any longer word with that prefix.
STEM_WILDCARD = "*"
STEM_LENGTHS = range(3, 9)

# Common words of each class: English first, then some German, French and Spanish.
_WORDS_BY_CLASS = {
    grammar.INSULT: """
        asshole assholes bastard bastards bitch clown clowns coward creep cretin disgusting dumb
        dumbass filth fool fools freak garbage idiot idiotic idiots imbecile jerk loser losers moron
        moronic morons pathetic prick scum scumbag slut stupid trash ugly vermin whore worthless
        abschaum arschloch dummkopf trottel abruti connard crétin imbécile ordure
        estúpido gilipollas idiota imbécil pendejo""",
    grammar.HARM: """
        beat burn choke destroy hang hurt kill murder punch rape shoot slap stab strangle torture
        töten umbringen frapper tuer golpear matar""",
    grammar.BOOSTER: "absolute bloody complete damn fucking such total totally utter utterly",
    grammar.INTENT: """
        deserve deserves go going gonna i'll shall should wanna want we'll will
        werde werden allons vais vamos voy""",
    grammar.TARGET: """
        he he's her him she she's them they they're you you're your yourself yourselves
        bist dich euch toi tu vous eres tú usted""",
    grammar.NEGATION: """
        ain't aren't can't didn't doesn't don't hardly isn't neither never no nobody nor not wasn't
        weren't won't wouldn't kein keine nicht nie jamais pas nunca""",
    grammar.REPORT: """
        alleged called calling calls claimed claims posted quoted reported said says shouted told
        wrote yelled nannte sagte disait dit dijo llamó""",
    grammar.PAUSE: ", ; : although because but however whereas aber mais pero",
    grammar.STOP: ". ! ?",
    grammar.QUOTE: '" “ ” „ « »',
}
_TOKEN_PATTERN = re.compile(r"""[^\W\d_]+(?:['’][^\W\d_]+)?|[,;:.!?"“”„«»]|$""")


class Clause(NamedTuple):
    """A character span with its matched lexicon entries and their grammar weights."""

    start: int
    end: int
    kind: str
    hits: list[tuple[str, float]]


def default_lexicon() -> dict[str, str]:
    """Return the built-in word-to-class mapping, which requires no training."""
    return {
        word: symbol
        for symbol, words in _WORDS_BY_CLASS.items()
        for word in words.split()
    }


class ClauseFinder:
    """Finds abusive clauses using the built-in lexicon plus extra ``insults`` (words or stems)."""

    def __init__(self, insults: Iterable[str] = ()) -> None:
        self._arcs = grammar.build_abuse_grammar().arcs
        self._classes = dict.fromkeys(insults, grammar.INSULT) | default_lexicon()
        self._classes[""] = grammar.END
        self._stem_starts = {
            e[: STEM_LENGTHS[0]] for e in self._classes if e.endswith(STEM_WILDCARD)
        }
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry, symbol in self._classes.items():
            if symbol in (grammar.INSULT, grammar.HARM):
                self._triggers.add_word(entry.removesuffix(STEM_WILDCARD))
        self._triggers.make_automaton()

    def _entry(self, word: str) -> str | None:
        """Return the exact lexicon entry for ``word``, else its longest matching stem, if any."""
        if word in self._classes:
            return word
        if word[: STEM_LENGTHS[0]] not in self._stem_starts:
            return None
        stems = (
            word[:size] + STEM_WILDCARD
            for size in reversed(STEM_LENGTHS)
            if size < len(word)
        )
        return next((stem for stem in stems if stem in self._classes), None)

    def _may_match(self, line: str) -> bool:
        """Check whether a word starts with an insult or violent verb; other lines cannot score."""
        lowered = f" {line.lower()}"
        matches = self._triggers.iter(lowered)
        return any(
            not lowered[end_index - length].isalpha() for end_index, length in matches
        )

    def _line_clauses(self, line: str, offset: int) -> Iterator[Clause]:
        state, start, kind, hits = 0, None, grammar.INSULT, []
        for token in _TOKEN_PATTERN.finditer(line):
            entry = self._entry(token[0].lower().replace("’", "'"))
            state, symbol, weight = self._arcs[state][
                self._classes.get(entry, grammar.WORD)
            ]
            if symbol in grammar.CLAUSE_DELIMITERS:
                if hits:
                    scaled_hits = [
                        (hit, hit_weight * weight) for hit, hit_weight in hits
                    ]
                    yield Clause(
                        offset + start, offset + token.start(), kind, scaled_hits
                    )
                start, kind, hits = None, grammar.INSULT, []
                continue
            start = token.start() if start is None else start
            if symbol in grammar.ABUSE_SYMBOLS:
                hits.append((entry, weight))
                kind = symbol if symbol == grammar.THREAT else kind

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield the clauses containing an insult or threat. The transducer resets on each line."""
        offset = 0
        for line in text.split("\n"):
            if self._may_match(line):
                yield from self._line_clauses(line, offset)
            offset += len(line) + 1
