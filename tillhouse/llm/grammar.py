"""A weighted finite-state grammar for scoring abusive clauses.

Five small transducers over word classes are composed into one. Weights are multiplied across the
composition and summed over a clause: each insult or threat contributes the weight of its arc,
and the arc that closes the clause scales the total.
"""

from collections.abc import Callable, Hashable
from functools import reduce

# Word classes. HARM is a violent verb, which only the threat transducer can turn into a THREAT.
WORD = "word"
INSULT = "insult"
HARM = "harm"
THREAT = "threat"
BOOSTER = "booster"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
STOP = "stop"
END = "end"

ABUSE_SYMBOLS = (INSULT, THREAT)
CLAUSE_DELIMITERS = (QUOTE, PAUSE, STOP, END)
SYMBOLS = (
    WORD,
    HARM,
    BOOSTER,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    *ABUSE_SYMBOLS,
    *CLAUSE_DELIMITERS,
)

_BOOST_WEIGHT = 1.25
_NEGATION_WEIGHT = 0.1
_REPORTED_SPEECH_WEIGHT = 0.2
# Clause multipliers, keyed by (most severe abuse type, whether the clause has a target).
_TARGET_WEIGHTS = {(INSULT, True): 2.0, (THREAT, True): 2.5, (THREAT, False): 0.2}
# Number of tokens in the scope of an intent or negation word.
_SCOPE_TOKENS = 4

# (next state, output symbol, weight)
Arc = tuple[Hashable, str, float]


class Transducer:
    """A deterministic weighted transducer, stored as a table of all arcs reachable via ``step``.

    States are numbered from 0, the start state.
    """

    def __init__(self, start: Hashable, step: Callable[[Hashable, str], Arc]) -> None:
        states, state_ids = [start], {start: 0}
        self.arcs: list[dict[str, Arc]] = []
        for state in states:
            self.arcs.append({})
            for symbol in SYMBOLS:
                next_state, output, weight = step(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                self.arcs[-1][symbol] = state_ids[next_state], output, weight

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def step(state: tuple[int, int], symbol: str) -> Arc:
            first_state, intermediate, first_weight = self.arcs[state[0]][symbol]
            second_state, output, second_weight = other.arcs[state[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((0, 0), step)


def _insult_transition(boosted: bool, symbol: str) -> Arc:
    """Boost an insult that directly follows another insult or an intensifier such as "utter"."""
    return (
        symbol in (BOOSTER, INSULT),
        symbol,
        _BOOST_WEIGHT if boosted and symbol == INSULT else 1.0,
    )


def _threat_transition(reach: int, symbol: str) -> Arc:
    """Tag a violent verb as a threat if in an intent word's scope or an opening imperative."""
    if symbol == HARM:
        return 0, THREAT if reach else WORD, 1.0
    if symbol == INTENT:
        return _SCOPE_TOKENS, symbol, 1.0
    return 1 if symbol in CLAUSE_DELIMITERS else max(reach - 1, 0), symbol, 1.0


def _target_transition(state: tuple[str | None, bool], symbol: str) -> Arc:
    """Boost a clause that mentions a target, either before or after the abuse."""
    if symbol in CLAUSE_DELIMITERS:
        return (None, False), symbol, _TARGET_WEIGHTS.get(state, 1.0)
    most_severe, has_target = state
    if symbol in ABUSE_SYMBOLS and most_severe != THREAT:
        most_severe = symbol
    return (most_severe, has_target or symbol == TARGET), symbol, 1.0


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Downweight abuse within the scope of a negation in the same clause."""
    if symbol == NEGATION:
        return _SCOPE_TOKENS, symbol, 1.0
    if symbol in ABUSE_SYMBOLS:
        return reach, symbol, _NEGATION_WEIGHT if reach else 1.0
    return 0 if symbol in CLAUSE_DELIMITERS else max(reach - 1, 0), symbol, 1.0


def _reported_speech_transition(state: tuple[bool, bool], symbol: str) -> Arc:
    """Downweight abuse inside quotes or between a reporting verb and the end of the sentence."""
    quoted, reported = state
    weight = (
        _REPORTED_SPEECH_WEIGHT
        if symbol in ABUSE_SYMBOLS and (quoted or reported)
        else 1.0
    )
    ends_scope = symbol in (STOP, END) or (symbol == QUOTE and quoted)
    quoted = symbol != END and quoted != (symbol == QUOTE)
    return (quoted, symbol == REPORT or (reported and not ends_scope)), symbol, weight


def build_abuse_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported speech transducers, in order."""
    transducers = [
        Transducer(False, _insult_transition),
        Transducer(1, _threat_transition),
        Transducer((None, False), _target_transition),
        Transducer(0, _negation_transition),
        Transducer((False, False), _reported_speech_transition),
    ]
    return reduce(Transducer.compose, transducers)
