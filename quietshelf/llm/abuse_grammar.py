"""A clause-level abuse grammar, built from five composed transducers over token roles.

The first two can label a token as an attack. The others adjust an attack's weight by context:
whether it is targeted, negated or reported speech. A path can also skip an attack, so one cancelled
by its context contributes nothing, and a harmless clause scores 0.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from quietshelf.llm.transducers import Arc, Transducer, compose

# Weights are on a log-odds scale. Stated intent to harm is a threat only if it has a target.
THREAT_WEIGHT = 6.0
TARGET_WEIGHT = 2.0
NEGATION_WEIGHT = -20.0
REPORTED_SPEECH_WEIGHT = -4.0

ATTACK_TYPES = ("insult", "threat")


class Token(NamedTuple):
    """A word's role, its weight if it is abusive, and the tags added by the grammar."""

    role: str
    strength: float = 0.0
    marks: tuple[str, ...] = ()

    def marked(self, tag: str) -> "Token":
        return self._replace(marks=(*self.marks, tag))


def _insults(state: None, token: Token) -> Iterator[Arc]:
    yield Arc(state, token)
    if token.role == "abusive":
        yield Arc(state, Token("insult"), token.strength)


def _threat_arcs(announced: bool, token: Token) -> Iterator[Arc]:
    """Match a harm verb that follows an intent word, as in "I will really hurt ..."."""
    intent_continues = announced and token.role in ("filler", "negation", "target")
    yield Arc(token.role == "intent" or intent_continues, token)
    if announced and token.role == "harm":
        yield Arc(False, Token("threat"), THREAT_WEIGHT)


def _target_arcs(state: str, token: Token) -> Iterator[Arc]:
    """Match a target before an attack ("you are a ...") or require one after it ("... you")."""
    if token.role == "target":
        yield Arc("named", token)
    elif token.role in ("filler", "negation", "intent"):
        yield Arc(state, token)
    elif token.role in ATTACK_TYPES:
        yield Arc(
            "named" if state == "named" else "owed",
            token.marked("targeted"),
            TARGET_WEIGHT,
        )
        if token.role == "insult" and state == "none":
            yield Arc("none", token)
    elif state != "owed":
        yield Arc("none", token)


def _negation_arcs(denying: bool, token: Token) -> Iterator[Arc]:
    """Downweight negated attacks. Negation scope spans filler, intent, abusive and attack roles."""
    if denying and token.role in ATTACK_TYPES:
        yield Arc(True, token.marked("negated"), NEGATION_WEIGHT)
    else:
        negation_continues = denying and token.role in ("filler", "intent", "abusive")
        yield Arc(token.role == "negation" or negation_continues, token)


def _reported_speech_arcs(state: str, token: Token) -> Iterator[Arc]:
    """Downweight attacks inside quotation marks or after a reporting verb."""
    if token.role == "quote":
        yield Arc("own" if state == "quoted" else "quoted", token)
    elif token.role == "saying" and state == "own":
        yield Arc("indirect", token)
    elif token.role in ATTACK_TYPES and state != "own":
        yield Arc(state, token.marked("reported"), REPORTED_SPEECH_WEIGHT)
    else:
        yield Arc(state, token)


def grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers."""
    transducers = [
        Transducer(None, _insults),
        Transducer(False, _threat_arcs),
        Transducer("none", _target_arcs, lambda state: state != "owed"),
        Transducer(False, _negation_arcs),
        Transducer("own", _reported_speech_arcs),
    ]
    return reduce(compose, transducers)
