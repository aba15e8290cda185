"""A grammar for detecting verbal attacks: five weighted transducers over one clause, composed into one machine.

The insult and threat transducers may each tag a word as the clause's candidate attack. Negation and reported
speech down-weight an attack in their scope. The target transducer accepts exactly one attack, at full weight
only if the clause contains a target.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce

from hearthbook.llm.transducers import Arc, Machine, Transducer


class WordRole(IntEnum):
    """The role of a word in a clause."""

    PLAIN = 0
    INSULT = 1
    THREAT = 2
    TARGET = 3
    NEGATION = 4
    REPORT = 5
    INTENT = 6


# Output symbols for a candidate insult or threat, and the symbol the last transducer emits for either.
_AN_INSULT = "an insult"
_A_THREAT = "a threat"
ATTACK = "attack"

# Seed lexicon in English, German, French and Spanish. An apostrophe ends a token, so "isn't" is listed as "isn".
LEXICON = {
    WordRole.INSULT: """
        idiot idiots moron morons imbecile cretin stupid dumb loser losers scum bastard jerk asshole worthless pathetic
        dummkopf trottel arschloch abschaum crétin connard abruti imbécile idiota imbécil estúpido estúpida escoria
    """,
    WordRole.THREAT: "kill murder stab strangle shoot hurt töten umbringen tuer étrangler matar matarte apuñalar",
    WordRole.TARGET: """
        you your yourself he him she her they them
        du dich dir ihr euch tu toi te vous tú eres usted ustedes
    """,
    WordRole.NEGATION: """
        not no never nobody cannot isn aren wasn weren don doesn didn won wouldn ain
        nicht kein keine nie niemals pas jamais nunca jamás
    """,
    WordRole.REPORT: """
        said says called wrote claimed shouted quoted reported according
        sagte nannte schrieb dit traité écrit dijo llamó escribió
    """,
    WordRole.INTENT: "will ll shall gonna going should werde werden vais allons voy vamos",
}


@dataclass(frozen=True)
class GrammarConfig:
    """Weights for matches weaker than a direct, targeted attack, and the negation scope in words."""

    untargeted_insult: float = 0.8
    untargeted_threat: float = 0.3
    threat_without_intent: float = 0.4
    negated: float = 0.15
    reported: float = 0.35
    negation_scope: int = 3

    def machine(self) -> Machine:
        cascade = [
            self._insult(),
            self._threat(),
            self._negation(),
            self._reported_speech(),
            self._target(),
        ]
        return reduce(Transducer.then, cascade).expand(
            [role.value for role in WordRole]
        )

    def _insult(self) -> Transducer:
        def arcs(state: None, symbol: int) -> Iterator[Arc]:
            yield state, symbol, 1.0
            if symbol == WordRole.INSULT:
                yield state, _AN_INSULT, 1.0

        return Transducer(None, arcs)

    def _threat(self) -> Transducer:
        def arcs(has_intent: bool, symbol: int | str) -> Iterator[Arc]:
            yield has_intent or symbol == WordRole.INTENT, symbol, 1.0
            if symbol == WordRole.THREAT:
                yield has_intent, _A_THREAT, (
                    1.0 if has_intent else self.threat_without_intent
                )

        return Transducer(False, arcs)

    def _negation(self) -> Transducer:
        def arcs(scope: int, symbol: int | str) -> Iterator[Arc]:
            remaining = (
                self.negation_scope
                if symbol == WordRole.NEGATION
                else max(scope - 1, 0)
            )
            yield remaining, symbol, (
                self.negated if scope and symbol in (_AN_INSULT, _A_THREAT) else 1.0
            )

        return Transducer(0, arcs)

    def _reported_speech(self) -> Transducer:
        def arcs(is_reported: bool, symbol: int | str) -> Iterator[Arc]:
            weight = (
                self.reported
                if is_reported and symbol in (_AN_INSULT, _A_THREAT)
                else 1.0
            )
            yield is_reported or symbol == WordRole.REPORT, symbol, weight

        return Transducer(False, arcs)

    def _target(self) -> Transducer:
        untargeted_weights = {
            None: 0.0,
            _AN_INSULT: self.untargeted_insult,
            _A_THREAT: self.untargeted_threat,
        }

        def arcs(state: tuple[str | None, bool], symbol: int | str) -> Iterator[Arc]:
            attack, has_target = state
            if symbol not in (_AN_INSULT, _A_THREAT):
                yield (attack, has_target or symbol == WordRole.TARGET), symbol, 1.0
            elif attack is None:
                yield (symbol, has_target), ATTACK, 1.0

        return Transducer(
            (None, False),
            arcs,
            lambda state: 1.0 if all(state) else untargeted_weights[state[0]],
        )
