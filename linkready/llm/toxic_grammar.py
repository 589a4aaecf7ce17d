"""A grammar for scoring toxic clauses, composed from five weighted finite-state transducers.

The input is a clause's sequence of word roles. Each transducer consumes the previous one's output
and assigns every word a factor. The first two detect insults and threats, and the rest weight them
by whether they have a target, are negated, or are reported speech. A word's weight is the product
of its factors, which is 0 unless it completes an attack. A clause's weight sums over its words.
"""

import json
from collections.abc import Callable, Hashable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ROLES = (
    "other",
    "insult",
    "boost",
    "harm",
    "intent",
    "target",
    "negation",
    "report",
    "quote",
)
OTHER, INSULT, BOOST, HARM, INTENT, TARGET, NEGATION, REPORT, QUOTE = ROLES
ABUSE = "abuse"
THREAT = "threat"
VOW = "vow"
ATTACK = "attack"

# Number of words after a cue that fall within its scope.
CUE_SCOPE_WORDS = 4
BOOSTED = 1.5
INTENDED = 1.5
TARGETED = 2.0
NEGATED = 0.05
REPORTED = 0.15

# Words with a fixed role in English, German, French and Spanish. More insults come from labels.
CUE_WORDS = {
    INSULT: """idiot idiots moron morons imbecile stupid loser losers scum bastard asshole bitch
        jerk dummkopf trottel arschloch abschaum connard crétin imbécile salaud idiota imbécil
        estúpido gilipollas""",
    BOOST: "fucking damn bloody utter total complete absolute verdammter blöder sale maldito",
    HARM: """kill murder hurt stab shoot strangle töte töten erschieße umbringen tuer tue égorger
        matar mataré mato""",
    INTENT: "will 'll ’ll gonna going shall werde werden vais allons voy vamos",
    TARGET: "you your yourself him her them du dich dir ihn euch tu toi te vous eres usted",
    NEGATION: "not 't ’t never no nobody nicht kein keine nie niemals ne pas jamais nunca",
    REPORT: """said says called calls wrote shouted yelled sagte nannte schrieb dit traité écrit
        dijo llamó escribió""",
    QUOTE: '" “ ” „ « »',
}

Step = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer. `step` maps (state, symbol) to (next state, output symbol, factor)."""

    start: Hashable
    step: Callable[[Hashable, str], Step]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with `other`, feeding it this output, pairing states and multiplying factors."""

        def step(states: Hashable, symbol: str) -> Step:
            first, intermediate, factor = self.step(states[0], symbol)
            second, output, other_factor = other.step(states[1], intermediate)
            return (first, second), output, factor * other_factor

        return Transducer((self.start, other.start), step)

    def tables(self) -> tuple[list[list[int]], list[list[float]]]:
        """Build transition and weight tables by reachable state (0 is the start) and role."""
        states = [self.start]
        state_ids = {self.start: 0}
        transitions = []
        weights = []
        for state in states:
            steps = [self.step(state, role) for role in ROLES]
            for successor, _, _ in steps:
                if state_ids.setdefault(successor, len(states)) == len(states):
                    states.append(successor)
            transitions.append([state_ids[successor] for successor, _, _ in steps])
            weights.append([round(weight, 9) for _, _, weight in steps])
        return transitions, weights

    def weigh(self, cues: Column) -> Column:
        """Compute a clause's weight from its ordered `cues`: (place, role index, strength).

        Words between cues have the role `other`. Gaps are capped at `CUE_SCOPE_WORDS`, after which
        the state no longer changes.
        """
        transitions, weights = self.tables()
        skip_table = [[state] for state in range(len(transitions))]
        for state_path in skip_table:
            for _ in range(CUE_SCOPE_WORDS):
                state_path.append(transitions[state_path[-1]][ROLES.index(OTHER)])

        def look_up(
            table: list[list], element_type: str, row: Column, column: Column
        ) -> Column:
            return F.from_json(
                F.lit(json.dumps(table)), f"array<array<{element_type}>>"
            )[row][column]

        def consume_cue(acc: Column, cue: Column) -> Column:
            gap = F.least(cue["place"] - acc["place"] - 1, F.lit(CUE_SCOPE_WORDS))
            state = look_up(skip_table, "int", acc["state"], gap)
            weight = look_up(weights, "double", state, cue["role"]) * cue["strength"]
            return F.struct(
                look_up(transitions, "int", state, cue["role"]).alias("state"),
                cue["place"].alias("place"),
                (acc["weight"] + weight).alias("weight"),
            )

        initial = F.expr("struct(0 AS state, -1L AS place, 0D AS weight)")
        return F.aggregate(cues, initial, consume_cue)["weight"]


def _update_cue_scope(remaining: int, is_cue: bool) -> int:
    """Return the number of words remaining in the latest cue's scope."""
    return CUE_SCOPE_WORDS if is_cue else max(remaining - 1, 0)


def _insult_step(is_boosted: bool, symbol: str) -> Step:
    if symbol == INSULT:
        return False, ABUSE, BOOSTED if is_boosted else 1
    return symbol == BOOST, symbol, 1


def _threat_step(intent: int, symbol: str) -> Step:
    output = symbol if symbol != HARM else VOW if intent else THREAT
    return _update_cue_scope(intent, symbol == INTENT), output, 1


def _target_step(state: tuple[int, str | None], symbol: str) -> Step:
    """Upweight abuse after a target, and count a threat only with a target before or after it.

    The state holds the remaining scope and the latest cue: a target or an untargeted threat.
    """
    remaining, last_cue = state
    is_cue = symbol == TARGET or symbol in (THREAT, VOW) and last_cue != TARGET
    remaining = _update_cue_scope(remaining, is_cue)
    state = remaining, symbol if is_cue else last_cue if remaining else None
    targeted_symbol = (
        symbol if last_cue == TARGET else last_cue if symbol == TARGET else None
    )
    if targeted_symbol in (ABUSE, THREAT, VOW):
        return state, ATTACK, TARGETED * (INTENDED if targeted_symbol == VOW else 1)
    return (state, ATTACK, 1) if symbol == ABUSE else (state, symbol, 0)


def _negation_step(negation: int, symbol: str) -> Step:
    factor = NEGATED if negation and symbol == ATTACK else 1
    return _update_cue_scope(negation, symbol == NEGATION), symbol, factor


def _reported_speech_step(frame: str | None, symbol: str) -> Step:
    """Downweight attacks inside quotes, or between a reporting verb and the end of the clause."""
    if symbol == QUOTE:
        return None if frame == QUOTE else QUOTE, symbol, 1
    if symbol == REPORT:
        return frame or REPORT, symbol, 1
    return frame, symbol, REPORTED if frame and symbol == ATTACK else 1


GRAMMAR = (
    Transducer(False, _insult_step)
    .then(Transducer(0, _threat_step))
    .then(Transducer((0, None), _target_step))
    .then(Transducer(0, _negation_step))
    .then(Transducer(None, _reported_speech_step))
)
