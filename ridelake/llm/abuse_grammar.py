"""A weighted grammar for abusive clauses, composed from five finite-state transducers.

Each accepting path through a clause tags exactly one insult or threat. The target transducer raises
its weight if it is directed at a person, and the last two lower it for negation or reported speech.
A clause's weight is the sum over its paths, that is, over its abusive phrases in context.
"""

from collections.abc import Iterator, Mapping
from functools import cache, reduce

import regex

from ridelake.llm.transducers import Transition, Readings, Transducer

WORD = "word"
INSULT = "insult"
INTENT = "intent"
HARM = "harm"
TARGET = "target"
NEGATION = "negation"
SAYING = "saying"
QUOTE = "quote"
INSULT_MARK, THREAT_MARK = "<insult>", "<threat>"

# Closed word classes in English, German, French and Spanish. The tokenizer splits on apostrophes,
# so "I'll" and "don't" are matched by their suffixes.
WORD_CLASSES = {
    INTENT: "will ll shall going gonna should must hope deserve deserves werde vais voy",
    HARM: """kill murder stab shoot strangle choke hurt beat punch torture lynch die
        töten umbringen erschießen tuer égorger frapper matar matarte golpear""",
    TARGET: """you your yourself yourselves u he him she her they them
        du dich dir ihr tu toi te vous tú ti usted eres""",
    NEGATION: "not t never no nobody neither nor nicht kein keine nie pas jamais nunca",
    SAYING: """said says called calls wrote writes shouted yelled claimed claims quoted reported
        sagte nannte schrieb dit disait écrit dijo llamó escribió""",
}

# Phrase weight multipliers, and the scope of each context cue in words.
UNTARGETED_WEIGHTS = {INSULT_MARK: 1.0, THREAT_MARK: 0.1}
TARGETED_WEIGHTS = {INSULT_MARK: 2.5, THREAT_MARK: 10.0}
NEGATION_DISCOUNT = 0.05
REPORTED_SPEECH_DISCOUNT = 0.05
INTENT_REACH = 3
TARGET_REACH = 4
OBJECT_REACH = 2
NEGATION_REACH = 3

_MARKS = (INSULT_MARK, THREAT_MARK)
_INPUT_SYMBOLS = (WORD, INSULT, QUOTE, *WORD_CLASSES)
_SYMBOLS = (*_INPUT_SYMBOLS, *_MARKS)
_QUOTE_MARKS = '"“”„«»'
_TOKEN = regex.compile(rf"[\p{{L}}\p{{M}}\p{{N}}]+|[{_QUOTE_MARKS}.!?;\n]")
_CLAUSE_DELIMITERS = frozenset([*".!?;\n", "but", "however", "aber", "mais", "pero"])
_PLAIN_WORD_READINGS = ((WORD, 1.0),)
_QUOTE_READINGS = ((QUOTE, 1.0),)


def insults() -> Transducer:
    """Build a transducer that tags at most one word as an insult."""

    def transitions(tagged: bool, symbol: str) -> Iterator[Transition]:
        if symbol != INSULT:
            yield symbol, 1.0, tagged
        elif not tagged:
            yield INSULT_MARK, 1.0, True

    return Transducer.from_rule(False, _INPUT_SYMBOLS, transitions)


def build_threat_transducer() -> Transducer:
    """Build a transducer that may tag a harm word following an intent word as a threat.

    Only paths with exactly one tag are accepted.
    """

    def transitions(state: tuple[bool, int], symbol: str) -> Iterator[Transition]:
        tagged, intent_scope = state
        if symbol == HARM and intent_scope:
            yield THREAT_MARK, 1.0, (True, 0)
        if symbol not in _MARKS:
            next_scope = (
                0
                if tagged
                else _remaining_scope(intent_scope, symbol == INTENT, INTENT_REACH)
            )
            yield symbol, 1.0, (tagged, next_scope)
        elif not tagged:
            yield symbol, 1.0, (True, 0)

    return Transducer.from_rule(
        (False, 0), _SYMBOLS, transitions, lambda state: state[0]
    )


def targets() -> Transducer:
    """Build a transducer that weights a tag by whether a person is mentioned near it."""

    def transitions(
        state: tuple[int, str | None, int], symbol: str
    ) -> Iterator[Transition]:
        target_scope, pending_tag, object_scope = state
        if symbol in _MARKS and target_scope:
            yield symbol, TARGETED_WEIGHTS[symbol], (0, None, 0)
        elif symbol in _MARKS:
            yield symbol, UNTARGETED_WEIGHTS[symbol], (0, symbol, OBJECT_REACH)
        elif pending_tag and symbol == TARGET:
            yield symbol, TARGETED_WEIGHTS[pending_tag] / UNTARGETED_WEIGHTS[
                pending_tag
            ], (0, None, 0)
        elif object_scope > 1:
            yield symbol, 1.0, (0, pending_tag, object_scope - 1)
        else:
            yield symbol, 1.0, (
                _remaining_scope(target_scope, symbol == TARGET, TARGET_REACH),
                None,
                0,
            )

    return Transducer.from_rule((0, None, 0), _SYMBOLS, transitions)


def build_negation_transducer() -> Transducer:
    """Build a transducer that discounts negated tags. A target word ends the negation scope."""

    def transitions(negation_scope: int, symbol: str) -> Iterator[Transition]:
        weight = NEGATION_DISCOUNT if negation_scope and symbol in _MARKS else 1.0
        next_scope = _remaining_scope(
            negation_scope, symbol == NEGATION, NEGATION_REACH
        )
        yield symbol, weight, 0 if symbol == TARGET else next_scope

    return Transducer.from_rule(0, _SYMBOLS, transitions)


def build_reported_speech_transducer() -> Transducer:
    """Build a transducer that discounts tags inside quotes or after a reporting verb."""

    def transitions(state: tuple[bool, bool], symbol: str) -> Iterator[Transition]:
        in_quote, is_reported = state
        weight = (
            REPORTED_SPEECH_DISCOUNT
            if (in_quote or is_reported) and symbol in _MARKS
            else 1.0
        )
        next_state = (
            (not in_quote, False)
            if symbol == QUOTE
            else (in_quote, is_reported or symbol == SAYING)
        )
        yield symbol, weight, next_state

    return Transducer.from_rule((False, False), _SYMBOLS, transitions)


@cache
def clause_grammar() -> Transducer:
    """Return the composition of the five transducers."""
    transducers = [
        insults(),
        build_threat_transducer(),
        targets(),
        build_negation_transducer(),
        build_reported_speech_transducer(),
    ]
    return reduce(Transducer.compose, transducers)


class ClauseScorer:
    """Scores the clauses of a text using the grammar and a weighted insult lexicon."""

    def __init__(self, insult_weights: Mapping[str, float]) -> None:
        self._readings: dict[str, Readings] = dict.fromkeys(
            _QUOTE_MARKS, _QUOTE_READINGS
        )
        for symbol, words in WORD_CLASSES.items():
            self._readings |= dict.fromkeys(words.split(), ((symbol, 1.0),))
        for word, weight in insult_weights.items():
            self._readings[word] = (
                *self._readings.get(word, _PLAIN_WORD_READINGS),
                (INSULT, weight),
            )
        self.triggers = frozenset([*insult_weights, *WORD_CLASSES[HARM].split()])

    def abusive_clauses(self, lowercase_text: str) -> Iterator[tuple[str, float]]:
        """Yield the text and weight of each clause that the grammar accepts.

        Clauses without a word in ``triggers`` can never be accepted and are skipped. An unclosed
        quotation extends to the end of its line.
        """
        clause, in_quote = [], False
        for token in [*_TOKEN.findall(lowercase_text), "\n"]:
            if token not in _CLAUSE_DELIMITERS:
                clause.append(token)
                continue
            readings = [
                self._readings.get(word, _PLAIN_WORD_READINGS) for word in clause
            ]
            if not self.triggers.isdisjoint(clause):
                if weight := clause_grammar().total_weight(
                    [_QUOTE_READINGS] * in_quote + readings
                ):
                    yield " ".join(clause), weight
            in_quote = token != "\n" and in_quote != readings.count(_QUOTE_READINGS) % 2
            clause = []


def _remaining_scope(words_left: int, is_cue: bool, scope_size: int) -> int:
    """Return how many words after the current one are still in a context cue's scope."""
    return scope_size if is_cue else max(0, words_left - 1)
