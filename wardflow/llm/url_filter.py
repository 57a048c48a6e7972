"""URL allowlists and blocklists, matched by a bit-parallel wildcard automaton.

All rules are concatenated into one bit vector, with one bit per character. A single Shift-And step
(Baeza-Yates and Gonnet, 1992) then advances every rule at once, without backtracking.
"""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import offsets
from wardflow.llm.corpus import null_to_empty

Verdict = Literal["allow", "block"]

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Delimiter between host and path. Neither can contain it, and no wildcard matches it.
_SEPARATOR = "#"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_STATE_WORDS_PER_BATCH = 1 << 18


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`.

    In `host` and `path`, `*` matches any sequence of characters and `?` matches a single character.
    """

    verdict: Verdict
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule as it is reported, such as `example.com/en/`."""
        return self.host + self.path

    @property
    def glob(self) -> str:
        """The prefix pattern for URLs in the canonical form `.host#path`."""
        return f"*.{self.host.translate(_TO_LOWER)}{_SEPARATOR}{self.path.rstrip('*')}"


class WildcardAutomaton:
    """A multi-pattern matcher that finds the first glob matching a prefix of a text.

    Each glob has a start state and one state per character other than `*`. A `*` instead adds a
    self-loop to the preceding state.
    """

    def __init__(self, globs: Sequence[str]):
        alphabet = sorted({_SEPARATOR, *"".join(globs)} - {"*", "?"})
        char_to_symbol = {
            character: symbol for symbol, character in enumerate(alphabet, 1)
        }
        wildcard_mask = np.arange(len(alphabet) + 1) != char_to_symbol[_SEPARATOR]
        self._code_points = np.array([*map(ord, alphabet)])
        self._first_states = offsets(len(glob.replace("*", "")) + 1 for glob in globs)
        n_words = self._first_states[-1] // 64 + 1
        self._enter, self._stay = np.zeros((2, len(wildcard_mask), n_words), np.uint64)
        self._start, self._accept = np.zeros((2, n_words), np.uint64)

        def bit_mask(state: int) -> np.uint64:
            return np.uint64(1 << state % 64)

        for state, glob in zip(self._first_states.tolist(), globs):
            self._start[state // 64] |= bit_mask(state)
            for character in glob:
                if character == "*":
                    self._stay[wildcard_mask, state // 64] |= bit_mask(state)
                else:
                    state += 1
                    self._enter[
                        char_to_symbol.get(character, wildcard_mask), state // 64
                    ] |= bit_mask(state)
            self._accept[state // 64] |= bit_mask(state)

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching glob for each text, or -1 if none matches."""
        match_indices = np.full(len(texts), -1)
        batch_size = max(_STATE_WORDS_PER_BATCH // len(self._start), 1)
        for start in range(0, len(texts), batch_size):
            accepted = self._accepted_states(texts[start : start + batch_size])
            rows = np.flatnonzero(accepted.any(axis=1))
            word_indices = (accepted[rows] != 0).argmax(axis=1)
            bits = accepted[rows, word_indices]
            lowest_state = word_indices * 64 + np.bitwise_count(~bits & (bits - 1))
            match_indices[start + rows] = (
                np.searchsorted(self._first_states, lowest_state, "right") - 1
            )
        return match_indices

    def _symbols(self, text: str) -> np.ndarray:
        """Map each character to its transition mask row, or row 0 if it is not in the alphabet."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        symbols = np.searchsorted(self._code_points, code_points, "right")
        return np.where(self._code_points[symbols - 1] == code_points, symbols, 0)

    def _accepted_states(self, texts: Sequence[str]) -> np.ndarray:
        symbols = self._symbols("".join(texts))
        bounds = offsets(map(len, texts))
        states = np.tile(self._start, (len(texts), 1))
        accepted = states & self._accept
        rows, step = np.arange(len(texts)), 0
        while (
            is_active := (bounds[rows] + step < bounds[rows + 1]) & states.any(axis=1)
        ).any():
            rows, states = rows[is_active], states[is_active]
            symbol = symbols[bounds[rows] + step]
            shifted = states << 1
            shifted[:, 1:] |= states[:, :-1] >> 63
            states = shifted & self._enter[symbol] | states & self._stay[symbol]
            accepted[rows] |= states & self._accept
            step += 1
        return accepted


def extract_url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: the text after the first `://` up to `/`, `?` or `#`."""
    host = F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_url_path(url: Column | str) -> Column:
    """Extract the path: the text after the host up to `?` or `#`."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], default: Verdict = "allow"
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` and its `verdict` based on the `url` column.

    The longest matching rule takes precedence, with ties resolved in favour of block rules. If no
    rule matches, `rule` is null and the verdict is `default`. A null URL, or one without `://`, has
    an empty host and path. Rows are evaluated independently, without a shuffle. Existing columns
    with the output names are overwritten.
    """
    if not {default, *(rule.verdict for rule in rules)} <= {"allow", "block"}:
        raise ValueError("A verdict must be 'allow' or 'block'")
    ranked_rules = sorted(
        set(rules), key=lambda rule: (-len(rule.name), rule.verdict != "block", rule)
    )
    automaton = WildcardAutomaton([rule.glob for rule in ranked_rules])
    outcomes = pa.array(
        [(None, default), *((rule.name, rule.verdict) for rule in ranked_rules)],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )

    @F.arrow_udf("rule string, verdict string")
    def match_rules(urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_matches(urls.to_pylist()) + 1)

    outcome = match_rules(F.concat(F.lit("."), "host", F.lit(_SEPARATOR), "path"))
    parsed = pages.withColumns(
        {"host": extract_url_host("url"), "path": extract_url_path("url")}
    )
    return parsed.withColumns({"rule": outcome["rule"], "verdict": outcome["verdict"]})
