"""Detect and redact credentials and account numbers.

An Aho-Corasick automaton searches for all keywords in one pass. A rule's regex runs only where one
of its keywords starts, and matches are validated by length or by their embedded checksum. To detect
secrets without a prefix, the text is also searched with each character mapped to its character
class, so that a run of hex digits can serve as a keyword too.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.tasks import apply_text_udf

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = re.sub("[0IOl]", "", _BASE62)
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
        }
    )
)


def _build_char_class_table(**classes: str) -> bytes:
    class_by_char = {char: label for label, chars in classes.items() for char in chars}
    return "".join(class_by_char.get(chr(code), " ") for code in range(256)).encode()


# Translation tables applied to the text before the keyword search (see `Rule.view`).
LOWERCASE_TABLE = bytes(range(256)).lower()
HEX_CLASS_TABLE = _build_char_class_table(x="0123456789abcdef")
NUMBER_CLASS_TABLE = _build_char_class_table(d=string.digits, u=string.ascii_uppercase)


def _number(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def has_crc32(token: str) -> bool:
    """Return whether the last 6 characters are the base62 CRC-32 of the preceding 30."""
    return zlib.crc32(token[-36:-6].encode()) == _number(token[-6:], _BASE62)


def has_luhn_digit(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_mod_97(account: str) -> bool:
    rotated = (account[4:] + account[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1


def has_base58_check(key: str) -> bool:
    number = _number(key, _BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


class Rule(NamedTuple):
    """A secret detection rule. The secret value is the pattern's last group, or the whole match.

    Every match must start with one of the `keywords` once the `view` translation table is applied.
    A leading space in a keyword represents the character before the match.
    """

    kind: str
    view: bytes
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[str], bool]


RULES = (
    Rule(
        "assign",
        LOWERCASE_TABLE,
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 12,
    ),
    Rule(
        "access",
        LOWERCASE_TABLE,
        ("akia",),
        "AKIA[A-Z0-9]+",
        lambda value: len(value) >= 18,
    ),
    Rule(
        "hex",
        HEX_CLASS_TABLE,
        (" " + "x" * 16,),
        "[0-9a-f]+",
        lambda value: len(value) >= 16,
    ),
    Rule(
        "github_token",
        LOWERCASE_TABLE,
        ("gho_", "ghp_", "ghr_", "ghs_", "ghu_"),
        r"\bgh[oprsu]_[A-Za-z0-9]{36}\b",
        has_crc32,
    ),
    Rule(
        "npm_token", LOWERCASE_TABLE, ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", has_crc32
    ),
    Rule(
        "wallet_key",
        LOWERCASE_TABLE,
        ("xprv",),
        rf"\bxprv[{_BASE58}]{{107}}\b",
        has_base58_check,
    ),
    Rule(
        "payment_card",
        NUMBER_CLASS_TABLE,
        (" dddd",),
        r"\b(?:[2-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})\b",
        has_luhn_digit,
    ),
    Rule(
        "iban",
        NUMBER_CLASS_TABLE,
        (" uudd",),
        r"\b[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)\b",
        has_mod_97,
    ),
    Rule(
        "private_key",
        LOWERCASE_TABLE,
        ("-----begin ",),
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
        lambda value: len(value) >= 100,
    ),
)


class Finding(NamedTuple):
    """A match span in code points, end-exclusive. The secret value begins at `value_start`."""

    kind: str
    start: int
    end: int
    value_start: int


class Scanner:
    """Scans text using keyword automata and regexes compiled from a set of rules."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automata = {rule.view: ahocorasick.Automaton() for rule in rules}
        for rule_idx, rule in enumerate(rules):
            automaton = self._automata[rule.view]
            for keyword in rule.keywords:
                entries = (
                    *automaton.get(keyword, ()),
                    (len(keyword.lstrip()), rule_idx),
                )
                automaton.add_word(keyword, entries)
        for automaton in self._automata.values():
            automaton.make_automaton()

    def _hits(self, text: str) -> list[tuple[int, int]]:
        ascii_bytes = b" " + text.encode("ascii", "replace")
        return sorted(
            (end - length, rule_idx)
            for view, automaton in self._automata.items()
            for end, entries in automaton.iter(
                ascii_bytes.translate(view).decode("latin-1")
            )
            for length, rule_idx in entries
        )

    def find(self, text: str) -> list[Finding]:
        findings, last_end = [], [0] * len(self._rules)
        for start, rule_idx in self._hits(text):
            if start >= last_end[rule_idx] and (
                match := self._patterns[rule_idx].match(text, start)
            ):
                rule = self._rules[rule_idx]
                value_group = match.lastindex or 0
                last_end[rule_idx] = match.end()
                if rule.is_valid(match[value_group]):
                    findings.append(
                        Finding(rule.kind, start, match.end(), match.start(value_group))
                    )
        return findings

    def redacted(self, text: str, marker: str) -> str | None:
        """Replace each merged span of secrets with `marker`. Return None if there are none."""
        parts, cursor = [], 0
        for start, end in sorted(
            (finding.value_start, finding.end) for finding in self.find(text)
        ):
            if start > cursor or not parts:
                parts += [text[cursor:start], marker]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:] if parts else None


def scan(
    docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add or replace `secrets` with all `Finding`s in each text, ordered by start, then by rule.

    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. Null and
    empty texts have no findings. The row count is preserved, and runtime is linear in text length.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = Scanner(rules)
        return pa.array(
            [scanner.find(value or "") for value in texts.to_pylist()], _FINDINGS_TYPE
        )

    findings_ddl = "array<struct<kind:string,start:long,end:long,value_start:long>>"
    return docs.withColumn("secrets", apply_text_udf(scan_batch, findings_ddl, text))


def redact(
    docs: DataFrame,
    text: str = "text",
    marker: str = "[SECRET]",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Replace every secret that `scan` finds with `marker`, merging overlapping secrets.

    In assignments, only the value is redacted. Texts without secrets (including nulls) and all
    other columns are unchanged, and the row count is preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanner = Scanner(rules)
        redacted_texts = [
            scanner.redacted(value or "", marker) for value in texts.to_pylist()
        ]
        return pa.array(redacted_texts, pa.string())

    return docs.withColumn(
        text, F.coalesce(apply_text_udf(redact_batch, "string", text), F.col(text))
    )
