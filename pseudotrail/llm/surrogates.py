"""Replacement of personal data and secrets by keyed surrogates of the same kind.

Detected entities are e-mail addresses, phone, card and account numbers, IP addresses, access keys,
passwords, tokens and personal names; a surname once found is replaced wherever the text has it. A surrogate keeps the entity's format: digits stay digits, letters keep
their case and script, a card number keeps its check digit's validity, a first name keeps its
gender. Each format has a keyed permutation of all values it allows, so equal entities get equal
surrogates everywhere (coreference) and different entities get different ones, without a table of
entities that would grow with the corpus. `collisions` checks this on the entities of a run.

Whoever knows the key can undo the replacement, so it comes from the caller and stands nowhere else;
`run_key` gives one for a run whose surrogates need not match those of other runs.

Defined cases: a null text stays null; texts without entities stay as they are; repeated rows get
equal results; other columns are kept.
"""

from __future__ import annotations

import hashlib
import os
import re
import secrets
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pseudotrail.llm.first_names import FIRST_NAMES

#: Titles that announce a surname.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora")

_NAME = rf"[^\W\d_{''.join(c for c in map(chr, range(0x530)) if c.islower())}][^\W\d_]+"

#: First names, gathered by their first letter so that a search tries few of them at each word.
_FIRST = "|".join(f"{letter}(?:{'|'.join(name[1:] for name in names)})" for letter, names in groupby(
    sorted(name for names in FIRST_NAMES.values() for name in names), lambda name: name[0]))

#: Kinds of entities and how they are written; the group named like the kind is replaced.
PATTERNS = {
    # The whole value: up to the closing quote, or else to the next white space. Short plain words are prose.
    "secret": r"(?i:password|passwd|passphrase|pwd|secret|token|api[_-]?key|private[_-]?key)(?:[_A-Z\d-][\w-]*)?[\"']?\s*[=:]\s*"
              r"(?P<quote>[\"'])?(?P<secret>(?(quote)(?:\\.|(?!(?P=quote))[^\\\n])+(?=(?P=quote))"
              r"|(?=\S{8}|(?=\S*\d)\S{4})\S*\w))",
    "email": r"(?<![\w.+-])(?P<email>[\w.+-]+@(?:[\w-]+\.)+[^\W\d_]{2,})",
    "token": r"(?:\b(?i:bearer)\s+|\b(?:[spr]k_(?:live|test)_|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-))(?P<token>[\w.~+/-]{15,}\w=*)",
    "access_key": r"\b(?:AKIA|ASIA)(?P<access_key>[A-Z0-9]{16})\b",
    "ip": r"(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)",
    "ipv6": r"(?<![\w:])(?=[a-fA-F:]*\d)(?=[\da-fA-F:]*::|(?:[\da-fA-F]+:){7})(?P<ipv6>(?:[\da-fA-F]{0,4}:){2,7}[\da-fA-F]{1,4})(?![\w:])",
    "account": r"\b[A-Z]{2}(?P<account>\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?)(?!\w)",
    "phone": r"(?<![\w+])(?P<country>\+\d{1,3}[ .-]?)?(?P<phone>\(\d{2,4}\)[ .-]?\d{2,4}(?:[ .-]\d{2,4}){1,3}"
             r"|\d{3}([ .-])\d{3}\3\d{4}|0\d{2,4}[ /-]\d{5,9}|(?(country)\d{2,4}(?:[ .-]?\d{2,4}){1,4}|(?!)))(?!\w)",
    "national_id": r"(?<![\w-])(?P<national_id>\d{3}-\d{2}-\d{4})(?![\w-])",
    "card": r"(?<![\w.-])(?P<card>\d{4}([ -]?)(?:\d{4}\2\d{4}\2\d{1,7}|\d{6}\2\d{5}))(?![\w-])",
    "name": rf"\b(?:(?P<title>{'|'.join(TITLES)})\.? )?(?:(?P<first>{_FIRST}) |(?(title)|(?!)))(?P<name>{_NAME})\b",
}
_COMPILED = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}

#: Every entity of the kind holds one of these; most texts are passed over by this test alone.
_HINTS = {"secret": ("=", ":"), "email": ("@",), "access_key": ("IA",), "ip": (".",), "national_id": ("-",), "ipv6": (":",),
          "token": ("earer", "EARER", "k_live_", "k_test_", "gho_", "ghp_", "ghr_", "ghs_", "ghu_", "github_pat_", "glpat-", "xox")}
_DIGIT = re.compile(r"\d")

#: Characters that replace one another: digits, then letters by script, case and sound.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúàèìòùâêîôûäëïöü",
             "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜ", "абвгдежзийклмнопрстуфхцчшщэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЭЮЯ",
             "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")
_PLACE = {char: (alphabet, k) for alphabet in ALPHABETS for k, char in enumerate(alphabet)}
_HEX, _HEXADECIMAL = "0123456789abcdef", re.compile("(?=.*[a-f])(?=.*[0-9])[0-9a-f]{8,}")


def permute(values: list[int], sizes: list[int], key: bytes, rounds: int = 8) -> list[int]:
    """A keyed permutation of all lists whose k-th value is below ``sizes[k]``.

    The list is split into two numbers, and in turn each is shifted by a keyed hash of the other.
    """
    middle = len(values) // 2
    spaces, halves = [], []
    for part in (slice(0, middle), slice(middle, None)):
        space, number = 1, 0
        for value, size in zip(values[part], sizes[part]):
            space, number = space * size, number * size + value
        spaces.append(space)
        halves.append(number)
    for turn in range(rounds):
        this, other = turn % 2, 1 - turn % 2
        seen = hashlib.blake2b(f"{turn},{sizes},{halves[this]}".encode(), key=key, digest_size=32).digest()
        halves[other] = (halves[other] + int.from_bytes(seen, "big")) % spaces[other]
    out = []
    for number, part in zip(halves, (sizes[:middle], sizes[middle:])):
        digits = []
        for size in reversed(part):
            number, digit = divmod(number, size)
            digits.append(digit)
        out += reversed(digits)
    return out


def _same_format(value: str, key: bytes) -> str:
    if _HEXADECIMAL.fullmatch(value):
        while True:  # until the result is seen as hexadecimal too, which keeps different values apart
            value = "".join(_HEX[n] for n in permute([_HEX.index(char) for char in value], [16] * len(value), key))
            if _HEXADECIMAL.fullmatch(value):
                return value
    places = [k for k, char in enumerate(value) if char in _PLACE]
    found = [_PLACE[value[k]] for k in places]
    chars = list(value)
    for k, (alphabet, _), new in zip(places, found, permute([n for _, n in found], [len(a) for a, _ in found], key)):
        chars[k] = alphabet[new]
    return "".join(chars)


@lru_cache(maxsize=64)
def _next_names(names: tuple[str, ...], key: bytes) -> dict[str, str]:
    """Each name's surrogate: the one behind it in an order that only the key gives."""
    order = sorted(names, key=lambda name: hashlib.blake2b(name.encode(), key=key).digest())
    return dict(zip(order, order[1:] + order[:1]))


def _check_digit(digits: str) -> int:
    doubled = (int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits)))
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of an entity, of the same kind and format."""
    key = hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest()
    if kind == "ip":
        return ".".join(map(str, permute([int(part) for part in value.split(".")], [256] * 4, key)))
    if kind == "first":
        return _next_names(next(names for names in FIRST_NAMES.values() if value in names), key)[value]
    if kind == "ipv6":
        new = iter(permute([int(digit, 16) for digit in value if digit != ":"], [16] * (len(value) - value.count(":")), key))
        return re.sub("[^:]", lambda _: _HEX[next(new)], value)
    if kind == "email":
        local, _, domain = value.lower().rpartition("@")
        domain, _, ending = domain.rpartition(".")
        return f"{_same_format(f'{local}@{domain}', key)}.{ending}"
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        body = _same_format(digits[:-1], key)
        # The last digit keeps its distance from the right check digit, so valid numbers stay valid.
        last = (_check_digit(body) + int(digits[-1]) - _check_digit(digits[:-1])) % 10
        new = iter(f"{body}{last}")
        return re.sub(r"\d", lambda _: next(new), value)
    return _same_format(value, key)


def replace_entities(text: str, key: bytes) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with surrogates, and each entity's kind, value and surrogate in the order they were found."""
    spans: list[tuple[int, int, str, str]] = []
    rest = text
    for kind, pattern in _COMPILED.items():
        if kind in _HINTS and not any(hint in rest for hint in _HINTS[kind]):
            continue
        if kind in ("phone", "card", "account") and not _DIGIT.search(rest):
            continue
        found = [(*match.span(group), group, match[group]) for match in pattern.finditer(rest)
                 for group in ("first", kind) if group in match.re.groupindex and match[group]]
        for start, end, _, _ in found:  # later kinds must not see what earlier ones have claimed
            rest = f"{rest[:start]}{chr(0) * (end - start)}{rest[end:]}"
        spans += found
    if surnames := {value for _, _, kind, value in spans if kind == "name"}:
        again = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(surnames, key=len, reverse=True)))})\b")
        spans += [(*match.span(), "name", match[0]) for match in again.finditer(rest)]
    if not spans:
        return text, []
    parts, entities, at = [], [], 0
    for start, end, kind, value in sorted(spans):
        new = surrogate(kind, value, key)
        parts += text[at:start], new
        entities.append((kind, value, new))
        at = end
    return "".join([*parts, text[at:]]), entities


def run_key() -> str:
    """The key named by the environment variable SURROGATE_KEY, or else a new one that is kept nowhere."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def anonymise(docs: DataFrame, key: str, text: str = "text", entities: str | None = "entities") -> DataFrame:
    """``docs`` with surrogates in its text, and a list of what was replaced unless ``entities`` is None.

    ``docs`` must not have a column of that name.
    """
    if entities in docs.columns:
        raise ValueError(f"the table has a column {entities!r}: give the list of entities another name")
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        secret = hashlib.blake2b(key.encode(), digest_size=32).digest()
        for batch in batches:
            done = [(None, []) if x is None else replace_entities(x, secret) for x in batch.column(place).to_pylist()]
            columns = list(batch.columns)
            columns[place] = pa.array([x for x, _ in done], pa.string())
            if entities:
                columns.append(pa.array([[dict(zip(("kind", "value", "surrogate"), e)) for e in found] for _, found in done],
                                        pa.list_(pa.struct([(n, pa.string()) for n in ("kind", "value", "surrogate")]))))
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *([entities] if entities else [])])

    schema = docs.schema
    if entities:
        entity = StructType([StructField(name, StringType()) for name in ("kind", "value", "surrogate")])
        schema = StructType([*schema, StructField(entities, ArrayType(entity))])
    return docs.mapInArrow(run, schema)


def collisions(anonymised: DataFrame, entities: str = "entities") -> DataFrame:
    """Surrogates that stand for two different values, or values with two surrogates; none are expected.

    E-mail addresses are compared without regard to case.
    """
    each = anonymised.select(F.explode(entities).alias("e")).select(
        "e.kind", F.when(F.col("e.kind") == "email", F.lower("e.value")).otherwise(F.col("e.value")).alias("value"),
        "e.surrogate").distinct()
    one_way = lambda a, b: each.groupBy("kind", F.col(a).alias("shared")).agg(F.count(b).alias("others")).where("others > 1")
    return one_way("surrogate", "value").union(one_way("value", "surrogate"))
