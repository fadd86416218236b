"""Replacing personal data and credentials by keyed surrogates.

Every detected entity gets a replacement of its own type, format and script.
It comes from a keyed permutation of all strings of that format, so one
entity has the same surrogate wherever it appears, and two entities never
share one. That holds over any number of documents without a table of the
values seen. Without the key the originals can't be computed back.

Given names are permuted within lists of one gender and script. Other names
keep their script, length, capitals and last letter, which often marks the
gender; should one turn into a listed name, it is permuted on until it is
none, so the two kinds can't collide either. A name that is found once in a
text is replaced wherever its words stand in that text.
"""

from __future__ import annotations

import hashlib
import re
import string
from functools import lru_cache
from math import prod

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by gender and script.
GIVEN_NAMES = (
    (
        "James John Robert Michael David William Thomas Peter Hans Pierre Carlos Juan Joseph Richard Charles Christopher Daniel Matthew Anthony Mark Donald "
        "Steven Paul Andrew Joshua Kenneth Kevin Brian George Timothy Ronald Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin "
        "Scott Brandon Benjamin Samuel Gregory Alexander Patrick Jack Dennis Jerry Tyler Aaron Adam Nathan Henry Zachary Douglas Kyle Noah Ethan Jeremy Walter "
        "Christian Keith Roger Terry Sean Gerald Carl Harold Dylan Arthur Lawrence Jordan Jesse Bryan Billy Bruce Gabriel Joe Logan Alan Albert Willie Elijah "
        "Wayne Randy Vincent Mason Liam Oliver Lucas Simon Ian Graham Nigel Colin Oscar Hugo Klaus Jürgen Wolfgang Dieter Manfred Uwe Günter Helmut Werner "
        "Gerhard Bernd Rainer Stefan Andreas Martin Matthias Markus Sebastian Florian Tobias Felix Lukas Jonas Maximilian Jean Michel Philippe Alain Jacques "
        "Bernard André Claude Christophe Nicolas Laurent François Olivier Julien Antoine Louis Guillaume Mathieu Étienne Luc Marcel René José Luis Antonio "
        "Francisco Manuel Javier Miguel Ángel Pedro Alejandro Fernando Jorge Alberto Sergio Pablo Diego Rafael Ramón Raúl Enrique Andrés Ricardo Eduardo Roberto "
        "Marco Giuseppe Giovanni Luca Matteo Lorenzo Paolo João Paulo Mohammed Muhammad Ahmed Ali Omar Hassan Ibrahim Yusuf Raj Amit Rahul Sanjay Wei Hiroshi "
        "Ivan Sergei Dmitry"
    ).split(),
    (
        "Mary Linda Susan Sarah Karen Anna Emma Julia Petra Marie Carmen Elena Patricia Jennifer Elizabeth Barbara Jessica Lisa Nancy Betty Sandra Margaret "
        "Ashley Kimberly Emily Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Laura Sharon Cynthia Dorothy Amy Kathleen Angela Shirley Brenda "
        "Pamela Nicole Samantha Katherine Christine Helen Debra Rachel Carolyn Janet Maria Catherine Heather Diane Olivia Julie Joyce Victoria Ruth Virginia "
        "Lauren Kelly Christina Joan Evelyn Judith Andrea Hannah Megan Cheryl Jacqueline Martha Madison Teresa Gloria Sara Janice Ann Kathryn Abigail Sophia "
        "Frances Alice Judy Isabella Denise Amber Danielle Marilyn Charlotte Natalie Diana Brittany Doris Kayla Alexis Lori Fiona Claire Lucy Jane Ursula Monika "
        "Sabine Renate Helga Karin Brigitte Ingrid Erika Gisela Susanne Claudia Birgit Heike Stefanie Katharina Lena Greta Nathalie Isabelle Sylvie Françoise "
        "Monique Martine Valérie Sophie Céline Camille Aurélie Chloé Juliette Élodie Hélène Josefa Isabel Dolores Pilar Cristina Lucía Rosa Marta Paula Raquel "
        "Silvia Beatriz Rocío Inés Sofía Valentina Gabriela Giulia Francesca Chiara Fatima Aisha Zainab Priya Anita Sunita Mei Yuki Olga Natalia Svetlana Irina "
        "Tatiana"
    ).split(),
    (
        "Иван Сергей Алексей Дмитрий Николай Михаил Павел Андрей Александр Владимир Евгений Максим Игорь Олег Юрий Виктор Константин Антон Роман Денис Кирилл "
        "Илья Артём Василий Пётр Григорий Борис Анатолий Валерий Вячеслав Станислав Виталий Леонид Фёдор Георгий Степан Никита Егор Даниил Тимофей Руслан Вадим "
        "Геннадий"
    ).split(),
    (
        "Анна Мария Ольга Елена Наталья Ирина Татьяна Светлана Екатерина Анастасия Юлия Людмила Галина Марина Валентина Надежда Любовь Нина Вера Лариса Дарья "
        "Ксения Алина Виктория Полина Александра Евгения Оксана Тамара Раиса Зоя Софья Елизавета Варвара Маргарита Кристина Яна Алла Инна Лидия"
    ).split(),
)
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Sr", "Sra", "Господин", "Госпожа")
# Letters stay within their group, so names can still be pronounced.
LETTER_GROUPS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ")

_GIVEN = {name.lower(): (group, i) for group in GIVEN_NAMES for i, name in enumerate(group)}
_CAPITALIZED = r"[A-ZÀ-ÖØ-ÞА-ЯЁ][^\W\d_]+(?:-[A-ZÀ-ÖØ-ÞА-ЯЁ][^\W\d_]+)?"
# The first kind that fits at a place counts. Where a pattern has a group, only that is replaced.
PATTERNS = {
    "email": r"(?<![\w.+-])([\w.+-]+@[\w-]+(?:\.[\w-]+)*)\.[^\W\d_]{2,}",
    "key": r"\b(?:AKIA|ASIA)([A-Z0-9]{16})\b",
    # The key word can be part of a longer name, as in DB_PASSWORD or secret_access_key, but not of "secretary" or "tokenizer".
    # A name is looked through once, from its start.
    "secret": r"(?<![\w-])(?=[\w-]*?(?i:password|passwd|pwd|secret(?!ar[iy])|token(?!i[sz][aei])|api[_-]?key))[\w-]++\\?[\"']?\s*[=:]\s*\\?[\"']?([^\s\"']{5,}[^\s\"'.,;])",
    "iban": r"\b([A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b",
    "ip": r"(?<![\d.])((?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\.?\d)",
    "card": r"(?<![\d-])(\d(?:[ -]?\d){12,18})(?![\d-])",
    "phone": r"(?:\+\d{1,3}[ .-]?)?((?:\(\d{2,4}\)|(?<![\d-])\d{3})[ .-]?\d{3}[ .-]\d{4})(?!\d)|\+\d{1,3}((?:[ .-]?\d{2,4}){3,5})(?!\d)",
    "ssn": r"(?<![\w-])(\d{3}-\d{2}-\d{4})(?![\w-])",
    "name": rf"\b(?:{'|'.join(TITLES)})\b\.? ({_CAPITALIZED}(?: {_CAPITALIZED}){{0,2}})"
    rf"|\b(?=[A-ZÀ-ÖØ-ÞА-ЯЁ])((?:{'|'.join(n for names in GIVEN_NAMES for n in names)}) {_CAPITALIZED})",
}
_ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
# A text without any of these holds no entity.
_HINT = re.compile(rf"\d|@|[=:]|\b(?=[A-ZÀ-ÖØ-ÞА-ЯЁ])(?:{'|'.join([*TITLES, *(n for names in GIVEN_NAMES for n in names)])})\b")

_NAME_WORD = re.compile(r"(?<!\w)[^\W\d_]{2,}(?!\w)")


def next_in_secret_order(symbols: list[int], sizes: list[int], key: bytes) -> list[int]:
    """The follower of ``symbols`` in a keyed order of all sequences with ``symbols[i] < sizes[i]``.

    Each sequence follows exactly one other, and none follows itself unless
    it is the only one. The order comes from a Feistel network over the two
    halves of the sequence.
    """
    half = len(symbols) // 2
    moduli = prod(sizes[:half]), prod(sizes[half:])
    halves = [0, 0]
    for i, (symbol, size) in enumerate(zip(symbols, sizes)):
        halves[i >= half] = halves[i >= half] * size + symbol

    def turn(rounds: range, sign: int) -> None:
        for r in rounds:
            mixed = hashlib.shake_256(key + b"%d|%d" % (r, halves[1 - r % 2])).digest(moduli[r % 2].bit_length() // 8 + 8)
            halves[r % 2] = (halves[r % 2] + sign * int.from_bytes(mixed)) % moduli[r % 2]

    turn(range(8), 1)
    after = (halves[0] * moduli[1] + halves[1] + 1) % (moduli[0] * moduli[1])
    halves[:] = divmod(after, moduli[1])
    turn(range(7, -1, -1), -1)
    out = []
    for i in range(len(symbols) - 1, -1, -1):
        halves[i >= half], symbol = divmod(halves[i >= half], sizes[i])
        out.append(symbol)
    return out[::-1]


def permute(text: str, groups: tuple[str, ...], key: bytes, fold: bool = False) -> str:
    """Replace each character of ``text`` that is in one of ``groups`` by one of its group.

    With ``fold``, capitals count as their small letters and stay capitals.
    """
    group_of = {c: g for g in groups for c in g}
    plain = [c.lower() if fold and len(c.lower()) == 1 else c for c in text]
    at = [i for i, c in enumerate(plain) if c in group_of]
    if not at:
        return text
    own = [group_of[plain[i]] for i in at]
    new, out = next_in_secret_order([g.index(plain[i]) for g, i in zip(own, at)], [len(g) for g in own], key), list(text)
    for i, group, symbol in zip(at, own, new):
        out[i] = group[symbol].upper() if fold and text[i] != plain[i] else group[symbol]
    return "".join(out)


def luhn_digit(digits: str) -> int:
    """The check digit that makes ``digits`` a valid card number."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return -sum(n - 9 * (n > 9) for n in doubled) % 10


def _card(value: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", value)
    new = digits[0] + permute(digits[1:-1], (string.digits,), key)
    # Valid numbers stay valid, and invalid ones as far off as they were.
    new += str((luhn_digit(new) + int(digits[-1]) - luhn_digit(digits[:-1])) % 10)
    rest = iter(new)
    return "".join(next(rest) if c.isdigit() else c for c in value)


@lru_cache(maxsize=256)
def _followers(names: tuple[str, ...], key: bytes) -> dict[str, str]:
    """Each name's follower in an order that only the key tells, so that one known pair reveals no other."""
    order = sorted(names, key=lambda name: hashlib.sha256(key + b"|" + name.encode()).digest())
    return dict(zip(order, order[1:] + order[:1]))


def _name(word: str, key: bytes) -> str:
    if word.lower() in _GIVEN:
        names, i = _GIVEN[word.lower()]
        return _followers(tuple(names), key)[names[i]]
    new = permute(word[:-1], LETTER_GROUPS, key, fold=True) + word[-1]
    while new.lower() in _GIVEN:
        new = permute(new[:-1], LETTER_GROUPS, key, fold=True) + new[-1]
    return new


def _secret(value: str, key: bytes) -> str:
    is_hex = re.compile(r"[0-9a-f]+").fullmatch
    if is_hex(value):
        return permute(value, ("0123456789abcdef",), key)
    new = permute(value, (string.digits, string.ascii_lowercase, string.ascii_uppercase), key)
    while is_hex(new):
        new = permute(new, (string.digits, string.ascii_lowercase, string.ascii_uppercase), key)
    return new


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of one value; ``kind`` is a name in :data:`PATTERNS`."""
    key = kind.encode() + b"|" + key
    if kind == "card":
        return _card(value, key)
    if kind == "name":
        return re.sub(r"[^\W\d_]+", lambda word: _name(word[0], key), value)
    if kind == "secret":
        return _secret(value, key)
    if kind == "ip":
        return ".".join(map(str, next_in_secret_order([int(n) for n in value.split(".")], [256] * 4, key)))
    if kind == "phone":
        # Area codes and exchanges that start with 2 to 9 still do.
        return permute(value, ("01", "23456789"), key)
    return permute(value, (string.digits, string.ascii_lowercase), key, fold=True)


def replace_entities(text: str | None, key: bytes) -> tuple[str | None, list[dict]]:
    """The text with surrogates, and the kind, place (in the old text) and surrogate of each entity."""
    if not text or not _HINT.search(text):
        return text, []
    spans = []
    for match in _ENTITY.finditer(text):
        kind = match.lastgroup
        spans.append((*next(span for i in range(match.re.groupindex[kind] + 1, match.re.groups + 1) if (span := match.span(i))[0] >= 0), kind))
    if names := {word.lower() for start, stop, kind in spans if kind == "name" for word in _NAME_WORD.findall(text[start:stop])}:
        spans = with_mentions(text, spans, names)
    parts, entities, end = [], [], 0
    for start, stop, kind in spans:
        new = surrogate(kind, text[start:stop], key)
        parts += [text[end:start], new]
        entities.append({"kind": kind, "start": start, "surrogate": new})
        end = stop
    return "".join([*parts, text[end:]]), entities


def with_mentions(text: str, spans: list[tuple[int, int, str]], names: set[str]) -> list[tuple[int, int, str]]:
    """Add every capitalized word outside ``spans`` that is one of ``names``, so that no part of a name stays elsewhere."""
    out, at = [], 0
    for word in _NAME_WORD.finditer(text):
        if word[0][0].isupper() and word[0].lower() in names:
            while at < len(spans) and spans[at][1] <= word.start():
                out.append(spans[at])
                at += 1
            if at == len(spans) or word.end() <= spans[at][0]:
                out.append((*word.span(), "name"))
    return out + spans[at:]


def with_surrogates(text: Column, key: str) -> Column:
    """``struct<text, entities>`` of each text, with personal data and credentials replaced.

    ``entities`` has ``kind``, ``start`` (in the original text) and
    ``surrogate`` in order. A null text stays null; texts without entities stay
    as they are. ``key`` decides the surrogates; keep it secret, and use one key
    for all tables in which the same person should stay the same.
    """
    entity = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("surrogate", pa.string())])
    kind = pa.struct([("text", pa.string()), ("entities", pa.list_(entity))])

    @F.arrow_udf("text string, entities array<struct<kind string, start int, surrogate string>>")
    def replaced(texts: pa.Array) -> pa.Array:
        found = (replace_entities(t.as_py(), key.encode()) for t in texts)
        return pa.array([{"text": new, "entities": entities} for new, entities in found], kind)

    return replaced(text)
