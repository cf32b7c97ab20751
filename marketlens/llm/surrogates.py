"""Replace personal data by keyed surrogates of the same kind and format.

Detected are e-mail addresses, phone numbers, card and bank account numbers (with valid check
digits), US social security numbers, IP addresses, assigned secrets, names after a title or a
common given name, and all other capitalised mentions of these names in the same document. A
secret of symbols alone, such as a row of asterisks, tells nothing and stays. A surrogate depends on the key and on
the entity's normal form, so an entity has the same surrogate in every document and spelling.
Letters stay letters of their case and script, digits stay digits, names keep their gender,
card numbers their check digit. Over the whole corpus, no two entities share a surrogate and
no surrogate is an entity that occurs; those that collide are drawn again.

NULL and empty texts stay as they are.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.buffers import pieces, stored, texts_of

# Titles that go before a name, by the gender they tell.
TITLES = {"Mr": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Sr": "m", "господин": "m",
          "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Mme": "f", "Señora": "f",
          "Sra": "f", "госпожа": "f"}
# Common given names, which also tell a name that has no title.
GIVEN = {
    "m": "James John Robert Michael William David Richard Thomas Charles Daniel Matthew Peter Hans Klaus Jürgen "
         "Wolfgang Stefan Andreas Jean Pierre Jacques François Philippe José Juan Carlos Miguel Antonio Javier Иван Сергей",
    "f": "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Emma Anna Maria Ursula Petra "
         "Sabine Monika Claudia Marie Nathalie Isabelle Sylvie Catherine Carmen Ana Isabel Lucía Pilar Анна Ольга",
}
# Syllables and gendered endings of the names that are made up, by script.
SYLLABLES = {"latin": "ba be bo da de do fa fe ga go ka ke ko la le li lo ma me mi mo na ne no ra re ri ro sa se so ta te to va ve vi".split(),
             "cyrillic": "ба бе бо да де до га го ка ке ко ла ле ли ло ма ме ми мо на не но ра ре ри ро са се со та те то ва ве ви".split()}
ENDINGS = {"latin": {"m": "n", "f": "na", "": "r"}, "cyrillic": {"m": "н", "f": "на", "": "р"}}

ATTEMPTS = 40  # at a surrogate that is free; each is likelier to succeed

_UPPER, _LOWER = "A-ZÀ-ÞА-Я", "a-zß-ÿа-я"
# Inner capitals, hyphens and apostrophes belong to a name (O'Neil), a possessive or short verb doesn't.
_NAME = (rf"[{_UPPER}](?:[{_LOWER}]|[{_UPPER}](?=[{_LOWER}])"
         rf"|['’-](?=[{_UPPER}{_LOWER}][{_LOWER}])(?!(?:ll|re|ve)\b))+")
_TITLE = rf"(?:{'|'.join(TITLES)})\b"
NAMES = re.compile(rf"\b({_TITLE})\.?((?: (?!{_TITLE}){_NAME})+)")
_BY_GIVEN = {name: gender for gender, names in GIVEN.items() for name in names.split()}
FULL_NAMES = re.compile(rf"([{_UPPER}][{_LOWER}]+)(?=((?: {_NAME}){{1,2}})(?!\w))")
CAPITALISED = re.compile(rf"(?<!\w)(?:{_NAME}|[{_UPPER}]{{2,}}(?:-[{_UPPER}]{{2,}})*)")
EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
NUMBERS = re.compile(
    r"(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d))"
    r"|(?P<ssn>(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-]))"
    r"|(?P<card>(?<!\d)(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4})(?!\d))"
    r"|(?P<phone>(?<!\w)(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+\d{2,3}(?:[ -]\d{2,4}){2,4})(?!\d))")
IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
IPV6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])")
SECRET = re.compile(r"""(?i)\b(?:token|secret|password|passwd|api[_-]?key)\b\s*[=:]\s*["']?([^\s"']{8,})""")


def check_digit(digits: str) -> str:
    """The digit that makes ``digits`` and it a valid card number."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def account_check(country: str, rest: str) -> str:
    """The two digits that make a bank account number (IBAN) valid."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in rest + country + '00')) % 97:02d}"


def _is_address(text: str) -> bool:
    try:
        return text.strip(":") != "" and ipaddress.IPv6Address(text) is not None
    except ValueError:
        return False


def _names(text: str) -> Iterator[tuple[int, int, str, str]]:
    """The names that follow a title or begin with a common given name, wherever they stand
    capitalised; each is of one kind in a text."""
    kinds: dict[str, str] = {}
    found = [(TITLES[m.group(1)], m.group(2).split()) for m in NAMES.finditer(text)]
    found += [(_BY_GIVEN[m.group(1)], [m.group(1), *m.group(2).split()]) for m in FULL_NAMES.finditer(text)
              if m.group(1) in _BY_GIVEN and not text[max(m.start() - 1, 0):m.start()].isalnum()]
    for gender, (*given, surname) in found:
        script = lambda name: "cyrillic" if "А" <= name[0] <= "Я" else "latin"
        for name in given:
            kinds.setdefault(name.lower(), f"given {script(name)} {gender}")
        kinds.setdefault(surname.lower(), f"surname {script(surname)} ")

    def known(word: str) -> str | None:
        """The name that a word is, with or without the s of a genitive."""
        word = word.lower()
        return next((x for x in (word, word.removesuffix("s"), word + "s") if x in kinds), None)

    for m in CAPITALISED.finditer(text) if kinds else []:
        whole = known(m.group())
        for part in re.finditer(r".+" if whole else r"[^-]+", m.group()):  # Weber-Haus has a name as a part
            if value := whole or known(part.group()):
                start = m.start() + part.start()
                yield start, start + min(len(part.group()), len(value)), kinds[value], value


def find(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and normal form of every entity, in order and without overlap."""
    out = []
    if "@" in text:
        out += [(*m.span(), "email", m.group().lower()) for m in EMAIL.finditer(text)]
    for m in SECRET.finditer(text):
        if any(c.isalnum() for c in m.group(1)):
            out.append((*m.span(1), "secret", m.group(1).lower()))
    for m in IBAN.finditer(text):
        value = m.group().replace(" ", "")
        if len(value) >= 15 and account_check(value[:2], value[4:]) == value[2:4]:
            out.append((*m.span(), "iban", value))
    if "::" in text or text.count(":") > 6:
        out += [(*m.span(), "ipv6", m.group().lower()) for m in IPV6.finditer(text) if _is_address(m.group())]
    for m in NUMBERS.finditer(text):
        kind, digits = m.lastgroup, re.sub(r"\D", "", m.group())
        if kind == "ip" and all(int(part) < 256 for part in m.group().split(".")):
            out.append((*m.span(), kind, m.group()))
        elif kind == "card" and check_digit(digits[:-1]) == digits[-1] or kind in ("phone", "ssn"):
            out.append((*m.span(), kind, digits))
    out += _names(text)
    kept: list[tuple[int, int, str, str]] = []
    for one in sorted(out, key=lambda x: (x[0], -x[1])):
        if not kept or one[0] >= kept[-1][1]:
            kept.append(one)
    return kept


def draw(key: bytes, kind: str, value: str, attempt: int) -> str:
    """A surrogate for the normal form ``value``; each attempt gives another.

    Later attempts may be longer where the format allows it, so that short forms never run out.
    """
    seed = hmac.new(key, f"{kind}\0{value}\0{attempt}".encode(), hashlib.sha256).digest()
    size = len(value) + 16
    numbers = iter(hashlib.shake_256(seed).digest(2 * size))
    pick = lambda n: (next(numbers) * 256 + next(numbers)) % n
    if kind == "ip":
        return ".".join(str(1 + pick(254)) for _ in range(4))
    if kind == "ipv6":
        return ":".join(f"{1 + pick(65535):x}" for _ in range(8))
    if kind == "ssn":
        return f"{100 + pick(500)}{10 + pick(90)}{1000 + pick(9000)}"
    if kind == "iban":
        rest = "".join(str(pick(10)) if c.isdigit() else "ABCDEFGHIJKLMNOPQRSTUVWXYZ"[pick(26)] for c in value[4:])
        return value[:2] + account_check(value[:2], rest) + rest
    if kind == "card":
        digits = value[0] + "".join(str(pick(10)) for _ in value[1:-1])
        return digits + check_digit(digits)
    if kind.startswith(("surname", "given")):
        _, script, gender = kind.split(" ")
        return "".join(SYLLABLES[script][pick(36)] for _ in range(3 + min(attempt, 9))) + ENDINGS[script][gender]
    if kind == "phone":  # the country code stays
        code = max(0, len(value) - 10)
        return value[:code] + "".join(str(pick(10)) for _ in value[code:])
    fixed = value.rfind(".") if kind == "email" else len(value)
    hexadecimal = kind == "secret" and re.fullmatch(r"[0-9a-f]+", value)
    letters = "abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz"
    more = "".join(letters[pick(len(letters))] for _ in range(min(max(attempt - 2, 0), 12)))
    return more + "".join(str(pick(10)) if c.isdigit() else letters[pick(len(letters))] if c.isalpha() else c
                          for c in value[:fixed]) + value[fixed:]


def dress(mention: str, surrogate: str, kind: str) -> str:
    """Give a surrogate the spelling of the mention it replaces."""
    if kind in ("card", "phone", "ssn", "iban"):
        signs = iter(surrogate)
        return "".join(next(signs) if c.isalnum() else c for c in mention)
    if kind.startswith(("surname", "given")):
        return surrogate.upper() if mention.isupper() else surrogate.capitalize()
    if len(mention) == len(surrogate):
        return "".join(s.upper() if c.isupper() else s for c, s in zip(mention, surrogate))
    return surrogate


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _, _ in pieces(batches, "text"):
        rows = list(dict.fromkeys(
            (doc_id, kind, value) for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                                          batch.column("text").to_pylist()) if text
            for _, _, kind, value in find(text)))
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                                          pa.array(columns[2], pa.string())], names=["doc_id", "kind", "value"])


def assign(entities: DataFrame, key: bytes) -> DataFrame:
    """A distinct surrogate for every (kind, value), none of them a value that occurs."""
    def drawn(waiting: DataFrame, attempt: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [draw(key, kind, value, attempt) for kind, value in
                         zip(batch.column("kind").to_pylist(), batch.column("value").to_pylist())]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())],
                                                 names=["kind", "value", "surrogate"])
        return waiting.mapInArrow(run, "kind string, value string, surrogate string")

    taken = entities.select("kind", F.col("value").alias("surrogate"))
    waiting, settled = entities, None
    for attempt in range(ATTEMPTS):
        now = stored(drawn(waiting, attempt), "drawn")
        free = now.join(taken, ["kind", "surrogate"], "left_anti")
        won = stored(free.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
                     .select("kind", "value", "surrogate"), "surrogates")
        settled = won if settled is None else settled.unionByName(won)
        waiting = now.join(won, ["kind", "value"], "left_anti").select("kind", "value")
        if waiting.isEmpty():
            return settled
        taken = taken.unionByName(won.select("kind", "surrogate"))
    raise RuntimeError(f"no free surrogates left after {ATTEMPTS} attempts, for example for a {waiting.first()['kind']}")


def replace_private(documents: DataFrame, key: str | None = None) -> DataFrame:
    """The documents with all detected entities replaced; ``n_chars`` follows the text.

    Who has the key can test guesses, so keep it secret. Without one, a random key is drawn,
    and another run gives other surrogates.
    """
    key = key or secrets.token_hex(32)
    mentions = stored(texts_of(documents).mapInArrow(
        _mentions, "doc_id long, kind string, value string"), "mentions")
    surrogates = assign(stored(mentions.select("kind", "value").distinct(), "entities"), key.encode())
    by_document = mentions.join(surrogates, ["kind", "value"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("kind", "value", "surrogate")).alias("__surrogates"))
    joined = documents.where("doc_id is not null").join(by_document, "doc_id", "left")
    rest = [c for c in documents.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in pieces(batches, "text"):
            texts = batch.column("text").to_pylist()
            for i, own in enumerate(batch.column("__surrogates").to_pylist()):
                if own:
                    known = {(x["kind"], x["value"]): x["surrogate"] for x in own}
                    text, parts, end = texts[i], [], 0
                    for start, stop, kind, value in find(text):
                        parts += [text[end:start], dress(text[start:stop], known[kind, value], kind)]
                        end = stop
                    texts[i] = "".join([*parts, text[end:]])
            yield pa.RecordBatch.from_arrays([*batch.select(rest).columns, pa.array(texts, pa.string())],
                                             names=[*rest, "text"])

    replaced = joined.mapInArrow(run, documents.select(*rest, "text").schema)
    if "n_chars" in rest:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return replaced.select(documents.columns)
