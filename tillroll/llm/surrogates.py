"""Replace personal data with surrogates that keep its type, format, script and gender.

A surrogate is drawn from a keyed hash of the entity, so the same entity gets the same surrogate in every
document and nobody without the key can go back. Before texts are rewritten, the distinct entities of the whole
corpus are checked: two entities must not share a surrogate, and no surrogate may be a real entity.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read, stored
from tillroll.llm.given_names import LEXICON

# Surrogates of given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): "Alice Barbara Catherine Charlotte Claudia Elizabeth Emily Francesca Gabriele Hannah Isabella Jessica Katharina Laura Magdalena Margaret Monika Natalie Patricia Rebecca Sophie Ursula Victoria Yvonne",
    ("latin", "male"): "Alexander Andrew Benjamin Charles Christopher Daniel Edward Francisco Frederick Gregory Hans-Peter Jacques Joseph Klaus Lawrence Manuel Michael Nicholas Patrick Philippe Richard Sebastian William Wolfgang",
    ("cyrillic", "female"): "Александра Анастасия Валентина Екатерина Елизавета Ирина Людмила Марина Наталья Светлана Татьяна Юлия",
    ("cyrillic", "male"): "Александр Алексей Владимир Дмитрий Михаил Николай Павел Сергей Станислав Фёдор Юрий Ярослав",
}
TITLES = {"female": "Mrs Ms Miss Frau Madame Mme Señora Sra", "male": "Mr Herr Monsieur Señor Sr", "any": "Dr Prof Professor Mx Rev"}
# Surnames are put together from a beginning, a middle and an end: thousands of plain ones, and millions with a second
# syllable.
SURNAME_PARTS = {
    "latin": (
        "B Br C Cl Cr D Dr F Fl G Gr H K L M N P R S St T Th W Wh",
        "al am an ar el em en er il in ol on or ul um un",
        "berg bourne bridge brook by dale field ford grove ham hurst land ley mere mont stead ton well wick worth",
    ),
    "cyrillic": ("Б В Г Гр Д З К Кр Л М Н П Р С Ст Т Тр Ф Х Ч", "ал ам ан ар ел ем ер ол ом ор ул ур", "ин ов цев ский енский овин анов еров"),
}

_GENDER = {n: gender for lists in (LEXICON, GIVEN_NAMES) for (_, gender), names in lists.items() for n in names.split()}
_TITLE = {t: gender for gender, titles in TITLES.items() for t in titles.split()}
_WORD = r"[A-ZÀ-ÞŁŚŻА-ЯЁ](?:['’][A-Z])?[a-zà-ÿąćęłńśźżа-яё]+(?:-?[A-ZÀ-ÞŁŚŻА-ЯЁ][a-zà-ÿąćęłńśźżа-яё]+)*"

# Every pattern begins where no run of its own characters can continue, so a text is read in linear time.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@[A-Za-z0-9](?:[A-Za-z0-9-]{0,62}\.)+[A-Za-z]{2,24}",
    "secret": r"(?i:(?<![a-z])(?:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?)(?P<value>[\w+/.~-]{6,})",
    "access_key": r"(?<!\w)(?:AKIA|ASIA)[0-9A-Z]{8,32}(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?!\w)",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    "ipv6": r"(?<![\w:.])(?:[0-9A-Fa-f]{1,4}:|::)(?:[0-9A-Fa-f]{0,4}:){0,6}[0-9A-Fa-f]{0,4}(?![\w:]|\.\d)",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{2,5}){2,5}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}"
    r"|0\d(?:[ .-]?\d{2}){4}|0\d{2,4}[ /-]\d{5,8}|\(?0\d{2,4}\)?[ /-]\d{3,4}[ -]\d{3,4}|[67]\d{2}(?: \d{2}){3}|8[ -]?\(?\d{3}\)?[ -]?\d{3}[ -]\d{2}[ -]\d{2})(?!\w)",
}
_MARKED = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in PATTERNS.items()))
_HINT = re.compile(r"[0-9@=:]")
_ANY_TITLE = rf"(?:{'|'.join(_TITLE)})\.? "
_NAMED = re.compile(rf"(?<!\w)(?=[A-ZÀ-ÞŁŚŻА-ЯЁ])(?:(?:{_ANY_TITLE})+(?!{_ANY_TITLE}){_WORD}|(?:{'|'.join(_GENDER)}) {_WORD})")

_NAMES = {*_TITLE, *_GENDER}
_SINGLE = re.compile(rf"(?<!\w){_WORD}(?!\w)")


def _luhn_sum(digits: str) -> int:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits)))


def _iban_remainder(value: str) -> int:
    """1 for an account number with the right check digits."""
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97


def _normal_form(kind: str, text: str) -> str | None:
    """The one spelling of an entity that all its spellings share; None if the text only looks like such an entity."""
    if kind in ("phone", "card", "national_id"):
        digits = re.sub(r"\D", "", text)
        return None if kind == "card" and _luhn_sum(digits) % 10 else digits
    if kind == "iban":
        value = text.replace(" ", "")
        return value if len(value) > 15 or _iban_remainder(value) == 1 else None
    if kind == "ipv6":
        try:
            address = ipaddress.IPv6Address(text)
        except ValueError:
            return None
        return address.exploded if int(address) >> 16 and re.search(r"\d", text) else None
    return text.lower() if kind == "email" else text


def _persons(text: str) -> list[tuple[int, int, str, str]]:
    """Names that a title or a known given name marks as a person's."""
    found = []
    for m in _NAMED.finditer(text):
        words = [(w.start() + m.start(), w.group()) for w in re.finditer(_WORD, m.group())]
        titles = [_TITLE[w] for _, w in words if w in _TITLE]
        if titles:
            words = words[len(titles) :]
            following = re.compile(rf" ({_WORD})").match(text, m.end())
            if following and words:
                words.append((following.start(1), following[1]))
        script = "cyrillic" if "Ѐ" <= words[-1][1][0] <= "ӿ" else "latin"
        if len(words) > 1:
            at, given = words[0]
            gender = next((t for t in titles if t != "any"), _GENDER.get(given, "any"))
            found.append((at, at + len(given), f"given {script} {gender}", f"{given} {words[-1][1]}"))
        at, surname = words[-1]
        found.append((at, at + len(surname), f"surname {script}", surname))
    return found


def _later_mentions(text: str, persons: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, str]]:
    """Given names and surnames that stand alone, for persons whom the text names elsewhere.

    A given name means the person last named with it, or the first one if it comes before all of them. A word that
    the text also has in lower case is no name where it opens a sentence, as its capital says nothing there.
    """
    means = {text[start:end]: (kind, entity) for start, end, kind, entity in reversed(persons)}
    marked = {start: (kind, entity) for start, _, kind, entity in persons}
    plain = set(re.findall(r"\w+", text)) if means else set()
    found = []
    for w in _SINGLE.finditer(text) if means else ():
        start, word = w.start(), w.group()
        if start in marked:
            means[word] = marked[start]
        elif word in means:
            before = text[max(start - 8, 0) : start].rstrip(" \t\"'“”„«»()*-")
            if word.lower() not in plain or (before and before[-1] not in ".!?:…\r\n"):
                found.append((start, w.end(), *means[word]))
    return found


def mentions(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, entity) of all personal data in a text, in order and without overlaps.

    Kinds of names carry script and gender. The entity is the mention in its normal form: lower case for mail
    addresses, digits alone for numbers, no blanks in account numbers. A surname is an entity of its own, so
    ``Mr Ford`` and ``Edward Ford`` still agree after the replacement; the entity of a given name is the full name. Once
    a text names a person in full or by title, their given name or surname is found wherever it stands alone. A long
    number is a card only if its check digit is right.
    """
    found = []
    if _HINT.search(text):
        for m in _MARKED.finditer(text):
            kind = next(k for k in PATTERNS if m[k] is not None)
            start, end = m.span("value") if kind == "secret" else m.span()
            shorter = text[start:end].rpartition(" ")[0]
            if kind == "iban" and len(shorter) > 14 and _iban_remainder(shorter.replace(" ", "")) == 1:
                end = start + len(shorter)  # a word in capitals follows
            entity = _normal_form(kind, text[start:end])
            if entity is not None:
                found.append((start, end, kind, entity))
    if not _NAMES.isdisjoint(text.replace(".", " ").split()):
        persons = _persons(text)
        found += persons + _later_mentions(text, persons)
    ordered, end = [], 0
    for f in sorted(found):
        if f[0] >= end:
            ordered.append(f)
            end = f[1]
    return ordered


def _draw(key: bytes, kind: str, entity: str, attempt: int) -> Iterator[int]:
    """An endless stream of keyed random numbers for one entity."""
    block = 0
    while True:
        digest = hashlib.blake2b(f"{kind}\0{entity}\0{attempt}\0{block}".encode(), key=key).digest()
        yield from (int.from_bytes(digest[i : i + 4], "big") for i in range(0, 64, 4))
        block += 1


def _same_shape(text: str, numbers: Iterator[int]) -> str:
    """Digits become digits and letters letters of the same case; all else stays."""

    def other(c: str) -> str:
        if c.isdigit():
            return str(next(numbers) % 10)
        first = "A" if c.isupper() else "a"
        return chr(ord(first) + next(numbers) % 26) if c.isalpha() else c

    return "".join(map(other, text))


def surrogate(key: bytes, kind: str, entity: str, attempt: int = 0) -> str:
    """The replacement of an entity in its normal form; a higher attempt gives another one."""
    numbers = _draw(key, kind, entity, attempt)
    if kind.startswith("given"):
        _, script, gender = kind.split()
        names = [n for (s, g), listed in GIVEN_NAMES.items() if s == script and gender in (g, "any") for n in listed.split()]
        return "-".join(names[next(numbers) % len(names)] for _ in range(1 + attempt // 2))
    if kind.startswith("surname"):
        heads, middles, tails = (p.split() for p in SURNAME_PARTS[kind.split()[1]])
        syllables = [heads[next(numbers) % len(heads)] + middles[next(numbers) % len(middles)] for _ in range(1 + (attempt + 1) // 2)]
        name = "".join(syllables).capitalize() + tails[next(numbers) % len(tails)]
        if kind.endswith("cyrillic") and entity.endswith(("а", "ая")):
            return name[:-2] + "ая" if name.endswith("ий") else name + "а"
        return name
    if kind == "email":
        local, _, _ = entity.partition("@")
        return f"{_same_shape(local, numbers)}@{_same_shape('mmmmmm', numbers)}.example"
    if kind == "ip":
        first, *rest = entity.split(".")
        private = first in ("10", "127", "192")
        return ".".join([first if private else str(1 + next(numbers) % 223), *[str(1 + next(numbers) % 254) for _ in rest]])
    if kind == "phone":
        return entity[:1] + _same_shape(entity[1:], numbers)
    if kind == "card":
        body = entity[:1] + _same_shape(entity[1:-1], numbers)
        return body + str(-_luhn_sum(f"{body}0") % 10)
    if kind == "ipv6":
        # Groups of zeros stay, so that the address is abbreviated as before.
        first, *rest = entity.split(":")
        return ":".join([first, *[f"{1 + next(numbers) % 65535:04x}" if int(g, 16) else g for g in rest]])
    if kind == "iban":
        body = _same_shape(entity[4:], numbers)
        return f"{entity[:2]}{98 - _iban_remainder(f'{entity[:2]}00{body}'):02}{body}"
    keep = 4 if kind == "access_key" else 0
    return entity[:keep] + _same_shape(entity[keep:], numbers)


def _laid_out(original: str, kind: str, value: str) -> str:
    """Write a surrogate the way the original was written."""
    if kind == "ipv6":
        short = ipaddress.IPv6Address(value)
        short = short.compressed if "::" in original or len(original) < 39 else short.exploded
        return short.upper() if re.search("[A-F]", original) else short
    if kind not in ("phone", "card", "national_id", "iban"):
        return value
    characters = iter(value)
    return "".join(next(characters) if c.isalnum() else c for c in original)


def replaced(text: str | None, key: bytes, attempts: dict[str, int]) -> str | None:
    if text is None:
        return None
    out, end = [], 0
    for start, stop, kind, entity in mentions(text):
        value = surrogate(key, kind, entity, attempts.get(f"{kind}\0{entity}", 0))
        out += [text[end:start], _laid_out(text[start:stop], kind, value)]
        end = stop
    return "".join([*out, text[end:]])


def settle_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, entity, attempt) of the entities whose first surrogate was taken.

    ``entities`` are distinct. Where several share a surrogate the smallest keeps it, unless it is itself some
    real entity; the others draw again until all surrogates differ. There are far more people than given names, so
    these need only differ among people with the same surname; surnames have surrogates of their own.
    """

    def name(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            drawn = [(k, e, surrogate(key, k, e, a)) for k, e, a in zip(f["kind"], f["entity"], f["attempt"], strict=True)]
            yield f.assign(surrogate=[f"{s}\t{e.split(' ')[-1]}" if k.startswith("given") else s for k, e, s in drawn])

    shape = "kind string, entity string, attempt int, surrogate string"
    # Women and men with one surname must differ too.
    group = F.split("kind", " ")[0].alias("group")
    current = entities.withColumn("attempt", F.lit(0)).mapInPandas(name, shape)
    real = entities.select(group, F.col("entity").alias("surrogate")).distinct()
    current = stored(current, "surrogates")
    while True:
        heads = current.groupBy(group, "surrogate").agg(F.count("*").alias("n"), F.min(F.struct("attempt", "entity")).alias("head"))
        shared = heads.filter("n > 1").select("group", "surrogate", "head")
        taken = heads.join(real, ["group", "surrogate"], "left_semi").select("group", "surrogate", F.lit(None).cast(heads.schema["head"].dataType).alias("head"))
        clash = taken.union(shared.join(taken, ["group", "surrogate"], "left_anti"))
        losers = stored(
            current.withColumn("group", group).join(clash, ["group", "surrogate"]).filter(F.col("head").isNull() | (F.col("entity") != F.col("head.entity")))
            .select("kind", "entity", (F.col("attempt") + 1).alias("attempt")),
            "clashes",
        )
        if losers.isEmpty():
            return current.filter("attempt > 0").select("kind", "entity", "attempt")
        kept = current.join(losers, ["kind", "entity"], "left_anti")
        current = stored(kept.union(losers.mapInPandas(name, shape)), "surrogates")


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``; all other columns and rows stay as they are.

    NULL texts stay NULL and texts without personal data stay as they are, byte for byte. Repeated rows get the
    same surrogates. Entities whose surrogate had to be drawn again are joined to the documents that mention
    them; as few do, Spark can send them to the texts instead of moving the texts.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(h, kind, e) for h, t in zip(*(c.to_pylist() for c in batch.columns), strict=True) if t for _, _, kind, e in mentions(t)]
            columns = [pa.array([r[i] for r in set(rows)], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["text_hash", "kind", "entity"])

    hashed = docs.select(F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    found = stored(hashed.mapInArrow(find, "text_hash long, kind string, entity string"), "mentions")
    again = settle_collisions(found.select("kind", "entity").distinct(), key)
    name = F.concat_ws("\0", "kind", "entity")
    attempts = (
        found.distinct().join(again, ["kind", "entity"]).groupBy("text_hash")
        .agg(F.map_from_entries(F.collect_list(F.struct(name, "attempt"))).alias("attempts"))
    )

    @F.pandas_udf("string")
    def rewrite(text: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([replaced(t, key, dict(a) if a is not None else {}) for t, a in zip(text, attempts, strict=True)], dtype=object)

    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_hash")).join(attempts, "text_hash", "left")
    return rows.select(F.col("doc").withField("text", rewrite("doc.text", "attempts")).alias("doc")).select("doc.*")


def surrogates_job(spark: SparkSession, tables_dir: str, key: bytes = b"tillroll") -> DataFrame:
    """Every document's text with surrogates for personal data. Production runs pass a secret key."""
    return replace_personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"), key)
