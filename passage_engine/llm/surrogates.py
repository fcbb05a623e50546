"""Replacing personal data by surrogates of the same type and form.

Every occurrence of an entity gets the same surrogate, different entities get different ones,
and without the key none can be traced back. Given and family names are replaced word by word, so
that a person stays the same with another title or without the given name. All steps are column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from passage_engine.llm.storage import stored

#: Titles and the gender they tell; a name is found by the title before it.
TITLES = {"Mr": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "господин": "m", "Mrs": "f", "Ms": "f", "Frau": "f", "Madame": "f", "Señora": "f", "госпожа": "f"}
#: Given names for surrogates by gender and script.
GIVEN = {
    "m_latin": "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Karl Leon Martin Noel Oskar Paul Robin".split(),
    "f_latin": "Alma Berta Clara Dora Emma Flora Greta Helen Irma Julia Karin Laura Marta Nora Olga Paula".split(),
    "m_cyrillic": "Антон Борис Вадим Глеб Денис Егор Захар Иван Кирилл Лев Максим Олег Павел Роман Семён Тимур".split(),
    "f_cyrillic": "Алла Вера Галина Дарья Елена Жанна Зоя Инна Кира Лидия Мария Нина Ольга Раиса София Юлия".split(),
}
#: Syllables of surrogate family names by script; four make 65,536 names, and each further draw adds one.
SYLLABLES = {"latin": "ba do fe gi ka lo me ni pa ro se ti va wo ze mu".split(), "cyrillic": "ба до фе ги ка ло ме ни па ро се ти ва во зе му".split()}

#: One name with its apostrophes, hyphens and inner capitals, but not a final 's.
_WORD = r"\p{Lu}(?:\p{Ll}|['’]\p{Lu}\p{Ll})[\p{L}\p{M}]*+(?:[-'’]\p{Lu}[\p{L}\p{M}]++)*+"
_NAME = r"(?:" + "|".join(TITLES) + r")\.?\x20" + _WORD + r"(?:\x20" + _WORD + ")?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: No pattern goes back over a run of characters, so that the time grows with the length of a text.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![\d.]|(?i:version)\x20|\b[vV])" + rf"(?:{_OCTET}\.){{3}}{_OCTET}" + r"(?![\d.]*\d)",
    "phone": r"\+\d{1,3}[\x20.-]?\(?\d{2,4}\)?(?:[\x20.-]?\d{2,4}){2,3}(?!\d)",
    "card": r"(?<!\d)\d{4}(?:[\x20-]?\d{4}){2}[\x20-]?\d{2,7}(?!\d)",  # 13 digits are a time or the number of a book
    "name": r"(?<!\p{L})" + _NAME,
}
_ANY = "|".join(KINDS.values())
#: Country codes of phone numbers: those of one and two digits, all others have three.
_COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Every text with an entity has one of these; looking for them is quick.
_QUICK = r"@|\d[\d.\x20()-]{6}|" + "|".join(TITLES)


def kind_of(entity: Column) -> Column:
    kind = F.lit("name")
    for name in ("card", "phone", "ip", "email"):
        kind = F.when(entity.rlike(f"^(?:{KINDS[name]})$"), name).otherwise(kind)
    return kind


def identity(entity: Column) -> Column:
    """What makes two spellings one entity: case and, for numbers, the signs between digits."""
    numeric = entity.rlike(r"^\+?[\d\x20().-]+$") & ~entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$")
    return F.when(numeric, F.regexp_replace(entity, r"[^\d+]", "")).otherwise(F.lower(entity))


def _gender(name: Column) -> Column:
    """``m`` or ``f``, from the title that ``name`` starts with."""
    male = F.regexp_extract(name, r"^\p{L}+", 0).isin([t for t, g in TITLES.items() if g == "m"])
    return F.when(male, "m").otherwise("f")


def parts(entity: Column) -> Column:
    """What is replaced on its own: the family name and ``m`` or ``f`` with the given name, or the identity of all else."""
    words = F.split(F.lower(entity), " ")
    family = F.array(F.element_at(words, -1))
    name = F.when(F.size(words) > 2, F.concat(family, F.array(F.concat_ws(" ", _gender(entity), F.get(words, F.lit(1)))))).otherwise(family)
    return F.when(kind_of(entity) == "name", name).otherwise(F.array(identity(entity)))


def _pick(items: list[str], digest: Column, at: int | Column) -> Column:
    """One of 16 items by a hexadecimal digit of ``digest``."""
    digit = F.substr(digest, F.lit(at), F.lit(1))
    return F.element_at(F.array(*map(F.lit, items)), F.conv(digit, 16, 10).cast("int") + 1)


def _syllables(script: str, digest: Column, count: Column) -> Column:
    """A word of ``count`` syllables, from the eleventh digit of ``digest`` on."""
    return F.array_join(F.transform(F.sequence(F.lit(10), count + 9), lambda at: _pick(SYLLABLES[script], digest, at % 64 + 1)), "")


def _redrawn(text: Column, digest: Column) -> Column:
    """Each digit becomes a digit, each letter a letter of its case, all else stays; the first digit from 1 to 9."""
    digits, letters = F.translate(digest, "abcdef", "274913"), F.translate(digest, "0123456789abcdef", "kmnprstvwxzbcdfg")

    def one(c: Column, i: Column) -> Column:
        at = i % 64 + 1
        digit, letter = F.substr(digits, at, F.lit(1)), F.substr(letters, at, F.lit(1))
        return (F.when(c.rlike("[0-9]"), F.when((i == 0) & (digit == "0"), "7").otherwise(digit)).when(c.rlike(r"\p{Lu}"), F.upper(letter)).when(c.rlike(r"\p{L}"), letter).otherwise(c))

    return F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), one), "")


def _digest(part: Column, attempt: Column, key: str) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), attempt.cast("string"), part), 256)


def _by_script(word: Column, made: Callable[[str], Column]) -> Column:
    return F.when(word.rlike(r"\p{IsCyrillic}"), made("cyrillic")).otherwise(made("latin"))


def _family_name(part: Column, attempt: Column, key: str) -> Column:
    digest = _digest(part, attempt, key)
    return F.initcap(_by_script(part, lambda script: _syllables(script, digest, attempt + 4)))


def _given_name(part: Column, attempt: Column, key: str) -> Column:
    """A given name of the gender in ``part``, with one syllable more for each further draw."""
    digest = _digest(part, attempt, key)
    stem = _by_script(part, lambda script: F.when(part.startswith("m "), _pick(GIVEN["m_" + script], digest, 10)).otherwise(_pick(GIVEN["f_" + script], digest, 10)))
    more = _by_script(part, lambda script: _syllables(script, digest, attempt))
    return F.when(attempt == 0, stem).otherwise(F.concat(stem, more))


def _other(entity: Column, attempt: Column, key: str) -> Column:
    """The replacement of a mail address, a number or an address."""
    digest = _digest(identity(entity), attempt, key)
    digits = F.translate(digest, "abcdef", "274913")
    mail = F.concat(_redrawn(F.substring_index(entity, "@", 1), digest), F.lit("@"), F.substr(F.translate(digest, "0123456789", "ghijkmnpqr"), F.lit(50), attempt + 6), F.lit(".example.com"))
    octets = [F.conv(F.substring(digest, at, 2), 16, 10) for at in (1, 3, 5, 7)]
    country = F.length(F.regexp_extract(identity(entity), _COUNTRY, 0)) - 1
    phone = F.concat(_numbered(entity, digits, country), F.substr(digits, F.lit(40), F.greatest(attempt - 8, F.lit(0))))
    card = _numbered(entity, digits, F.lit(1))
    kind = kind_of(entity)
    return F.when(kind == "email", mail).when(kind == "ip", F.concat_ws(".", *octets)).when(kind == "phone", phone).otherwise(_checked(card))


def surrogate(entity: Column, attempt_of: Callable[[Column], Column], key: str) -> Column:
    """The replacement of ``entity``; another attempt for one of its ``parts`` draws another one.

    Mail addresses keep their form and end in ``example.com``; phone numbers keep the country code,
    card numbers the first digit and a valid check digit, addresses four numbers up to 255; names
    keep title, gender, script and number of words. Names and the hosts of mail addresses grow with
    the attempts, and phone numbers after eight of them, so there are always more to draw.
    """
    found = parts(entity)
    family, given = F.get(found, F.lit(0)), F.get(found, F.lit(1))
    person = F.concat_ws(" ", F.regexp_extract(entity, r"^\S+", 0), F.when(given.isNotNull(), _given_name(given, attempt_of(given), key)), _family_name(family, attempt_of(family), key))
    return F.when(kind_of(entity) == "name", person).otherwise(_other(entity, attempt_of(family), key))


def _drawn(part: Column, attempt: Column, key: str) -> Column:
    """What ``part`` becomes, as the part that it then is."""
    given = F.concat(F.substring(part, 1, 2), F.lower(_given_name(part, attempt, key)))
    name = F.when(part.contains(" "), given).otherwise(F.lower(_family_name(part, attempt, key)))
    return F.when(kind_of(part) == "name", name).otherwise(identity(_other(part, attempt, key)))


def _numbered(text: Column, digits: Column, kept: Column) -> Column:
    """The digits of ``text`` after the first ``kept`` replaced by those of ``digits`` in order, the signs between them kept.

    They go by their place among the digits, so that every spelling gives the same number.
    """
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("out"))
    return F.aggregate(F.split(text, ""), start, lambda a, c: F.when(c.rlike("[0-9]"), F.struct(
        (a["at"] + 1).alias("at"), F.concat(a["out"], F.when(a["at"] <= kept, c).otherwise(F.substr(digits, a["at"], F.lit(1)))).alias("out"))).otherwise(F.struct(a["at"].alias("at"), F.concat(a["out"], c).alias("out"))))["out"]


def _checked(card: Column) -> Column:
    """``card`` with a last digit that makes its check sum right."""
    digits = F.reverse(F.regexp_replace(F.substr(card, F.lit(1), F.length(card) - 1), r"\D", ""))
    doubled = F.transform(F.filter(F.split(digits, ""), lambda c: c != ""), lambda c, i: F.when(i % 2 == 1, c.cast("int")).otherwise(2 * c.cast("int") - 9 * (c.cast("int") > 4).cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + d)
    return F.concat(F.substr(card, F.lit(1), F.length(card) - 1), ((10 - total % 10) % 10).cast("string"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``, the number of entities replaced.

    Two parts that draw the same surrogate, or one that draws a part of the corpus, draw again
    until all differ; the first in order keeps its draw. A given name may draw another one of the
    corpus, as the family name already tells them apart. Texts that are NULL stay so.
    """
    text = F.col("text")
    found = docs.where(text.rlike(_QUICK)).select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)))).alias("entity"))
    found = stored(found, "entities")
    known = found.select(F.explode(parts(F.col("entity"))).alias("same")).distinct().withColumn("attempt", F.lit(0))
    drawn = stored(known.withColumn("drawn", _drawn(F.col("same"), F.col("attempt"), key)), "surrogates")
    while True:
        firsts = drawn.groupBy("drawn").agg(F.min(F.struct("attempt", "same")).alias("first"), F.count("*").alias("n"))
        taken = firsts.where("n > 1").select("drawn", F.col("first.same").alias("keeps")).union(
            drawn.where(~F.col("same").contains(" ")).select(F.col("same").alias("drawn")).join(firsts.select("drawn"), "drawn", "left_semi").withColumn("keeps", F.lit(None).cast("string")))
        losers = drawn.join(taken, "drawn").where("NOT (keeps <=> same)").select("same").union(drawn.where("drawn = same").select("same"))
        losers = stored(losers.distinct(), "collisions")
        if not losers.limit(1).count():
            break
        again = drawn.join(losers, "same", "left_semi").withColumn("attempt", F.col("attempt") + 1)
        again = again.withColumn("drawn", _drawn(F.col("same"), F.col("attempt"), key))
        drawn = stored(drawn.join(losers, "same", "left_anti").unionByName(again), "surrogates")

    # texts draw for themselves; only those with a redrawn entity need to be told its attempt
    redrawn = found.select("doc_id", F.explode(parts(F.col("entity"))).alias("same")).join(drawn.where("attempt > 0").select("same", "attempt"), "same")
    told = stored(redrawn.groupBy(F.col("doc_id").alias("_doc")).agg(F.map_from_entries(F.collect_set(F.struct("same", "attempt"))).alias("_attempts")), "redrawn")
    rows = docs.join(told, docs["doc_id"].eqNullSafe(told["_doc"]), "left")
    pieces = F.arrays_zip(*(F.regexp_extract_all(text, F.lit(rf"(?s)(.*?)(?:({_ANY})|\z)"), F.lit(k)).alias(n) for k, n in ((1, "gap"), (2, "entity"))))

    def attempt_of(part: Column) -> Column:
        return F.coalesce(F.get(F.map_values(F.map_filter("_attempts", lambda same, _: same == part)), F.lit(0)), F.lit(0))

    def rewritten(piece: Column) -> Column:
        return F.concat(piece["gap"], F.when(piece["entity"] == "", "").otherwise(surrogate(piece["entity"], attempt_of, key)))

    some = text.rlike(_QUICK)
    return rows.select(*[F.when(some, F.array_join(F.transform(pieces, rewritten), "")).otherwise(text).alias("text") if c == "text" else docs[c] for c in docs.columns],
                       F.when(some, F.regexp_count(text, F.lit(_ANY))).otherwise(0).alias("n_replaced"))
