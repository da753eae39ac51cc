"""Replacing personal data by surrogates of the same kind.

E-mail addresses, phone and card numbers, IP addresses and names after a title
are replaced, and so are later mentions of such a name in the same text without
the title. A surrogate is made from a keyed hash of the entity, so the same
entity gets the same surrogate in every text, however it is punctuated. Numbers
keep their length, punctuation and a valid check digit; names keep the gender of
their title, their script and their capitals. A last name has one surrogate, whoever bears it; a given name has
one for each last name it stands with, so a full name stands for one person.

Different entities must stay different: surrogates are checked against each
other and against all real entities of the corpus, and those that clash are
drawn again. Only clashes have to be joined back to the texts.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepaidlens.llm.corpus import let, read_documents
from prepaidlens.session import shared_dir

# Titles by gender; a capitalised name follows. With a neutral title the given name's ending decides.
TITLES = {
    "male": "Mr|Herr|Monsieur|Señor|господин",
    "female": "Mrs|Ms|Miss|Frau|Madame|Señora|госпожа",
    "neutral": "Dr|Prof|Professor|Doctor|доктор|профессор",
}
GIVEN_NAMES = {
    "male": "Adam Bruno David Emil Felix Hugo Jonas Leon Martin Oscar Simon Victor",
    "female": "Alma Clara Dora Elena Flora Greta Irene Julia Laura Marta Nora Vera",
    "male_cyrillic": "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Максим Олег Роман Фёдор",
    "female_cyrillic": "Алла Вера Галина Дарья Елена Зоя Ирина Клара Лидия Мария Нина Ольга",
}
SYLLABLES = {
    "latin": "bal cor den fal gar hem kel lar mon nor pel ros sal tor ven wil",
    "cyrillic": "бал вор гар дем зор кал лев мор нов пол рам сол тар фед хол шам",
}
PATTERNS = {
    # The part before the @ has at most 64 characters, and no search starts inside a run of them.
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "phone": (r"(?<![\d.+-])(?:\+\d{1,3}[ .-]?(?:\(\d{2,5}\)|\d{2,5})|\(\d{2,5}\)|\d{3})"
              r"[ .-]\d{3,4}(?:[ .-]?\d{2,5}){1,3}(?![\d-])"),
    "name": rf"\b(?:{'|'.join(TITLES.values())})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
ANY = "|".join(PATTERNS.values())
CAPITALISED = r"\p{Lu}\p{L}+"
# After so many draws of a number that were all taken, surrogates get longer than what they replace.
SAME_LENGTH_ATTEMPTS = 8


def kind_of(entity: Column) -> Column:
    """Kind of a match, by the first pattern that covers all of it."""
    found = F.lit("name")
    for kind in ("phone", "card", "ip", "email"):
        found = F.when(entity.rlike(f"^(?:{PATTERNS[kind]})$"), kind).otherwise(found)
    return found


def identity(entity: Column) -> Column:
    """What makes an entity the same one: kind and its digits, address or last name."""
    digits = F.regexp_replace(entity, r"\D", "")
    return let(kind_of(entity), lambda kind: F.concat(kind, F.lit(":"), F.when(
        kind.isin("phone", "card"), digits).when(kind == "name", F.lower(F.regexp_extract(entity, r"(\p{L}+)$", 1)))
        .otherwise(F.lower(entity))))


def person(entity: Column) -> Column:
    """Gender, given and last name of a full name after a title; null for all else."""
    full = F.lower(F.regexp_extract(entity, r" (\p{L}+ \p{L}+)$", 1))
    neutral = entity.rlike(f"^(?:{TITLES['neutral']})\\b") & full.rlike(r"^\p{L}*[aаяeи] ")
    gender = F.when(entity.rlike(f"^(?:{TITLES['female']})\\b") | neutral, "female:").otherwise("male:")
    return F.when((kind_of(entity) == "name") & (full != ""), F.concat(gender, full))


def identities(entities: Column) -> Column:
    """All that needs a surrogate of its own in an array of entities."""
    return F.array_distinct(F.array_compact(F.flatten(F.transform(
        entities, lambda e: F.array(identity(e), person(e))))))


def _number(digest: Column, at: int | Column, size: int) -> Column:
    """A number below ``size`` from four hex digits of a digest."""
    return (F.conv(F.substr(digest, F.lit(1) + F.lit(4) * at, F.lit(4)), 16, 10).cast("int") % size)


def _pick(listed: str, digest: Column, at: int | Column) -> Column:
    items = listed.split()
    return F.get(F.array(*map(F.lit, items)), _number(digest, at, len(items)))


def _syllables(script: str, digest: Column, n: Column) -> Column:
    """``n`` syllables, at most the 15 that a digest gives beside its first number."""
    return F.when(n > 0, F.array_join(F.transform(
        F.sequence(F.lit(1), F.least(n, F.lit(15))), lambda i: _pick(SYLLABLES[script], digest, i)), "")).otherwise("")


def _is_cyrillic(text: Column) -> Column:
    return text.rlike(r"\p{IsCyrillic}$")


def check_sum(digits: Column) -> Column:
    """The Luhn sum of a card number modulo 10; 0 for a valid one."""
    values = F.reverse(F.transform(F.split(digits, ""), lambda c: F.coalesce(c.try_cast("int"), F.lit(0))))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda acc, d: acc + d) % 10


def with_check_digit(digits: Column) -> Column:
    """A card number whose last digit is changed to make it valid."""
    body = F.concat(F.substr(digits, F.lit(1), F.length(digits) - 1), F.lit("0"))
    return F.concat(F.substr(digits, F.lit(1), F.length(digits) - 1), ((10 - check_sum(body)) % 10).cast("string"))


def replacement(who: Column, key: str, attempt: Column) -> Column:
    """The surrogate's identity for an entity's identity, in the same notation.

    Names get longer with each attempt, so they never run out. That of a person
    keeps the real last name, which has a surrogate of its own.
    """
    kind, value = F.substring_index(who, ":", 1), F.substr(who, F.instr(who, ":") + 1)

    def build(digest: Column) -> Column:
        digits = F.array_join(F.transform(
            F.sequence(F.lit(1), F.length(value) + F.greatest(attempt - SAME_LENGTH_ATTEMPTS, F.lit(0))),
            lambda i: F.when(i == 1, F.substring(value, 1, 1)).otherwise(
                F.conv(F.substr(digest, i + 1, F.lit(2)), 16, 10).cast("int") % 10)), "")
        letters = F.translate(F.substring(digest, 1, 12), "0123456789", "ghijklmnop")
        email = F.concat(letters, F.lit("@mail"), _number(digest, 5, 100), F.lit(".example.org"))
        ip = F.concat_ws(".", *[_number(digest, i, 254) + 1 for i in range(4)])
        last = lambda script: _syllables(script, digest, attempt + 4)
        given = lambda script, names: F.lower(F.concat(
            _syllables(script, digest, attempt), _pick(GIVEN_NAMES[names], digest, 0)))
        by_script = lambda latin, cyrillic: F.when(_is_cyrillic(value), cyrillic).otherwise(latin)
        full = lambda gender: F.concat_ws(" ", by_script(given("latin", gender), given("cyrillic", f"{gender}_cyrillic")),
                                          F.substring_index(value, " ", -1))
        return F.concat(kind, F.lit(":"), F.when(kind == "email", email).when(kind == "ip", ip)
                        .when(kind == "name", by_script(last("latin"), last("cyrillic")))
                        .when(kind == "male", full("male")).when(kind == "female", full("female"))
                        .when((kind == "card") & (check_sum(value) == 0), with_check_digit(digits)).otherwise(digits))

    return let(F.sha2(F.concat_ws("\n", F.lit(key), who, attempt.cast("string")).cast("binary"), 256), build)


def in_capitals_of(name: Column, old: Column) -> Column:
    """``name`` in capitals if ``old`` is, else with a capital first letter."""
    return F.when(old == F.upper(old), F.upper(name)).otherwise(F.initcap(name))


def written_like(entity: Column, new: Column, new_person: Column) -> Column:
    """The surrogate identities ``new`` and, for a full name, ``new_person`` in the
    notation of the entity they stand for."""
    kind, value = F.substring_index(new, ":", 1), F.substr(new, F.instr(new, ":") + 1)
    step = lambda acc, c: F.when(c.rlike("[0-9]"), F.struct(
        (acc["i"] + 1).alias("i"), F.concat(acc["out"], F.substr(value, acc["i"], F.lit(1))).alias("out"))
    ).otherwise(F.struct(acc["i"].alias("i"), F.concat(acc["out"], c).alias("out")))
    number = F.aggregate(F.split(entity, ""), F.struct(F.lit(1).alias("i"), F.lit("").alias("out")), step,
                         lambda acc: F.concat(acc["out"], F.substr(value, acc["i"], F.lit(64))))
    last = F.substring_index(entity, " ", -1)
    given = F.regexp_extract(new_person, r":(\p{L}+) ", 1)
    name = F.concat_ws(" ", F.substring_index(entity, " ", 1),
                       in_capitals_of(given, F.regexp_extract(entity, r" (\p{L}+) ", 1)), in_capitals_of(value, last))
    return F.when(kind.isin("phone", "card"), number).when(kind == "name", name).otherwise(value)


def bare_names(hits: Column, surrogates: Column) -> Column:
    """Map from the names in titled ``hits``, in lower case, to those in their surrogates.

    Where people of one text share a given name, it stands for the first of them.
    """
    words = lambda entity: F.slice(F.split(entity, " "), 2, 2)
    pairs = F.flatten(F.zip_with(hits, surrogates, lambda old, new: F.when(
        kind_of(old) == "name", F.arrays_zip(F.transform(words(old), F.lower).alias("old"), words(new).alias("new")))
        .otherwise(F.array().cast("array<struct<old:string,new:string>>"))))
    return let(pairs, lambda p: let(F.array_distinct(F.transform(p, lambda x: x["old"])), lambda names: F.map_from_arrays(
        names, F.transform(names, lambda name: F.get(F.filter(p, lambda x: x["old"] == name), F.lit(0))["new"]))))


def without_names(text: Column, names: Column) -> Column:
    """``text`` with every capitalised word that is a key of ``names`` replaced."""
    pieces = F.arrays_zip(F.split(text, CAPITALISED, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(CAPITALISED), F.lit(0)).alias("word"))
    return F.array_join(F.transform(pieces, lambda p: F.concat(p["gap"], F.coalesce(
        in_capitals_of(F.try_element_at(names, F.lower(p["word"])), p["word"]), p["word"], F.lit("")))), "")


def clashes(entities: DataFrame, key: str) -> DataFrame:
    """(who, attempt) of the entities whose first surrogate is taken.

    ``entities`` has distinct ``who``. A surrogate may not be a real entity nor
    another one's surrogate; of several that draw the same, the one settled
    first keeps it. Rounds go on until no clash is left.
    """
    real = entities.select(F.col("who").alias("new"), F.lit(True).alias("is_real"))
    state = entities.withColumn("attempt", F.lit(0)).withColumn("settled", F.lit(False))
    while True:
        first = Window.partitionBy("new").orderBy(F.desc("settled"), "who")
        drawn = (state.withColumn("new", replacement(F.col("who"), key, F.col("attempt")))
                 .join(real, "new", "left").withColumn("n", F.row_number().over(first)))
        state = drawn.select("who", "attempt", ((F.col("n") == 1) & F.col("is_real").isNull()).alias("settled")).checkpoint()
        if state.where(~F.col("settled")).isEmpty():
            return state.where("attempt > 0").select("who", "attempt")
        state = state.withColumn("attempt", F.col("attempt") + (~F.col("settled")).cast("int"))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data replaced in ``text`` and their number in ``_replaced``.

    Needs doc_id and text; other columns pass through. A null text stays null.
    Repeated rows are changed alike. Whoever holds ``key`` can tell which
    surrogate belongs to a known entity; nobody else can.
    """
    shared_dir(docs.sparkSession)
    found = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(ANY), F.lit(0))
    entities = docs.select(F.explode(identities(found)).alias("who")).distinct().checkpoint()
    again = clashes(entities, key)
    marked = docs.withColumn("_attempts", F.create_map().cast("map<string,int>"))
    if not again.isEmpty():
        row = F.xxhash64("doc_id", "text")
        maps = (docs.select(row.alias("_key"), F.explode(identities(found)).alias("who")).distinct().join(again, "who")
                .groupBy("_key").agg(F.map_from_entries(F.collect_list(F.struct("who", "attempt"))).alias("_attempts")))
        marked = docs.withColumn("_own", row).join(maps, F.col("_own") == F.col("_key"), "left")

    def surrogate(entity: Column) -> Column:
        new = lambda who: replacement(who, key, F.coalesce(F.try_element_at("_attempts", who), F.lit(0)))
        return let(identity(entity), lambda who: let(person(entity), lambda full: written_like(
            entity, new(who), F.when(full.isNotNull(), new(full)))))

    def rewrite(hits: Column) -> Column:
        def join(surrogates: Column) -> Column:
            pieces = F.arrays_zip(F.split("text", ANY, -1).alias("gap"), surrogates.alias("new"))
            joined = lambda gap_of: F.array_join(F.transform(
                pieces, lambda p: F.concat(gap_of(p["gap"]), F.coalesce(p["new"], F.lit("")))), "")
            return let(bare_names(hits, surrogates), lambda names: F.when(
                F.size(names) > 0, joined(lambda gap: without_names(gap, names))).otherwise(joined(lambda gap: gap)))

        return F.struct(F.when(F.size(hits) > 0, let(F.transform(hits, surrogate), join)).otherwise(F.col("text")).alias("text"),
                        F.size(hits).cast("long").alias("n"))

    return (marked.withColumn("_new", let(found, rewrite))
            .select(*[F.col("_new.text") if c == "text" else F.col(c) for c in docs.columns],
                    F.col("_new.n").alias("_replaced")))


def private_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced.

    Pass the same secret ``key`` to get the same surrogates again; without one a
    random key is used and forgotten.
    """
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    replaced = replace_entities(docs, key or secrets.token_hex(32))
    return replaced.select("doc_id", "text", F.col("_replaced").alias("n_replaced"))
